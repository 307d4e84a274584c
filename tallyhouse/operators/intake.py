"""Validate requests and convert them to ledger rows and notices.

Each ``check_`` function adds a ``fault`` column that is null for valid requests.
Invalid requests never block valid ones.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.conform import conform_to_schema
from tallyhouse.schemas import INTEGER_TYPE, PAYMENTS, STRING_TYPE, Field

# Deduplication key for redelivered requests. The id alone is sufficient; the timestamp narrows the
# search for an earlier delivery.
REQUEST_KEY = ["request_id", "requested_at"]

# Maps request columns constrained by the ledger schema to their target ledger columns.
_REQUEST_TO_LEDGER_COLUMN = {
    "amount": "tran_amount",
    "to_bank": "tran_to_bank",
    "ifsc": "ifsc_code",
    "tran_status": "tran_status",
    "tran_charges": "tran_charges",
}
_LEDGER_FIELDS_BY_NAME = {field.name: field for field in PAYMENTS}
_CONFORMED_REQUEST_FIELDS = (
    *(
        replace(_LEDGER_FIELDS_BY_NAME[target], name=source)
        for source, target in _REQUEST_TO_LEDGER_COLUMN.items()
    ),
    Field("tran_type", STRING_TYPE),
)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of the same request."""
    return requests.dropDuplicates(REQUEST_KEY)


def conform_payment_requests(requests: DataFrame) -> DataFrame:
    """Conform requests to the ledger's scales and widths, listing invalid columns in ``bad_columns``."""
    return conform_to_schema(requests, _CONFORMED_REQUEST_FIELDS)


def resolve_types(requests: DataFrame, tran_types: DataFrame) -> DataFrame:
    """Look up ``tran_type_id`` by exact match on ``tran_type``, and add the match count ``n_types``.

    The id is null unless exactly one type matches. The join never fans out.
    """
    type_lookup = tran_types.groupBy("type_name").agg(
        F.when(F.count("*") == 1, F.max("type_id")).alias("tran_type_id"),
        F.count("*").alias("n_types"),
    )
    resolved = requests.join(
        type_lookup, empty_to_null("tran_type") == F.col("type_name"), "left"
    )
    return resolved.drop("type_name").fillna({"n_types": 0})


def check_payment_requests(requests: DataFrame, tran_types: DataFrame) -> DataFrame:
    """Validate payment requests and map them to ledger columns, without assigning ids.

    Values that cannot be stored and ambiguous type names are errors. Unknown type names are
    allowed, and accounts, banks and status codes are not validated.
    """
    errors = F.concat_ws(
        "; ",
        F.concat(F.lit("value too large for "), "bad_columns"),
        F.when(F.col("n_types") > 1, "type name fits several types"),
    )
    return resolve_types(conform_payment_requests(requests), tran_types).select(
        "request_id",
        F.col("requested_at").alias("tran_date"),
        F.col("from_account").alias("tran_from_account"),
        F.col("to_account").alias("tran_to_account"),
        *[
            F.col(source).alias(target)
            for source, target in _REQUEST_TO_LEDGER_COLUMN.items()
        ],
        "tran_type_id",
        empty_to_null(errors).alias("fault"),
    )


def fill_contacts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``cust_phno`` and ``cust_email`` from the request, each falling back to the account's value.

    ``has_account`` indicates whether the account exists.
    """
    account_contacts = accounts.select(
        "account_no",
        F.col("phone_no").alias("phone_on_file"),
        F.col("email").alias("email_on_file"),
        F.lit(True).alias("has_account"),
    )
    contact_columns = {
        "cust_phno": F.coalesce("phone_no", "phone_on_file"),
        "cust_email": F.coalesce(empty_to_null("email"), "email_on_file"),
        "has_account": F.col("has_account").isNotNull(),
    }
    joined = requests.join(account_contacts, "account_no", "left")
    return joined.withColumns(contact_columns).drop("phone_on_file", "email_on_file")


def check_notice_requests(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate notice requests and map them to notice columns, without assigning ids.

    A missing or unknown account is an error even if the request includes both phone and email.
    A known account without contact details is valid.
    """
    return fill_contacts(requests, accounts).select(
        "request_id",
        F.col("requested_at").alias("not_date"),
        "account_no",
        "amount",
        *[
            empty_to_null(name).alias(name)
            for name in ("tran_status", "to_bank", "reason")
        ],
        "cust_phno",
        "cust_email",
        _account_error().alias("fault"),
    )


def check_outcome_notices(
    payments: DataFrame, accounts: DataFrame, now: datetime
) -> DataFrame:
    """Build and validate a payer notice, including ``tran_id``, for each failed or pending payment."""
    notices = payments.filter(F.col("tran_status").isin("F", "P")).select(
        "tran_id",
        timestamp_literal(now).alias("not_date"),
        F.col("tran_from_account").alias("account_no"),
        F.col("tran_amount").alias("amount"),
        "tran_status",
        F.col("tran_to_bank").alias("to_bank"),
        F.lit(None).cast(INTEGER_TYPE).alias("phone_no"),
        F.lit(None).cast(STRING_TYPE).alias("email"),
        F.lit(None).cast(STRING_TYPE).alias("reason"),
    )
    checked = fill_contacts(notices, accounts).withColumn("fault", _account_error())
    return checked.drop("phone_no", "email", "has_account")


def filter_accepted(checked: DataFrame) -> DataFrame:
    """Return rows that passed validation."""
    return checked.filter(F.col("fault").isNull()).drop("fault")


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return rows that failed validation."""
    return checked.filter(F.col("fault").isNotNull())


def _account_error() -> Column:
    not_found_message = F.concat(
        F.lit("no account numbered "), F.col("account_no").cast("string")
    )
    return F.when(
        ~F.col("has_account"),
        F.coalesce(not_found_message, F.lit("account number is missing")),
    )
