"""Explicit schemas for all tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER_TYPE = LongType()
RATIO_TYPE = DoubleType()
STRING_TYPE = StringType()
BINARY_TYPE = BinaryType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()
AMOUNT_TYPE = DecimalType(20, 2)
CHARGE_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(31, 2)
RAW_MONEY_TYPE = DecimalType(26, 4)

# Starting value of each table's id sequence.
FIRST_PAYMENT_ID = 1110001
FIRST_BANK_ID = 301
FIRST_NOTIFICATION_ID = 1

PHONE_PATTERN = "[+-]?[0-9]{1,18}"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``width`` is the maximum length in code points. ``pattern`` must match the entire input string.
    ``default`` applies only when the whole column is missing from a batch, and only ``optional``
    columns may be missing on write.
    """

    name: str
    data_type: DataType
    width: int | None = None
    pattern: str | None = None
    optional: bool = False
    default: str | int | None = None


def to_struct_type(fields: Iterable[Field]) -> StructType:
    """Convert field definitions to a Spark schema."""
    return StructType([StructField(field.name, field.data_type) for field in fields])


def get_field_names(fields: Iterable[Field]) -> list[str]:
    """Return the column names in schema order."""
    return [field.name for field in fields]


PAYMENTS = (
    Field("tran_id", INTEGER_TYPE),
    Field("tran_amount", AMOUNT_TYPE),
    Field("tran_date", TIMESTAMP_TYPE),
    Field("tran_from_account", INTEGER_TYPE),
    Field("tran_to_account", INTEGER_TYPE),
    Field("tran_to_bank", STRING_TYPE, width=30),
    Field("ifsc_code", STRING_TYPE, width=11),
    Field("tran_status", STRING_TYPE, width=10),
    Field("tran_type_id", INTEGER_TYPE),
    Field("tran_charges", CHARGE_TYPE),
    Field("status", STRING_TYPE, width=10, optional=True),
)
PAYMENT_COLUMNS = get_field_names(PAYMENTS)

PAYMENT_REQUESTS = (
    Field("request_id", INTEGER_TYPE),
    Field("requested_at", TIMESTAMP_TYPE),
    Field("amount", RAW_MONEY_TYPE),
    Field("from_account", INTEGER_TYPE),
    Field("to_account", INTEGER_TYPE),
    Field("to_bank", STRING_TYPE),
    Field("ifsc", STRING_TYPE),
    Field("tran_status", STRING_TYPE),
    Field("tran_type", STRING_TYPE),
    Field("tran_charges", RAW_MONEY_TYPE),
)

ACCOUNTS = (
    Field("account_no", INTEGER_TYPE),
    Field("phone_no", INTEGER_TYPE),
    Field("email", STRING_TYPE),
)

NOTIFICATIONS = (
    Field("not_id", INTEGER_TYPE),
    Field("not_date", TIMESTAMP_TYPE),
    Field("account_no", INTEGER_TYPE),
    Field("amount", AMOUNT_TYPE),
    Field("tran_status", STRING_TYPE),
    Field("to_bank", STRING_TYPE),
    Field("cust_phno", INTEGER_TYPE),
    Field("cust_email", STRING_TYPE),
    Field("reason", STRING_TYPE),
)

NOTIFICATION_REQUESTS = (
    Field("request_id", INTEGER_TYPE),
    Field("requested_at", TIMESTAMP_TYPE),
    Field("account_no", INTEGER_TYPE),
    Field("amount", AMOUNT_TYPE),
    Field("tran_status", STRING_TYPE),
    Field("to_bank", STRING_TYPE),
    Field("phone_no", INTEGER_TYPE),
    Field("email", STRING_TYPE),
    Field("reason", STRING_TYPE),
)

BANKS = (
    Field("bank_id", INTEGER_TYPE),
    Field("bank_name", STRING_TYPE),
    Field("bank_address", STRING_TYPE),
    Field("phone_no_1", INTEGER_TYPE),
    Field("phone_no_2", INTEGER_TYPE),
    Field("email_1", STRING_TYPE),
    Field("email_2", STRING_TYPE),
    Field("status", STRING_TYPE),
)

# The comma-separated fields of one line of a bank feed file.
BANK_FEED = (
    Field("bank_name", STRING_TYPE, width=30),
    Field("bank_address", STRING_TYPE, width=50),
    Field("phone_no_1", INTEGER_TYPE, pattern=PHONE_PATTERN),
    Field("phone_no_2", INTEGER_TYPE, pattern=PHONE_PATTERN),
    Field("email_id_1", STRING_TYPE, width=30),
    Field("email_id_2", STRING_TYPE, width=30),
    Field("status", STRING_TYPE, width=10),
)

# A directory of text files, with one row per line. Line 1 is reserved for each file's header.
FILE_LINES = (
    Field("file_name", STRING_TYPE),
    Field("line_no", INTEGER_TYPE),
    Field("line", STRING_TYPE),
)

ERROR_LOG = (
    Field("module_name", STRING_TYPE, width=30),
    Field("error_no", INTEGER_TYPE),
    Field("error_date", TIMESTAMP_TYPE),
    Field("error_msg", STRING_TYPE, width=512),
    Field("error_line_no", STRING_TYPE, width=30),
    Field("status", STRING_TYPE, width=10, optional=True, default="A"),
)

TRAN_TYPES = (Field("type_id", INTEGER_TYPE), Field("type_name", STRING_TYPE))

BANK_GROUPS = (Field("bank_name", STRING_TYPE), Field("bank_group", STRING_TYPE))

PAYMENT_ARRIVALS = (
    Field("tran_id", INTEGER_TYPE),
    Field("recorded_at", TIMESTAMP_TYPE),
)

STATUS_ROWS = (*PAYMENTS, Field("route", STRING_TYPE))

INPUT_TABLES = {
    "payments": PAYMENTS,
    "payment_requests": PAYMENT_REQUESTS,
    "staged_payments": PAYMENTS,
    "accounts": ACCOUNTS,
    "staged_accounts": ACCOUNTS,
    "notifications": NOTIFICATIONS,
    "notification_requests": NOTIFICATION_REQUESTS,
    "banks": BANKS,
    "bank_feed_lines": FILE_LINES,
    "error_log": ERROR_LOG,
    "tran_types": TRAN_TYPES,
    "bank_groups": BANK_GROUPS,
    "payment_arrivals": PAYMENT_ARRIVALS,
    "status_rows": STATUS_ROWS,
    "report_file_lines": FILE_LINES,
}
