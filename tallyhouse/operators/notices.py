"""Match payments to customer notifications. Notices carry no payment ID, so matching is time-based."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import seconds_between, time_bucket
from tallyhouse.functions.text import empty_to_null
from tallyhouse.operators.as_of import join_next_events
from tallyhouse.operators.ordered import BucketedWindow
from tallyhouse.operators.settlement import has_status

SECONDS_PER_HOUR = 3600
JOIN_KEYS = ["account_no", "amount", "tran_status"]


def to_payment_events(payments: DataFrame) -> DataFrame:
    """Project payments to ``id``, ``at`` and the join keys, dropping rows with a null date or payer."""
    return payments.select(
        F.col("tran_id").alias("id"),
        F.col("tran_date").alias("at"),
        F.col("tran_from_account").alias("account_no"),
        F.col("tran_amount").alias("amount"),
        "tran_status",
    ).dropna(subset=["at", "account_no"])


def to_notice_events(notifications: DataFrame, *extra_columns: str) -> DataFrame:
    """Project notices with a non-null date to the ``to_payment_events`` schema plus any extra columns."""
    events = notifications.withColumnsRenamed({"not_id": "id", "not_date": "at"})
    return events.select("id", "at", *JOIN_KEYS, *extra_columns).dropna(subset="at")


def pair_notices(
    payment_events: DataFrame,
    notice_events: DataFrame,
    within_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Join each payment event to all matching notice events up to ``within_seconds`` later.

    The time bucket is part of the join key, so a high-volume account's payments are compared only
    with notices in the same or the next bucket, not with the account's entire history.
    """
    bucket = time_bucket(F.col("at"), within_seconds)
    payments = payment_events.withColumn(
        "slot", F.explode(F.array(bucket, bucket + 1))
    ).alias("payment")
    notices = notice_events.withColumn("slot", bucket).alias("notice")
    delay = seconds_between(F.col("payment.at"), F.col("notice.at"))
    return (
        payments.join(notices, [*JOIN_KEYS, "slot"])
        .filter(delay.between(0, within_seconds))
        .select(
            F.col("payment.id").alias("tran_id"),
            F.col("notice.id").alias("not_id"),
            "account_no",
            "tran_status",
            delay.cast("long").alias("delay_seconds"),
        )
    )


def find_unnotified_failures(
    payments: DataFrame,
    notifications: DataFrame,
    accounts: DataFrame,
    within_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Return failed payments followed by no notice, or only by notices without contact details."""
    has_contact = (
        F.col("cust_phno").isNotNull() | empty_to_null("cust_email").isNotNull()
    )
    matched = join_next_events(
        to_payment_events(payments).filter(has_status("F")),
        to_notice_events(notifications, "cust_phno", "cust_email").filter(
            has_status("F")
        ),
        ["account_no", "amount"],
        {"any_notice": F.lit(True), "usable_notice": has_contact},
        within_seconds,
        same_instant=True,
    )
    finding = F.when(F.col("any_notice").isNull(), "no_notice").otherwise("no_contact")
    return (
        matched.filter(F.col("usable_notice").isNull())
        .join(accounts, "account_no", "left")
        .select(
            F.col("id").alias("tran_id"),
            "account_no",
            F.col("at").alias("tran_date"),
            F.col("amount").alias("tran_amount"),
            finding.alias("finding"),
            "phone_no",
            "email",
        )
    )


def build_contact_history(notifications: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per run of an account's consecutive notices sent to the same phone and email."""
    contact_columns = ["cust_phno", "cust_email"]
    order_columns = ["not_date", "not_id", *contact_columns]
    notices = notifications.select("account_no", *order_columns).dropna(
        subset="not_date"
    )
    contact = F.struct(*contact_columns)
    previous_contact = F.struct(
        *[F.col("previous")[name].alias(name) for name in contact_columns]
    )
    is_run_start = F.col("previous").isNull() | (contact != previous_contact)
    runs = (
        BucketedWindow.over(notices, ["account_no"], order_columns)
        .with_previous("previous")
        .with_running_sum(run_no=is_run_start.cast("long"))
        .rows()
        .groupBy("account_no", "run_no", *contact_columns)
        .agg(
            F.min("not_date").alias("first_at"),
            F.max("not_date").alias("last_at"),
            F.count("*").alias("n_notices"),
        )
    )
    account_contact = F.struct(
        F.col("phone_no").alias("cust_phno"), F.col("email").alias("cust_email")
    )
    contacts_on_file = accounts.select("account_no", account_contact.alias("on_file"))
    matches_account = contact.eqNullSafe(F.col("on_file")).alias("matches_account")
    return runs.join(contacts_on_file, "account_no", "left").select(
        *runs.columns, matches_account
    )
