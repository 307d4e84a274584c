"""Ingestion queries for payments, notifications and accounts."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import cutoff_time
from tallyhouse.operators import intake
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.plans.bulk_load import load_accounts, load_payments
from tallyhouse.plans.intake import (
    ingest_backlog,
    ingest_notifications,
    ingest_payments,
    summarise_daily_ingestion,
    record_outcome_notifications,
    build_reject_log_entries,
)
from tallyhouse.plans.office import NOTIFICATION_INGEST, PAYMENT_INGEST, BackOffice
from tallyhouse.queries.common import (
    PAYMENT_REQUESTS_CTE,
    RUN_DATE,
    SimulatedInterrupt,
    create_office,
)
from tallyhouse.schemas import FIRST_PAYMENT_ID
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import materialize

_LAST_PAYMENT_ID_SQL = "(SELECT coalesce(max(tran_id), 1110000) FROM payments)"
_LAST_NOTICE_ID_SQL = "(SELECT coalesce(max(not_id), 0) FROM notifications)"


def payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment requests into a working copy of the ledger and return the inserted rows."""
    office = create_office(spark).take_over(data_dir, "payments")
    requests = read_table(spark, data_dir, "payment_requests")
    return ingest_payments(
        office, requests, read_table(spark, data_dir, "tran_types")
    ).drop("request_id")


PAYMENT_INGEST_SQL = f"""
WITH {PAYMENT_REQUESTS_CTE}
SELECT {_LAST_PAYMENT_ID_SQL} + row_number() OVER (ORDER BY request_id) AS tran_id,
       * EXCLUDE (request_id)
FROM accepted"""


def payment_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt backlog ingestion between writing a day's payments and its rejects, then resume.

    Returns the daily ingestion summary after recovery.
    """
    office = create_office(spark).take_over(data_dir, "payments")
    requests = read_table(spark, data_dir, "payment_requests")
    tran_types = read_table(spark, data_dir, "tran_types")

    def simulate_interrupt(_day: date) -> None:
        raise SimulatedInterrupt

    with suppress(SimulatedInterrupt):
        ingest_backlog(office, requests, tran_types, on_stored=simulate_interrupt)
    resumed_office = BackOffice(spark, office.store.root)
    ingest_backlog(resumed_office, requests, tran_types)
    return summarise_daily_ingestion(resumed_office)


PAYMENT_INGEST_RESUME_SQL = f"""
WITH {PAYMENT_REQUESTS_CTE},
numbered AS (
    SELECT request_id, tran_amount, {_LAST_PAYMENT_ID_SQL}
           + row_number() OVER (ORDER BY CAST(tran_date AS DATE), request_id) AS tran_id
    FROM accepted)
SELECT CAST(requested_at AS DATE) AS batch_date, count(tran_id) AS n_accepted,
       count(fault) AS n_rejected, min(tran_id) AS first_tran_id, max(tran_id) AS last_tran_id,
       CAST(sum(tran_amount) AS DECIMAL(31, 2)) AS amount
FROM requests LEFT JOIN numbered USING (request_id)
GROUP BY batch_date"""


def notification_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests into a working copy of the notifications table and return the inserted rows."""
    office = create_office(spark).take_over(data_dir, "notifications")
    requests = read_table(spark, data_dir, "notification_requests")
    return ingest_notifications(
        office, requests, read_table(spark, data_dir, "accounts")
    ).drop("request_id")


ACCEPTED_NOTICES_SQL = """
SELECT request_id, requested_at AS not_date, account_no, amount,
       nullif(tran_status, '') AS tran_status, nullif(to_bank, '') AS to_bank,
       coalesce(r.phone_no, a.phone_no) AS cust_phno,
       coalesce(nullif(r.email, ''), a.email) AS cust_email, nullif(reason, '') AS reason
FROM (SELECT DISTINCT * FROM notification_requests) r JOIN accounts a USING (account_no)"""

NOTIFICATION_INGEST_SQL = f"""
SELECT {_LAST_NOTICE_ID_SQL} + row_number() OVER (ORDER BY request_id) AS not_id,
       * EXCLUDE (request_id)
FROM ({ACCEPTED_NOTICES_SQL})"""


def outcome_notifications(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Record a notification timestamped 06:00 for each of the previous day's failed or pending payments."""
    office = create_office(spark).take_over(data_dir, "notifications")
    payments, accounts = (
        read_table(spark, data_dir, name) for name in ("payments", "accounts")
    )
    return record_outcome_notifications(
        office, payments, accounts, cutoff_time(run_date)
    )


OUTCOME_NOTIFICATIONS_SQL = f"""
SELECT tran_id, {_LAST_NOTICE_ID_SQL} + row_number() OVER (ORDER BY tran_id) AS not_id,
       TIMESTAMP '2024-01-16 06:00:00' AS not_date, account_no, tran_amount AS amount, tran_status,
       tran_to_bank AS to_bank, phone_no AS cust_phno, email AS cust_email,
       CAST(NULL AS VARCHAR) AS reason
FROM payments JOIN accounts ON account_no = tran_from_account
WHERE CAST(tran_date AS DATE) = DATE '2024-01-15' AND tran_status IN ('F', 'P')"""


def error_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rejected requests to a working copy of the error log and return the full log."""
    office = create_office(spark).take_over(data_dir, "error_log")
    payments = intake.check_payment_requests(
        read_table(spark, data_dir, "payment_requests"),
        read_table(spark, data_dir, "tran_types"),
    )
    notifications = intake.check_notice_requests(
        read_table(spark, data_dir, "notification_requests"),
        read_table(spark, data_dir, "accounts"),
    )
    log_entries = build_reject_log_entries(
        payments, PAYMENT_INGEST, "tran_date"
    ).unionByName(
        build_reject_log_entries(notifications, NOTIFICATION_INGEST, "not_date")
    )
    # Duplicate requests produce identical entries, so deduplicating here shuffles only the few rejects.
    office.error_log.append(log_entries.distinct())
    return office.error_log.read()


ERROR_LOG_APPEND_SQL = f"""
WITH {PAYMENT_REQUESTS_CTE}
SELECT * FROM error_log
UNION ALL
SELECT 'payment_ingest', -20455, requested_at, fault, CAST(request_id AS VARCHAR), 'A'
FROM requests WHERE fault IS NOT NULL
UNION ALL
SELECT DISTINCT 'notification_ingest', -20300, requested_at,
       coalesce('no account numbered ' || account_no, 'account number is missing'),
       CAST(request_id AS VARCHAR), 'A'
FROM notification_requests ANTI JOIN accounts USING (account_no)"""


def staged_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load staged payments into a working copy of the ledger and return each row's outcome."""
    office = create_office(spark).take_over(data_dir, "payments")
    staged_payments = read_table(spark, data_dir, "staged_payments")
    return load_payments(
        office, staged_payments, read_table(spark, data_dir, "tran_types")
    )


STAGED_PAYMENTS_LOAD_SQL = """
SELECT *, CASE WHEN tran_id IS NULL THEN 'null_id'
               WHEN tran_id IN (SELECT tran_id FROM payments) THEN 'already_stored'
               WHEN count(*) OVER (PARTITION BY tran_id) > 1 THEN 'conflicting_id'
               WHEN tran_type_id IS NULL OR tran_type_id IN (SELECT type_id FROM tran_types)
               THEN 'loaded' ELSE 'unknown_type' END AS outcome
FROM (SELECT *, count(*) AS n_copies FROM staged_payments GROUP BY ALL)"""


def staged_accounts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged accounts into a working copy of the accounts table and return each row's outcome."""
    office = create_office(spark).take_over(data_dir, "accounts")
    return load_accounts(office, read_table(spark, data_dir, "staged_accounts"))


STAGED_ACCOUNTS_LOAD_SQL = """
SELECT *, CASE WHEN account_no IN (SELECT account_no FROM accounts) THEN 'already_stored'
               WHEN count(account_no) OVER (PARTITION BY account_no) > 1 THEN 'conflicting_number'
               ELSE 'loaded' END AS outcome
FROM (SELECT account_no, phone_no, nullif(email, '') AS email, count(*) AS n_copies
      FROM staged_accounts GROUP BY ALL)"""


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform payment requests to the ledger's decimal scales and column widths, listing invalid columns."""
    return intake.conform_payment_requests(
        read_table(spark, data_dir, "payment_requests")
    )


SCHEMA_CONFORM_SQL = """
SELECT request_id, requested_at,
       CAST(CASE WHEN NOT bad_amount THEN round(amount, 2) END AS DECIMAL(20, 2)) AS amount,
       from_account, to_account,
       CASE WHEN NOT bad_bank THEN nullif(to_bank, '') END AS to_bank,
       CASE WHEN NOT bad_ifsc THEN nullif(ifsc, '') END AS ifsc,
       CASE WHEN NOT bad_status THEN nullif(tran_status, '') END AS tran_status,
       nullif(tran_type, '') AS tran_type,
       CAST(CASE WHEN NOT bad_charges THEN round(tran_charges, 2) END AS DECIMAL(12, 2))
           AS tran_charges,
       nullif(concat_ws(',', CASE WHEN bad_amount THEN 'amount' END,
                        CASE WHEN bad_bank THEN 'to_bank' END, CASE WHEN bad_ifsc THEN 'ifsc' END,
                        CASE WHEN bad_status THEN 'tran_status' END,
                        CASE WHEN bad_charges THEN 'tran_charges' END), '') AS bad_columns
FROM (SELECT *, abs(round(amount, 2)) >= 1000000000000000000 AS bad_amount,
             length(to_bank) > 30 AS bad_bank, length(ifsc) > 11 AS bad_ifsc,
             length(tran_status) > 10 AS bad_status,
             abs(round(tran_charges, 2)) >= 10000000000 AS bad_charges
      FROM payment_requests)"""


def tran_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment request's type id and count the types matching its type name."""
    requests = read_table(spark, data_dir, "payment_requests").select(
        "request_id", "tran_type"
    )
    return intake.resolve_types(requests, read_table(spark, data_dir, "tran_types"))


TRAN_TYPE_LOOKUP_SQL = """
SELECT request_id, tran_type, CASE WHEN n = 1 THEN type_id END AS tran_type_id,
       coalesce(n, 0) AS n_types
FROM payment_requests
LEFT JOIN (SELECT type_name, count(*) AS n, max(type_id) AS type_id FROM tran_types GROUP BY 1)
    ON type_name = nullif(tran_type, '')"""


def contact_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each notification request's phone and email, falling back to the account's contact details."""
    requests = read_table(spark, data_dir, "notification_requests")
    enriched_requests = intake.fill_contacts(
        requests, read_table(spark, data_dir, "accounts")
    )
    return enriched_requests.select(
        "request_id", "account_no", "has_account", "cust_phno", "cust_email"
    )


CONTACT_FALLBACK_SQL = """
SELECT request_id, r.account_no, a.account_no IS NOT NULL AS has_account,
       coalesce(r.phone_no, a.phone_no) AS cust_phno,
       coalesce(nullif(r.email, ''), a.email) AS cust_email
FROM notification_requests r LEFT JOIN accounts a ON a.account_no = r.account_no"""


def request_numbers(
    spark: SparkSession, data_dir: str, first_id: int = FIRST_PAYMENT_ID
) -> DataFrame:
    """Assign gapless sequential ids to the distinct payment requests."""
    request_ids = materialize(
        read_table(spark, data_dir, "payment_requests").select("request_id").distinct()
    )
    return assign_ids(request_ids, "new_id", ["request_id"], first_id)


REQUEST_NUMBERS_SQL = """
SELECT request_id, 1110000 + row_number() OVER (ORDER BY request_id) AS new_id
FROM (SELECT DISTINCT request_id FROM payment_requests)"""
