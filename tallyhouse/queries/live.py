"""Queries that run the streaming jobs against a replay of the input tables.

Each table is replayed in several batches. The job is stopped after each batch and resumes from
its checkpoint, and the query returns the final stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.banks import BANK_MASTER_CATCH_UP_SQL
from tallyhouse.queries.common import (
    LEDGER_CTE,
    PAYMENT_COLUMNS_SQL,
    PAYMENT_REQUESTS_CTE,
    create_office,
)
from tallyhouse.schemas import NOTIFICATIONS, PAYMENT_COLUMNS, get_field_names
from tallyhouse.sources.inputs import read_table
from tallyhouse.streaming import intake, monitors, settlement
from tallyhouse.streaming.inbox import replay_feed, replay_table, run_replay


def stream_payment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed payment requests exactly once and return the inserted ledger rows."""
    office = create_office(spark).take_over(data_dir, "payments")
    first_id = office.payments.next_id()
    requests = replay_table(spark, data_dir, "payment_requests")
    tran_types = read_table(spark, data_dir, "tran_types")
    run_replay(
        intake.build_payment_ingest_writer(office, requests.stream, tran_types),
        [requests],
    )
    return office.payments.read_from(first_id).select("request_id", *PAYMENT_COLUMNS)


# The generated ids depend on micro-batch boundaries, so this query covers only the other columns.
ACCEPTED_PAYMENTS_SQL = f"WITH {PAYMENT_REQUESTS_CTE} SELECT * FROM accepted"


def stream_notification_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed notification requests exactly once and return the inserted notifications."""
    office = create_office(spark).take_over(data_dir, "notifications")
    first_id = office.notifications.next_id()
    requests = replay_table(spark, data_dir, "notification_requests")
    accounts = read_table(spark, data_dir, "accounts")
    run_replay(
        intake.build_notification_ingest_writer(office, requests.stream, accounts),
        [requests],
    )
    return office.notifications.read_from(first_id).select(
        "request_id", *get_field_names(NOTIFICATIONS)
    )


def stream_bank_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed feed files into the bank master; late-arriving files never overwrite newer data."""
    office = create_office(spark).take_over(data_dir, "banks")
    feed = replay_feed(spark, data_dir)
    run_replay(intake.build_feed_ingest_writer(office, feed.stream), [feed])
    return office.banks.read().drop("action")


FED_BANKS_SQL = f"SELECT * EXCLUDE (bank_id) FROM ({BANK_MASTER_CATCH_UP_SQL})"


def stream_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed payments to the status tables, storing late arrivals under their own business date."""
    office = create_office(spark)
    payments = replay_table(spark, data_dir, "payments")
    run_replay(
        settlement.build_status_split_writer(office, payments.stream), [payments]
    )
    return office.status.read().select(*PAYMENT_COLUMNS, "route", "business_date")


STREAM_STATUS_SPLIT_SQL = f"""
WITH {LEDGER_CTE}
SELECT {PAYMENT_COLUMNS_SQL}, route, business_date
FROM ledger WHERE business_date IS NOT NULL AND route IS NOT NULL"""


def stream_daily_bank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each bank's daily total of successful payments as payments arrive."""
    office = create_office(spark)
    payments = replay_table(spark, data_dir, "payments")
    run_replay(settlement.build_totals_writer(office, payments.stream), [payments])
    totals_table = settlement.get_totals_table(office)
    return totals_table.read().select(
        "business_date", *get_field_names(totals_table.fields)
    )


STREAM_DAILY_BANK_TOTALS_SQL = f"""
WITH {LEDGER_CTE}
SELECT business_date, bank_name, count(*) AS n_payments,
       CAST(sum(debit) AS DECIMAL(31, 2)) AS total_tran_amount
FROM ledger WHERE business_date IS NOT NULL AND route = 'SUCCESS' GROUP BY ALL"""


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bank's failure rate over a one-hour sliding window to detect ongoing outages."""
    office = create_office(spark)
    payments = replay_table(spark, data_dir, "payments")
    run_replay(monitors.build_failure_rate_writer(office, payments.stream), [payments])
    return monitors.get_failure_rate_table(office).read().drop("business_date")


STREAM_FAILURE_RATES_SQL = f"""
WITH {LEDGER_CTE}
SELECT window_start, bank_name, count(*) AS n_payments,
       count(*) FILTER (route = 'FAILURE') AS n_failed, n_failed / n_payments AS failure_rate
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTES, tran_date)
                - unnest([INTERVAL 0 MINUTES, INTERVAL 30 MINUTES]) AS window_start FROM ledger)
WHERE tran_date IS NOT NULL AND route IS NOT NULL GROUP BY window_start, bank_name"""


def stream_notice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed payments to their subsequent notifications to measure notification latency."""
    office = create_office(spark)
    payments, notices = (
        replay_table(spark, data_dir, name) for name in ("payments", "notifications")
    )
    run_replay(
        monitors.build_notification_pair_writer(
            office, payments.stream, notices.stream
        ),
        [payments, notices],
    )
    return monitors.get_notification_pair_table(office).read()


STREAM_NOTICE_MATCH_SQL = """
SELECT tran_id, not_id, account_no, n.tran_status,
       date_sub('second', tran_date, not_date) AS delay_seconds
FROM payments p JOIN notifications n
    ON account_no = tran_from_account AND amount = tran_amount AND n.tran_status = p.tran_status
   AND not_date BETWEEN tran_date AND tran_date + INTERVAL 3600 SECONDS"""


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the error log stream into bursts of errors per job."""
    office = create_office(spark)
    error_log = replay_table(spark, data_dir, "error_log")
    run_replay(monitors.build_error_burst_writer(office, error_log.stream), [error_log])
    return monitors.get_error_burst_table(office).read().drop("business_date")


STREAM_ERROR_BURSTS_SQL = """
WITH instants AS (
    SELECT module_name, error_date, count(*) AS n,
           error_date > lag(error_date) OVER (PARTITION BY module_name ORDER BY error_date)
                        + INTERVAL 300 SECONDS AS after_gap
    FROM error_log GROUP BY module_name, error_date)
SELECT module_name, min(error_date) AS started_at, max(error_date) AS ended_at,
       CAST(sum(n) AS BIGINT) AS n_errors
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY module_name ORDER BY error_date)
                AS burst FROM instants)
GROUP BY module_name, burst"""
