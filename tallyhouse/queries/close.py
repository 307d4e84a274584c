"""Queries for the daily close, its individual steps and its upstream jobs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ONE_DAY, business_day
from tallyhouse.functions.money import debit_amount, total
from tallyhouse.functions.rows import create_literal_df, union_all
from tallyhouse.operators.report_lines import (
    DETAIL_HEADER,
    DETAIL_FILE_STEM,
    TOTALS_HEADER,
)
from tallyhouse.operators.settlement import bank_name
from tallyhouse.plans import close
from tallyhouse.plans.intake import ingest_payments
from tallyhouse.plans.layout import PARTITION_COLUMNS, write_by_bank_group
from tallyhouse.plans.morning import run_morning_jobs
from tallyhouse.plans.office import BackOffice
from tallyhouse.queries.banks import FEED_CTE, restore_feed_folder
from tallyhouse.queries.common import (
    DETAIL_FILE_SQL,
    LEDGER_CTE,
    PAYMENT_COLUMNS_SQL,
    PAYMENT_REQUESTS_CTE,
    RUN_DATE,
    SimulatedInterrupt,
    csv_field_sql,
    detail_line_sql,
    money_text_sql,
    create_office,
)
from tallyhouse.schemas import DATE_TYPE, INTEGER_TYPE, STRING_TYPE, Field
from tallyhouse.session import run_parallel_jobs
from tallyhouse.sources.inputs import read_table

_JOB_REPORTS = (
    Field("run_date", DATE_TYPE),
    Field("job", STRING_TYPE),
    Field("outcome", STRING_TYPE),
    Field("n_rows", INTEGER_TYPE),
)


def status_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three empty status tables and return their schemas as read back from storage."""
    status_tables = create_office(spark).status
    status_tables.create_like(read_table(spark, data_dir, "payments"))
    return union_all(
        _describe_table(spark.read.parquet(table.path), table.name)
        for table in status_tables.by_route.values()
    )


STATUS_TABLES_SETUP_SQL = """
SELECT table_name, CAST(cid + 1 AS INTEGER) AS position, name AS column_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(type) END AS data_type, CAST(0 AS BIGINT) AS n_rows
FROM (SELECT *, unnest(['success_tran_dtls', 'failure_tran_dtls', 'pending_tran_dtls'])
                AS table_name
      FROM pragma_table_info('payments'))"""


def status_split(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split the previous day's payments into the status tables and return the tables' contents."""
    return (
        _run_status_split(spark, data_dir, run_date).status.read().drop("business_date")
    )


STATUS_SPLIT_SQL = f"""
WITH {LEDGER_CTE}
SELECT {PAYMENT_COLUMNS_SQL}, route
FROM ledger WHERE business_date = DATE '2024-01-15' AND route IS NOT NULL"""


def daily_totals_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the previous day's totals per bank and return the file's records."""
    office = _run_status_split(spark, data_dir, run_date)
    close.export_totals(office, [business_day(run_date)])
    is_header = (F.col("line") == TOTALS_HEADER).alias("is_header")
    return office.reports.totals(run_date).select("file_name", is_header, "line")


DAILY_TOTALS_EXPORT_SQL = f"""
WITH {LEDGER_CTE}
SELECT 'DAILY_BANK_AMOUNT_RPT_16_01_2024.CSV' AS file_name, * FROM (
    SELECT true AS is_header, 'BANK_NAME,TOTAL_TRAN_AMOUNT' AS line
    UNION ALL
    SELECT false, concat({csv_field_sql("bank_name")}, ',', {money_text_sql("sum(debit)")})
    FROM ledger WHERE business_date = DATE '2024-01-15' AND route = 'SUCCESS' GROUP BY bank_name)"""


def bank_status_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the previous day's payments to one file per bank and route, and return the records."""
    office = _run_status_split(spark, data_dir, run_date)
    close.export_details(office, [business_day(run_date)])
    records = office.reports.details(run_date).filter(F.col("line") != DETAIL_HEADER)
    tran_id = F.substring_index("line", ",", 1).try_cast("long").alias("tran_id")
    return records.select("file_name", tran_id, "line")


BANK_STATUS_EXPORT_SQL = f"""
WITH {LEDGER_CTE}
SELECT {DETAIL_FILE_SQL} AS file_name, tran_id, {detail_line_sql(quoted=True)} AS line
FROM ledger
WHERE business_date = DATE '2024-01-15' AND route IS NOT NULL AND bank_name IS NOT NULL"""


def daily_close(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily close for the previous day and return the report file manifest."""
    office = create_office(spark)
    close.close_day(office, read_table(spark, data_dir, "payments"), run_date)
    return office.reports.manifest()


DAILY_CLOSE_SQL = f"""
WITH {LEDGER_CTE},
day AS (SELECT * FROM ledger WHERE business_date = DATE '2024-01-15' AND route IS NOT NULL)
SELECT {DETAIL_FILE_SQL} AS file_name, count(*) AS n_rows
FROM day WHERE bank_name IS NOT NULL GROUP BY file_name
UNION ALL
SELECT 'DAILY_BANK_AMOUNT_RPT_16_01_2024.CSV', count(*)
FROM (SELECT DISTINCT bank_name FROM day WHERE route = 'SUCCESS')"""


def daily_close_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Test recovery by interrupting a close after its first detail file, then resuming and reconciling it."""
    office = create_office(spark)
    payments = read_table(spark, data_dir, "payments")

    def interrupt_on_detail_file(file_name: str) -> None:
        if DETAIL_FILE_STEM in file_name:
            raise SimulatedInterrupt

    with suppress(SimulatedInterrupt):
        close.close_day(office, payments, run_date, on_file=interrupt_on_detail_file)
    restarted_office = BackOffice(spark, office.store.root)
    close.close_day(restarted_office, payments, run_date, resume=True)
    metric_columns = ["stored_rows", "exported_rows", "reported_total"]
    return close.reconcile(restarted_office, run_date).select(
        "route", "bank_name", *metric_columns
    )


DAILY_CLOSE_RESTART_SQL = f"""
WITH {LEDGER_CTE}
SELECT route, bank_name, count(*) AS stored_rows, count(bank_name) AS exported_rows,
       CAST(sum(debit) FILTER (route = 'SUCCESS') AS DECIMAL(31, 2)) AS reported_total
FROM ledger WHERE business_date = DATE '2024-01-15' AND route IS NOT NULL
GROUP BY route, bank_name"""


def daily_close_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the close for every ledger date in a single pass and summarise the output per day."""
    office = create_office(spark)
    close.backfill(office, read_table(spark, data_dir, "payments"))
    return close.summarise_closed_days(office)


DAILY_CLOSE_BACKFILL_SQL = f"""
WITH {LEDGER_CTE}
SELECT business_date, business_date + 1 AS run_date,
       count(*) FILTER (route = 'SUCCESS') AS success_rows,
       count(*) FILTER (route = 'FAILURE') AS failure_rows,
       count(*) FILTER (route = 'PENDING') AS pending_rows,
       count(DISTINCT coalesce(bank_name, '')) FILTER (route = 'SUCCESS') AS totals_rows,
       CAST(sum(debit) FILTER (route = 'SUCCESS') AS DECIMAL(31, 2)) AS total_tran_amount,
       count(DISTINCT route || bank_name) AS detail_files, count(route || bank_name) AS detail_rows
FROM ledger WHERE business_date IS NOT NULL GROUP BY business_date"""


def late_payments_reclose(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest late-arriving requests, rerun the close for the affected days and return old and new totals."""
    office = create_office(spark).take_over(data_dir, "payments")
    requests = read_table(spark, data_dir, "payment_requests")
    return close.reprocess_late_payments(
        office, requests, read_table(spark, data_dir, "tran_types"), run_date
    )


LATE_PAYMENTS_RECLOSE_SQL = f"""
WITH {PAYMENT_REQUESTS_CTE}
SELECT CAST(tran_date AS DATE) AS business_date, nullif(tran_to_bank, '') AS bank_name,
       count(request_id) AS n_late,
       CAST(sum(tran_amount + tran_charges) FILTER (request_id IS NULL) AS DECIMAL(31, 2))
           AS old_total,
       CAST(sum(tran_amount + tran_charges) AS DECIMAL(31, 2)) AS new_total
FROM (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM accepted)
WHERE tran_status = 'S' AND tran_date < TIMESTAMP '2024-01-16'
GROUP BY ALL HAVING n_late > 0"""


def requests_to_reports(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE + ONE_DAY
) -> DataFrame:
    """Ingest requests, run the next morning's close, and count existing and new rows per route and bank."""
    office = create_office(spark).take_over(data_dir, "payments")
    is_new = F.col("tran_id") >= office.payments.next_id()
    requests = read_table(spark, data_dir, "payment_requests")
    ingest_payments(office, requests, read_table(spark, data_dir, "tran_types"))
    close.close_day(office, office.payments.read([business_day(run_date)]), run_date)
    return (
        office.status.read()
        .groupBy("route", bank_name())
        .agg(
            F.count_if(~is_new).alias("n_stored"),
            F.count_if(is_new).alias("n_new"),
            total(debit_amount()).alias("total_tran_amount"),
        )
    )


REQUESTS_TO_REPORTS_SQL = f"""
WITH {PAYMENT_REQUESTS_CTE}
SELECT CASE tran_status WHEN 'S' THEN 'SUCCESS' WHEN 'F' THEN 'FAILURE' ELSE 'PENDING' END AS route,
       nullif(tran_to_bank, '') AS bank_name, count(tran_id) AS n_stored, count(request_id) AS n_new,
       CAST(sum(tran_amount + tran_charges) AS DECIMAL(31, 2)) AS total_tran_amount
FROM (SELECT * FROM payments UNION ALL BY NAME SELECT * FROM accepted)
WHERE CAST(tran_date AS DATE) = DATE '2024-01-16' AND tran_status IN ('S', 'F', 'P')
GROUP BY ALL"""


def morning_run(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 1, 10), date(2024, 1, 14), RUN_DATE),
) -> DataFrame:
    """Run the morning jobs for each date independently from the same inputs and report each job's outcome."""
    feed_dir = restore_feed_folder(create_office(spark), data_dir, run_dates)
    payments = read_table(spark, data_dir, "payments")

    def run_for_date(run_date: date) -> DataFrame:
        reports = run_morning_jobs(
            create_office(spark).take_over(data_dir, "banks"),
            payments,
            feed_dir,
            run_date,
        )
        rows = [
            (str(run_date), report.job, report.outcome, report.n_rows)
            for report in reports
        ]
        return create_literal_df(spark, _JOB_REPORTS, rows)

    return union_all(run_parallel_jobs(spark, run_for_date, run_dates))


MORNING_RUN_SQL = f"""
WITH {FEED_CTE}, {LEDGER_CTE},
runs AS (SELECT unnest([DATE '2024-01-10', DATE '2024-01-14', DATE '2024-01-16']) AS run_date),
days AS (SELECT * FROM runs LEFT JOIN ledger ON business_date = run_date - 1)
SELECT run_date, 'refresh' AS job,
       CASE WHEN run_date NOT IN (SELECT feed_date FROM files) THEN 'skipped'
            WHEN run_date IN (SELECT feed_date FROM repeated) THEN 'failed' ELSE 'done' END AS outcome,
       (SELECT count(*) FROM banks)
       + (SELECT count(*) FROM applied ANTI JOIN banks USING (bank_name) WHERE feed_date = run_date)
           AS n_rows
FROM runs
UNION ALL SELECT run_date, 'split', 'done', count(route) FROM days GROUP BY run_date
UNION ALL SELECT run_date, 'totals', 'done',
    count(DISTINCT coalesce(bank_name, '')) FILTER (route = 'SUCCESS') FROM days GROUP BY run_date
UNION ALL SELECT run_date, 'details', 'done', count(route || bank_name) FROM days GROUP BY run_date"""


def bank_group_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by business date and bank group, then read back and summarise each partition."""
    payments, bank_groups = (
        read_table(spark, data_dir, name) for name in ("payments", "bank_groups")
    )
    return (
        write_by_bank_group(create_office(spark).store, payments, bank_groups)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_payments"),
            F.min("tran_id").alias("min_tran_id"),
            F.max("tran_id").alias("max_tran_id"),
            total("tran_amount").alias("amount"),
        )
    )


BANK_GROUP_WRITE_SQL = """
SELECT CAST(tran_date AS DATE) AS business_date,
       coalesce(bank_group, 'BANK_GROUP_DEFAULT') AS bank_group, count(*) AS n_payments,
       min(tran_id) AS min_tran_id, max(tran_id) AS max_tran_id,
       CAST(sum(tran_amount) AS DECIMAL(31, 2)) AS amount
FROM payments LEFT JOIN bank_groups ON bank_name = tran_to_bank GROUP BY ALL"""


def _run_status_split(spark: SparkSession, data_dir: str, run_date: date) -> BackOffice:
    office = create_office(spark)
    close.split_days(
        office, read_table(spark, data_dir, "payments"), [business_day(run_date)]
    )
    return office


def _describe_table(table: DataFrame, name: str) -> DataFrame:
    columns = F.posexplode(F.lit([list(column) for column in table.dtypes]))
    return (
        table.agg(F.count("*").alias("n_rows"))
        .select("n_rows", columns)
        .select(
            F.lit(name).alias("table_name"),
            (F.col("pos") + 1).alias("position"),
            F.col("col")[0].alias("column_name"),
            F.col("col")[1].alias("data_type"),
            "n_rows",
        )
    )
