"""Read-only reporting queries over the ledger and the error log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import settlement, statements
from tallyhouse.operators.error_log import summarise_errors
from tallyhouse.operators.report_lines import format_detail_line
from tallyhouse.queries.common import LEDGER_CTE, RUN_DATE, detail_line_sql
from tallyhouse.sources.inputs import read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ledger using its declared schema."""
    return read_table(spark, data_dir, "payments")


TABLE_SCAN_SQL = "SELECT * FROM payments"


def previous_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return payments from the day before ``run_date``, regardless of status."""
    return settlement.filter_previous_day(
        read_table(spark, data_dir, "payments"), run_date
    )


PREVIOUS_DAY_SQL = (
    "SELECT * FROM payments WHERE CAST(tran_date AS DATE) = DATE '2024-01-15'"
)


def daily_bank_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum the previous day's successful payments per bank, including charges."""
    return settlement.compute_bank_totals(
        settlement.filter_successful(previous_day(spark, data_dir, run_date))
    )


DAILY_BANK_TOTALS_SQL = f"""
WITH {LEDGER_CTE}
SELECT bank_name, CAST(sum(debit) AS DECIMAL(31, 2)) AS total_tran_amount
FROM ledger WHERE business_date = DATE '2024-01-15' AND route = 'SUCCESS' GROUP BY bank_name"""


def active_banks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the distinct banks per route in the previous day's payments."""
    return settlement.get_banks_per_route(previous_day(spark, data_dir, run_date))


ACTIVE_BANKS_SQL = f"""
WITH {LEDGER_CTE}
SELECT DISTINCT route, bank_name AS tran_to_bank
FROM ledger WHERE business_date = DATE '2024-01-15' AND route IS NOT NULL"""


def bank_day_detail(
    spark: SparkSession,
    data_dir: str,
    route: str = "SUCCESS",
    bank: str = "ZORVANI NATIONAL BANK",
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return a bank's payments for one route and day, as a drill-down into its report."""
    return settlement.get_bank_detail(
        read_table(spark, data_dir, "payments"), route, bank, run_date
    )


BANK_DAY_DETAIL_SQL = f"""
{PREVIOUS_DAY_SQL} AND tran_status = 'S' AND tran_to_bank = 'ZORVANI NATIONAL BANK'"""


def detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each routed payment as an unquoted report line, for consumers that require that format."""
    payments = settlement.route_payments(read_table(spark, data_dir, "payments"))
    return payments.select(
        "tran_id", "route", format_detail_line(quoted=False).alias("line")
    )


DETAIL_LINES_SQL = f"""
WITH {LEDGER_CTE}
SELECT tran_id, route, {detail_line_sql(quoted=False)} AS line FROM ledger WHERE route IS NOT NULL"""


def pending_ageing(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each bank's pending payments by age bucket; the daily jobs never reprocess them."""
    return statements.count_pending_by_age(
        read_table(spark, data_dir, "payments"), run_date
    )


PENDING_AGEING_SQL = f"""
WITH {LEDGER_CTE}
SELECT bank_name, count(*) FILTER (age = 1) AS n_1_day,
       count(*) FILTER (age BETWEEN 2 AND 7) AS n_2_to_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS n_8_to_30, count(*) FILTER (age > 30) AS n_older,
       CAST(sum(tran_amount) AS DECIMAL(31, 2)) AS pending_amount,
       first(tran_id ORDER BY tran_date, tran_id) AS oldest_tran_id
FROM (SELECT *, DATE '2024-01-16' - business_date AS age FROM ledger)
WHERE route = 'PENDING' AND age > 0 GROUP BY bank_name"""


def monthly_bank_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up month-end totals by month, bank group and bank, including a grand total."""
    payments, bank_groups = (
        read_table(spark, data_dir, name) for name in ("payments", "bank_groups")
    )
    return statements.compute_monthly_rollup(payments, bank_groups)


MONTHLY_BANK_ROLLUP_SQL = f"""
WITH {LEDGER_CTE},
grouped AS (
    SELECT CAST(date_trunc('month', tran_date) AS DATE) AS month_start,
           coalesce(bank_group, 'BANK_GROUP_DEFAULT') AS bank_group, bank_name, debit
    FROM ledger LEFT JOIN bank_groups USING (bank_name)
    WHERE route = 'SUCCESS' AND tran_date IS NOT NULL)
SELECT CASE grouping(month_start, bank_group, bank_name)
           WHEN 0 THEN 'bank' WHEN 1 THEN 'group' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
       month_start, bank_group, bank_name, count(*) AS n_payments,
       CAST(sum(debit) AS DECIMAL(31, 2)) AS total_tran_amount
FROM grouped GROUP BY ROLLUP (month_start, bank_group, bank_name)"""


def bank_totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's daily total and rank, with previous-day, rolling 7-day and month-to-date totals."""
    return statements.compute_totals_trend(read_table(spark, data_dir, "payments"))


BANK_TOTALS_TREND_SQL = f"""
WITH {LEDGER_CTE},
days AS (
    SELECT business_date, bank_name, CAST(sum(debit) AS DECIMAL(31, 2)) AS day_total
    FROM ledger WHERE route = 'SUCCESS' AND tran_date IS NOT NULL GROUP BY ALL)
SELECT d.business_date, d.bank_name, d.day_total,
       max(e.day_total) FILTER (e.business_date = d.business_date - 1) AS previous_total,
       CAST(sum(e.day_total) FILTER (e.business_date > d.business_date - 7) AS DECIMAL(31, 2))
           AS week_total,
       CAST(sum(e.day_total) FILTER (e.business_date >= date_trunc('month', d.business_date))
            AS DECIMAL(31, 2)) AS month_to_date,
       CASE WHEN d.day_total IS NOT NULL THEN (
           SELECT CAST(1 + count(*) AS INTEGER) FROM days o
           WHERE o.business_date = d.business_date AND o.day_total > d.day_total) END AS day_rank
FROM days d
JOIN days e ON e.bank_name IS NOT DISTINCT FROM d.bank_name AND e.business_date <= d.business_date
GROUP BY d.business_date, d.bank_name, d.day_total"""


def charges_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fee income, effective rate and uncharged payment count per month and transaction type."""
    payments, tran_types = (
        read_table(spark, data_dir, name) for name in ("payments", "tran_types")
    )
    return statements.compute_fee_income(payments, tran_types)


CHARGES_BY_TYPE_SQL = """
SELECT CAST(date_trunc('month', tran_date) AS DATE) AS month_start, tran_type_id, type_name,
       count(*) AS n_payments, count(*) - count(tran_charges) AS n_uncharged,
       CAST(sum(tran_charges) AS DECIMAL(31, 2)) AS charges,
       CAST(sum(tran_charges) FILTER (tran_amount IS NOT NULL) AS DOUBLE)
       / nullif(CAST(sum(tran_amount) FILTER (tran_charges IS NOT NULL) AS DOUBLE), 0) AS charge_rate
FROM payments LEFT JOIN tran_types ON type_id = tran_type_id
WHERE tran_status = 'S' AND tran_date IS NOT NULL GROUP BY ALL"""


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each payer's monthly statement with a running total of debits."""
    payments, tran_types = (
        read_table(spark, data_dir, name) for name in ("payments", "tran_types")
    )
    return statements.build_payer_statements(payments, tran_types)


ACCOUNT_STATEMENT_SQL = """
SELECT tran_id, tran_from_account AS account_no,
       CAST(date_trunc('month', tran_date) AS DATE) AS month_start,
       row_number() OVER so_far AS line_no, tran_date, type_name,
       CAST(tran_amount + tran_charges AS DECIMAL(31, 2)) AS debit,
       CAST(sum(tran_amount + tran_charges) OVER so_far AS DECIMAL(31, 2)) AS running_debit
FROM payments LEFT JOIN tran_types ON type_id = tran_type_id
WHERE tran_status = 'S' AND tran_date IS NOT NULL AND tran_from_account IS NOT NULL
WINDOW so_far AS (PARTITION BY tran_from_account, date_trunc('month', tran_date)
                  ORDER BY tran_date, tran_id)"""


def top_payers_per_bank(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` payers per bank, ranked by their total of successful payments."""
    return statements.get_top_payers(read_table(spark, data_dir, "payments"), places)


TOP_PAYERS_PER_BANK_SQL = f"""
WITH {LEDGER_CTE}
SELECT bank_name,
       CAST(row_number() OVER (PARTITION BY bank_name ORDER BY sum(debit) DESC, tran_from_account)
            AS INTEGER) AS place,
       tran_from_account AS account_no, count(*) AS n_payments,
       CAST(sum(debit) AS DECIMAL(31, 2)) AS total_tran_amount
FROM ledger WHERE route = 'SUCCESS' AND tran_from_account IS NOT NULL AND debit IS NOT NULL
GROUP BY bank_name, tran_from_account QUALIFY place <= 10"""


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the error log by day, job and error code, with the open error count and latest message."""
    return summarise_errors(read_table(spark, data_dir, "error_log"))


ERROR_LOG_SUMMARY_SQL = """
SELECT CAST(error_date AS DATE) AS error_day, module_name, error_no, count(*) AS n_errors,
       count(*) FILTER (status = 'A') AS n_open, min(error_date) AS first_at,
       max(error_date) AS last_at,
       last(error_msg ORDER BY error_date, error_msg) FILTER (error_msg IS NOT NULL) AS last_msg
FROM error_log GROUP BY ALL"""
