"""Data quality checks: key constraints, completeness, suspect values, duplicates and missing notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rows import union_all
from tallyhouse.operators import audits, constraints, notices, repeats
from tallyhouse.operators.name_matching import suggest_banks
from tallyhouse.queries.common import LEDGER_CTE, create_office
from tallyhouse.schemas import INPUT_TABLES
from tallyhouse.session import run_parallel_jobs
from tallyhouse.sources.inputs import read_table

# NOT NULL constraints: (table, column).
REQUIRED = (
    ("payments", "tran_id"),
    ("staged_payments", "tran_id"),
    ("notifications", "account_no"),
    ("notification_requests", "account_no"),
    ("error_log", "error_date"),
)

# Foreign key constraints: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("payments", "tran_type_id", "tran_types", "type_id"),
    ("staged_payments", "tran_type_id", "tran_types", "type_id"),
    ("notifications", "account_no", "accounts", "account_no"),
    ("notification_requests", "account_no", "accounts", "account_no"),
)

# Unique constraints: (key column, stored table, staging table).
UNIQUE_KEYS = (
    ("tran_id", "payments", "staged_payments"),
    ("account_no", "accounts", "staged_accounts"),
)


def not_null_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with a null in a required column and return violation counts per table."""
    office = create_office(spark, output_dir)

    def check_not_null(table: str, column: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        office.quarantine(table, INPUT_TABLES[table]).append(
            constraints.find_missing_values(df, column)
        )
        counts = df.agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(column).isNull()).alias("n_violations"),
        )
        return _with_labels(counts, table_name=table, column_name=column)

    return union_all(
        run_parallel_jobs(spark, lambda rule: check_not_null(*rule), REQUIRED)
    )


NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_violations FROM {table}"""
    for table, column in REQUIRED
)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account numbers and type IDs in stored or incoming rows that have no parent record."""

    def check_foreign_key(
        table: str, column: str, parent_table: str, parent_column: str
    ) -> DataFrame:
        child_df, parent_df = (
            read_table(spark, data_dir, name) for name in (table, parent_table)
        )
        orphans = constraints.find_orphan_keys(
            child_df, column, parent_df, parent_column
        )
        return _with_labels(orphans, table_name=table, column_name=column)

    return union_all(check_foreign_key(*rule) for rule in FOREIGN_KEYS)


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, c.{column} AS missing_key,
               count(*) AS n_rows
        FROM {table} c ANTI JOIN {parent} p ON p.{parent_column} = c.{column}
        WHERE c.{column} IS NOT NULL GROUP BY c.{column}"""
    for table, column, parent, parent_column in FOREIGN_KEYS
)


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment IDs and account numbers that would have duplicates after loading the staged rows."""

    def check_unique_key(key: str, *tables: str) -> DataFrame:
        stored_df, staged_df = (read_table(spark, data_dir, name) for name in tables)
        return _with_labels(
            constraints.find_duplicate_keys(stored_df, staged_df, key), key_name=key
        )

    return union_all(check_unique_key(*rule) for rule in UNIQUE_KEYS)


UNIQUE_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_name, {key} AS key_value, count(*) FILTER (is_stored) AS n_stored,
               count(*) FILTER (NOT is_stored) AS n_staged
        FROM (SELECT {key}, true AS is_stored FROM {stored}
              UNION ALL SELECT {key}, false FROM {staged})
        GROUP BY {key} HAVING count({key}) > 1"""
    for key, stored, staged in UNIQUE_KEYS
)


def staged_ledger_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged payments with the ledger to distinguish exact duplicates from conflicting rows."""
    staged_payments, payments = (
        read_table(spark, data_dir, name) for name in ("staged_payments", "payments")
    )
    return constraints.diff_against_ledger(staged_payments, payments)


_CHANGED_SQL = ", ".join(
    f"CASE WHEN s.{field.name} IS DISTINCT FROM p.{field.name} THEN '{field.name}' END"
    for field in INPUT_TABLES["payments"]
)
STAGED_LEDGER_DIFF_SQL = f"""
SELECT p.tran_id, concat_ws(',', {_CHANGED_SQL}) AS changed_columns, count(*) AS n_staged,
       p.tran_status AS stored_status
FROM staged_payments s JOIN payments p ON p.tran_id = s.tran_id GROUP BY ALL"""


def split_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals by business date and route, covering every ledger row."""
    return audits.control_totals(read_table(spark, data_dir, "payments"))


SPLIT_CONTROL_TOTALS_SQL = f"""
WITH {LEDGER_CTE}
SELECT *, n_payments / sum(n_payments) OVER (PARTITION BY business_date) AS day_share FROM (
    SELECT business_date,
           CASE WHEN tran_date IS NULL OR route IS NULL THEN 'UNROUTED' ELSE route END AS route,
           count(*) AS n_payments, CAST(sum(tran_amount) AS DECIMAL(31, 2)) AS amount,
           CAST(sum(tran_charges) AS DECIMAL(31, 2)) AS charges
    FROM ledger GROUP BY 1, 2)"""


def report_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments silently excluded from the status split, totals or detail files."""
    return audits.omissions(read_table(spark, data_dir, "payments"))


REPORT_OMISSIONS_SQL = f"""
WITH {LEDGER_CTE}
SELECT tran_id, business_date, tran_to_bank, tran_status, tran_amount, tran_charges,
       tran_date IS NULL OR route IS NULL AS not_routed,
       NOT not_routed AND route = 'SUCCESS' AND debit IS NULL AS not_in_totals,
       NOT not_routed AND bank_name IS NULL AS not_in_details
FROM ledger WHERE not_routed OR not_in_totals OR not_in_details"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payments that arrived after each day's initial close; these days need reprocessing."""
    payments, arrivals = (
        read_table(spark, data_dir, name) for name in ("payments", "payment_arrivals")
    )
    return audits.missed_by_close(payments, arrivals)


LATE_ARRIVALS_SQL = f"""
WITH {LEDGER_CTE},
blocked AS (
    SELECT *, least((row_number() OVER (ORDER BY tran_id) - 1) // 15,
                    greatest(count(*) OVER () // 15 - 1, 0)) AS block
    FROM ledger WHERE tran_date IS NOT NULL),
clocks AS (
    SELECT block, max(quantile_disc(CAST(tran_date - INTERVAL 6 HOURS AS DATE), 0.5))
                  OVER (ORDER BY block) AS clock
    FROM blocked GROUP BY block),
arrivals AS (
    SELECT *, CAST(recorded_at - INTERVAL 6 HOURS AS DATE) AS recorded,
           if(recorded_at >= tran_date AND abs(recorded - clock) <= 7, recorded, clock) - business_date
               AS days_late
    FROM blocked JOIN clocks USING (block) LEFT JOIN payment_arrivals USING (tran_id))
SELECT business_date, route, count(*) AS n_missed, CAST(sum(debit) AS DECIMAL(31, 2)) AS missed_total,
       CAST(max(days_late) AS INTEGER) AS most_days_late
FROM arrivals WHERE route IS NOT NULL AND days_late > 0 GROUP BY ALL"""


def bank_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ledger skew across bank groups to help decide which bank to reassign."""
    payments, bank_groups = (
        read_table(spark, data_dir, name) for name in ("payments", "bank_groups")
    )
    return audits.bank_group_shares(payments, bank_groups)


BANK_GROUP_BALANCE_SQL = f"""
WITH {LEDGER_CTE}
SELECT coalesce(bank_group, 'BANK_GROUP_DEFAULT') AS bank_group, count(*) AS n_banks,
       CAST(sum(n) AS BIGINT) AS n_payments,
       first(bank_name ORDER BY n DESC, bank_name NULLS FIRST) AS largest_bank,
       max(n) AS largest_bank_payments, sum(n) / (SELECT count(*) FROM payments) AS share
FROM (SELECT bank_name, count(*) AS n FROM ledger GROUP BY 1) LEFT JOIN bank_groups USING (bank_name)
GROUP BY 1"""


def tran_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ledger's transaction ID sequence."""
    return audits.id_gaps(read_table(spark, data_dir, "payments"))


TRAN_ID_GAPS_SQL = """
SELECT lag(tran_id) OVER by_id + 1 AS gap_start, tran_id - 1 AS gap_end,
       tran_id - lag(tran_id) OVER by_id - 1 AS n_missing,
       lag(tran_date) OVER by_id AS date_before, tran_date AS date_after
FROM payments WINDOW by_id AS (ORDER BY tran_id) QUALIFY n_missing > 0"""


def random_pick(
    spark: SparkSession, data_dir: str, seed: int = 42, n: int = 100
) -> DataFrame:
    """Return a random sample of payments that is reproducible from the seed."""
    return audits.audit_sample(
        read_table(spark, data_dir, "payments"), "tran_id", seed, n
    )


RANDOM_PICK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || tran_id), tran_id) AS INTEGER) AS pick_no, *
FROM payments QUALIFY pick_no <= 100"""


def unlisted_bank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination banks that are missing from the bank master or not marked active."""
    payments, banks = (
        read_table(spark, data_dir, name) for name in ("payments", "banks")
    )
    return audits.doubtful_banks(payments, banks)


UNLISTED_BANK_AUDIT_SQL = f"""
WITH {LEDGER_CTE}
SELECT bank_name, CASE WHEN bank_name IS NULL THEN 'no_bank'
                       WHEN bank_name IN (SELECT bank_name FROM banks) THEN 'inactive'
                       ELSE 'unlisted' END AS finding,
       count(*) AS n_payments, CAST(sum(tran_amount) AS DECIMAL(31, 2)) AS amount,
       min(tran_date) AS first_seen, max(tran_date) AS last_seen
FROM ledger ANTI JOIN (SELECT bank_name FROM banks WHERE status = 'A') USING (bank_name)
GROUP BY bank_name"""


def bank_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a bank master match for each misspelt name, since each spelling produces separate files."""
    payments, banks = (
        read_table(spark, data_dir, name) for name in ("payments", "banks")
    )
    return suggest_banks(payments, banks)


def ifsc_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose IFSC code is missing, malformed or usually associated with another bank."""
    return audits.doubtful_branch_codes(read_table(spark, data_dir, "payments"))


IFSC_AUDIT_SQL = """
WITH usual AS (
    SELECT ifsc_code, tran_to_bank AS usual_bank FROM payments
    WHERE regexp_full_match(ifsc_code, '[A-Z]{5}[0-9]{6}') AND tran_to_bank IS NOT NULL
    GROUP BY ifsc_code, tran_to_bank
    QUALIFY row_number() OVER (PARTITION BY ifsc_code ORDER BY count(*) DESC, tran_to_bank) = 1)
SELECT tran_id, ifsc_code, tran_to_bank,
       CASE WHEN coalesce(ifsc_code, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(ifsc_code, '[A-Z]{5}[0-9]{6}') THEN 'malformed'
            WHEN tran_to_bank <> usual_bank THEN 'other_bank' END AS finding, usual_bank
FROM payments LEFT JOIN usual USING (ifsc_code) WHERE finding IS NOT NULL"""


def duplicate_payments(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate submissions: the same accounts and amount, at most ``within_seconds`` apart."""
    return repeats.find_duplicate_payments(
        read_table(spark, data_dir, "payments"), within_seconds
    )


DUPLICATE_PAYMENTS_SQL = """
SELECT tran_id, lag(tran_id) OVER alike AS previous_tran_id,
       date_sub('second', lag(tran_date) OVER alike, tran_date) AS gap_seconds,
       tran_from_account, tran_to_account, tran_amount
FROM payments
WHERE tran_status IN ('S', 'P') AND tran_date IS NOT NULL AND tran_from_account IS NOT NULL
  AND tran_to_account IS NOT NULL AND tran_amount IS NOT NULL
WINDOW alike AS (PARTITION BY tran_from_account, tran_to_account, tran_amount
                 ORDER BY tran_date, tran_id)
QUALIFY tran_date <= lag(tran_date) OVER alike + INTERVAL 60 SECONDS"""


def duplicate_notices(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find duplicate notifications: the same account, amount and status, at most ``within_seconds`` apart."""
    return repeats.find_duplicate_notifications(
        read_table(spark, data_dir, "notifications"), within_seconds
    )


DUPLICATE_NOTICES_SQL = """
SELECT not_id, lag(not_id) OVER alike AS previous_not_id,
       date_sub('second', lag(not_date) OVER alike, not_date) AS gap_seconds,
       account_no, amount, tran_status
FROM notifications WHERE not_date IS NOT NULL AND amount IS NOT NULL AND tran_status IS NOT NULL
WINDOW alike AS (PARTITION BY account_no, amount, tran_status ORDER BY not_date, not_id)
QUALIFY not_date <= lag(not_date) OVER alike + INTERVAL 60 SECONDS"""


def failed_payment_retries(
    spark: SparkSession, data_dir: str, within_seconds: int = 86_400
) -> DataFrame:
    """Match each failed payment to its first successful retry, if any, at most ``within_seconds`` later."""
    return repeats.match_retries(
        read_table(spark, data_dir, "payments"), within_seconds
    )


FAILED_PAYMENT_RETRIES_SQL = """
SELECT f.tran_id, f.tran_from_account, f.tran_amount, s.tran_id AS retry_tran_id,
       date_sub('second', f.tran_date, s.tran_date) AS wait_seconds
FROM (SELECT * FROM payments WHERE tran_status = 'F') f
LEFT JOIN (SELECT * FROM payments WHERE tran_status = 'S') s
    ON s.tran_from_account = f.tran_from_account AND s.tran_to_account = f.tran_to_account
   AND s.tran_amount = f.tran_amount
   AND s.tran_date > f.tran_date AND s.tran_date <= f.tran_date + INTERVAL 86400 SECONDS
QUALIFY row_number() OVER (PARTITION BY f.tran_id ORDER BY s.tran_date, s.tran_id) = 1"""


def unnotified_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed payments with no deliverable notification to the payer within an hour."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("payments", "notifications", "accounts")
    )
    return notices.find_unnotified_failures(*tables)


UNNOTIFIED_FAILURES_SQL = """
SELECT tran_id, tran_from_account AS account_no, tran_date, tran_amount,
       CASE WHEN count(not_id) = 0 THEN 'no_notice' ELSE 'no_contact' END AS finding, phone_no, email
FROM payments p
LEFT JOIN (SELECT * FROM notifications WHERE tran_status = 'F') n
    ON n.account_no = tran_from_account AND amount IS NOT DISTINCT FROM tran_amount
   AND not_date BETWEEN tran_date AND tran_date + INTERVAL 3600 SECONDS
LEFT JOIN accounts a ON a.account_no = tran_from_account
WHERE p.tran_status = 'F' AND tran_date IS NOT NULL AND tran_from_account IS NOT NULL
GROUP BY ALL HAVING count(cust_phno) + count(nullif(cust_email, '')) = 0"""


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's contact history from notifications, flagging contacts that are still current."""
    tables = (
        read_table(spark, data_dir, name) for name in ("notifications", "accounts")
    )
    return notices.build_contact_history(*tables)


CONTACT_HISTORY_SQL = """
WITH marked AS (
    SELECT *, lag(not_id) OVER in_order IS NULL
              OR cust_phno IS DISTINCT FROM lag(cust_phno) OVER in_order
              OR cust_email IS DISTINCT FROM lag(cust_email) OVER in_order AS starts_run
    FROM notifications WHERE not_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_no ORDER BY not_date, not_id)),
runs AS (
    SELECT account_no, run_no, cust_phno, cust_email, min(not_date) AS first_at,
           max(not_date) AS last_at, count(*) AS n_notices
    FROM (SELECT *, count(*) FILTER (starts_run)
                    OVER (PARTITION BY account_no ORDER BY not_date, not_id) AS run_no FROM marked)
    GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM accounts a WHERE a.account_no = runs.account_no
                  AND phone_no IS NOT DISTINCT FROM cust_phno
                  AND email IS NOT DISTINCT FROM cust_email) AS matches_account
FROM runs"""


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(label).alias(name) for name, label in labels.items()], "*")
