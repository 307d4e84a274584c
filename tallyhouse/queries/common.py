"""Shared query defaults and SQL fragments for the DuckDB reference queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tallyhouse.plans.office import BackOffice
from tallyhouse.sources.scratch import Scratch

# Default run date for queries.
RUN_DATE = date(2024, 1, 16)


def create_office(spark: SparkSession, output_dir: str | None = None) -> BackOffice:
    """Create a back office at ``output_dir``, defaulting to an empty one in shared scratch space."""
    return BackOffice(spark, output_dir or Scratch(spark).path)


class SimulatedInterrupt(BaseException):
    """Raised to abort a job in a recovery test. Like a real interrupt, it bypasses the job's error handling."""


# The ledger with derived business date, bank name, route and debit columns.
LEDGER_CTE = """
ledger AS (
    SELECT *, CAST(tran_date AS DATE) AS business_date, nullif(tran_to_bank, '') AS bank_name,
           CASE tran_status WHEN 'S' THEN 'SUCCESS' WHEN 'F' THEN 'FAILURE' WHEN 'P' THEN 'PENDING'
           END AS route,
           tran_amount + tran_charges AS debit
    FROM payments)"""

PAYMENT_COLUMNS_SQL = """tran_id, tran_amount, tran_date, tran_from_account, tran_to_account,
       tran_to_bank, ifsc_code, tran_status, tran_type_id, tran_charges, status"""

# Deduplicated payment requests with their validation errors, and the valid requests mapped to ledger columns.
PAYMENT_REQUESTS_CTE = """
requests AS (
    SELECT *, nullif(concat_ws('; ',
        'value too large for ' || nullif(concat_ws(',',
            CASE WHEN abs(round(amount, 2)) >= 1000000000000000000 THEN 'amount' END,
            CASE WHEN length(to_bank) > 30 THEN 'to_bank' END,
            CASE WHEN length(ifsc) > 11 THEN 'ifsc' END,
            CASE WHEN length(tran_status) > 10 THEN 'tran_status' END,
            CASE WHEN abs(round(tran_charges, 2)) >= 10000000000 THEN 'tran_charges' END), ''),
        CASE WHEN n_types > 1 THEN 'type name fits several types' END), '') AS fault
    FROM (SELECT DISTINCT * FROM payment_requests)
    LEFT JOIN (SELECT type_name, count(*) AS n_types, max(type_id) AS type_id
               FROM tran_types GROUP BY type_name) ON type_name = nullif(tran_type, '')),
accepted AS (
    SELECT request_id, CAST(round(amount, 2) AS DECIMAL(20, 2)) AS tran_amount,
           requested_at AS tran_date, from_account AS tran_from_account,
           to_account AS tran_to_account, nullif(to_bank, '') AS tran_to_bank,
           nullif(ifsc, '') AS ifsc_code, nullif(tran_status, '') AS tran_status,
           type_id AS tran_type_id, CAST(round(tran_charges, 2) AS DECIMAL(12, 2)) AS tran_charges,
           CAST(NULL AS VARCHAR) AS status
    FROM requests WHERE fault IS NULL)"""


def money_text_sql(amount_sql: str) -> str:
    """Return SQL that formats a monetary amount as it appears in reports."""
    trimmed_sql = rf"regexp_replace(CAST({amount_sql} AS VARCHAR), '\.00$|0$', '')"
    return rf"regexp_replace({trimmed_sql}, '^(-?)0\.', '\1.')"


def csv_field_sql(text: str) -> str:
    """Return SQL that quotes and escapes a CSV field only when required."""
    return rf"""CASE WHEN regexp_matches({text}, '[,"\r\n]')
                THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""


def detail_line_sql(quoted: bool) -> str:
    """Return SQL that formats a payment as a detail report line."""
    format_field = csv_field_sql if quoted else str
    return f"""concat(
        tran_id, ',', {money_text_sql("tran_amount")}, ',', upper(strftime(tran_date, '%d-%b-%y')),
        ',', tran_from_account, ',', tran_to_account, ',', {format_field("tran_to_bank")}, ',',
        {format_field("ifsc_code")}, ',', {format_field("tran_status")}, ',', tran_type_id, ',',
        {money_text_sql("tran_charges")}, ',', {format_field("status")})"""


# SQL expression for the detail file name of a ``ledger`` row.
DETAIL_FILE_SQL = """
replace(replace(replace(replace(replace(url_encode(bank_name),
    '%20', ' '), '-', '%2D'), '.', '%2E'), '_', '%5F'), '~', '%7E')
|| '_' || route || '_TRAN_DTLS_' || strftime(business_date + 1, '%d_%m_%Y') || '.CSV'"""
