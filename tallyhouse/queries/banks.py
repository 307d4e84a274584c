"""Queries for the bank feed and the bank master table."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import bank_feed, bank_master
from tallyhouse.plans.bank_refresh import (
    REJECTED_LINE_FIELDS,
    DuplicateBankNameError,
    apply_feed_backlog,
    refresh_banks,
)
from tallyhouse.plans.office import BackOffice
from tallyhouse.queries.common import RUN_DATE, create_office
from tallyhouse.sources.bank_feed import read_archived_feed, read_feed, restore_feed
from tallyhouse.sources.inputs import read_table

# CTEs for all feed lines with their first invalid field, lines from correctly named files, and applied lines.
FEED_CTE = r"""
fields AS (
    SELECT file_name, line, nullif(f[1], '') AS bank_name, nullif(f[2], '') AS bank_address,
           nullif(f[3], '') AS phone_1, nullif(f[4], '') AS phone_2, nullif(f[5], '') AS email_1,
           nullif(f[6], '') AS email_2, nullif(f[7], '') AS status
    FROM (SELECT *, string_split(line, ',') AS f FROM bank_feed_lines WHERE line_no > 1)),
feed AS (
    SELECT *, TRY_CAST(phone_1 AS BIGINT) AS phone_no_1, TRY_CAST(phone_2 AS BIGINT) AS phone_no_2,
           CASE WHEN length(bank_name) > 30 THEN 'bank_name'
                WHEN length(bank_address) > 50 THEN 'bank_address'
                WHEN NOT regexp_full_match(phone_1, '[+-]?[0-9]{1,18}') THEN 'phone_no_1'
                WHEN NOT regexp_full_match(phone_2, '[+-]?[0-9]{1,18}') THEN 'phone_no_2'
                WHEN length(email_1) > 30 THEN 'email_id_1'
                WHEN length(email_2) > 30 THEN 'email_id_2'
                WHEN length(status) > 10 THEN 'status' END AS bad_field
    FROM fields),
files AS (
    SELECT * FROM (
        SELECT DISTINCT file_name,
               CAST(try_strptime(file_name, 'NEW_BANK_DTLS_%d_%m_%Y.CSV') AS DATE) AS feed_date
        FROM bank_feed_lines
        WHERE regexp_full_match(file_name, 'NEW_BANK_DTLS_\d\d_\d\d_\d{4}\.CSV'))
    WHERE feed_date >= DATE '0001-01-01'),
named AS (
    SELECT * FROM feed JOIN files USING (file_name)
    WHERE bad_field IS NULL AND bank_name IS NOT NULL),
repeated AS (SELECT feed_date, bank_name FROM named GROUP BY ALL HAVING count(*) > 1),
applied AS (
    SELECT feed_date, bank_name, bank_address, phone_no_1, phone_no_2, email_1, email_2, status
    FROM named ANTI JOIN repeated USING (feed_date))"""

_DETAILS_SQL = "bank_address, phone_no_1, phone_no_2, email_1, email_2, status"


def _merged_master_sql(feed_predicate: str) -> str:
    return f"""
WITH {FEED_CTE},
latest AS (
    SELECT *, min(feed_date) OVER (PARTITION BY bank_name) AS first_fed
    FROM applied WHERE {feed_predicate}
    QUALIFY feed_date = max(feed_date) OVER (PARTITION BY bank_name))
SELECT *, CAST(NULL AS DATE) AS last_feed_date, 'untouched' AS action
FROM banks ANTI JOIN latest USING (bank_name)
UNION ALL
SELECT bank_id, bank_name, {_DETAILS_SQL}, feed_date, 'updated'
FROM (SELECT bank_id, bank_name FROM banks) JOIN latest USING (bank_name)
UNION ALL
SELECT (SELECT coalesce(max(bank_id), 300) FROM banks)
       + row_number() OVER (ORDER BY first_fed, bank_name),
       bank_name, {_DETAILS_SQL}, feed_date, 'inserted'
FROM latest ANTI JOIN banks USING (bank_name)"""


def restore_feed_folder(
    office: BackOffice, data_dir: str, days: Collection[date] | None = None
) -> str:
    """Restore archived feed files to the back office, optionally only for ``days``, and return their directory."""
    return restore_feed(
        read_table(office.spark, data_dir, "bank_feed_lines"), office.store, days
    )


def bank_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every file in the feed directory into typed rows, skipping invalid lines."""
    lines = read_feed(spark, restore_feed_folder(create_office(spark), data_dir))
    return bank_feed.get_valid_lines(bank_feed.parse_feed(lines))


BANK_FEED_READ_SQL = f"""
WITH {FEED_CTE}
SELECT file_name, bank_name, bank_address, phone_no_1, phone_no_2, email_1 AS email_id_1,
       email_2 AS email_id_2, status
FROM feed WHERE bad_field IS NULL"""


def dated_feed_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse the run date's feed file into typed rows. The result is empty if the file is missing."""
    lines = read_feed(
        spark, restore_feed_folder(create_office(spark), data_dir, [run_date]), run_date
    )
    return bank_feed.get_valid_lines(bank_feed.parse_feed(lines))


DATED_FEED_LOAD_SQL = (
    f"{BANK_FEED_READ_SQL} AND file_name = 'NEW_BANK_DTLS_16_01_2024.CSV'"
)


def bank_feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine feed lines that fail schema validation and return them with the rejection reason."""
    office = create_office(spark, output_dir)
    parsed_df = bank_feed.parse_feed(
        read_feed(spark, restore_feed_folder(office, data_dir))
    )
    return office.quarantine("bank_feed_lines", REJECTED_LINE_FIELDS).append(
        bank_feed.get_rejected_lines(parsed_df)
    )


BANK_FEED_REJECTS_SQL = f"""
WITH {FEED_CTE}
SELECT file_name, line, bad_field,
       CASE WHEN bad_field LIKE 'phone%' THEN 'not_integer' ELSE 'too_long' END AS reason
FROM feed WHERE bad_field IS NOT NULL"""


def bank_master_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the bank master from the run date's feed and return it. A failed refresh leaves it unchanged."""
    office = create_office(spark).take_over(data_dir, "banks")
    with suppress(DuplicateBankNameError):
        refresh_banks(
            office, restore_feed_folder(office, data_dir, [run_date]), run_date
        )
    return office.banks.read().drop("last_feed_date")


BANK_MASTER_REFRESH_SQL = f"""
SELECT * EXCLUDE (last_feed_date) FROM ({_merged_master_sql("feed_date = DATE '2024-01-16'")})"""


def bank_master_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full backlog of feed files and return the updated bank master."""
    office = create_office(spark).take_over(data_dir, "banks")
    apply_feed_backlog(office, read_feed(spark, restore_feed_folder(office, data_dir)))
    return office.banks.read().drop("action")


BANK_MASTER_CATCH_UP_SQL = (
    f"SELECT * EXCLUDE (action) FROM ({_merged_master_sql('true')})"
)


def bank_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backlog upsert and return the resulting bank master with the action for each row."""
    return bank_master.upsert_banks(
        read_table(spark, data_dir, "banks"),
        _read_applicable_feed_lines(spark, data_dir),
    )


BANK_MASTER_UPSERT_SQL = _merged_master_sql("true")


def bank_feed_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find bank master fields that the run date's feed would update or set to null."""
    lines = _read_applicable_feed_lines(spark, data_dir, run_date)
    return bank_master.find_field_changes(read_table(spark, data_dir, "banks"), lines)


BANK_FEED_CHANGES_SQL = f"""
WITH {FEED_CTE}
SELECT * FROM (
    SELECT bank_id, bank_name, unnest(string_split('{_DETAILS_SQL}', ', ')) AS field_name,
           unnest([b.bank_address, CAST(b.phone_no_1 AS VARCHAR), CAST(b.phone_no_2 AS VARCHAR),
                   b.email_1, b.email_2, b.status]) AS old_value,
           unnest([f.bank_address, CAST(f.phone_no_1 AS VARCHAR), CAST(f.phone_no_2 AS VARCHAR),
                   f.email_1, f.email_2, f.status]) AS new_value
    FROM banks b JOIN applied f USING (bank_name) WHERE feed_date = DATE '2024-01-16')
WHERE old_value IS DISTINCT FROM new_value"""


def bank_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of each bank's details from the feed archive."""
    return bank_master.build_bank_history(_read_applicable_feed_lines(spark, data_dir))


BANK_MASTER_HISTORY_SQL = f"""
WITH {FEED_CTE},
starts AS (
    SELECT * FROM applied
    QUALIFY lag(row({_DETAILS_SQL})) OVER (PARTITION BY bank_name ORDER BY feed_date)
            IS DISTINCT FROM row({_DETAILS_SQL}))
SELECT bank_name, feed_date AS valid_from,
       lead(feed_date) OVER (PARTITION BY bank_name ORDER BY feed_date) AS valid_to, {_DETAILS_SQL}
FROM starts"""


def bank_master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate banks in the bank master and count the distinct variants of each."""
    return bank_master.find_duplicate_names(read_table(spark, data_dir, "banks"))


BANK_MASTER_DUPLICATES_SQL = f"""
SELECT translate(trim(bank_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS common_name,
       count(*) AS n_rows, count(DISTINCT row(bank_name, {_DETAILS_SQL})) AS n_variants,
       min(bank_id) AS first_bank_id
FROM banks WHERE bank_name IS NOT NULL GROUP BY common_name HAVING n_rows > 1"""


def feed_arrival_audit(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 12, 27),
    last: date = date(2024, 1, 18),
) -> DataFrame:
    """Report whether the feed arrived and was usable for each day in the date range."""
    archive = read_table(spark, data_dir, "bank_feed_lines")
    return bank_feed.audit_file_arrivals(
        bank_feed.parse_dated_feed(read_archived_feed(archive)), archive, first, last
    )


FEED_ARRIVAL_AUDIT_SQL = f"""
WITH {FEED_CTE},
days AS (
    SELECT d.feed_date, file_name,
           (SELECT count(*) FROM feed WHERE feed.file_name = files.file_name) AS n_lines,
           (SELECT count(*) FROM named WHERE named.feed_date = d.feed_date) AS n_accepted,
           (SELECT count(*) FROM repeated r WHERE r.feed_date = d.feed_date) AS n_repeated_names
    FROM (SELECT DATE '2023-12-27' + CAST(n AS INTEGER) AS feed_date FROM range(23) t(n)) d
    LEFT JOIN files ON files.feed_date = d.feed_date)
SELECT feed_date, CASE WHEN file_name IS NULL THEN 'missing' WHEN n_repeated_names > 0 THEN 'failed'
                       ELSE 'usable' END AS outcome, n_lines, n_accepted, n_repeated_names
FROM days"""


def _read_applicable_feed_lines(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    lines = read_archived_feed(read_table(spark, data_dir, "bank_feed_lines"), day)
    return bank_feed.get_applicable_lines(bank_feed.parse_dated_feed(lines))
