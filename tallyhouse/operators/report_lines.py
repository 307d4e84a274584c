"""Format and parse the file names, headers and records of the daily CSV reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions.dates import (
    FILE_DATE_PATTERN,
    ONE_DAY,
    REPORT_DATE_PATTERN,
    date_text,
    format_file_date,
)
from tallyhouse.functions.money import money_text
from tallyhouse.functions.rows import union_all
from tallyhouse.functions.text import (
    csv_field,
    csv_value,
    join_fields,
    matches_whole,
    percent_encode,
)
from tallyhouse.operators.ordered import BucketedWindow
from tallyhouse.operators.settlement import compute_bank_totals
from tallyhouse.schemas import (
    PAYMENT_COLUMNS,
    PAYMENTS,
    STRING_TYPE,
    TIMESTAMP_TYPE,
    TOTAL_TYPE,
)
from tallyhouse.sources.scratch import MaterialiseFn, Scratch, materialize

# File names and headers that downstream consumers expect. Names use the run date, not the business date:
# DAILY_BANK_AMOUNT_RPT_<DD_MM_YYYY>.CSV and <BANK>_<ROUTE>_TRAN_DTLS_<DD_MM_YYYY>.CSV.
TOTALS_FILE_STEM = "DAILY_BANK_AMOUNT_RPT"
TOTALS_HEADER = "BANK_NAME,TOTAL_TRAN_AMOUNT"
DETAIL_FILE_STEM = "TRAN_DTLS"
DETAIL_HEADER = ",".join(PAYMENT_COLUMNS)

# Aggregates the non-header records and accepts extra aggregates as keyword arguments; see ``count_details``.
AggregateFn = Callable[..., DataFrame]

_DETAIL_FILE_KEY = ["business_date", "route", "tran_to_bank"]
_BANK_FIELD_PATTERN = (
    rf'\A(?:[^,]*,){{{PAYMENT_COLUMNS.index("tran_to_bank")}}}((?:"[^"]*")+|[^,]*)'
)

# Match a line that ends inside a quoted field, and a line that starts inside one and completes the record.
_QUOTED_CONTENT_PATTERN = '(?:[^"]|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_MULTILINE_START_PATTERN = f'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
_MULTILINE_END_PATTERN = f'{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+'


def format_detail_line(quoted: bool, date_pattern: str = REPORT_DATE_PATTERN) -> Column:
    """Format a payment's eleven columns as a CSV line. Without quoting, a comma in a name shifts the fields."""
    fields = []
    for field in PAYMENTS:
        value = F.col(field.name)
        if field.data_type == STRING_TYPE:
            fields.append(csv_field(value) if quoted else value)
        elif field.data_type == TIMESTAMP_TYPE:
            fields.append(date_text(value, date_pattern))
        elif isinstance(field.data_type, DecimalType):
            fields.append(money_text(value))
        else:
            fields.append(value.cast("string"))
    return join_fields(*fields)


def detail_file_name() -> Column:
    """Return a status row's file name. The bank is percent-encoded to prevent path traversal and collisions."""
    return _build_file_name(
        F.concat_ws(
            "_", percent_encode("tran_to_bank"), "route", F.lit(DETAIL_FILE_STEM)
        )
    )


def detail_files(status_rows: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``n_rows`` per day, route and bank, excluding payments without a bank."""
    by_file = status_rows.filter(F.col("tran_to_bank") != "").groupBy(*_DETAIL_FILE_KEY)
    return by_file.agg(F.count("*").alias("n_rows")).select("*", detail_file_name())


def build_detail_records(
    status_rows: DataFrame, manifest: DataFrame, lines_per_part: int
) -> DataFrame:
    """Format each payment for its file in ``detail_files``, hash-partitioning large files into parts."""
    part = F.pmod(F.xxhash64("tran_id"), F.ceil(F.col("n_rows") / lines_per_part))
    return status_rows.join(manifest, _DETAIL_FILE_KEY).select(
        "file_name",
        part.alias("part"),
        F.col("tran_id").alias("position"),
        format_detail_line(quoted=True).alias("line"),
    )


def totals_file_name(day: date) -> str:
    """Return the name of a business day's totals file. Days without payments also have one."""
    return f"{TOTALS_FILE_STEM}_{format_file_date(day + ONE_DAY)}.CSV"


def build_totals_records(success_rows: DataFrame) -> DataFrame:
    """Build one totals file line per day and bank, with the bank name as the sort key."""
    line = join_fields(
        csv_field(F.col("bank_name")), money_text(F.col("total_tran_amount"))
    )
    return compute_bank_totals(success_rows, "business_date").select(
        _build_file_name(F.lit(TOTALS_FILE_STEM)),
        F.lit(0).alias("part"),
        F.coalesce("bank_name", F.lit("")).alias("position"),
        line.alias("line"),
    )


def parse_business_date(file_name: Column) -> Column:
    """Derive the business date from the run date in a report's file name."""
    date_suffix = F.substring(
        file_name, -len(f"{FILE_DATE_PATTERN}.CSV"), len(FILE_DATE_PATTERN)
    )
    return F.date_sub(F.to_date(date_suffix, FILE_DATE_PATTERN), 1)


def parse_totals(records: DataFrame) -> DataFrame:
    """Parse totals file records into business date, bank and total, skipping headers."""
    line = F.col("line")
    amount_field = F.substring_index(line, ",", -1)
    return records.filter(line != TOTALS_HEADER).select(
        parse_business_date(F.col("file_name")).alias("business_date"),
        csv_value(
            F.substring(line, 1, F.length(line) - F.length(amount_field) - 1)
        ).alias("bank_name"),
        csv_value(amount_field).try_cast(TOTAL_TYPE).alias("total_tran_amount"),
    )


def count_details(records: DataFrame, **more: Column) -> DataFrame:
    """Return each detail file's business date, route, bank and ``n_rows``, plus any aggregates in ``more``."""
    file_counts = (
        records.filter(F.col("line") != DETAIL_HEADER)
        .groupBy(
            "file_name",
            F.regexp_extract("line", _BANK_FIELD_PATTERN, 1).alias("bank_field"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            *[value.alias(name) for name, value in more.items()],
        )
    )
    return file_counts.select(
        parse_business_date(F.col("file_name")).alias("business_date"),
        F.split("file_name", "_")[1].alias("route"),
        csv_value(F.col("bank_field")).alias("bank_name"),
        "n_rows",
        *more,
    )


def assemble_csv_records(
    lines: DataFrame,
    materialize_fn: MaterialiseFn = materialize,
    tally: AggregateFn | None = None,
) -> DataFrame:
    """Assemble the lines of CSV files into records, each with its ``position`` in its file.

    A record spans lines if a quoted field contains a line break. Spark's multi-line CSV mode reads each
    file in one task. Instead, lines with an odd quote count are numbered in parallel and paired up as the
    start and end of a record. Once pairing fails, as in a truncated file, each remaining line is treated
    as its own record, so a malformed record never absorbs the lines after it.

    If ``tally`` is given, apply it to the records and return the result. Unbalanced quotes are detected
    in the same pass, so the files are read only once when there are none.
    """
    has_odd_quotes = _count_quotes() % 2 == 1
    position = F.struct("block", "sequence").alias("position")
    indexed = lines.withColumn("sequence", F.monotonically_increasing_id())
    line_records = indexed.select("file_name", "line", position)
    if tally:
        counts = tally(line_records, n_unclosed=F.count_if(has_odd_quotes))
        counts, n_unclosed = Scratch(lines.sparkSession).keep_measured(
            counts, F.sum("n_unclosed")
        )
        if not n_unclosed:
            return counts.drop("n_unclosed")
    elif lines.filter(has_odd_quotes).count() == 0:
        return line_records

    by_file = BucketedWindow.over(
        materialize_fn(indexed), ["file_name"], ["block", "sequence"]
    )
    numbered = by_file.with_running_sum(n_odd=has_odd_quotes.cast("long")).rows()
    line, n_odd = F.col("line"), F.col("n_odd")
    is_valid = F.when(
        n_odd % 2 == 1, matches_whole(line, _MULTILINE_START_PATTERN)
    ).otherwise(matches_whole(line, _MULTILINE_END_PATTERN))
    n_valid = F.coalesce(F.min(F.when(~is_valid, n_odd)) - 1, F.max(n_odd))
    paired_counts = (
        numbered.filter(has_odd_quotes)
        .groupBy("file_name")
        .agg((n_valid - n_valid % 2).alias("n_paired"))
    )

    annotated = numbered.join(materialize_fn(paired_counts), "file_name", "left")
    is_fragment = (has_odd_quotes | (n_odd % 2 == 1)) & (n_odd <= F.col("n_paired"))
    fragments = F.sort_array(F.collect_list(F.struct(position, "line")))
    by_record = annotated.filter(is_fragment).groupBy("file_name", F.ceil(n_odd / 2))
    multiline_records = by_record.agg(
        F.array_join(fragments["line"], "\n").alias("line"),
        F.min(position).alias("position"),
    )
    single_line_records = annotated.filter(~is_fragment).select(
        "file_name", "line", position
    )
    records = single_line_records.union(
        multiline_records.select(single_line_records.columns)
    )
    return tally(records) if tally else records


def compare_records(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count the occurrences of each ``file_name`` and ``line`` pair as ``n_expected`` and ``n_found``.

    ``actual`` comes from ``assemble_csv_records``. Each file's first record is excluded from ``n_found``
    regardless of its content and is flagged with ``is_first``.
    """
    first_records = actual.groupBy("file_name").agg(
        F.min_by("line", "position").alias("line")
    )
    sides = {"expected": expected, "found": actual, "first": first_records}
    combined = union_all(
        df.select("file_name", "line", F.lit(side).alias("side"))
        for side, df in sides.items()
    )
    n_expected, n_found, n_first = (F.count_if(F.col("side") == side) for side in sides)
    return combined.groupBy("file_name", "line").agg(
        n_expected.alias("n_expected"),
        (n_found - n_first).alias("n_found"),
        (n_first > 0).alias("is_first"),
    )


def count_records(lines: DataFrame) -> DataFrame:
    """Return ``n_records`` per CSV file, using a single scan unless a record spans lines."""
    counts = lines.groupBy("file_name").agg(
        F.count("*").alias("n_records"),
        F.count_if(_count_quotes() % 2 == 1).alias("n_unclosed"),
    )
    counts, n_unclosed = Scratch(lines.sparkSession).keep_measured(
        counts, F.sum("n_unclosed")
    )
    if not n_unclosed:
        return counts.drop("n_unclosed")
    with Scratch(lines.sparkSession) as scratch:
        return materialize(
            assemble_csv_records(lines, scratch.keep)
            .groupBy("file_name")
            .agg(F.count("*").alias("n_records"))
        )


def _count_quotes() -> Column:
    return F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))


def _build_file_name(stem: Column) -> Column:
    run_date = F.date_format(F.date_add("business_date", 1), FILE_DATE_PATTERN)
    return F.concat(stem, F.lit("_"), run_date, F.lit(".CSV")).alias("file_name")
