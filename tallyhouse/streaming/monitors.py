"""Streaming monitors for on-call staff: bank failure rates, notification latency and error bursts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import calendar_day
from tallyhouse.operators.error_log import merge_bursts, to_singleton_bursts
from tallyhouse.operators.notices import (
    to_notice_events,
    pair_notices,
    to_payment_events,
)
from tallyhouse.operators.settlement import (
    bank_name,
    filter_dated,
    has_status,
    route_payments,
)
from tallyhouse.plans.office import BackOffice
from tallyhouse.schemas import (
    AMOUNT_TYPE,
    INTEGER_TYPE,
    RATIO_TYPE,
    STRING_TYPE,
    TIMESTAMP_TYPE,
    Field,
)
from tallyhouse.sources.store import StagingArea
from tallyhouse.sources.tables import (
    BUSINESS_DATE,
    AppendTable,
    DailyOverwriteTable,
    collect_distinct_dates,
)
from tallyhouse.streaming.batches import (
    build_two_phase_writer,
    build_partition_overwrite_writer,
)

FAILURE_WINDOW_FIELDS = (
    Field("window_start", TIMESTAMP_TYPE),
    Field("bank_name", STRING_TYPE),
    Field("n_payments", INTEGER_TYPE),
    Field("n_failed", INTEGER_TYPE),
    Field("failure_rate", RATIO_TYPE),
)
NOTIFICATION_PAIR_FIELDS = (
    Field("tran_id", INTEGER_TYPE),
    Field("not_id", INTEGER_TYPE),
    Field("account_no", INTEGER_TYPE),
    Field("tran_status", STRING_TYPE),
    Field("delay_seconds", INTEGER_TYPE),
)
ERROR_BURST_FIELDS = (
    Field("module_name", STRING_TYPE),
    Field("started_at", TIMESTAMP_TYPE),
    Field("ended_at", TIMESTAMP_TYPE),
    Field("n_errors", INTEGER_TYPE),
)
_SEEN_EVENT_FIELDS = (
    Field("kind", STRING_TYPE),
    Field("id", INTEGER_TYPE),
    Field("at", TIMESTAMP_TYPE),
    Field("account_no", INTEGER_TYPE),
    Field("amount", AMOUNT_TYPE),
    Field("tran_status", STRING_TYPE),
)


def get_failure_rate_table(office: BackOffice) -> DailyOverwriteTable:
    """Return the output table of ``build_failure_rate_writer``, partitioned by window start date."""
    return DailyOverwriteTable(office.store, "failure_rates", FAILURE_WINDOW_FIELDS)


def build_failure_rate_writer(
    office: BackOffice,
    payments: DataFrame,
    window_duration: timedelta = timedelta(hours=1),
    slide_duration: timedelta = timedelta(minutes=30),
) -> DataStreamWriter:
    """Build a writer that maintains the failure rate of routed payments per bank and sliding window."""
    table = get_failure_rate_table(office)
    durations = [
        f"{duration.total_seconds():.0f} seconds"
        for duration in (window_duration, slide_duration)
    ]
    windowed_payments = (
        route_payments(filter_dated(payments))
        .select(F.window("tran_date", *durations), bank_name(), "tran_status")
        .select(
            calendar_day(F.col("window.start")).alias(BUSINESS_DATE),
            F.col("window.start").alias("window_start"),
            "bank_name",
            F.lit(1).alias("n_payments"),
            has_status("F").cast("int").alias("n_failed"),
        )
    )

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, list[date]]:
        affected_dates = collect_distinct_dates(batch_df, BUSINESS_DATE)
        failure_rates = (
            table.read(affected_dates)
            .select(*batch_df.columns)
            .unionByName(batch_df)
            .groupBy(BUSINESS_DATE, "window_start", "bank_name")
            .agg(
                F.sum("n_payments").alias("n_payments"),
                F.sum("n_failed").alias("n_failed"),
            )
            .withColumn("failure_rate", F.col("n_failed") / F.col("n_payments"))
        )
        return failure_rates, affected_dates

    return build_partition_overwrite_writer(
        office, table, windowed_payments, merge_batch
    )


def get_notification_pair_table(office: BackOffice) -> AppendTable:
    """Return the output table of ``build_notification_pair_writer``."""
    return AppendTable(office.store, "notice_pairs", NOTIFICATION_PAIR_FIELDS)


def build_notification_pair_writer(
    office: BackOffice, payments: DataFrame, notifications: DataFrame
) -> DataStreamWriter:
    """Build a writer that joins payments to the notifications that follow within an hour.

    Either event may arrive first. A pair is written by the micro-batch in which the second arrives.
    """
    pair_table = get_notification_pair_table(office)
    state_table = DailyOverwriteTable(
        office.store, "notice_pair_candidates", _SEEN_EVENT_FIELDS
    )
    events = (
        to_payment_events(payments)
        .withColumn("kind", F.lit("payment"))
        .unionByName(
            to_notice_events(notifications).withColumn("kind", F.lit("notice"))
        )
        .dropna()
    )
    is_payment = F.col("kind") == "payment"

    def stage_batch(batch_df: DataFrame, staging_dir: str) -> None:
        # Each use of the batch rescans both sources. Staging it lets each event kind be read separately.
        events_path = f"{staging_dir}/seen"
        state_table.stage(
            batch_df.withColumn(BUSINESS_DATE, F.to_date("at")),
            events_path,
            order=["kind"],
        )
        new_events = state_table.read_staged(events_path)
        batch_dates = collect_distinct_dates(
            state_table.staged_files(events_path), BUSINESS_DATE
        )
        candidate_ordinals = {
            day.toordinal() + offset for day in batch_dates for offset in (-1, 0, 1)
        }
        existing_events = state_table.read(
            day for day in state_table.days() if day.toordinal() in candidate_ordinals
        )
        all_events = existing_events.unionByName(new_events)
        new_pairs = pair_notices(
            new_events.filter(is_payment), all_events.filter(~is_payment)
        ).unionByName(
            pair_notices(
                existing_events.filter(is_payment), new_events.filter(~is_payment)
            )
        )
        new_pairs.write.parquet(f"{staging_dir}/pairs")

    def publish_batch(staging_area: StagingArea, staging_dir: str) -> None:
        pair_table.move_in(staging_area, f"{staging_dir}/pairs")
        state_table.move_in(staging_area, f"{staging_dir}/seen")

    return build_two_phase_writer(
        office, pair_table.name, events, stage_batch, publish_batch
    )


def get_error_burst_table(office: BackOffice) -> DailyOverwriteTable:
    """Return the output table of ``build_error_burst_writer``, partitioned by burst end date."""
    return DailyOverwriteTable(office.store, "error_bursts", ERROR_BURST_FIELDS)


def build_error_burst_writer(
    office: BackOffice, error_log: DataFrame, gap_seconds: int = 300
) -> DataStreamWriter:
    """Build a writer that sessionizes each job's errors into bursts with a maximum gap of ``gap_seconds``.

    A late row may extend a burst or merge two. It cannot affect a burst that ended more than one gap
    before it, so only partitions from that cutoff date onward are recomputed.
    """
    table = get_error_burst_table(office)

    def merge_batch(batch_df: DataFrame) -> tuple[DataFrame, list[date]]:
        cutoff_expr = calendar_day(
            F.min("error_date") - F.lit(timedelta(seconds=gap_seconds))
        )
        cutoff_date = batch_df.agg(cutoff_expr).first()[0] or date.max
        affected_dates = [day for day in table.days() if day >= cutoff_date]
        existing_bursts = table.read(affected_dates).drop(BUSINESS_DATE)
        bursts = merge_bursts(
            existing_bursts.unionByName(to_singleton_bursts(batch_df)), gap_seconds
        )
        return bursts.withColumn(BUSINESS_DATE, F.to_date("ended_at")), affected_dates

    return build_partition_overwrite_writer(
        office, table, error_log.select("module_name", "error_date"), merge_batch
    )
