"""Settle pending payments when their outcomes arrive. The daily jobs do not reprocess them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.settlement import has_status
from tallyhouse.plans.office import PENDING_SETTLEMENT, BackOffice
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.tables import collect_distinct_dates

SETTLED = "settled"
CONFLICTING = "conflicting"
UNANSWERED = "unanswered"


def settle_pending(office: BackOffice, status_updates: DataFrame) -> DataFrame:
    """Set each pending payment to S or F when its status updates agree, and reroute it.

    Only ``tran_id`` and ``tran_status`` are read from ``status_updates``. Returns the ``outcome`` for
    every ``tran_id`` that was pending. Only ledger folders with a settled payment are rewritten, and
    days not yet in the status tables are not added to them. Use ``repair_reports`` to update the reports.

    The ledger is updated last, so a rerun picks up the same payments after an interruption and has
    nothing to settle after a successful run.
    """
    with office.logging_failures(PENDING_SETTLEMENT), Scratch(office.spark) as scratch:
        min_status = F.min("tran_status")
        max_status = F.max("tran_status")
        updates_by_payment = (
            status_updates.filter(has_status("S", "F"))
            .groupBy("tran_id")
            .agg(
                min_status.alias("answer"),
                F.when(min_status == max_status, SETTLED)
                .otherwise(CONFLICTING)
                .alias("outcome"),
            )
        )
        pending = (
            office.payments.read_placed()
            .filter(has_status("P"))
            .select("tran_id", "tran_date", "folder")
        )
        outcomes = materialize(
            pending.join(updates_by_payment, "tran_id", "left").fillna(
                UNANSWERED, "outcome"
            )
        )
        # Materialize separately so Spark knows the size and can broadcast a small result instead of shuffling the ledger.
        settled = scratch.keep(outcomes.filter(F.col("outcome") == SETTLED))

        def apply_status_updates(payments: DataFrame) -> DataFrame:
            joined = payments.join(
                settled.select("tran_id", "answer"), "tran_id", "left"
            )
            return joined.withColumn(
                "tran_status", F.coalesce("answer", "tran_status")
            ).drop("answer")

        def refresh_status_tables(rewritten_rows: DataFrame) -> None:
            if days := sorted(
                set(collect_distinct_dates(settled, "tran_date")).intersection(
                    office.status.days()
                )
            ):
                # Append folders that were not rewritten may also contain rows for these days.
                remaining_rows = office.payments.read_placed(
                    sorted(set(office.payments.folders_of(days)) - set(folders))
                )
                office.status.replace(
                    rewritten_rows.union(
                        apply_status_updates(remaining_rows).select(
                            rewritten_rows.columns
                        )
                    ),
                    days,
                )

        if folders := [
            row.folder for row in settled.select("folder").distinct().collect()
        ]:
            office.payments.rewrite(
                folders,
                apply_status_updates(office.payments.read_placed(folders)),
                on_staged=refresh_status_tables,
            )
        return outcomes.select("tran_id", "outcome")
