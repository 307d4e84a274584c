"""The success, failure and pending payment status tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_on_days
from tallyhouse.functions.rows import union_all
from tallyhouse.operators.settlement import (
    ROUTES,
    business_date,
    filter_dated,
    route_payments,
)
from tallyhouse.schemas import PAYMENT_COLUMNS, PAYMENTS
from tallyhouse.sources.store import StagingArea, Store
from tallyhouse.sources.tables import BUSINESS_DATE, DailyOverwriteTable


class StatusTables:
    """One table per route, each with the ledger schema and partitioned by business date."""

    def __init__(self, store: Store):
        self._store = store
        self.by_route = {
            route: DailyOverwriteTable(store, f"{route.lower()}_tran_dtls", PAYMENTS)
            for route in ROUTES.values()
        }

    def create_like(self, payments: DataFrame) -> None:
        """Create any missing status tables as empty tables with the ledger schema."""
        for table in self.by_route.values():
            table.create_like(payments)

    def open_with(self, status_df: DataFrame) -> None:
        """Initialise missing tables from the dated rows, split by ``route``. Existing tables are unchanged."""
        missing_routes = [
            route
            for route, table in self.by_route.items()
            if not self._store.fs.exists(table.path)
        ]
        if missing_routes:
            with StagingArea(self._store) as staging:
                _write(
                    status_df.filter(F.col("route").isin(missing_routes)),
                    staging.staged,
                    one_day=False,
                )
                for route in self._store.values(staging.staged, "route"):
                    staging.publish(
                        f"{staging.staged}/route={route}", self.by_route[route].path
                    )
            self.create_like(status_df)

    def days(self) -> list[date]:
        """Return the sorted business dates that have rows in any status table."""
        return sorted({day for table in self.by_route.values() for day in table.days()})

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Union the three tables, optionally filtered to ``days``, with ``business_date`` and ``route`` columns."""
        return union_all(
            t.read(days).withColumn("route", F.lit(route))
            for route, t in self.by_route.items()
        )

    def replace(self, payments: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with the routed payments for those dates."""
        with StagingArea(self._store) as staging:
            _write(
                route_payments(payments.filter(is_on_days("tran_date", days))),
                staging.staged,
                one_day=len(days) == 1,
            )
            for route, table in self.by_route.items():
                table.swap_in(staging, f"{staging.staged}/route={route}", days)
        self.create_like(payments)

    def stage(self, payments: DataFrame, staging_dir: str) -> None:
        """Write the rows for all three tables to the staging directory in a single scan."""
        _write(route_payments(payments), staging_dir, one_day=False)

    def move_in(self, staging: StagingArea, staging_dir: str) -> None:
        """Append the staged rows to the status tables."""
        for route, table in self.by_route.items():
            table.move_in(staging, f"{staging_dir}/route={route}")


def _write(status_df: DataFrame, output_dir: str, one_day: bool) -> None:
    """Write dated rows as Parquet, partitioned by route and business date.

    A single day needs no shuffle. Multiple days are rebalanced to avoid one file per task per day.
    """
    dated_df = filter_dated(status_df).select(
        *PAYMENT_COLUMNS, "route", business_date()
    )
    output_df = (
        dated_df if one_day else dated_df.hint("rebalance", "route", BUSINESS_DATE)
    )
    output_df.write.partitionBy("route", BUSINESS_DATE).parquet(output_dir)
