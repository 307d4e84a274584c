"""Forward as-of joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_seconds, seconds_between
from tallyhouse.operators.ordered import BucketedWindow


def join_next_events(
    df: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    conditions: Mapping[str, Column],
    tolerance_seconds: float,
    same_instant: bool,
) -> DataFrame:
    """Join each row to the next event with the same join keys within ``tolerance_seconds``.

    Both inputs need the join keys, a timestamp ``at`` and a unique ``id``; event timestamps must
    be non-null. Key matching is null-safe. ``conditions`` maps output column names to event
    predicates. Each output column holds the ``id`` and ``at`` of the first matching event, or null
    if there is none. Ties go to the smaller id. ``same_instant`` also allows events at the row's
    exact timestamp.

    The inputs are unioned and scanned in reverse time order. No row-event pairs are generated, so
    the cost remains that of a sort even when both sides are heavily skewed towards one key.
    """
    sort_keys = {
        "_back": -to_seconds(F.col("at")),
        "_turn": F.col("_is_event") != same_instant,
        "_id_back": F.bitwise_not("id"),
    }
    timeline = (
        df.withColumn("_is_event", F.lit(False))
        .unionByName(
            events.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(sort_keys)
    )
    event_matches = {
        name: F.when(F.col("_is_event") & condition, F.struct("id", "at"))
        for name, condition in conditions.items()
    }
    filled = (
        BucketedWindow.over(timeline, join_keys, list(sort_keys))
        .with_last_known(**event_matches)
        .rows()
    )

    def apply_tolerance(name: str) -> Column:
        delay_seconds = seconds_between(F.col("at"), F.col(name)["at"])
        return F.when(delay_seconds <= tolerance_seconds, F.col(name)).alias(name)

    return filled.filter(~F.col("_is_event")).select(
        *df.columns, *map(apply_tolerance, conditions)
    )
