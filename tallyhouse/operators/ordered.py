"""Window functions that stay parallel on skewed data.

A standard window sends a whole group to one task. Here, sampling identifies the large groups, each
is split along its sort order into evenly sized buckets (slices), and the window runs per bucket.
Only a group that spans a bucket boundary needs state from earlier buckets, so one value is carried
across each boundary. The boundaries are embedded in the plan as literals, so a retried task sees
the same buckets. Results do not depend on where the boundaries fall.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal, localcontext
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallyhouse.functions.rows import evaluate_once
from tallyhouse.session import get_shuffle_partitions

ROWS_PER_SLICE = 4_000_000
MAX_SLICES = 16_000
SAMPLES_PER_BUCKET = 20

# The column of ``BucketedWindow.sliced`` that holds a row's bucket index.
BUCKET_COLUMN = "_slice"

_POSITION_COLUMN = "_position"
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}

# A row's non-null values keyed by column name, as parsed from JSON.
Record = dict[str, Any]


@dataclass(frozen=True)
class BucketedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Start with ``over``, chain the ``with_`` methods and finish with ``rows``. All steps share one
    shuffle. The input is scanned several times, so materialize it first if it is expensive.
    ``cuts[n]`` is the inclusive upper boundary of bucket n: the key and order values of its last row.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: list[Record]

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> BucketedWindow:
        """Assign rows to buckets. The ``order`` columns must uniquely identify a row within its group."""
        positioned = df.withColumn(_POSITION_COLUMN, F.struct(*keys, *order))
        boundaries = _filter_large_group_boundaries(
            _sample_boundaries(positioned.select(_POSITION_COLUMN)), keys
        )
        return cls(
            _with_bucket(positioned, boundaries).drop(_POSITION_COLUMN),
            keys,
            order,
            boundaries,
        )

    def with_previous(self, name: str) -> BucketedWindow:
        """Add a struct of the previous row's ``order`` columns, null on a group's first row."""
        previous_bucket = F.col(BUCKET_COLUMN) - 1
        boundary_row = F.when(
            self._in_group_of_cut(previous_bucket),
            self._cut(previous_bucket, self.order),
        )
        lagged_row = F.lag(F.struct(*self.order)).over(self._window())
        return replace(
            self,
            sliced=self.sliced.withColumn(name, F.coalesce(lagged_row, boundary_row)),
        )

    def with_running_sum(self, **values: Column) -> BucketedWindow:
        """Add a running sum of each integer or decimal column, null until the first non-null value."""
        carried = self._carried(
            {name: F.sum(value) for name, value in values.items()}, _add
        )
        bucket_sums = {
            name: F.sum(value).over(self._so_far()) for name, value in values.items()
        }
        offsets = F.col("_carried")
        sums = {
            name: F.coalesce(F.col(name) + offsets[name], name, offsets[name])
            for name in values
        }
        summed = (
            self.sliced.withColumns(bucket_sums)
            .withColumn("_carried", carried)
            .withColumns(sums)
        )
        return replace(self, sliced=summed.drop("_carried"))

    def with_running_max(self, **values: Column) -> BucketedWindow:
        """Add a running maximum of each integer or decimal column."""
        carried = self._carried(
            {name: F.max(value) for name, value in values.items()}, max
        )
        maxima = {
            name: F.greatest(F.max(v).over(self._so_far()), carried[name])
            for name, v in values.items()
        }
        return replace(self, sliced=self.sliced.withColumns(maxima))

    def with_last_known(self, **values: Column) -> BucketedWindow:
        """Add each column forward-filled with its last non-null value."""
        position = F.struct(*self.order)
        latest = {
            name: F.max_by(v, F.when(v.isNotNull(), position))
            for name, v in values.items()
        }
        carried = self._carried(latest, lambda previous, current: current)
        filled = {
            name: F.coalesce(
                F.last(value, ignorenulls=True).over(self._so_far()), carried[name]
            )
            for name, value in values.items()
        }
        return replace(self, sliced=self.sliced.withColumns(filled))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the added columns, dropping the internal bucket column."""
        return self.sliced.drop(BUCKET_COLUMN)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(BUCKET_COLUMN, *self.keys).orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _cut(self, index: Column, columns: Sequence[str]) -> Column:
        """Return the given columns of the boundary at ``index`` as a struct, or null if out of range."""
        records = [
            {name: boundary.get(name) for name in columns} for boundary in self.cuts
        ]
        return F.get(
            _build_array_literal(records, self.sliced.select(*columns).schema), index
        )

    def _in_group_of_cut(self, index: Column) -> Column:
        if not self.keys:
            return index.between(0, len(self.cuts) - 1)
        return self._cut(index, self.keys) == F.struct(*self.keys)

    def _carried(
        self, aggregates: dict[str, Column], combine: Callable[[Any, Any], Any]
    ) -> Column:
        """Return a struct of the aggregates over the same group's rows in earlier buckets."""
        summary = F.struct(*[value.alias(name) for name, value in aggregates.items()])
        boundary_groups = self.sliced.filter(
            self._in_group_of_cut(F.col(BUCKET_COLUMN))
        )
        partials = boundary_groups.groupBy(BUCKET_COLUMN).agg(summary.alias("tail"))
        partial_by_bucket = dict(
            partials.select(BUCKET_COLUMN, F.to_json("tail", _JSON_OPTIONS)).collect()
            if self.cuts
            else []
        )

        carried, previous_group = [{}], None
        for index, boundary in enumerate(self.cuts):
            group = _get_group_key(boundary, self.keys)
            state = dict(carried[-1]) if group == previous_group else {}
            for name, value in _parse_json(partial_by_bucket[index]).items():
                state[name] = combine(state[name], value) if name in state else value
            carried.append(state)
            previous_group = group

        state_by_bucket = _build_array_literal(
            carried, partials.schema["tail"].dataType
        )
        return F.when(
            self._in_group_of_cut(F.col(BUCKET_COLUMN) - 1),
            F.get(state_by_bucket, F.col(BUCKET_COLUMN)),
        )


def assign_ids(
    df: DataFrame, id_column: str, order: Sequence[str], first_id: int
) -> DataFrame:
    """Assign consecutive IDs from ``first_id``, sorted by ``order``, which must uniquely identify each row."""
    ranked = (
        BucketedWindow.over(df, [], order)
        .with_running_sum(**{id_column: F.lit(1)})
        .rows()
    )
    return ranked.withColumn(id_column, F.col(id_column) + (first_id - 1))


def _sample_boundaries(positions: DataFrame) -> list[Record]:
    """Return sorted, evenly spaced boundaries from a sample whose size is bounded by MAX_SLICES."""
    n_rows = positions.count()
    if n_rows < SAMPLES_PER_BUCKET:
        return []
    # Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
    n_buckets = min(
        max(
            4 * get_shuffle_partitions(positions.sparkSession), n_rows // ROWS_PER_SLICE
        ),
        MAX_SLICES,
    )
    sample = positions.sample(min(1.0, n_buckets * SAMPLES_PER_BUCKET / n_rows), seed=0)
    sorted_positions = F.sort_array(F.collect_list(_POSITION_COLUMN))
    boundaries = F.filter(
        sorted_positions, lambda _, index: (index + 1) % SAMPLES_PER_BUCKET == 0
    )
    return _parse_json(sample.agg(F.to_json(boundaries, _JSON_OPTIONS)).first()[0])


def _filter_large_group_boundaries(
    boundaries: list[Record], keys: Sequence[str]
) -> list[Record]:
    """Drop any boundary that is the only one in its group, since a group that small fits in one task."""
    by_group = [
        list(group)
        for _, group in groupby(
            boundaries, lambda boundary: _get_group_key(boundary, keys)
        )
    ]
    return [boundary for group in by_group if len(group) > 1 for boundary in group]


def _get_group_key(boundary: Record, keys: Sequence[str]) -> list[Any]:
    return [boundary.get(key) for key in keys]


def _with_bucket(df: DataFrame, boundaries: list[Record]) -> DataFrame:
    """Add the bucket index: the number of boundaries below the row's position, found by binary search.

    Each bit of the index is computed in its own projection, with only the pivots for that step, so
    the search is compiled with the scan and each boundary appears in the plan once.
    """
    position_type = df.schema[_POSITION_COLUMN].dataType
    high_bits = F.col(BUCKET_COLUMN)
    df = df.withColumn(BUCKET_COLUMN, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = _build_array_literal(
            boundaries[(1 << bit) - 1 :: 2 << bit], position_type
        )
        is_above = F.when(
            F.get(pivots, high_bits) < F.col(_POSITION_COLUMN), 1
        ).otherwise(0)
        df = df.withColumn(BUCKET_COLUMN, 2 * high_bits + is_above)
    return df.withColumn(BUCKET_COLUMN, evaluate_once(F.col(BUCKET_COLUMN)))


def _add(left: int | Decimal, right: int | Decimal) -> int | Decimal:
    """Add with Spark's 38-digit decimal precision; Python defaults to 28 digits."""
    with localcontext(prec=38):
        return left + right


def _parse_json(text: str) -> Any:
    return json.loads(text, parse_float=Decimal)


def _build_array_literal(records: list[Record], record_type: DataType) -> Column:
    """Build an array literal from JSON, giving one expression instead of one per field of every element."""
    return F.from_json(
        F.lit(json.dumps(records, default=str)), ArrayType(record_type), _JSON_OPTIONS
    )
