"""An exact similarity join in the metric space of sets under Jaccard distance.

An oversized region is partitioned around pivots, assigning each set to the Voronoi cell of a nearest
pivot. By the triangle inequality, a set can only match a set in another cell if it lies in that cell's
window: at most twice the join radius farther from that pivot than from the nearest. A region therefore
splits into cells, which are self-joined, and pairs of opposing windows, which are joined to each other.
Each becomes a new region, and every link (matching pair) is in exactly one (after Jacox and Samet, 2008).

The triangle inequality can also prove links. All sets within half the radius of a point match each other,
so links in the core of a large near-duplicate cluster are counted by aggregation, without comparisons.

It cannot prune a set that is far from every pivot, as most are in a long chain of revisions. Such a set
lies in every window, so it is only replicated to cells with which it shares a blocking key (``ties``).

Spark partitions regions until each fits in a task, which keeps partitioning while that saves comparisons.
Tasks never emit individual links, only each set's link count and connected component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import union_all
from tallyhouse.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    ragged_from_arrow,
    concat_ranges,
)
from tallyhouse.llm.steps import Workspace, components, filter_by_ids, salted_lookup

# Join sides: a cell is self-joined, while sets in a window pair are only compared with the opposite side.
_BOTH, _LEFT, _RIGHT = 0, 1, 2

_RESULT_SCHEMA = "doc_id long, root long, n_links long"
_BOUNDARY = "rim"
_EPSILON = 1e-9
# A region spans two cells, plus headroom for skewed cell sizes.
_CELLS_PER_TASK_LOAD = 2.5
_PIVOTS_PER_TASK = 8
_MAX_BRUTE_FORCE_PAIRS = 32 * 32
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class MetricJoin:
    """A similarity join that links sets whose Jaccard similarity is at least ``threshold``.

    A single task handles a region of up to ``region_sets`` sets and ``region_elements`` total elements.
    Larger regions are partitioned around up to ``n_pivots`` pivots.
    """

    threshold: Fraction
    region_sets: int = 1024
    region_elements: int = 2_000_000
    n_pivots: int = 16

    def run(self, sets: DataFrame, workspace: Workspace) -> DataFrame:
        """Return each linked ``doc_id`` with its ``component_id`` and the total weight of its matches, ``n_links``.

        ``sets`` has ``doc_id``, a non-empty array of distinct ``elements``, a ``weight`` and an initial
        ``region``. Sets in different regions are not compared. ``ties`` is a short array of blocking keys,
        such as the set's rarest elements; any two linked sets must share at least one.
        """
        members = sets.withColumns(
            {"region": F.col("region").cast("string"), "side": F.lit(_BOTH)}
        )
        results = []
        for depth in count():
            members = workspace.keep(members)
            large_regions = workspace.keep(self._large_regions(members))
            small_groups = filter_by_ids(
                members, large_regions, keep=False, key="region"
            ).groupBy("region")
            results.append(
                workspace.keep(
                    small_groups.applyInArrow(
                        lambda region: self._join(region), _RESULT_SCHEMA
                    )
                )
            )
            to_split = large_regions.filter(
                (F.col("left_cells") > 0) & (F.col("right_cells") > 0)
            )
            if to_split.isEmpty():
                break
            is_far = F.array_min("distances") > 1 - 2 * self._radius
            distances_df, n_far = workspace.keep_measured(
                self._measure(members, to_split, depth), F.count_if(is_far)
            )
            results.append(self._link_cores(distances_df))
            # Near-duplicates all share blocking keys, so pruning them by key would only add shuffles.
            members = self._divide(
                distances_df, depth, by_ties=n_far > self.region_sets
            ).select(members.columns)

        unsplit = results[0].withColumnRenamed("root", "component_id")
        if len(results) == 1:
            return unsplit
        # A set in a split region went to several tasks, each of which saw only part of its component.
        parts = workspace.keep(
            union_all(results[1:])
            .groupBy("doc_id", "root")
            .agg(F.sum("n_links").alias("n_links"))
        )
        totals = parts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        return unsplit.unionByName(
            components(parts.select("doc_id", "root"), workspace).join(totals, "doc_id")
        )

    @property
    def _radius(self) -> float:
        return float(1 - self.threshold)

    def _large_regions(self, members: DataFrame) -> DataFrame:
        """Return the regions too large for one task, with the number of cells to split each side into."""

        def estimate_load(condition: Column) -> Column:
            n_sets = F.count_if(condition)
            n_elements = F.sum(F.when(condition, F.size("elements")))
            # Ignore the element limit when there are only a few sets, so that partitioning terminates.
            element_load = F.when(
                n_sets > self.n_pivots, n_elements / self.region_elements
            )
            return F.greatest(n_sets / self.region_sets, element_load)

        def n_cells(opposite: int) -> Column:
            return F.least(
                F.ceil(_CELLS_PER_TASK_LOAD * estimate_load(F.col("side") != opposite)),
                F.lit(self.n_pivots),
            )

        loads = members.groupBy("region").agg(
            estimate_load(F.lit(True)).alias("load"),
            n_cells(_RIGHT).alias("left_cells"),
            n_cells(_LEFT).alias("right_cells"),
        )
        return loads.filter(
            (F.col("load") > 1) & (F.greatest("left_cells", "right_cells") > 1)
        )

    def _measure(self, members: DataFrame, regions: DataFrame, depth: int) -> DataFrame:
        """Return the sets in ``regions`` with their ``distances`` to sampled pivots and ``to_centre``.

        The centre is the majority vote of the pivots' elements, which for near-duplicates is the original set.
        Regions that join a core to its boundary have no centre, since it would only find the same core again.
        """
        members = filter_by_ids(members, regions, keep=True, key="region")
        sample_hash = F.xxhash64("doc_id", F.lit(depth))
        votes = F.sort_array(F.flatten("pivots"))
        shifted_votes = F.slice(
            votes, F.shiftright(F.size("pivots"), 1) + 1, F.size(votes)
        )
        majority_elements = F.zip_with(
            votes, shifted_votes, lambda x, y: F.when(x == y, x)
        )
        pivots = (
            members.groupBy("region", F.pmod(sample_hash, self.n_pivots))
            .agg(F.min(F.struct(sample_hash.alias("lot"), "elements")).alias("pivot"))
            .groupBy("region")
            .agg(F.sort_array(F.collect_list("pivot"))["elements"].alias("pivots"))
            .withColumn("centre", F.array_distinct(F.array_compact(majority_elements)))
        )

        def jaccard_distance(point: Column) -> Column:
            return 2 - (F.size("elements") + F.size(point)) / F.size(
                F.array_union("elements", point)
            )

        to_centre = F.when(F.col("region").endswith(_BOUNDARY), inf).otherwise(
            jaccard_distance(F.col("centre"))
        )
        return (
            salted_lookup(members, pivots.join(regions, "region"), ["region"], "doc_id")
            .withColumns(
                {
                    "distances": F.transform("pivots", jaccard_distance),
                    "to_centre": to_centre,
                }
            )
            .drop("pivots", "centre")
        )

    def _is_in_core(self) -> Column:
        return F.col("to_centre") <= self._radius / 2 - _EPSILON

    def _link_cores(self, distances_df: DataFrame) -> DataFrame:
        """Count links in each region's core by aggregation, since every candidate pair there is a match."""
        core = distances_df.filter(self._is_in_core()).select(
            "region", "side", "doc_id", "weight"
        )
        side = F.col("side")
        side_weights = F.array(
            *[
                F.sum(F.when(side == value, F.col("weight")))
                for value in (_BOTH, _LEFT, _RIGHT)
            ]
        )
        totals = core.groupBy("region").agg(
            F.min("doc_id").alias("root"), side_weights.alias("weights")
        )
        n_links = F.col("weights")[_opposite_side(side)] - F.when(
            side == _BOTH, F.col("weight")
        ).otherwise(0)
        linked = salted_lookup(core, totals, ["region"], "doc_id").filter(n_links > 0)
        return linked.select("doc_id", "root", n_links.alias("n_links"))

    def _divide(self, distances_df: DataFrame, depth: int, by_ties: bool) -> DataFrame:
        """Pair each core with its boundary, and assign all non-core sets to their cells and windows.

        Near-duplicates tend to share one nearest pivot, which would leave the region unsplit. Each set is
        therefore hashed to one of the pivots within some slack of the nearest, and the windows widen by the
        same amount. The slack doubles at each depth, so every region eventually splits evenly. Each side
        uses only as many pivots as it needs cells, to avoid replicating a large side for a small one.
        """
        slack, side = 0.1 * 2**depth, F.col("side")

        def pivots_within(margin: float, join_side: Column) -> Column:
            n_cells = F.when(join_side == _RIGHT, F.col("right_cells")).otherwise(
                F.col("left_cells")
            )
            distances = F.slice("distances", 1, n_cells.cast("int"))
            limit = F.array_min(distances) + margin
            return F.array_compact(
                F.transform(
                    distances, lambda distance, index: F.when(distance <= limit, index)
                )
            )

        def assign(df: DataFrame, subregion: Column, new_side: Column) -> DataFrame:
            return df.withColumns(
                {"region": F.concat_ws("/", "region", subregion), "side": new_side}
            )

        candidate_cells = pivots_within(slack, side)
        cell = F.col("home")
        window = F.col("facing")
        windows = pivots_within(
            slack + 2 * self._radius + _EPSILON, _opposite_side(side)
        )
        chosen_cell = candidate_cells[
            F.pmod(F.hash("doc_id", F.lit(depth)), F.size(candidate_cells))
        ]
        assigned = distances_df.filter(~self._is_in_core()).withColumn(
            "home", chosen_cell
        )
        if by_ties:
            assigned = _with_tied_cells(assigned)
            windows = F.array_intersect(windows, "tied_cells")
        replicated = assigned.withColumn("facing", F.explode(windows))
        side_by_order = (
            F.when(cell < window, _LEFT).when(cell > window, _RIGHT).otherwise(_BOTH)
        )
        pair_side = F.when(side == _BOTH, side_by_order).otherwise(side)
        pair_key = F.when(
            pair_side == _RIGHT, F.concat_ws("-", window, cell)
        ).otherwise(F.concat_ws("-", cell, window))
        is_boundary = ~self._is_in_core() & (
            F.col("to_centre") <= 1.5 * self._radius + _EPSILON
        )
        return union_all(
            [
                assign(replicated, pair_key, pair_side).select(distances_df.columns),
                assign(
                    distances_df.filter(self._is_in_core()),
                    F.concat(side, F.lit(_BOUNDARY)),
                    F.lit(_LEFT),
                ),
                assign(
                    distances_df.filter(is_boundary),
                    F.concat(_opposite_side(side), F.lit(_BOUNDARY)),
                    F.lit(_RIGHT),
                ),
            ]
        )

    def _join(self, members: pa.Table) -> pa.Table:
        members = members.sort_by("doc_id")
        ids, weights, sides = (
            members[name].to_numpy() for name in ("doc_id", "weight", "side")
        )
        region = _Region(ragged_from_arrow(members["elements"]), self.threshold)
        links = region.links(
            np.flatnonzero(sides != _RIGHT),
            np.flatnonzero(sides != _LEFT),
            sides[0] == _BOTH,
        )
        edges = np.hstack([np.empty((2, 0), np.intp), *links])
        src, dst = np.hstack([edges, edges[::-1]])

        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        np.add.at(n_links, src, weights[dst])
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            roots = roots[roots]
        return pa.table({"doc_id": ids, "root": ids[roots], "n_links": n_links}).filter(
            n_links > 0
        )


def _opposite_side(side: Column) -> Column:
    return F.when(side == _LEFT, _RIGHT).when(side == _RIGHT, _LEFT).otherwise(_BOTH)


def _with_tied_cells(assigned: DataFrame) -> DataFrame:
    """Add ``tied_cells``: the cells of a set's join candidates that share a blocking key with it."""
    keys = assigned.select(
        "region", "side", "doc_id", "home", F.explode("ties").alias("tie")
    )
    by_key = keys.groupBy("region", _opposite_side(F.col("side")).alias("side"), "tie")
    matched = salted_lookup(
        keys,
        by_key.agg(F.collect_set("home").alias("cells")),
        ["region", "side", "tie"],
        "doc_id",
    )
    by_set = matched.withColumn("cell", F.explode("cells")).groupBy("region", "doc_id")
    return assigned.join(
        by_set.agg(F.collect_set("cell").alias("tied_cells")), ["region", "doc_id"]
    )


class _Region:
    """The sets joined within one task. Elements unique to a single set only contribute to its size."""

    def __init__(self, sets: RaggedArray, threshold: Fraction):
        _, element_ids, frequencies = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[element_ids] > 1
        self._shared = RaggedArray(
            element_ids[is_shared], sizes_to_bounds(sets.sums(is_shared, np.int64))
        )
        self._sizes = sets.sizes
        self._threshold = threshold

    def links(
        self, left: np.ndarray, right: np.ndarray, is_self_join: bool
    ) -> Iterator[np.ndarray]:
        """Yield each link once, between two groups of rows or within one group if ``is_self_join``."""
        n_pairs = len(left) * len(right)
        if not n_pairs:
            return
        if n_pairs > _MAX_BRUTE_FORCE_PAIRS:
            partitions = list(self._divide(left, right, is_self_join))
            if (
                4
                * sum(
                    len(left_rows) * len(right_rows)
                    for left_rows, right_rows, _ in partitions
                )
                < 3 * n_pairs
            ):
                for partition in partitions:
                    yield from self.links(*partition)
                return
        intersection, union = self._overlaps(left, right)
        is_link = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        left_indices, right_indices = np.nonzero(
            np.triu(is_link, 1) if is_self_join else is_link
        )
        yield np.stack([left[left_indices], right[right_indices]])

    def _divide(
        self, left: np.ndarray, right: np.ndarray, is_self_join: bool
    ) -> Iterator[tuple]:
        rows = left if is_self_join else np.append(left, right)
        intersection, union = self._overlaps(
            rows, rows[:: -(-len(rows) // _PIVOTS_PER_TASK)]
        )
        distances = 1 - intersection / union
        nearest_pivots = distances.argmin(axis=1)
        in_window = (
            distances
            <= distances.min(axis=1, keepdims=True)
            + 2 * float(1 - self._threshold)
            + _EPSILON
        )
        for left_cell, right_cell in np.ndindex(distances.shape[1], distances.shape[1]):
            if left_cell <= right_cell or not is_self_join:
                left_mask = ((nearest_pivots == left_cell) & in_window[:, right_cell])[
                    : len(left)
                ]
                right_mask = ((nearest_pivots == right_cell) & in_window[:, left_cell])[
                    -len(right) :
                ]
                yield left[left_mask], right[
                    right_mask
                ], is_self_join and left_cell == right_cell

    def _overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute pairwise intersection and union sizes by multiplying indicator matrices of bounded width."""
        entries = [self._cells(left), self._cells(right)]
        elements = np.intersect1d(entries[0][1], entries[1][1])
        width = max(_CELLS_PER_BATCH // (len(left) + len(right)), 1)
        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(elements), width):
            block = elements[start : start + width]
            matrices = []
            for n_rows, (rows, element_ids) in zip((len(left), len(right)), entries):
                columns = np.searchsorted(block, element_ids)
                in_block = block.take(columns, mode="clip") == element_ids
                matrices.append(np.zeros((n_rows, len(block)), np.float32))
                matrices[-1][rows[in_block], columns[in_block]] = 1
            intersection += (matrices[0] @ matrices[1].T).astype(np.int64)
        sizes = self._sizes[left, None]
        intersection = np.where(left[:, None] == right, sizes, intersection)
        return intersection, sizes + self._sizes[right] - intersection

    def _cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._shared.sizes[rows]
        return (
            np.repeat(np.arange(len(rows)), sizes),
            self._shared.values[concat_ranges(self._shared.bounds[rows], sizes)],
        )
