"""Cluster near-duplicate documents by exact shingle set similarity, with no false positives or negatives.

Links come from the pivot join in ``metric_join``. Pivots cannot separate unrelated documents,
because those are all at distance 1 from every pivot. The corpus is therefore first partitioned into
neighbourhoods that no link can cross, which become the join's initial regions:

1. Prune documents that have too many unique shingles to match any other. Sampling a fixed fraction
   of the hash range is enough to rule out most of a corpus.
2. Deduplicate identical shingle sets into one representative, weighted by the number of copies.
3. Apply prefix filtering: with shingles ordered from rare to common, linked documents have overlapping
   prefixes. Each document gets an edge to the smallest id containing each of its prefix shingles, and
   the connected components are the neighbourhoods.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    word_hashes,
)
from tallyhouse.llm.metric_join import MetricJoin
from tallyhouse.llm.steps import (
    Workspace,
    components,
    filter_by_ids,
    materialize_result,
    salted_lookup,
    make_text_udf,
)

_SHINGLE_SET_TYPE = "struct<n_shingles: long, digest: struct<low: long, high: long>, elements: array<long>>"

# Upper bound on the number of high-frequency shingles that are broadcast rather than shuffled.
_MAX_HOT_SHINGLES = 100_000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents by running ``join`` on their distinct shingles of ``shingle_words`` words.

    Only A-Z are lowercased. A shorter text has a single shingle made of all its words. A null or
    blank text has no shingles and is never linked.
    """

    shingle_words: int = 5
    join: MetricJoin = MetricJoin(Fraction(4, 5))

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id``.

        ``component_id`` is the smallest id in the connected component, and the similarity threshold is
        inclusive. Rows with a null id are dropped. Rows that share an id are treated as one document
        with the largest of their shingle sets, and ``n_rows`` counts them. Columns other than ``doc_id``
        and ``text`` are ignored. Empty input returns no rows.
        """
        documents = documents.select("doc_id", "text").filter(
            F.col("doc_id").isNotNull()
        )
        with Workspace(documents.sparkSession) as workspace:
            doc_stats = self._census(documents, workspace)
            candidates = filter_by_ids(
                documents, doc_stats.filter("may_link"), keep=True
            )
            shingled = candidates.select(
                "doc_id", self._set("text", share=1).alias("set")
            )
            sets = workspace.keep(
                shingled.groupBy("doc_id")
                .agg(F.max("set").alias("set"))
                .select("doc_id", "set.*")
            )

            digest_groups = sets.groupBy("digest").agg(
                F.min("doc_id").alias("first"), F.count("*").alias("weight")
            )
            members = workspace.keep(
                salted_lookup(
                    sets.select("doc_id", "digest"), digest_groups, ["digest"], "doc_id"
                )
            )
            representatives = members.filter(F.col("doc_id") == F.col("first")).select(
                "doc_id", "weight"
            )
            deduped = filter_by_ids(sets.drop("digest"), representatives, keep=True)

            with_regions = deduped.join(
                representatives.join(
                    self._neighbourhoods(deduped, workspace), "doc_id"
                ),
                "doc_id",
            )
            linked = self.join.run(
                with_regions.drop("n_shingles"), workspace
            ).withColumnRenamed("doc_id", "first")
            all_docs = doc_stats.join(
                salted_lookup(members, linked, ["first"], "doc_id", "left"),
                "doc_id",
                "left",
            )
            n_links = (
                F.coalesce("n_links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1
            )
            component = F.coalesce("component_id", "first", "doc_id").alias(
                "component_id"
            )
            return materialize_result(
                all_docs.select(
                    "doc_id",
                    "n_shingles",
                    component,
                    n_links.alias("n_links"),
                    "n_rows",
                )
            )

    def keep_one_of_each(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the full row with the smallest id in each component.

        If several rows share that id, the one with the longest text is kept. All rows with a null id are kept.
        """
        clusters = self.components(documents)
        is_representative = F.col("doc_id") == F.col("component_id")
        has_duplicate_id = F.col("n_rows") > 1
        unique_rows = filter_by_ids(
            documents,
            clusters.filter(~is_representative | has_duplicate_id),
            keep=False,
        )
        duplicate_id_rows = filter_by_ids(
            documents, clusters.filter(is_representative & has_duplicate_id), keep=True
        )
        longest = F.max_by(F.struct("*"), F.struct(F.length("text"), "text"))
        return unique_rows.unionByName(
            duplicate_id_rows.groupBy("doc_id")
            .agg(longest.alias("row"))
            .select("row.*")
        )

    def _set(self, text_col: str, share: Fraction | int) -> Column:
        """Return a text's shingle count, 128-bit set digest, and hashes in the lowest ``share`` of the hash range."""
        max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

        def summarize_shingles(texts: pa.Array) -> pa.Array:
            sets = build_shingle_sets(texts, self.shingle_words)
            digest_parts = [
                sets.sums(hashes, np.uint64).view(np.int64)
                for hashes in (sets.values, mix64(sets.values))
            ]
            sample_idx = np.flatnonzero(sets.values <= max_hash)
            elements = RaggedArray(
                sets.values[sample_idx].view(np.int64),
                np.searchsorted(sample_idx, sets.bounds),
            )
            columns = [
                sets.sizes,
                pa.StructArray.from_arrays(digest_parts, ["low", "high"]),
                elements.to_arrow(),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest", "elements"]
            )

        return make_text_udf(summarize_shingles, _SHINGLE_SET_TYPE)(text_col)

    def _is_enough(self, overlap: Column) -> Column:
        """Check whether sharing ``overlap`` of its ``n_shingles`` could let a document reach the threshold."""
        threshold = self.join.threshold
        return (
            overlap * threshold.denominator >= F.col("n_shingles") * threshold.numerator
        )

    def _census(self, documents: DataFrame, workspace: Workspace) -> DataFrame:
        """Compute ``n_shingles``, ``n_rows`` and the ``may_link`` candidate flag for each id.

        Every document is sampled on the same hash range, so document frequencies within it are exact.
        """
        with Workspace(documents.sparkSession) as temp_workspace:
            share = Fraction(3, 2) * (1 - self.join.threshold)
            sampled = documents.select("doc_id", self._set("text", share).alias("set"))
            sampled = temp_workspace.keep(
                sampled.select("doc_id", "set.n_shingles", "set.elements")
            )
            unique_shingles = _count_document_frequencies(sampled).filter(
                F.col("n_holders") == 1
            )
            unique_counts = unique_shingles.groupBy(
                F.col("first_holder").alias("doc_id")
            ).count()
            sizes = sampled.groupBy("doc_id").agg(
                F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
            )
            can_reach_threshold = self._is_enough(
                F.col("n_shingles") - F.coalesce("count", F.lit(0))
            )
            may_link = (F.col("n_shingles") > 0) & (
                can_reach_threshold | (F.col("n_rows") > 1)
            )
            return workspace.keep(
                sizes.join(unique_counts, "doc_id", "left").withColumn(
                    "may_link", may_link
                )
            )

    def _neighbourhoods(
        self, shingle_sets: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the ``region`` and adjacency list (``ties``) of each ``doc_id`` that passes the prefix filter."""
        doc_freq = F.col("n_holders")
        shared, n_postings = workspace.keep_measured(
            _count_document_frequencies(shingle_sets).filter(doc_freq > 1),
            F.sum(doc_freq),
        )
        is_hot = doc_freq > max(n_postings // _MAX_HOT_SHINGLES, 100)
        hot = F.broadcast(shared.filter(is_hot))
        cold = shared.filter(~is_hot)
        postings = shingle_sets.select(
            "doc_id", "n_shingles", F.explode("elements").alias("shingle")
        )
        with_freqs = postings.join(hot, "shingle").union(
            postings.join(hot, "shingle", "left_anti").join(cold, "shingle")
        )

        # In both documents, all other shared shingles rank after the rarest one, so the suffix length bounds the overlap.
        suffix_window = Window.partitionBy("doc_id").orderBy(
            doc_freq.desc(), F.col("first_holder").desc()
        )
        shingle_counts = with_freqs.groupBy(
            "doc_id", "n_shingles", "n_holders", "first_holder"
        ).count()
        with_prefix_flag = shingle_counts.withColumn(
            "is_early", self._is_enough(F.sum("count").over(suffix_window))
        )
        edges = workspace.keep(
            with_prefix_flag.filter("is_early")
            .select("doc_id", "first_holder")
            .distinct()
        )
        regions = components(edges, workspace).withColumnRenamed(
            "component_id", "region"
        )
        return regions.join(
            edges.groupBy("doc_id").agg(F.collect_list("first_holder").alias("ties")),
            "doc_id",
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = word_hashes(texts)
    sizes = np.where(words.sizes > 0, np.maximum(words.sizes - shingle_words + 1, 1), 0)
    hashes = words.values.copy()
    bounds = sizes_to_bounds(sizes)
    for shift in range(1, shingle_words):
        short_text_starts = words.bounds[:-1][
            (words.sizes > 0) & (words.sizes <= shift)
        ]
        short_text_hashes = hashes[short_text_starts]
        hashes *= HASH_MULTIPLIER
        hashes[:-shift] += words.values[shift:]
        hashes[short_text_starts] = short_text_hashes
    hashes = mix64(hashes[concat_ranges(words.bounds[:-1], sizes)])

    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[bounds[:-1][sizes > 0]] = True
    distinct_idx = np.flatnonzero(is_first_occurrence)
    return RaggedArray(hashes[distinct_idx], np.searchsorted(distinct_idx, bounds))


def _count_document_frequencies(shingle_sets: DataFrame) -> DataFrame:
    postings = shingle_sets.select("doc_id", F.explode("elements").alias("shingle"))
    return postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("first_holder")
    )
