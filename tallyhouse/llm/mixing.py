"""Mix sources to target weights, producing shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. For each output shard, a multinomial
draw determines how many blocks each source contributes. A source's n-th draw selects a block through
a per-source pseudorandom permutation of n, so no block is repeated until all have been used. Slots
are then joined to blocks on the block index.

The mix is planned from word counts alone using built-in Spark functions, so text is shuffled only
once, at render time. All randomness comes from seeded hashes, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.steps import materialize_result, salted_lookup
from tallyhouse.llm.tables import WORD_PATTERN
from tallyhouse.operators.ordered import BucketedWindow, assign_ids
from tallyhouse.session import get_shuffle_partitions

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document pieces to output shards.

    ``documents`` has one row per ``document``, with its ``size`` and its source's ``source_size`` and ``target``.
    Each row of ``pieces`` places ``n_words`` of a ``document``, starting at ``first_word``, at ``offset`` in the
    block assigned to a ``slot`` of a ``shard``. ``epoch`` is the number of earlier uses of those words.
    """

    documents: DataFrame
    pieces: DataFrame

    def words_taken(self) -> DataFrame:
        """Return every document with its sampled word count as ``taken``, including repeats."""
        sampled_counts = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "document.source",
        )

    def render(self, documents: DataFrame) -> DataFrame:
        """Extract each piece's ``text`` from the planned documents, preserving the whitespace after each word."""
        layout_cols = ["shard", "slot", "offset", "epoch", "first_word", "n_words"]
        doc_pieces = self.pieces.groupBy("document").agg(
            F.collect_list(F.struct(*layout_cols)).alias("pieces")
        )
        texts = (
            documents.select(_document_key(), "text")
            .join(doc_pieces, "document")
            .dropDuplicates(["document"])
        )
        words = F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
        text = F.array_join(
            F.slice("words", F.col("first_word") + 1, F.col("n_words")), ""
        )
        return (
            texts.withColumn("words", words)
            .select("document", "words", F.inline("pieces"))
            .select(
                "document.doc_id", "document.source", *layout_cols, text.alias("text")
            )
        )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count, from ``doc_id``, ``source`` and ``text``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the zero-based source
    index in code point order, nulls last. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed by weight among the other sources. Targets are met to the nearest
    word, so a source's last block and last draw may be partial.

    Null is treated as a regular source, a null or negative weight as 0, and null text as empty. Rows
    are deduplicated on all three columns; ids may otherwise be null or duplicated. Other columns
    are ignored, and empty input produces an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize_result(
        documents.select(_document_key(), word_count.alias("size")).distinct()
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = doc_sizes.withColumn("source_key", F.struct("document.source"))

    sources = _with_targets(
        _assign_source_weights(doc_sizes, weight), budget, max_epochs
    )
    enriched = materialize_result(
        salted_lookup(doc_sizes, sources, ["source_key"], "document").drop("source_key")
    )
    slots = _assign_slots(sources, block_words, shard_blocks, seed)
    # Force a sort-merge join: the optimizer underestimates the exploded slots and would broadcast them.
    pieces = _pack_blocks(enriched, block_words, seed).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    pieces = pieces.withColumn(
        "n_words", F.least("n_words", F.col("room") - F.col("offset"))
    )
    int_cols = [
        F.col(name).cast("int") for name in ("offset", "epoch", "first_word", "n_words")
    ]
    return MixPlan(
        enriched,
        pieces.filter(F.col("n_words") > 0).select(
            "shard", "slot", "document", *int_cols
        ),
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up the indexes
    and swaps each pair with probability 1/2, so it works for any size without a lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("version")).alias(
        "document"
    )


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _assign_source_weights(doc_sizes: DataFrame, weight: Column) -> DataFrame:
    source_sizes = materialize_result(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    source = F.col("source_key.source")
    with_sort_keys = source_sizes.withColumns(
        {"source": source, "is_null": source.isNull()}
    )
    return materialize_result(
        assign_ids(with_sort_keys, "source_no", ["is_null", "source"], 0).select(
            "source_key",
            "source_no",
            "source_size",
            F.greatest(weight.cast("double"), F.lit(0)).alias("weight"),
        )
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = next_scale


def _pack_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack randomly ordered documents into blocks, one row per piece. A large source spans many tasks."""
    sort_key = F.xxhash64(F.lit(seed), "document").alias("turn")
    non_empty = documents.filter(F.col("size") > 0).select(
        "source_no", "size", "document", "document.*", sort_key
    )
    source_window = BucketedWindow.over(
        non_empty, ["source_no"], ["turn", "doc_id", "version"]
    )
    start = F.col("end") - F.col("size")
    end = F.col("end")
    blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    exploded = (
        source_window.with_running_sum(end=F.col("size"))
        .rows()
        .withColumn("block", F.explode(blocks))
    )

    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return exploded.select(
        "source_no",
        "block",
        "document",
        (piece_start - block_start).alias("offset"),
        (piece_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - piece_start).alias("n_words"),
    )


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``source_no`` and ``block`` to each slot. ``room`` is the source's remaining target in words."""
    size = F.col("source_size")
    target = F.round("target").cast("long")
    n_blocks = _div(size + block_words - 1, block_words)
    n_full_blocks = _div(size, block_words)
    quota = _div(target, size) * n_blocks + _div(
        target % size + block_words - 1, block_words
    )
    quotas = sources.filter(target > 0).select(
        "source_no", "source_size", "target", quota.alias("quota")
    )

    epoch = _div("draw", n_blocks)
    index = F.col("draw") % n_blocks
    # A source's partial block stays last in every epoch, so the word offset follows from the draw number.
    permuted_index = permute_index(
        index, n_full_blocks, F.xxhash64(F.lit(seed), "source_no", epoch)
    )
    window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    return _assign_draws_to_shards(quotas, shard_blocks, seed).select(
        "shard",
        (F.row_number().over(window) - 1).alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        F.when(index < n_full_blocks, permuted_index).otherwise(index).alias("block"),
        (target - epoch * size - index * block_words).alias("room"),
    )


def _assign_draws_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per source and ``draw`` below its ``quota``, with the assigned ``shard``.

    Uses lottery sampling: there is one ticket per block and each slot draws one with replacement, so a
    shard's source counts are multinomial. Draws over a source's quota leave their slots empty, and any
    shortfall is backfilled in trailing shards. Both are on the order of the square root of the quotas.
    """
    n_slots, n_sources = quotas.agg(F.sum("quota"), F.count("*")).first()
    if not n_slots:
        return quotas.withColumns(
            {name: F.lit(0).cast("long") for name in ("shard", "draw")}
        )
    spark = quotas.sparkSession

    # Range-join tickets to sources on equal-width bins, so a large source does not become a hot key.
    bin_size = ceil(n_slots / (n_sources + 16 * get_shuffle_partitions(spark)))
    first_ticket = F.col("tickets") - F.col("quota")
    last_ticket = F.col("tickets") - 1
    ranges = (
        BucketedWindow.over(quotas, [], ["source_no"])
        .with_running_sum(tickets=F.col("quota"))
        .rows()
    )
    bins = ranges.withColumn(
        "page",
        F.explode(
            F.sequence(_div(first_ticket, bin_size), _div(last_ticket, bin_size))
        ),
    )
    ticket = F.pmod(F.xxhash64(F.lit(seed), "id"), n_slots)
    candidates = (
        spark.range(n_slots)
        .withColumn("page", _div(ticket, bin_size))
        .join(bins, "page")
    )
    counts = materialize_result(
        candidates.filter(ticket.between(first_ticket, last_ticket))
        .groupBy(*quotas.columns, _div("id", shard_blocks).alias("shard"))
        .count()
    )

    n_drawn, quota = F.col("so_far"), F.col("quota")
    running_counts = BucketedWindow.over(
        counts, ["source_no"], ["shard"]
    ).with_running_sum(so_far=F.col("count"))
    draws = running_counts.rows().withColumn(
        "draw", F.explode(F.sequence(n_drawn - F.col("count"), n_drawn - 1))
    )

    totals = counts.groupBy("source_no").agg(F.sum("count").alias("so_far"))
    under_quota = (
        quotas.join(totals, "source_no", "left")
        .fillna(0, "so_far")
        .filter(n_drawn < quota)
    )
    missing_draws = materialize_result(
        under_quota.withColumn("draw", F.explode(F.sequence(n_drawn, quota - 1)))
    )
    backfill_shard = F.pmod(
        F.xxhash64("source_no", "draw"), missing_draws.count() // shard_blocks + 1
    )
    backfill_draws = missing_draws.withColumn(
        "shard", ceil(n_slots / shard_blocks) + backfill_shard
    )
    return (
        draws.filter(F.col("draw") < quota)
        .select(backfill_draws.columns)
        .union(backfill_draws)
    )
