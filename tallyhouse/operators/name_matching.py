"""Fuzzy-match misspelt bank names against the bank master without a cross join.

Uses symmetric delete matching: names within two edits share a variant formed by deleting up to two
characters from each, and the deletion positions give the edit distance. These variants are the join keys.
Among banks with the same variant and positions only the smallest id can be selected, so the number of
candidates per key is bounded regardless of how similar the master names are.

The number of variants is quadratic in name length, so names far exceeding the ledger's column width use
blocking keys instead. Two edits affect at most two blocks; the others appear unchanged in the misspelling,
shifted by at most two positions. Neither strategy misses a match.

Both strategies generate hundreds of keys per name, and most master keys match no misspelling. Those are
filtered out as they are generated, and the remaining rows are repartitioned according to their count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_upper
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import Scratch, materialize

MOST_EDITS = 2

# Misspellings longer than this are matched using blocking keys.
LONG_NAME = 40

# With this many blocks a key covers 7/8 of the name, far more than a common token such as "BANK".
BLOCKS = 16

# Approximate maximum number of keys to group and sort per task.
KEYS_PER_TASK = 1_000_000

# Maximum number of 64-bit rows in the Bloom filter built from the misspellings' keys.
FILTER_ROWS = 2**19

# Possible length changes of the first and second edited blocks.
_GROWTHS = [
    deltas
    for deltas in product(range(-MOST_EDITS, MOST_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MOST_EDITS
]


def suggest_banks(payments: DataFrame, banks: DataFrame) -> DataFrame:
    """Suggest the closest known bank for each payment bank name missing from the master.

    Padding and ASCII case are ignored. Ties go to the smaller ``bank_id``, and the
    suggestion is null if no bank is within two edits.
    """
    unmatched = materialize(
        payments.filter(F.col("tran_to_bank").isNotNull())
        .groupBy("tran_to_bank")
        .agg(F.count("*").alias("n_payments"))
        .join(banks, F.col("tran_to_bank") == F.col("bank_name"), "left_anti")
        .withColumn("spelling", ascii_upper(F.trim("tran_to_bank")))
    )
    master_names = (
        banks.filter(F.col("bank_name").isNotNull())
        .groupBy(ascii_upper(F.trim("bank_name")).alias("listed"))
        .agg(F.min("bank_id").alias("bank_id"))
    )
    query_names = unmatched.select("spelling").distinct()
    best_matches = (
        candidates_by_deletion(query_names, master_names)
        .unionByName(_candidates_by_block(query_names, master_names))
        .filter(F.col("distance").between(0, MOST_EDITS))
        .groupBy("spelling")
        .agg(F.min(F.struct("distance", "bank_id")).alias("nearest"))
        .select("spelling", "nearest.*")
        .join(banks.select("bank_id", "bank_name"), "bank_id")
    )
    return unmatched.join(best_matches, "spelling", "left").select(
        "tran_to_bank", "n_payments", "bank_id", "bank_name", "distance"
    )


def candidates_by_deletion(
    query_names: DataFrame, master_names: DataFrame
) -> DataFrame:
    """Return each candidate ``bank_id`` and ``distance`` per ``spelling`` of up to ``LONG_NAME`` characters."""
    query_variants, master_variants = _copartition_by_key(
        _generate_deletion_variants(
            query_names.filter(F.length("spelling") <= LONG_NAME), "spelling"
        ),
        _generate_deletion_variants(
            master_names.filter(F.length("listed") <= LONG_NAME + MOST_EDITS), "listed"
        ).drop("listed"),
        "rest",
    )
    grouped = master_variants.groupBy(
        "rest",
        F.col("first").alias("their_first"),
        F.col("second").alias("their_second"),
    )
    candidates = grouped.agg(F.min("bank_id").alias("bank_id"))
    # Deletions at the same position on both sides count as one substitution.
    positions = [
        F.col(name) for name in ("first", "second", "their_first", "their_second")
    ]
    n_deleted = sum(position.isNotNull().cast("int") for position in positions)
    position_matches = [
        F.when(left == right, 1).otherwise(0)
        for left, right in product(positions[:2], positions[2:])
    ]
    distance = n_deleted - F.greatest(
        position_matches[0] + position_matches[3],
        position_matches[1] + position_matches[2],
    )
    # Force a sort-merge join: keys compress so well that the optimizer would underestimate and broadcast them.
    return candidates.join(query_variants.hint("merge"), "rest").select(
        "spelling", "bank_id", distance.alias("distance")
    )


def _copartition_by_key(
    query_df: DataFrame, master_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Prefilter ``master_df`` by the keys in ``query_df``, then co-partition both with bounded partition sizes."""
    spark = query_df.sparkSession
    scratch = Scratch(spark)
    query_df, n_query_rows = scratch.keep_measured(query_df, F.count("*"))
    if not n_query_rows:
        return query_df.limit(0), master_df.limit(0)
    master_df, n_master_rows = scratch.keep_measured(
        _apply_bloom_filter(master_df, query_df, key), F.count("*")
    )
    n_partitions = max(
        get_shuffle_partitions(spark),
        ceil((n_query_rows + n_master_rows) / KEYS_PER_TASK),
    )
    return query_df.repartition(n_partitions, key), master_df.repartition(
        n_partitions, key
    )


def _apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose key may be in ``build_df``.

    Each build key sets three bits in one row of a Bloom filter. The filter stays small enough to
    broadcast regardless of the key count: more keys only increase the false positive rate.
    """
    key_hash = F.xxhash64(key)
    slot = F.pmod(key_hash, F.lit(FILTER_ROWS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63) for shift in (40, 48, 56)
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = build_df.groupBy(slot.alias("slot")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (F.col("slot") == slot) & (F.col("bits").bitwiseAND(mask) == mask)
    return probe_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _repartition_names(names: DataFrame, column: str) -> DataFrame:
    """Repartition names to parallelize key generation."""
    # Use a hash: after a groupBy on the name, Spark drops a repartition on that same column and
    # coalesces the small result into one task.
    return names.repartition(
        get_shuffle_partitions(names.sparkSession), F.xxhash64(column)
    )


def _generate_deletion_variants(names: DataFrame, column: str) -> DataFrame:
    """Generate each variant (``rest``) with up to two deletions, and their positions in it (null if unused)."""
    name = F.col(column)
    first = F.col("first")
    second = F.col("second")
    end = F.length(name)
    # A deletion at position ``end`` is a no-op.
    variant = F.concat(
        F.left(name, first),
        F.substring(name, first + 2, second - first - 1),
        F.substring(name, second + 2, end),
    )
    return (
        _repartition_names(names, column)
        .withColumn("first", F.explode(F.sequence(F.lit(0), end)))
        .withColumn("second", F.explode(F.sequence(F.least(first + 1, end), end)))
        .withColumns(
            {
                "rest": variant,
                "first": F.when(first < end, first),
                "second": F.when(second < end, second - 1),
            }
        )
    )


def _candidates_by_block(query_names: DataFrame, master_names: DataFrame) -> DataFrame:
    query_keys, master_keys = _copartition_by_key(
        _generate_blocking_keys(
            query_names.filter(F.length("spelling") > LONG_NAME), "spelling", _GROWTHS
        ),
        _generate_blocking_keys(
            master_names.filter(F.length("listed") > LONG_NAME - MOST_EDITS),
            "listed",
            [(0, 0)],
        ),
        "key",
    )
    pairs = master_keys.join(query_keys.hint("merge"), "key").drop("key").distinct()
    return pairs.select(
        "spelling",
        "bank_id",
        F.levenshtein("spelling", "listed", MOST_EDITS).alias("distance"),
    )


def _generate_blocking_keys(
    names: DataFrame, column: str, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate one blocking ``key`` per name, pair of excluded blocks and pair of length changes."""
    name = F.col(column)
    first = F.col("first")
    second = F.col("second")
    middle_shift = F.col("growth")[0]
    tail_shift = middle_shift + F.col("growth")[1]
    length = F.length(name) - tail_shift

    def slice_blocks(start: Column, stop: Column, shift: Column) -> Column:
        begin, end = ((block * length / BLOCKS).cast("int") for block in (start, stop))
        return F.substring(name, begin + shift + 1, end - begin)

    key = F.xxhash64(
        length,
        first,
        second,
        slice_blocks(F.lit(0), first, F.lit(0)),
        slice_blocks(first + 1, second, middle_shift),
        slice_blocks(second + 1, F.lit(BLOCKS), tail_shift),
    )
    return (
        _repartition_names(names, column)
        .withColumn(
            "growth", F.explode(F.lit([list(deltas) for deltas in length_deltas]))
        )
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 2))))
        .withColumn("second", F.explode(F.sequence(first + 1, F.lit(BLOCKS - 1))))
        .select(*names.columns, key.alias("key"))
    )
