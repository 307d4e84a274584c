"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) for perplexity scoring.

Training counts every n-gram of every text, without pruning. A first pass builds the vocabulary and
assigns word ids. A single job then runs three shuffles, from trigrams down to unigrams. Each reducer
writes its model shard and emits the statistics the next lower order needs: continuation counts (how
many distinct words precede an n-gram) and context counts (how often words follow it).

Each shuffle is keyed by the full n-gram and pre-aggregated on the map side, so frequent words and bigrams
cause no skew. Scoring needs no shuffle because workers memory-map the shards. If the model is too large
for that, the texts' n-grams are shuffled to the shards instead, which produces the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from posixpath import basename
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhouse.llm.arrays import RaggedArray, chunk_slices, word_hashes
from tallyhouse.llm.hash_arrays import (
    BUNDLES,
    HashCounts,
    ShufflePlan,
    ShardedHashTable,
    Shard,
    distinct,
    shard_path,
)
from tallyhouse.llm.sharded_lookup import StoredTable, Tables, map_with_lookups
from tallyhouse.llm.steps import (
    Workspace,
    materialize_result,
    prepare_workers,
    make_text_udf,
)
from tallyhouse.sources.filesystem import FileSystem

# Approximate bytes of input text per shard. Each shard is aggregated in a single task's memory.
SHARD_BYTES = 8 << 20

# Per-executor disk and page cache budget for a memory-mapped model.
MAX_MAPPED_BYTES = 32 << 30

_VOCABULARY, _UNIGRAMS, _BIGRAMS, _TRIGRAMS = _TABLES = (
    "vocabulary",
    "unigrams",
    "bigrams",
    "trigrams",
)
_N_VALUES = {_VOCABULARY: 2, _UNIGRAMS: 5, _BIGRAMS: 5, _TRIGRAMS: 1}
_CHUNK_BYTES = 4 << 20

# The boundary token (hash and id 0) marks the end of a text and pads its start twice.
_BOUNDARY = 0
_UNKNOWN = (1 << 63) - 1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "train_tokens": "long",
    "unigram_log10": "double",
    "log10": "double",
    "perplexity": "double",
}
_SCORES_TYPE = f"struct<{', '.join(map(': '.join, _SCORE_FIELDS.items()))}>"


@dataclass(frozen=True)
class KneserNeyModel:
    """A model stored in ``folder``, with ``2 ** shard_bits`` shard files per table.

    If ``is_mapped`` is set, every worker memory-maps the whole model. A folder on a shared mount is mapped
    in place. For any other storage, or with ``fetch``, each executor downloads its own copy once. Downloads
    share a directory, so table names are prefixed with the model's unique ``name``.
    """

    folder: str
    name: str
    shard_bits: int
    fetch: bool = False
    is_mapped: bool = False

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        shard_bytes: int = SHARD_BYTES,
        most_mapped_bytes: int = MAX_MAPPED_BYTES,
    ) -> KneserNeyModel:
        """Train on the ``text`` column and write the model to a new ``folder`` (scratch space by default).

        Tokens are ASCII-lowercased words followed by an end token. Null text is treated as empty, duplicate
        rows count each time, and other columns are ignored. With no rows, every text has probability 1.
        ``most_mapped_bytes`` caps the model data distributed to each executor and does not affect the counts.
        """
        spark = documents.sparkSession
        folder = folder or Workspace(spark).path
        fs = FileSystem(spark, folder)
        if fs.names(folder):
            raise FileExistsError(folder)
        texts = documents.select("text")
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shard_bits = max(
            n_bytes // shard_bytes, spark.sparkContext.defaultParallelism
        ).bit_length()
        model = cls(fs.qualify(folder), uuid4().hex, shard_bits)
        for table in _TABLES:
            fs.make_folder(model._url(table))

        prepare_workers(spark)
        builder = _NgramTableBuilder(model, ShufflePlan.to_shards(shard_bits))
        builder.count_words(texts)
        if n_bytes <= most_mapped_bytes and model._offer(
            spark, [_VOCABULARY], most_mapped_bytes
        ):
            builder.count_ngrams(texts)
        else:
            builder.count_ngrams_by_excerpts(texts)
        return replace(model, is_mapped=model._offer(spark, _TABLES, most_mapped_bytes))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        fetch: bool = False,
        most_mapped_bytes: int = MAX_MAPPED_BYTES,
    ) -> KneserNeyModel:
        """Load a fully trained model. Its folder may have been moved since training."""
        fs = FileSystem(spark, folder)
        shard_counts = [
            len(fs.glob(f"{folder}/*-{table}/*.arrow")) for table in _TABLES
        ]
        if not 0 < min(shard_counts) == max(shard_counts):
            raise FileNotFoundError(f"no complete model in {folder}")
        name = basename(fs.glob(f"{folder}/*-{_VOCABULARY}")[0]).removesuffix(
            f"-{_VOCABULARY}"
        )
        model = cls(fs.qualify(folder), name, shard_counts[0].bit_length() - 1, fetch)
        return replace(model, is_mapped=model._offer(spark, _TABLES, most_mapped_bytes))

    def score(self, text: Column | str) -> Column:
        """Return a struct with the text's total ``log10`` probability and per-token ``perplexity``.

        The struct also holds ``n_tokens``, the in-vocabulary count ``n_known``, the corpus size ``train_tokens``
        and ``unigram_log10``, an add-one smoothed unigram baseline. All out-of-vocabulary words share
        one extra vocabulary entry. Null text is treated as empty, so it has one token.
        """
        if not self.is_mapped:
            raise ValueError(
                f"the model in {self.folder} is too large for a worker to map; use with_scores"
            )
        scorer_cache: list[_Scorer] = []

        def score_batch(texts: pa.Array) -> pa.Array:
            if not scorer_cache:
                scorer_cache.append(
                    _Scorer({table: self._open(table) for table in _TABLES})
                )
            return scorer_cache[0].scores(texts)

        return make_text_udf(score_batch, _SCORES_TYPE, _CHUNK_BYTES)(text)

    def with_scores(self, documents: DataFrame, column: str = "scores") -> DataFrame:
        """Add the ``score`` of each row's ``text`` as ``column``. Supports models of any size."""
        if self.is_mapped:
            return documents.withColumn(column, self.score("text"))

        def score_rows(rows: pa.StructArray, tables: Tables) -> pa.Table:
            return pa.table(
                {"row": rows, "scores": _Scorer(tables).scores(rows.field("text"))}
            )

        # The rows round-trip through Parquet, which makes every field nullable.
        schema = (
            StructType()
            .add("row", documents.schema.toNullable())
            .add("scores", DataType.fromDDL(_SCORES_TYPE))
        )
        lookup_rounds = [
            self._stored(_VOCABULARY),
            self._stored(_UNIGRAMS, _BIGRAMS, _TRIGRAMS),
        ]
        with Workspace(documents.sparkSession) as workspace:
            scored = map_with_lookups(
                documents, score_rows, schema, lookup_rounds, workspace
            )
            return materialize_result(
                scored.select(
                    F.inline(F.array(F.col("row").withField(column, F.col("scores"))))
                )
            )

    def _url(self, table: str) -> str:
        return f"{self.folder}/{self.name}-{table}"

    def _stored(self, *tables: str) -> dict[str, StoredTable]:
        return {
            table: StoredTable(self._url(table), self.shard_bits, _N_VALUES[table])
            for table in tables
        }

    def _is_mounted(self) -> bool:
        return self.folder.startswith("file:") and not self.fetch

    def _offer(
        self, spark: SparkSession, tables: Sequence[str], max_bytes: int
    ) -> bool:
        """Make the tables available for workers to memory-map, or return False if they exceed ``max_bytes``."""
        fs = FileSystem(spark, self.folder)
        urls = list(map(self._url, tables))
        if sum(map(fs.folder_size, urls)) > max_bytes:
            return False
        if not self._is_mounted():
            for url in urls:
                spark.sparkContext.addFile(url, recursive=True)
        return True

    def _open(self, table: str) -> ShardedHashTable:
        url = self._url(table)
        local_path = (
            url.removeprefix("file:")
            if self._is_mounted()
            else SparkFiles.get(basename(url))
        )
        return ShardedHashTable(local_path, self.shard_bits, _N_VALUES[table])


@dataclass(frozen=True)
class _NgramTableBuilder:
    """Runs the Spark jobs that write a model's tables."""

    model: KneserNeyModel
    delivery: ShufflePlan

    def count_words(self, texts: DataFrame) -> None:
        """Count words and write the vocabulary table."""

        def map_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tokens in _iter_token_chunks(batches):
                yield from self.delivery.bundled(
                    HashCounts.summed([tokens.values])
                ).to_batches()

        _run_reducers(
            self.delivery.reduce(
                texts.mapInArrow(map_words, BUNDLES), 1, 1, self._store_vocabulary
            )
        )

    def count_ngrams(self, texts: DataFrame) -> None:
        """Write the n-gram tables, memory-mapping the vocabulary on every worker."""

        def map_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = {_VOCABULARY: self.model._open(_VOCABULARY)}
            for tokens in _iter_token_chunks(batches):
                yield from self._trigrams(tokens, tables).to_batches()

        self._store_ngrams(texts.mapInArrow(map_trigrams, BUNDLES))

    def count_ngrams_by_excerpts(self, texts: DataFrame) -> None:
        """Write the n-gram tables, resolving each chunk's word ids with a sharded vocabulary lookup."""

        def map_trigrams(rows: pa.StructArray, tables: Tables) -> pa.Table:
            return self._trigrams(_tokenize(rows.field("text")), tables)

        lookup_rounds = [self.model._stored(_VOCABULARY)]
        with Workspace(texts.sparkSession) as workspace:
            self._store_ngrams(
                map_with_lookups(
                    texts, map_trigrams, BUNDLES, lookup_rounds, workspace, _CHUNK_BYTES
                )
            )

    def _trigrams(self, tokens: RaggedArray, tables: Tables) -> pa.Table:
        unique_indices, inverse = distinct(tokens.values)
        last = tables[_VOCABULARY].look_up(tokens.values[unique_indices])[:, 1][inverse]
        middle = _lag_values(last, tokens, _BOUNDARY)
        return self.delivery.bundled(
            HashCounts.summed([_lag_values(middle, tokens, _BOUNDARY), middle, last])
        )

    def _store_ngrams(self, trigrams: DataFrame) -> None:
        bigrams = self.delivery.reduce(trigrams, 3, 1, self._store_trigrams)
        unigrams = self.delivery.reduce(bigrams, 2, 5, self._store_bigrams)
        _run_reducers(self.delivery.reduce(unigrams, 1, 5, self._store_unigrams))

    def _store_vocabulary(self, shard: int, aggregated: HashCounts) -> None:
        """Write a vocabulary shard. Ids interleave across shards, frequent words first, so they compress well."""
        hashes, (words,), (counts,) = aggregated
        ids = np.empty(len(words), np.int64)
        ids[np.argsort(counts, kind="stable")[::-1]] = (
            np.arange(len(words)) << self.model.shard_bits
        )
        self._write(
            _VOCABULARY,
            shard,
            hashes,
            [counts, np.where(words == _BOUNDARY, _BOUNDARY, ids + shard + 1)],
        )

    def _store_trigrams(self, shard: int, aggregated: HashCounts) -> HashCounts:
        hashes, (first, middle, last), (counts,) = aggregated
        self._write(_TRIGRAMS, shard, hashes, [counts])

        # Within a text, a bigram's context total equals its occurrence count, so it can be summed from the
        # trigrams that end with it. Trigrams that start with it only need to be emitted if their count exceeds 1.
        is_text_start = middle == _BOUNDARY
        emit_indices = np.flatnonzero(is_text_start | (counts > 1))
        suffix_stats = _suffix_stats(counts * (last != _BOUNDARY))
        context_stats = _context_stats(
            counts[emit_indices], (counts * is_text_start)[emit_indices]
        )
        keys = _concat_pairwise(
            [middle, last], [first[emit_indices], middle[emit_indices]]
        )
        return HashCounts.summed(keys, _concat_pairwise(suffix_stats, context_stats))

    def _store_bigrams(self, shard: int, aggregated: HashCounts) -> HashCounts:
        hashes, keys, stats = aggregated
        self._write(_BIGRAMS, shard, hashes, stats)

        first, last, counts = (column[stats[0] > 0] for column in (*keys, stats[0]))
        unigram_stats = _concat_pairwise(
            _suffix_stats(np.zeros_like(counts)), _context_stats(counts, counts)
        )
        return HashCounts.summed([np.append(last, first)], unigram_stats)

    def _store_unigrams(self, shard: int, aggregated: HashCounts) -> None:
        self._write(_UNIGRAMS, shard, aggregated.hashes, aggregated.amounts)

    def _write(
        self, table: str, shard: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write a shard, summarizing the counts in ``values[0]`` by their sum and counts-of-counts (1 to 5+)."""
        counts = values[0].astype(np.int64)
        summary = np.append(
            counts.sum(), np.bincount(np.minimum(counts, 5), minlength=6)[1:]
        )
        tail_dtype = np.uint64 if table == _VOCABULARY else np.uint32
        path = shard_path(self.model._url(table), shard)
        Shard.build(hashes, values, summary, self.model.shard_bits, tail_dtype).write(
            path
        )


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = np.array(counts_of_counts, np.float64)
    if n.all():
        levels = np.arange(1, 4)
        estimates = levels - (levels + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return estimates
    return np.array(_FALLBACK_DISCOUNTS)


class _Scorer:
    """Scores texts on a worker, using either memory-mapped tables or sharded lookup results."""

    def __init__(self, tables: Tables):
        self._vocabulary, self._unigrams, self._bigrams, self._trigrams = (
            tables[name] for name in _TABLES
        )
        boundary = np.array([_BOUNDARY])
        self._opening_word = self._unigrams.look_up(boundary)
        self._opening_pair = self._bigrams.look_up(boundary, boundary)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Compute the struct described in ``KneserNeyModel.score`` for each text."""
        tokens = _tokenize(texts)
        unique_indices, inverse = distinct(tokens.values)
        frequencies, ids = (
            self._vocabulary.look_up(tokens.values[unique_indices]).astype(np.int64).T
        )
        ids[frequencies == 0] = _UNKNOWN
        n_train_tokens = self._vocabulary.summary[0]
        vocab_size = self._vocabulary.summary[1:].sum() + 1

        unigrams = self._unigrams.look_up(ids)
        total, n1, n2, *n3_plus = self._unigrams.summary
        empty_context = np.array([[0, total, total - n1, n2, sum(n3_plus)]])
        probs = _interpolate(
            unigrams[:, 0], empty_context, self._unigrams, 1 / vocab_size
        )[inverse]

        last = ids[inverse]
        middle = _lag_values(last, tokens, _BOUNDARY)
        bigrams = self._bigrams.look_up(middle, last)
        contexts = _lag_values(
            unigrams.take(inverse, axis=0), tokens, self._opening_word
        )
        probs = _interpolate(bigrams[:, 0], contexts, self._bigrams, probs)

        trigrams = self._trigrams.look_up(
            _lag_values(middle, tokens, _BOUNDARY), middle, last
        )
        contexts = _lag_values(bigrams, tokens, self._opening_pair)
        log10 = tokens.sums(
            np.log10(_interpolate(trigrams[:, 0], contexts, self._trigrams, probs))
        )

        columns = [
            tokens.sizes,
            tokens.sums((frequencies > 0)[inverse], np.int64),
            np.full(len(texts), n_train_tokens),
            tokens.sums(
                np.log10((frequencies + 1) / (n_train_tokens + vocab_size))[inverse]
            ),
            log10,
            10 ** (-log10 / tokens.sizes),
        ]
        return pa.StructArray.from_arrays(columns, list(_SCORE_FIELDS))


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    table: ShardedHashTable,
    backoff: np.ndarray,
) -> np.ndarray:
    """Discount each count and redistribute its context's discounted mass by the ``backoff`` probabilities."""
    discounts = estimate_discounts(table.summary[1:5])
    _, total, repeated_total, n2, n3_plus = contexts.T
    backoff_mass = (
        discounts[0] * (total - repeated_total)
        + discounts[1] * n2
        + discounts[2] * n3_plus
    )
    discounted_counts = counts - np.append(0, discounts).take(np.minimum(counts, 3))
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * backoff) / np.maximum(total, 1),
        backoff,
    )


def _suffix_stats(total: np.ndarray) -> list[np.ndarray]:
    """Return each distinct n-gram's contribution to the statistics of its suffix.

    Unigrams and bigrams have five statistics. The first is the continuation count, the number of distinct
    preceding words. The rest describe the n-grams that extend it: their total count, the part of that
    total from counts above 1, the number with count 2, and the number with count 3+.
    """
    zeros = np.zeros(len(total), np.uint8)
    return [zeros + 1, total, zeros, zeros, zeros]


def _context_stats(counts: np.ndarray, total: np.ndarray) -> list[np.ndarray]:
    """Return each distinct n-gram's contribution to the statistics of its context."""
    return [
        np.zeros(len(counts), np.uint8),
        total,
        counts * (counts > 1),
        counts == 2,
        counts > 2,
    ]


def _concat_pairwise(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.concatenate(pair) for pair in zip(left, right, strict=True)]


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = word_hashes(texts)
    return RaggedArray(
        np.insert(words.values, words.bounds[1:], _BOUNDARY),
        words.bounds + np.arange(len(texts) + 1),
    )


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[RaggedArray]:
    for batch in batches:
        yield from (
            _tokenize(batch["text"][chunk])
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES)
        )


def _lag_values(
    values: np.ndarray, tokens: RaggedArray, fill_value: np.ndarray | int
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a text."""
    shifted = np.roll(values, 1, axis=0)
    shifted[tokens.bounds[:-1]] = fill_value
    return shifted


def _run_reducers(reduced: DataFrame) -> None:
    """Force evaluation of reducers that emit no rows but write shards as a side effect."""
    with Workspace(reduced.sparkSession) as workspace:
        workspace.keep(reduced)
