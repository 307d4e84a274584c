"""Count the tokens in a corpus and the tokens retained at each context limit.

Documents are counted by exact token length. The histogram is tiny, since n distinct lengths
require at least n * (n - 1) / 2 tokens, and all downstream statistics are computed from its
suffix sums without rescanning the text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import materialize_result, make_text_udf
from tallyhouse.operators.ordered import BucketedWindow

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE vocabularies stored as merge ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's built-in pre-tokenizer overflows its stack on a million consecutive spaces.
_SAFE_LENGTH = 500_000

TokenCounter = Callable[[str], int]


def token_count(text: Column | str, vocabulary: str | None = None) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty.

    ``vocabulary`` is a ``.tiktoken``, ``.json`` or ``.model`` file and defaults to the byte-level
    vocabulary in ``TOKENIZER_DIR``. It is read on the driver and serialized with the tasks. Special
    tokens are never added, and any that appear in the input are encoded as ordinary text.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"a vocabulary's name must end in one of {', '.join(_LOADERS)}: {path}"
        )
    loader = _LOADERS[path.suffix]
    content = path.read_bytes()
    counter_cache = []

    def count_tokens(texts: pa.Array) -> pa.Array:
        if not counter_cache:
            counter_cache.append(loader(content))
        return pa.array(
            [counter_cache[0](text or "") for text in texts.to_pylist()], pa.int64()
        )

    return make_text_udf(count_tokens, "long")(text)


def length_histogram(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per distinct token length (``n_tokens``) of ``text``.

    - ``n_documents`` counts the documents of exactly that length.
    - ``documents_at_least`` and ``tokens_at_least`` count the documents of at least that length and
      their tokens. For the shortest length, these are the corpus totals.
    - ``truncated_tokens`` is the total token count if every document is truncated to that length.
    - ``share_at_most`` is the fraction of documents that fit without truncation.

    All rows are counted, including duplicates, and null text has length 0. Other columns are ignored.
    Empty input returns no rows.
    """
    lengths = documents.select(token_count("text", vocabulary).alias("n_tokens"))
    counts = materialize_result(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    length = F.col("n_tokens")
    n_documents = F.col("n_documents")
    total_documents, total_tokens = counts.agg(
        F.sum(n_documents), F.sum(length * n_documents)
    ).first()

    descending_window = BucketedWindow.over(
        counts.withColumn("_descending", -length), [], ["_descending"]
    )
    suffix_sums = descending_window.with_running_sum(
        documents_at_least=n_documents, tokens_at_least=length * n_documents
    ).rows()
    documents_at_least = F.col("documents_at_least")
    return suffix_sums.select(
        "n_tokens",
        "n_documents",
        "documents_at_least",
        "tokens_at_least",
        (
            (total_tokens or 0) - F.col("tokens_at_least") + length * documents_at_least
        ).alias("truncated_tokens"),
        (1 - (documents_at_least - n_documents) / (total_documents or 1)).alias(
            "share_at_most"
        ),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``tokens_kept``, ``tokens_lost`` and ``documents_cut`` for each ``context_limit``.

    All three derive from the suffix sums at the first length above the limit. An empty histogram
    returns no rows.
    """
    limit = F.col("context_limit")
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )

    def get_total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    tokens_lost = get_total_above_limit(
        "tokens_at_least"
    ) - limit * get_total_above_limit("documents_at_least")
    return with_limits.groupBy(limit).agg(
        (F.max("tokens_at_least") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
        get_total_above_limit("documents_at_least").alias("documents_cut"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering that fraction of documents."""
    total_documents = histogram.agg(F.max("documents_at_least")).first()[0] or 0
    decimal_probabilities = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13,12)>"
    )
    cumulative_count = (
        total_documents - F.col("documents_at_least") + F.col("n_documents")
    )
    return (
        histogram.withColumn("share", F.explode(decimal_probabilities))
        .filter(cumulative_count >= F.col("share") * total_documents)
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _load_tiktoken(content: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) <= _SAFE_LENGTH:
            return len(encoding.encode_ordinary(text))
        unsplit_encoding = tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        return sum(
            len(unsplit_encoding.encode_ordinary(piece[0]))
            for piece in regex.finditer(SPLIT_PATTERN, text)
        )

    return count_tokens


def _load_huggingface(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
