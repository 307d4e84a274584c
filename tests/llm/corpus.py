"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import SCHEMAS, WORD_PATTERN

BLANK_TEXTS = [None, "", " \t\r\n"]

# Column names that the operators use internally and that may also appear in the input.
CONFLICTING_COLUMN_NAMES = """
    size weight count source_no document block region side elements digest first n_shingles component_id
    n_rows label turn score categories n_tokens findings matches place start end kind item_id _salt _slice
""".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DOCUMENT_COLUMN_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]


def split_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").translate(_ASCII_LOWERCASE_MAP))


def generate_text(rng: random.Random, n_words: int, alphabet: str = "aeinorst") -> str:
    """Generate ``n_words`` random space-separated words from ``alphabet``."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = generate_text(rng, 1, "xyzq")
    return " ".join(words)


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    schema = pa.schema(
        zip(["doc_id", "text", "lang", "source", "n_chars"], _DOCUMENT_COLUMN_TYPES)
    )
    padded_rows = [
        [*row, None, None][:4] + [None if row[1] is None else len(row[1])]
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in padded_rows], schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a two-partition DataFrame from ``make_document_table``, adding columns with conflicting names."""
    df = spark.createDataFrame(
        make_document_table(rows), SCHEMAS["documents"]
    ).repartition(2)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def apply_to_texts(spark: SparkSession, texts: Sequence[str | None], column_fn) -> list:
    """Apply a column function to each text and return the results in input order."""
    result = documents(spark, enumerate(texts)).select("doc_id", column_fn("text"))
    return [value for _, value in sorted(result.collect(), key=lambda row: row[0])]
