"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output and the input directory. All but the last
preserve the input schema. Every stage tolerates nulls, blank or very long texts, duplicate rows, extra
columns and empty input; see each stage's docstring for how it handles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import LeakSearch
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import NearDuplicateDetector
from tallyhouse.llm.personal_data import redact_documents
from tallyhouse.llm.queries import MIN_QUALITY, quality_score, rotating_weight
from tallyhouse.llm.steps import Workspace
from tallyhouse.llm.tables import read_corpus_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    Rows are scored independently, and null text is treated as empty. Without labels, all rows are kept.
    """
    return docs.filter(
        quality_score(docs, read_corpus_table(spark, sf_dir, "labels")) >= MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Rows with no id or no words never match as near-duplicates. Rows that share an id are deduplicated.
    """
    return NearDuplicateDetector().keep_one_of_each(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Rows are checked independently; null texts are kept."""
    return LeakSearch().clean(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and nulls stay null."""
    return redact_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document segment in a block, by shard, slot and offset.

    Rows with no words yield no segments, duplicate rows count once, and null is treated as its own source.
    """
    return mix_sources(docs, rotating_weight()).render(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's Parquet output is deleted once the next completes."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        workspace = Workspace(spark)
        docs = workspace.keep(stage(spark, docs, sf_dir))
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs
