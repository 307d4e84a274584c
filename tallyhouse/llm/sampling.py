"""Draw a bounded sample of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.steps import salted_lookup


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int, balanced: bool
) -> DataFrame:
    """Sample up to ``sample_size`` documents, each with its ``label`` and a pseudorandom sort key, ``turn``.

    ``labels`` has ``doc_id`` and ``label``. Ids are sampled first and broadcast, so only the sampled
    texts are shuffled. If ``balanced``, classes get roughly equal shares, limited by their row counts.

    Rows with a null id or label are skipped. Ids are deduplicated by taking the minimum label and
    text. Sampling is based on a hash of the id, so it is deterministic across runs.
    """
    labelled_ids = (
        labels.dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("turn", F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
    )
    priority = F.col("turn").cast("double")
    if balanced:
        labelled_ids = salted_lookup(
            labelled_ids, labelled_ids.groupBy("label").count(), ["label"], "doc_id"
        )
        priority *= F.col("count")
    sampled_ids = (
        labelled_ids.orderBy(priority, "doc_id")
        .limit(sample_size)
        .select("doc_id", "label", "turn")
    )

    content = F.struct(*[name for name in documents.columns if name != "doc_id"])
    return (
        documents.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label", "turn")
        .agg(F.min(content).alias("content"))
        .select("label", "turn", "content.*")
    )
