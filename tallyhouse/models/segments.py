"""Cluster payers into behavioural segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import log_amount
from tallyhouse.operators.settlement import has_status
from tallyhouse.session import run_parallel_jobs
from tallyhouse.sources.scratch import materialize

# A standard deviation below this is floating-point error, so the feature is treated as constant.
_ZERO_SPREAD_TOLERANCE = 1e-9


def build_payer_profiles(payments: DataFrame) -> DataFrame:
    """Compute each payer's payment count, distinct payee count, mean log amount and failure rate."""
    return (
        payments.dropna(subset=["tran_from_account", "tran_amount"])
        .groupBy(F.col("tran_from_account").alias("account_no"))
        .agg(
            F.count("*").alias("n_payments"),
            F.count_distinct("tran_to_account").alias("n_payees"),
            F.avg(log_amount()).alias("log_amount"),
            (F.count_if(has_status("F")) / F.count("*")).alias("failed_share"),
        )
    )


def segment_payers(
    payments: DataFrame, n_segments: int = 5, n_init: int = 3
) -> DataFrame:
    """Return payer profiles with a ``segment`` from the lowest-cost of ``n_init`` seeded k-means fits."""
    profiles = materialize(build_payer_profiles(payments))
    features = [
        F.log("n_payments"),
        F.log1p("n_payees"),
        F.col("log_amount"),
        F.col("failed_share"),
    ]
    feature_stats = profiles.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if (stddev or 0) > _ZERO_SPREAD_TOLERANCE
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    models = run_parallel_jobs(payments.sparkSession, fit, range(n_init))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
