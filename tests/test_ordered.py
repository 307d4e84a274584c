"""Test that BucketedWindow matches a standard window while splitting skewed partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import BucketedWindow, assign_ids
from tests.support import assert_results_equal, settings, values


def make_skewed_dataframe(spark, n_rows):
    """Build a DataFrame with half its rows on one hot key, a quarter on a null key, and few distinct timestamps."""
    return spark.range(n_rows, numPartitions=3).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN concat('é\"', id % 50) END AS key",
        "CASE WHEN id % 11 > 0 THEN TIMESTAMP_NTZ '2017-10-15 00:00:00' "
        "+ make_dt_interval(0, 0, 0, id % 3 / 1000000) END AS at",
        "CASE WHEN id % 97 = 5 THEN 12345678901234567890123456789.01 + id END AS rare",
    )


@pytest.mark.parametrize("n_rows", [0, 1, 19, 20, 41, 5000])
def test_all_functions_match_standard_window(spark, n_rows):
    df = make_skewed_dataframe(spark, n_rows)
    actual_df = (
        BucketedWindow.over(df, ["key"], ["at", "id"])
        .with_previous("previous")
        .with_running_sum(number=F.lit(1), so_far=F.col("rare"))
        .with_running_max(peak=F.col("rare"))
        .with_last_known(latest=F.col("rare"))
        .rows()
        .withColumn("previous", F.col("previous.id"))
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    expected_df = df.withColumns(
        {
            "previous": F.lag("id").over(window),
            "number": F.count("*").over(window),
            "so_far": F.sum("rare").over(window),
            "peak": F.max("rare").over(window),
            "latest": F.last("rare", ignorenulls=True).over(window),
        }
    )
    assert_results_equal(actual_df, expected_df.toArrow())


def test_hot_key_is_split_even_with_tied_timestamps(spark):
    window = BucketedWindow.over(
        make_skewed_dataframe(spark, 40_000), ["key"], ["at", "id"]
    )
    max_bucket_size = (
        window.sliced.groupBy("_slice", "key").count().agg(F.max("count")).first()[0]
    )
    assert max_bucket_size < 40_000 / 12


def test_small_groups_are_not_split(spark):
    df = spark.range(40_000).selectExpr("id", "id % 999 AS key")
    assert not BucketedWindow.over(df, ["key"], ["id"]).cuts


@pytest.mark.parametrize(("input_tasks", "shuffle_tasks"), [(1, 1), (7, 3), (2, 100)])
def test_ids_are_consecutive_regardless_of_partitioning(
    spark, input_tasks, shuffle_tasks
):
    df = (
        spark.range(3000)
        .select((F.col("id") * F.col("id")).alias("key"))
        .repartition(input_tasks)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": shuffle_tasks}):
        rows_with_ids = values(assign_ids(df, "new_id", ["key"], 301))
    assert rows_with_ids == [(n * n, 301 + n) for n in range(3000)]
