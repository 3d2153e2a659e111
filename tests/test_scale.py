"""Tests that the helpers for large and skewed tables change data distribution without changing results."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formwide.scale import small
from formwide.scale.ordering import OrderedGroups, top_n_per_group
from formwide.scale.scratch import (
    discarding_scratch,
    materialize,
    get_checkpoint_folder,
)
from formwide.scale.skew import lookup_join, many_to_many_join
from formwide.scale.threads import map_concurrently
from formwide.sources import files
from tests.support import rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(2)
    keys = rng.choices([7, None, *range(40)], [60, 20, *[1] * 40], k=600)
    records = [
        (key, row_id, rng.choice([None, "a", "b"])) for row_id, key in enumerate(keys)
    ]
    rng.shuffle(records)
    return small.create_local_df(spark, records, "key int, id bigint, text string")


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, large, how):
    lookup_df = spark.range(5, 30).selectExpr("id AS key", "id * 2 AS doubled")
    assert rows(lookup_join(skewed, lookup_df, ["key"], "id", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, large):
    hot_key_df = spark.range(3_000).withColumn("key", F.col("id") - F.col("id"))
    assert (
        largest_partition_fraction(
            lookup_join(hot_key_df, spark.range(9).toDF("key"), ["key"], "id")
        )
        < 0.45
    )


def test_many_to_many_join_spreads_hot_key_across_partitions(spark, skewed, large):
    left_df = skewed.select("key", "id")
    right_df = skewed.select("key", F.col("id").alias("other_id"))
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert largest_partition_fraction(joined_df) < 0.45


def test_split_groups_match_native_window_functions(skewed, large):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    assert groups.is_cut
    groups = (
        groups.running_sum("running", F.col("id"))
        .group_sum("total", F.col("id"))
        .lag("before", "text")
    )
    actual_df = (
        groups.where(F.col("text") == "a")
        .row_number("place")
        .lead("after", "id")
        .rows()
    )

    window = Window.partitionBy("key").orderBy("id")
    windowed_df = skewed.select(
        "*",
        F.sum("id").over(window),
        F.sum("id").over(Window.partitionBy("key")),
        F.lag(F.struct("text")).over(window),
    ).where(F.col("text") == "a")
    assert rows(actual_df) == rows(
        windowed_df.select(
            "*", F.row_number().over(window), F.lead(F.struct("id")).over(window)
        )
    )


def test_split_groups_are_stable_after_shuffle_output_loss(spark, skewed, large):
    numbered_df = OrderedGroups.of(skewed, ["key"], ["id"]).row_number("place").rows()
    expected = rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(numbered_df) == expected


def test_top_n_limits_before_shuffle_or_falls_back_to_split_groups(
    spark, skewed, large
):
    top_n_df = top_n_per_group(skewed.union(skewed), ["key"], ["id"], 5, "place")
    assert "Partial" in top_n_df._jdf.queryExecution().executedPlan().toString()
    assert rows(top_n_df.where("key = 7"), "place") == [(rank,) for rank in range(1, 6)]
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert rows(
            top_n_per_group(skewed.union(skewed), ["key"], ["id"], 5, "place")
        ) == rows(top_n_df)


def test_large_tables_are_neither_collected_nor_broadcast(spark):
    large_df = spark.range(100 * small.MAX_SMALL_TABLE_ROWS)
    assert small.localize_if_small(large_df) is large_df
    assert small.broadcast_if_small(large_df) is large_df
    with pytest.raises(small.TableTooLargeError, match="at most 3 things"):
        small.collect_small(large_df, "things", max_rows=3)
    assert rows(
        small.filter_by_keys(spark.range(-2, 2), spark.range(20_000), "id")
    ) == [(0,), (1,)]


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_context_exit(spark):
    retained_path = materialize(spark.range(3)).inputFiles()[0]
    with discarding_scratch(spark):
        deleted_path = materialize(spark.range(3)).inputFiles()[0]
    assert get_checkpoint_folder(spark).removeprefix("file:") in retained_path
    assert files.exists(spark, retained_path) and not files.exists(spark, deleted_path)


def test_scratch_cleanup_covers_own_worker_threads_but_not_unrelated_threads(spark):
    def write_scratch_table(_=None) -> str:
        return materialize(spark.range(3)).inputFiles()[0]

    with discarding_scratch(spark), ThreadPoolExecutor(1) as unrelated_pool:
        unrelated_path, (worker_path,) = unrelated_pool.submit(
            write_scratch_table
        ).result(), map_concurrently(spark, write_scratch_table, [1])
    assert files.exists(spark, unrelated_path) and not files.exists(spark, worker_path)
