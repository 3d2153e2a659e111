"""Interval merging and as-of joins.

Both first reduce their input to one row per key and point in time. Window partitions are therefore bounded
by the date range, regardless of how many rows a key has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwide.scale.skew import lookup_join


def coarsen_intervals(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Pre-aggregate intervals that start in the same bucket of width ``max_gap``, since they always merge."""
    buckets = intervals.groupBy(
        key, (F.col("start") - F.pmod("start", F.lit(max_gap))).alias("stretch")
    )
    merged = buckets.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("weight").alias("weight"),
    )
    return merged.drop("stretch")


def merge_intervals(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge each key's intervals when one starts at most ``max_gap`` after an earlier one ends.

    Both input and output have integer ``start`` and ``end`` and an additive ``weight``. The output also has
    ``previous_end``, the end of the key's preceding interval.
    """
    start_window = Window.partitionBy(key).orderBy("start")
    max_previous_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.col("reach").isNull() | (
        F.col("start") - F.col("reach") > max_gap
    )
    return (
        coarsen_intervals(intervals, key, max_gap)
        .withColumn("reach", max_previous_end)
        .withColumn(
            "opened_at",
            F.max(F.when(is_new_interval, F.col("start"))).over(start_window),
        )
        .groupBy(key, "opened_at")
        .agg(
            F.max("end").alias("end"),
            F.sum("weight").alias("weight"),
            F.min_by("reach", "start").alias("previous_end"),
        )
        .withColumnRenamed("opened_at", "start")
    )


def as_of_join(
    df: DataFrame, states: DataFrame, key: str, day_col: str, spread_by: str
) -> DataFrame:
    """Left join each row to the latest state for its key on or before its day.

    ``states`` must have at most one row per key and day. Rows with a null key or day never match.
    """
    state = F.struct(*(name for name in states.columns if name not in (key, day_col)))
    state_rows = states.select(key, day_col, state.alias("_state"))
    lookup_keys = df.select(key, day_col).distinct().withColumn("_asked", F.lit(True))
    timeline = lookup_keys.unionByName(state_rows, allowMissingColumns=True).dropna(
        subset=[key, day_col]
    )
    latest_state = F.last("_state", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(day_col)
    )
    as_of_states = (
        timeline.withColumn("_state", latest_state)
        .where("_asked")
        .select(key, day_col, "_state.*")
    )
    return lookup_join(df, as_of_states, [key, day_col], spread_by, how="left")
