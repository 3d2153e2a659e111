"""Survival curves for right-censored time-to-event data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(outcomes: DataFrame, group_col: str) -> DataFrame:
    """Compute the Kaplan-Meier ``survival`` estimate per group for each ``day`` with an event or censoring.

    ``outcomes`` has one row per subject and group, with its last observed ``day`` and an ``is_event`` flag. A subject
    censored on a day is still at risk on that day. ``std_error`` uses Greenwood's formula and is null once
    ``survival`` is 0. Subjects are aggregated per day first, so window partitions are bounded by the number of
    days, regardless of group size.
    """
    daily_counts = outcomes.groupBy(group_col, "day").agg(
        F.count_if("is_event").alias("n_events"),
        F.count_if(~F.col("is_event")).alias("n_censored"),
    )
    group_window = Window.partitionBy(group_col)
    asc_window = group_window.orderBy("day")
    desc_window = group_window.orderBy(F.desc("day"))
    events = F.col("n_events")
    at_risk = F.col("n_at_risk").cast("double")
    survival = F.col("survival")
    relative_variance = F.sum(F.try_divide(events, at_risk * (at_risk - events))).over(
        asc_window
    )
    return (
        daily_counts.withColumn(
            "n_at_risk", F.sum(events + F.col("n_censored")).over(desc_window)
        )
        .withColumn(
            "survival", F.product((at_risk - events) / at_risk).over(asc_window)
        )
        .withColumn(
            "std_error", F.when(survival > 0, survival * F.sqrt(relative_variance))
        )
        .select(
            group_col,
            "day",
            "n_at_risk",
            "n_events",
            "n_censored",
            "survival",
            "std_error",
        )
    )
