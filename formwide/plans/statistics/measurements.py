"""Exact and approximate summary statistics for entered values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.functions.text import is_blank
from formwide.functions.values import parse_number
from formwide.operators.dictionary import TEXT, select_kind
from formwide.operators.measurements import (
    value_at_rank,
    parse_numeric_cells,
    sort_value_counts,
)
from formwide.scale.scratch import materialize
from formwide.study import Source, Study

# A theta sketch retains 2**14 hashes: exact below that many distinct values, about 0.8% relative error above.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def numeric_variable_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts, range, mean, exact median and standard deviation for each text field with numeric values."""
    study = Study.of(spark, source)
    value = F.col("value")
    n_cells = F.col("n_cells")
    n_numbers = F.col("n_numbers")
    value_counts = materialize(
        study.cells(select_kind(study.dictionary, TEXT))
        .groupBy(
            "input_id",
            "column_name",
            parse_number(value).alias("number"),
            is_blank(value).alias("blank"),
        )
        .agg(F.count("*").alias("n_cells"))
    )
    is_unparseable = F.col("number").isNull() & ~F.col("blank")
    non_numeric_counts = value_counts.groupBy("input_id").agg(
        F.sum(F.when(F.col("blank"), n_cells).otherwise(0)).alias("n_blank"),
        F.sum(F.when(is_unparseable, n_cells).otherwise(0)).alias("n_other"),
    )
    number = F.col("number").cast("double")
    ranked = (
        sort_value_counts(value_counts.dropna(subset="number"))
        .group_sum("total", number * n_cells)
        .rows()
    )
    mean = F.col("total") / n_numbers
    median = (value_at_rank(n_numbers / 2) + value_at_rank((n_numbers + 1) / 2)) / 2
    stats = ranked.groupBy("input_id", "column_name", n_numbers).agg(
        F.min(number).alias("minimum"),
        F.max(number).alias("maximum"),
        F.max(mean).alias("mean"),
        median.cast("double").alias("median"),
        F.sqrt(
            F.try_divide(F.sum(n_cells * (number - mean) ** 2), n_numbers - 1)
        ).alias("sd"),
    )
    return stats.join(non_numeric_counts, "input_id").select(
        "input_id",
        "column_name",
        "n_numbers",
        "n_blank",
        "n_other",
        "minimum",
        "maximum",
        "mean",
        "median",
        "sd",
    )


def approx_numeric_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles per measurement and visit month using mergeable sketches."""
    study = Study.of(spark, source)
    numeric_cells = parse_numeric_cells(
        study.cells(select_kind(study.dictionary, TEXT))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated = numeric_cells.groupBy("input_id", "visit_month").agg(
        F.count("*").alias("n_numbers"),
        F.percentile_approx(
            F.col("number").cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return aggregated.select("*", estimates).select(
        "input_id", "visit_month", "pct", "n_numbers", "estimate"
    )


def _approx_count_distinct(col_name: str) -> Column:
    # A theta sketch depends only on the set of values, not on their order. It ignores empty strings,
    # so hash the values first.
    hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, SKETCH_BITS))


def approx_variable_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct values and forms per input, as a cheap way to find candidates for recoding."""
    return (
        Study.of(spark, source)
        .responses.dropna(subset="input_id")
        .groupBy("input_id")
        .agg(
            F.count("*").alias("n_rows"),
            _approx_count_distinct("val").alias("distinct_values"),
            _approx_count_distinct("form_id").alias("distinct_forms"),
        )
    )
