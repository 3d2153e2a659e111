"""Completeness and outlier checks for answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.functions.text import is_blank
from formwide.operators.cells import CELL_KEY
from formwide.operators.dictionary import TEXT, select_kind
from formwide.operators.measurements import (
    value_at_rank,
    parse_numeric_cells,
    sort_value_counts,
)
from formwide.scale.scratch import materialize
from formwide.scale.small import broadcast_if_small, localize_if_small
from formwide.study import Source, Study


def _get_non_blank_cells(study: Study) -> DataFrame:
    return study.cells(study.dictionary).where(
        F.col("nominal") | ~is_blank(F.col("value"))
    )


def form_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of questions answered on each form and the ordinal of its last answered column."""
    study = Study.of(spark, source)
    n_distinct_questions = F.size(F.collect_set("elem_id"))
    question_counts = study.dictionary.groupBy("form_type_id").agg(
        n_distinct_questions.alias("n_questions")
    )
    answered_counts = (
        _get_non_blank_cells(study)
        .groupBy("form_id")
        .agg(
            n_distinct_questions.alias("n_answered"),
            F.max("ordinal").alias("last_ordinal"),
        )
    )
    forms = study.forms.join(answered_counts, "form_id", "left").join(
        broadcast_if_small(question_counts), "form_type_id", "left"
    )
    share = F.try_divide("n_answered", "n_questions").alias("share")
    counts = forms.fillna(0, ["n_questions", "n_answered"])
    return counts.select(
        "form_id", "form_type_id", "n_questions", "n_answered", share, "last_ordinal"
    )


def question_missingness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each question's missing rate per visit month and overall (``all_months``)."""
    study = Study.of(spark, source)
    question_key = ("elem_id", "form_type_id")
    month_col = "visit_month"
    questions = broadcast_if_small(study.dictionary.select(*question_key).distinct())
    form_counts = study.forms.groupBy("form_type_id", month_col).agg(
        F.count("*").alias("n_forms")
    )
    expected_counts = form_counts.join(questions, "form_type_id")
    answered_counts = (
        _get_non_blank_cells(study)
        .groupBy(*question_key, month_col)
        .agg(F.count_distinct("form_id").alias("n_answered"))
    )
    # Use a union, since a join would need null-safe matching on the month.
    counts = expected_counts.unionByName(
        answered_counts, allowMissingColumns=True
    ).fillna(0, ["n_forms", "n_answered"])
    totals = counts.groupingSets(
        [(*question_key, month_col), question_key], *question_key, month_col
    ).agg(
        (F.grouping(month_col) == 1).alias("all_months"),
        F.sum("n_forms").alias("n_forms"),
        (F.sum("n_forms") - F.sum("n_answered")).alias("n_missing"),
    )
    missing_share = (F.col("n_missing") / F.col("n_forms")).alias("missing_share")
    return totals.select(
        "elem_id",
        "all_months",
        month_col,
        "form_type_id",
        "n_forms",
        "n_missing",
        missing_share,
    )


def numeric_outliers(
    spark: SparkSession, source: Source, iqr_multiplier: int = 3
) -> DataFrame:
    """Return measurements more than ``iqr_multiplier`` interquartile ranges outside their variable's exact quartiles."""
    study = Study.of(spark, source)
    cells = study.cells(select_kind(study.dictionary, TEXT))
    numeric_cells = materialize(
        parse_numeric_cells(cells).select(*CELL_KEY, "column_name", "number")
    )
    value_counts = numeric_cells.groupBy("input_id", "number").agg(
        F.count("*").alias("n_cells")
    )
    q1_rank = F.col("n_numbers") / 4
    quartiles = (
        sort_value_counts(value_counts)
        .rows()
        .groupBy("input_id")
        .agg(value_at_rank(q1_rank).alias("q1"), value_at_rank(3 * q1_rank).alias("q3"))
    )
    number = F.col("number")
    q1 = F.col("q1")
    q3 = F.col("q3")
    side = F.when(number < q1 - iqr_multiplier * (q3 - q1), "low").when(
        number > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    flagged = numeric_cells.join(
        broadcast_if_small(localize_if_small(quartiles)), "input_id"
    ).withColumn("side", side)
    numeric_columns = (column.cast("double") for column in (number, q1, q3))
    return flagged.dropna(subset="side").select(
        *CELL_KEY, "column_name", *numeric_columns, "side"
    )
