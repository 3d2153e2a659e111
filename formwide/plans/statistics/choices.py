"""Frequency, association and frequent itemset statistics for choice questions."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, FOLLOW_UP
from formwide.functions.names import MULTI_CHECKBOX
from formwide.operators.choices import (
    collapse_choices,
    cross_tabulate,
    number_options,
    build_option_baskets,
    single_answers,
    single_choice_options,
)
from formwide.operators.dictionary import CODE, select_kind
from formwide.scale.scratch import materialize
from formwide.scale.small import broadcast_if_small, count_small
from formwide.study import Source, Study

# Chi-square values below this are treated as floating-point noise.
MIN_CHI_SQUARE = 1e-9


def collapse_choice_questions(spark: SparkSession, source: Source) -> DataFrame:
    """Return one answer per form and choice question.

    ``is_violation`` flags multiple selections on a single-choice question.
    """
    study = Study.of(spark, source)
    return collapse_choices(study.cells(select_kind(study.dictionary, CODE)))


def option_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Count the forms and patients that selected each option, with its share of the question's respondents."""
    study = Study.of(spark, source)
    options = select_kind(study.dictionary, CODE)
    # Flag one option per answered question so the same aggregation can also count respondents.
    is_first = (
        F.row_number().over(
            Window.partitionBy("form_id", "elem_id").orderBy("input_id")
        )
        == 1
    )
    counts = (
        study.cells(options)
        .withColumn("is_first", is_first)
        .groupBy("input_id")
        .agg(
            F.count("*").alias("n_forms"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.count_if("is_first").alias("n_first"),
        )
    )
    frequencies = options.join(counts, "input_id", "left").fillna(0, counts.columns)
    frequencies = frequencies.withColumn(
        "n_respondents", F.sum("n_first").over(Window.partitionBy("elem_id"))
    )
    share = F.try_divide("n_forms", "n_respondents").alias("share")
    option_cols = ("input_id", "form_type_id", "column_name", "label")
    return frequencies.select(
        *option_cols, "n_forms", "n_patients", "n_respondents", share
    )


def question_associations(
    spark: SparkSession, source: Source, form_type: int = BASELINE
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V per pair of single-choice questions, on forms that answer both."""
    study = Study.of(spark, source)
    options = single_choice_options(study.entries(form_type))
    numbered = number_options(options)
    crosstab = cross_tabulate(
        build_option_baskets(single_answers(study.cells(options)), numbered),
        count_small(numbered),
    )
    for side in "ab":
        questions = numbered.select("option_no", "elem_id").toDF(
            f"option_{side}", f"elem_{side}"
        )
        crosstab = crosstab.join(broadcast_if_small(questions), f"option_{side}")

    pair_keys = ("elem_a", "elem_b")
    observed = F.col("n_forms")
    total_a, total_b = (
        F.sum(observed).over(Window.partitionBy(*pair_keys, f"option_{side}"))
        for side in "ab"
    )
    cells = crosstab.where(F.col("elem_a") < F.col("elem_b"))
    # With this form of the chi-square formula, zero-count cells contribute nothing, so they need no rows.
    pair_stats = (
        cells.withColumn("term", observed / total_a * observed / total_b)
        .groupBy(*pair_keys)
        .agg(
            F.sum(observed).alias("n_forms"),
            *(
                F.size(F.collect_set(f"option_{side}")).alias(f"levels_{side}")
                for side in "ab"
            ),
            (F.sum(observed) * (F.sum("term") - 1)).alias("chi_square"),
        )
    )
    min_dof = F.least("levels_a", "levels_b") - 1
    chi_square = F.when(
        (min_dof > 0) & (F.col("chi_square") >= MIN_CHI_SQUARE), F.col("chi_square")
    ).otherwise(0.0)
    cramers_v = F.sqrt(F.try_divide(chi_square / F.col("n_forms"), min_dof))
    return pair_stats.withColumns({"chi_square": chi_square, "cramers_v": cramers_v})


def frequent_option_sets(
    spark: SparkSession,
    source: Source,
    form_type: int = FOLLOW_UP,
    min_support: Fraction = Fraction(5, 100),
) -> DataFrame:
    """Mine frequent itemsets of two or more checkbox options with FP-Growth.

    ``min_support`` is a fraction of the forms that have at least one checkbox selected.
    """
    study = Study.of(spark, source)
    checkboxes = select_kind(study.entries(form_type), CODE).where(
        F.col("question_type") == MULTI_CHECKBOX
    )
    baskets = materialize(
        study.cells(checkboxes)
        .groupBy("form_id")
        .agg(F.collect_list("input_id").alias("items"))
    )
    n_baskets = max(baskets.count(), 1)
    # Subtract half a basket so floating-point error cannot drop an itemset that is exactly at the threshold.
    threshold = (math.ceil(min_support * n_baskets) - 0.5) / n_baskets
    fp_growth = FPGrowth(
        minSupport=threshold, numPartitions=spark.sparkContext.defaultParallelism
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where(F.size("items") >= 2)
        .select(
            F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
                "input_ids"
            ),
            F.size("items").alias("n_options"),
            F.col("freq").alias("n_forms"),
            (F.col("freq") / n_baskets).alias("support"),
        )
    )
