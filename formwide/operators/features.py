"""Convert form cells into numeric feature vectors for model training."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwide.conventions import MISSING_CODES
from formwide.functions.values import parse_date, parse_measurement
from formwide.operators.cells import CELL_KEY
from formwide.operators.pivot import pivot_and_join
from formwide.scale.small import broadcast_if_small, count_small

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Scores are roughly linear up to this robust z-score and grow logarithmically beyond it.
LINEAR_SCORE_LIMIT = 3


def numeric_answers(cells: DataFrame) -> DataFrame:
    """Return cells with a numeric ``amount``: 1 for a selected option, epoch days for a date, or the parsed number."""
    value = F.col("value")
    amount = (
        F.when(F.col("nominal"), 1.0)
        .when(F.col("date_var"), F.unix_date(parse_date(value)).cast("double"))
        .otherwise(parse_measurement(value, MISSING_CODES))
    )
    return cells.select(
        *CELL_KEY, "ordinal", "name", "nominal", "date_var", amount.alias("amount")
    ).dropna()


def fit_scales(answers: DataFrame) -> DataFrame:
    """Compute the ``center`` (median) and ``spread`` (normalized IQR) of each non-nominal input.

    If the IQR is zero, the spread falls back to the standard deviation, and then to 1.
    """
    stats = (
        answers.where(~F.col("nominal"))
        .groupBy("input_id")
        .agg(
            F.percentile_approx("amount", [0.25, 0.5, 0.75]).alias("quartiles"),
            F.stddev_pop("amount").alias("deviation"),
        )
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    spread = F.coalesce(
        F.nullifzero((q3 - q1) / NORMAL_IQR), F.nullifzero("deviation"), F.lit(1.0)
    )
    return stats.select("input_id", median.alias("center"), spread.alias("spread"))


def standardize(answers: DataFrame, scales: DataFrame) -> DataFrame:
    """Add ``score``, a robust z-score. Outliers are kept but compressed so that data entry errors cannot dominate."""
    joined = answers.join(broadcast_if_small(scales), "input_id", "left")
    z_score = F.coalesce(
        (F.col("amount") - F.col("center")) / F.col("spread"), F.lit(0.0)
    )
    return joined.withColumn(
        "score", LINEAR_SCORE_LIMIT * F.asinh(z_score / LINEAR_SCORE_LIMIT)
    )


def count_features(entries: DataFrame) -> int:
    """Return a questionnaire's feature vector size, at least 1 because Spark ML models reject empty vectors."""
    return max(count_small(entries), 1)


def build_feature_vectors(
    forms: DataFrame, answers: DataFrame, scales: DataFrame, n_features: int
) -> DataFrame:
    """Add a ``features`` vector to each form, with one element per dictionary entry and zero for missing values."""
    # Halved scores have about the same variance as binary indicators, so one regularization penalty suits both.
    value = F.when(F.col("nominal"), 1.0).otherwise(F.col("score") / 2)
    feature_values = standardize(answers, scales).select(
        "form_id", F.col("ordinal").alias("column_no"), value.alias("value")
    )
    pivoted = pivot_and_join(forms, feature_values, "form_id", n_features, blank=0.0)
    return pivoted.withColumn("features", array_to_vector("cells")).drop("cells")
