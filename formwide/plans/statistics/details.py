"""Analyze free-text answers to "other, please specify" options."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.functions.text import normalize_text
from formwide.operators.cells import CELL_KEY
from formwide.scale.ordering import top_n_per_group
from formwide.scale.scratch import materialize
from formwide.scale.small import broadcast_if_small
from formwide.study import Source, Study

# Shorter labels, such as "oui" and "non", are within a small edit distance of too many unrelated texts.
MIN_LABEL_LENGTH = 4


def _get_normalised_details(study: Study) -> DataFrame:
    cells = study.cells(study.dictionary.where("has_detail")).where(
        F.col("detail") != ""
    )
    return cells.withColumn("folded_text", normalize_text(F.col("detail"))).where(
        F.col("folded_text") != ""
    )


def back_code_details(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each "please specify" text to its question's closest option within ``max_distance``, if any."""
    study = Study.of(spark, source)
    candidates = (
        study.dictionary.where(F.col("nominal") & ~F.col("has_detail"))
        .withColumn("label", normalize_text(F.col("label")))
        .where(F.char_length("label") >= MIN_LABEL_LENGTH)
        .groupBy("elem_id")
        .agg(
            F.collect_list(F.struct("ordinal", "input_id", "label")).alias("candidates")
        )
    )

    def score_candidate(option: Column) -> Column:
        # Spark stops early and returns -1 when the distance exceeds the threshold.
        distance = F.levenshtein("folded_text", option["label"], max_distance)
        return F.struct(
            distance.alias("distance"),
            option["ordinal"],
            option["input_id"].alias("input_id"),
        )

    best_match = F.array_min(
        F.filter(
            F.transform("candidates", score_candidate),
            lambda match: match["distance"] >= 0,
        )
    )
    details = _get_normalised_details(study).join(
        broadcast_if_small(candidates), "elem_id", "left"
    )
    matched = details.withColumn("nearest", best_match)
    return matched.select(
        *CELL_KEY,
        "detail",
        F.col("nearest.input_id").alias("proposed_input_id"),
        "nearest.distance"
    )


def top_detail_texts(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the most frequent "please specify" texts per option, as candidates for new options."""
    details = _get_normalised_details(Study.of(spark, source))
    text_counts = materialize(
        details.groupBy("input_id", "folded_text").agg(F.count("*").alias("n_cells"))
    )
    totals = text_counts.groupBy("input_id").agg(F.sum("n_cells").alias("n_details"))
    with_sort_key = text_counts.withColumn("rarity", -F.col("n_cells"))
    top_texts = top_n_per_group(
        with_sort_key, ["input_id"], ["rarity", "folded_text"], places, "place"
    )
    share = (F.col("n_cells") / F.col("n_details")).alias("share")
    return top_texts.join(totals, "input_id").select(
        "input_id", "place", "folded_text", "n_cells", share
    )
