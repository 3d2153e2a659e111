"""Detect duplicate and near-duplicate forms, whether entered twice or filed under a second patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, FOLLOW_UP
from formwide.operators.similarity import cluster_similar_sets, find_similar_pairs
from formwide.scale.scratch import materialize
from formwide.scale.skew import lookup_join, many_to_many_join
from formwide.study import Source, Study

# Forms with fewer answers can be similar by chance.
MIN_CELLS = 20

MIN_SIMILARITY = 0.8


def _build_answer_sets(study: Study) -> tuple[DataFrame, DataFrame]:
    """Return the distinct answer sets with their ``n_forms``, and the mapping of forms to ``set_id``.

    Identical forms are deduplicated into one set first, so any number of exact copies is searched only once.
    Tokens include the input id, so forms of different questionnaires share no tokens.
    """
    tokens = F.sort_array(F.collect_list(F.xxhash64("input_id", "value")))
    forms = materialize(
        study.cells(study.entries(BASELINE, FOLLOW_UP))
        .groupBy("form_id", "patient_id")
        .agg(tokens.alias("tokens"))
        .where(F.size("tokens") >= MIN_CELLS)
        .withColumn("digest", F.md5(F.col("tokens").cast("string")))
    )
    sets = materialize(
        forms.groupBy("digest").agg(
            F.min("form_id").alias("set_id"),
            F.count("*").alias("n_forms"),
            F.first("tokens").alias("tokens"),
        )
    )
    members = lookup_join(
        forms.drop("tokens"),
        sets.select("digest", "set_id"),
        ["digest"],
        spread_by="form_id",
    )
    return sets, members.select("set_id", "form_id", "patient_id")


def copied_form_pairs(
    spark: SparkSession, source: Source, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return pairs of forms with answer similarity of at least ``min_similarity``, and their exact Jaccard score.

    A form copied n times produces about n^2/2 pairs; :func:`copied_form_groups` reports it in n rows.
    """
    sets, members = _build_answer_sets(Study.of(spark, source))
    duplicate_sets = sets.where(F.col("n_forms") > 1)
    self_pairs = duplicate_sets.select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0)
    )
    pairs = materialize(find_similar_pairs(sets, min_similarity).union(self_pairs))
    for side in "ab":
        forms = members.toDF(f"set_{side}", f"form_{side}", f"patient_{side}")
        pairs = many_to_many_join(pairs, forms, [f"set_{side}"])
    return pairs.where(
        (F.col("set_a") != F.col("set_b")) | (F.col("form_a") < F.col("form_b"))
    ).select(
        F.least("form_a", "form_b").alias("form_a"),
        F.greatest("form_a", "form_b").alias("form_b"),
        "similarity",
        F.coalesce(F.col("patient_a") == F.col("patient_b"), F.lit(False)).alias(
            "same_patient"
        ),
    )


def copied_form_groups(
    spark: SparkSession, source: Source, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each form that has a near duplicate, with the ``first_form_id`` and size of its cluster.

    Identical forms are always grouped, and there are no false positive links. Near duplicates are found with
    MinHash, whose false negative rate is below 1 in 10,000 at ``min_similarity`` and far lower above it.
    """
    sets, members = _build_answer_sets(Study.of(spark, source))
    linked = lookup_join(
        members,
        cluster_similar_sets(sets, min_similarity),
        ["set_id"],
        spread_by="form_id",
        how="left",
    )
    forms = materialize(
        linked.select(
            "form_id", "patient_id", F.coalesce("root", "set_id").alias("first_form_id")
        )
    )
    clusters = forms.groupBy("first_form_id").agg(
        F.count("*").alias("n_forms"),
        F.count_distinct("patient_id").alias("n_patients"),
    )
    duplicates = lookup_join(
        forms,
        clusters.where(F.col("n_forms") > 1),
        ["first_form_id"],
        spread_by="form_id",
    )
    return duplicates.select(
        "form_id", "patient_id", "first_form_id", "n_forms", "n_patients"
    )
