"""Link duplicate patient registrations and cluster spelling variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.functions.text import normalize_text
from formwide.operators.components import link_by_shared_keys
from formwide.operators.similarity import single_edit_keys
from formwide.scale.scratch import materialize
from formwide.scale.skew import lookup_join
from formwide.study import Source, Study

# The variable that holds a participant's card number.
CARD_VARIABLE = "code_carte"

# Below this length, a single edit can turn a word into an unrelated one.
MIN_SPELLING_LENGTH = 5


def _assign_component_roots(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    linked = nodes.join(link_by_shared_keys(memberships), "node", "left")
    return materialize(linked.withColumn("root", F.coalesce("root", "node")))


def link_duplicate_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a ``person_id`` to each patient, linking patients transitively by shared subject id or card number."""
    study = Study.of(spark, source)
    patients = study.patients.select(F.col("patient_id").alias("node"))

    def build_keys(df: DataFrame, prefix: str, identifier: Column) -> DataFrame:
        key = F.concat(F.lit(f"{prefix}:"), F.lower(F.trim(identifier)))
        return df.where(F.trim(identifier) != "").select(
            F.col("patient_id").alias("node"), key.alias("key")
        )

    cards = study.cells(study.dictionary.where(F.col("name") == CARD_VARIABLE))
    cards = lookup_join(
        cards, study.patients, ["patient_id"], spread_by="form_id", sized_by=study.forms
    )
    link_keys = build_keys(study.patients, "subject", F.col("idsubj")).union(
        build_keys(cards, "card", F.col("value"))
    )
    components = _assign_component_roots(patients, link_keys)
    component_sizes = components.groupBy("root").agg(F.count("*").alias("n_patients"))
    joined = lookup_join(components, component_sizes, ["root"], spread_by="node")
    return joined.select(
        F.col("node").alias("patient_id"),
        F.col("root").alias("person_id"),
        "n_patients",
    )


def group_value_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster each history variable's spellings by single edits and map each to its cluster's most frequent one."""
    study = Study.of(spark, source)
    values = study.filled_slots(study.slots().where("nominal"))
    value_counts = values.groupBy(F.col("variable").alias("var_name"), "value").count()
    spellings = materialize(
        value_counts.withColumn("spelling", normalize_text(F.col("value")))
        .where(F.col("spelling") != "")
        .groupBy("var_name", "spelling")
        .agg(F.sum("count").alias("n_values"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edit_keys = spellings.where(
        F.char_length("spelling") >= MIN_SPELLING_LENGTH
    ).select(
        "node", "var_name", F.explode(single_edit_keys(F.col("spelling"))).alias("edit")
    )
    clustered = _assign_component_roots(
        spellings, edit_keys.withColumn("key", F.struct("var_name", "edit"))
    )
    clusters = clustered.groupBy("root").agg(
        F.min_by("spelling", F.struct(-F.col("n_values"), "spelling")).alias(
            "preferred"
        ),
        F.count("*").alias("group_size"),
    )
    return lookup_join(clustered, clusters, ["root"], spread_by="node").drop(
        "root", "node"
    )
