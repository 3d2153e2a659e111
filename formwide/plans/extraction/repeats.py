"""Extract repeated values from illness histories, with or without a fixed slot limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import HISTORY
from formwide.functions.text import null_to_empty
from formwide.operators.history import (
    GROUP_NAME_PATTERN,
    collect_values,
    count_values,
    fill_slots,
    rank_values,
    repeat_spec,
)
from formwide.operators.pivot import pivot_and_join, unpivot_cells
from formwide.scale.scratch import materialize, resolve_output_folder
from formwide.scale.small import broadcast_if_small, count_small
from formwide.sources.store import Store, Table
from formwide.study import Source, Study

DERIVED_SPEC = Table(
    "repeat_spec",
    "var_name string, idx int, max_occ int, n_forms bigint, current_max_occ int",
)


def history_slot_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per history form and slot with its value and response id. Unfilled slots are blank."""
    study = Study.of(spark, source)
    slots = study.slots()
    cells = fill_slots(study.responses, slots).select(
        "form_id",
        F.col("ordinal").alias("column_no"),
        F.struct("value", "response_id").alias("value"),
    )
    records = pivot_and_join(
        study.forms_of(HISTORY).select("form_id"),
        cells,
        "form_id",
        count_small(slots),
        None,
    )
    column_names = broadcast_if_small(slots.select("ordinal", "column_name"))
    padded = (
        unpivot_cells(records)
        .withColumnRenamed("column_no", "ordinal")
        .join(column_names, "ordinal")
    )
    value = null_to_empty(F.col("value.value")).alias("value")
    return padded.select(
        "form_id", "ordinal", "column_name", value, "value.response_id"
    )


def collect_repeated_values(spark: SparkSession, source: Source) -> DataFrame:
    """Collect all values per form and variable name in entry order, with no slot limit."""
    return collect_values(Study.of(spark, source).responses).withColumnRenamed(
        "group_key", "var_name"
    )


def number_repeated_values(spark: SparkSession, source: Source) -> DataFrame:
    """Like :func:`collect_repeated_values`, but return one row per value so no group has to fit in one task."""
    ranked = rank_values(Study.of(spark, source).responses)
    return ranked.select(
        "form_id",
        F.col("group_key").alias("var_name"),
        "value_no",
        "response_id",
        "val",
    )


def derive_repeat_spec(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Derive and store a repeat spec that fits every history value, alongside the current slot counts."""
    study = Study.of(spark, source)
    groups = count_values(study.responses, study.forms_of(HISTORY)).where(
        F.col("group_key").rlike(GROUP_NAME_PATTERN)
    )
    usage = materialize(
        groups.groupBy(
            F.regexp_extract("group_key", GROUP_NAME_PATTERN, 1).alias("var_name"),
            F.regexp_extract("group_key", GROUP_NAME_PATTERN, 2)
            .cast("int")
            .alias("idx"),
        ).agg(F.max("n_values").alias("most_values"), F.count("*").alias("n_forms"))
    )
    variables = usage.groupBy("var_name").agg(F.max("most_values").alias("max_occ"))
    required_spec = repeat_spec(
        variables, episodes=usage.agg(F.max("idx")).first()[0] or 0
    )
    current_spec = (
        study.table("idxs")
        .groupBy(F.lower("var_name").alias("var_name"), "idx")
        .agg(F.min_by("max_occ", "id").alias("current_max_occ"))
    )
    joined = required_spec.join(usage, ["var_name", "idx"], "left").join(
        current_spec, ["var_name", "idx"], "left"
    )
    store = Store(spark, resolve_output_folder(spark, output, "repeat-spec"))
    with store.update() as update:
        update.replace(DERIVED_SPEC, joined.fillna({"n_forms": 0}))
    return store.read(DERIVED_SPEC)
