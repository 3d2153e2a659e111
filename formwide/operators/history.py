"""Flatten repeating groups, such as an illness history with several episodes and multiple values per variable.

These responses are keyed by ``<variable>_<episode>`` rather than by input. The repeat spec assigns each
group a fixed number of slots so that all records have the same width.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwide.functions.names import NamingRules, is_date
from formwide.scale.ordering import OrderedGroups, top_n_per_group
from formwide.scale.small import broadcast_if_small, collect_small

GROUP_KEY_COLUMNS = ("form_id", "group_key")

# Matches ``<variable>_<episode>``, where the episode is from 1 to 999.
GROUP_NAME_PATTERN = r"(?s)\A(.+)_([1-9][0-9]{0,2})\z"


def repeat_spec(variables: DataFrame, episodes: int) -> DataFrame:
    """Explode each ``var_name`` and ``max_occ`` row into one row per episode, with ``idx`` from 1 to ``episodes``."""
    return variables.withColumn(
        "idx", F.explode(F.lit(list(range(1, episodes + 1))).cast("array<int>"))
    )


def expand_episodes(entries: DataFrame, spec: DataFrame) -> DataFrame:
    """Return one group per variable and episode in the spec. Inputs that share a name count as one variable."""
    variables = entries.groupBy("form_type_id", F.lower("name").alias("variable")).agg(
        F.min("pos").alias("pos")
    )
    groups = (
        spec.where(F.col("max_occ") >= 1)
        .groupBy(F.lower("var_name").alias("variable"), "idx")
        .agg(
            F.min_by("var_name", "id").alias("var_name"),
            F.min_by("max_occ", "id").alias("max_occ"),
        )
    )
    group_name = F.concat_ws("_", "var_name", "idx")
    named_groups = groups.withColumns(
        {"group_name": group_name, "group_key": F.lower(group_name)}
    )
    return named_groups.join(variables, "variable")


def build_slots(entries: DataFrame, spec: DataFrame, rules: NamingRules) -> DataFrame:
    """Return one variable per slot, numbered in episode order, with the columns shared with dictionary entries.

    Slots hold free text rather than options, so every non-date slot is encoded from its observed values.
    """
    suffixed_name = F.concat_ws("_", "group_name", "slot")
    column_name = F.when(F.col("max_occ") > 1, suffixed_name).otherwise(
        F.col("group_name")
    )
    date_var = is_date(F.col("var_name"), rules.date_overrides)
    ordinal_window = Window.partitionBy("form_type_id").orderBy(
        "idx", "pos", "var_name", "slot"
    )
    slots = expand_episodes(entries, spec).withColumn(
        "slot", F.explode(F.sequence(F.lit(1), "max_occ"))
    )
    return slots.withColumns(
        {
            "ordinal": F.row_number().over(ordinal_window),
            "slot_key": F.concat_ws("_", "group_key", "slot"),
            "column_name": column_name,
            "qualified_name": column_name,
            "label": column_name,
            "date_var": date_var,
            "nominal": ~date_var,
            "has_detail": F.lit(False),
            "only_ticked": F.lit(False),
        }
    )


def build_slot_groups(slots: DataFrame) -> DataFrame:
    """Return a lookup table of ``group_key``, ``group_name`` and ``max_occ`` per group, broadcast if small."""
    return broadcast_if_small(
        slots.where(F.col("slot") == 1).select("group_key", "group_name", "max_occ")
    )


def select_named_responses(responses: DataFrame) -> DataFrame:
    """Select responses with a non-null ``form_id`` and ``var_name``, adding the lowercased name as ``group_key``."""
    named_responses = responses.where(
        F.col("form_id").isNotNull() & F.col("var_name").isNotNull()
    )
    return named_responses.select(
        "response_id",
        "form_id",
        "var_name",
        "val",
        F.lower("var_name").alias("group_key"),
    )


def select_distinct_values(responses: DataFrame) -> DataFrame:
    """Return the deduplicated named responses that have a non-null value."""
    return select_named_responses(responses).where(F.col("val").isNotNull()).distinct()


def collect_values(responses: DataFrame) -> DataFrame:
    """Collect each group's values into an array ordered by ``response_id``.

    Each group becomes a single row, so it must fit in memory. :func:`rank_values` and
    :func:`fill_slots` have no such limit.
    """
    value_struct = F.when(F.col("val").isNotNull(), F.struct("response_id", "val"))
    deduplicated = select_named_responses(responses).drop("var_name").distinct()
    return deduplicated.groupBy(*GROUP_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(value_struct))["val"].alias("vals"),
        F.count("*").alias("n_responses"),
    )


def rank_values(responses: DataFrame) -> DataFrame:
    """Add ``value_no``, each value's 1-based rank by ``response_id`` within its group. Supports groups of any size."""
    groups = OrderedGroups.of(
        select_distinct_values(responses),
        GROUP_KEY_COLUMNS,
        ["response_id"],
        sized_by=select_named_responses(responses),
    )
    return groups.row_number("value_no").rows()


def select_first_values(
    responses: DataFrame, slots: DataFrame, spare: int = 0
) -> DataFrame:
    """Return the first ``max_occ + spare`` values of each group in ``slots``, with their rank as ``slot``."""
    max_slots = max(
        (row.max_occ for row in collect_small(slots.select("max_occ"), "slots")),
        default=0,
    )
    groups = build_slot_groups(slots)
    values = (
        select_named_responses(responses)
        .dropna(subset="val")
        .drop("var_name")
        .join(groups, "group_key", "left_semi")
    )
    first_values = top_n_per_group(
        values, GROUP_KEY_COLUMNS, ["response_id"], max_slots + spare, "slot"
    )
    return first_values.join(groups, "group_key").where(
        F.col("slot") <= F.col("max_occ") + spare
    )


def fill_slots(
    responses: DataFrame, slots: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each filled slot with its ``value``. If ``strict``, fail when a group has more values than slots."""
    first_values = select_first_values(responses, slots, spare=int(strict))
    if strict:
        error_message = F.format_string(
            "form %d has more values for %s than slots", *GROUP_KEY_COLUMNS
        )
        validated_slot = F.when(
            F.col("slot") > F.col("max_occ"), F.raise_error(error_message)
        ).otherwise(F.col("slot"))
        first_values = first_values.withColumn("slot", validated_slot)
    slot_values = first_values.select(
        *GROUP_KEY_COLUMNS, "slot", "response_id", F.col("val").alias("value")
    )
    return slot_values.join(broadcast_if_small(slots), ["group_key", "slot"])


def count_values(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """Count the values (``n_values``) in each group for the given forms."""
    group_counts = (
        select_distinct_values(responses)
        .groupBy(*GROUP_KEY_COLUMNS)
        .agg(F.count("*").alias("n_values"))
    )
    return group_counts.join(forms.select("form_id"), "form_id")


def count_unassigned_values(
    responses: DataFrame, forms: DataFrame, slots: DataFrame
) -> int:
    """Count the values on the given forms that cannot be assigned to a slot."""
    group_counts = count_values(responses, forms).join(
        build_slot_groups(slots), "group_key", "left"
    )
    n_unassigned = F.greatest(
        F.col("n_values") - F.coalesce("max_occ", F.lit(0)), F.lit(0)
    )
    return group_counts.agg(F.coalesce(F.sum(n_unassigned), F.lit(0))).first()[0]
