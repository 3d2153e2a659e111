"""Fit code tables for the manually entered history columns, apply them to later forms, and extend them.

A saved table identifies each column by ``slot_key``. Unlike the column's position and name, this key is stable
when variables or slots are added to the repeat spec.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import HISTORY
from formwide.functions.text import is_blank
from formwide.operators.codes import assign_new_codes, assign_category_codes
from formwide.scale.scratch import materialize, resolve_output_folder, save_table
from formwide.scale.skew import lookup_join
from formwide.scale.small import broadcast_if_small, localize_if_small
from formwide.sources.store import Store, Table
from formwide.study import Source, Study

CATEGORY_KEYS = ("slot_key", "value")
SAVED_CODES = Table("codes", "slot_key string, value string, code int, delivery int")

# Visit dates on which the second and third deliveries of history forms start.
DELIVERY_START_DATES = (date(2022, 1, 1), date(2023, 1, 1))


def get_history_categories(study: Study, slots: DataFrame) -> DataFrame:
    """Return the non-blank values in the nominal slots of every history form."""
    non_blank = study.filled_slots(slots.where("nominal")).where(
        ~is_blank(F.col("value"))
    )
    return non_blank.select("form_id", "form_date", *CATEGORY_KEYS)


def apply_code_table(values: DataFrame, saved_codes: DataFrame) -> DataFrame:
    """Look up the ``code`` for each row of :func:`get_history_categories`, flagging unmatched values as ``unseen``."""
    encoded = lookup_join(
        values,
        saved_codes.select(*CATEGORY_KEYS, "code"),
        CATEGORY_KEYS,
        spread_by="form_id",
        how="left",
    )
    return encoded.withColumn("unseen", F.isnull("code"))


def merge_delivery_codes(store: Store, values: DataFrame, delivery: int) -> None:
    """Append a delivery's new :func:`get_history_categories` values to the store, using the next available codes."""
    new_codes = assign_new_codes(
        store.read(SAVED_CODES), values, "slot_key"
    ).withColumn("delivery", F.lit(delivery))
    with store.update() as update:
        update.append(SAVED_CODES, new_codes)


def fit_category_codes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each history column's codes and frequencies, encoding blanks both as missing and as a category."""
    study = Study.of(spark, source)
    slots = study.slots()
    value_counts = materialize(
        get_history_categories(study, slots)
        .groupBy(*CATEGORY_KEYS)
        .agg(F.count("*").alias("n_forms"))
    )
    # Most slots are blank, so derive blank counts by subtraction instead of generating a row for each.
    filled_counts = value_counts.groupBy("slot_key").agg(
        F.sum("n_forms").alias("n_filled")
    )
    n_blank = study.forms_of(HISTORY).count() - F.coalesce("n_filled", F.lit(0))
    blank_counts = localize_if_small(
        slots.where("nominal")
        .join(filled_counts, "slot_key", "left")
        .select("slot_key", n_blank.alias("n_blank"))
    )
    has_blank = F.col("n_blank") > 0
    encoded = assign_category_codes(value_counts, "slot_key").join(
        broadcast_if_small(blank_counts), "slot_key"
    )
    encoded = encoded.withColumn(
        "code_with_blank", F.col("code") + has_blank.cast("int")
    )
    blank_rows = blank_counts.where(has_blank).withColumns(
        {"value": F.lit(""), "n_forms": F.col("n_blank"), "code_with_blank": F.lit(1)}
    )
    code_table = encoded.unionByName(blank_rows, allowMissingColumns=True).drop(
        "n_blank"
    )
    saved_codes = save_table(
        _join_slot_names(code_table, slots),
        f"{resolve_output_folder(spark, output, 'codes')}/codes",
    )
    return saved_codes.select(
        "ordinal", "value", "column_name", "n_forms", "code", "code_with_blank"
    )


def apply_saved_codes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fitted_before: date = DELIVERY_START_DATES[0],
) -> DataFrame:
    """Fit and save codes on the earlier history forms, then encode the later ones and flag unseen values."""
    study = Study.of(spark, source)
    slots = study.slots()
    categories = get_history_categories(study, slots).withColumn(
        "delivery", _delivery_number([fitted_before])
    )
    values = materialize(categories, partition_by="delivery")
    earlier_values = values.where(F.col("delivery") == 1)
    later_values = values.where(F.col("delivery") == 2)
    fitted_codes = assign_category_codes(
        earlier_values.select(*CATEGORY_KEYS).distinct(), "slot_key"
    )
    saved_codes = save_table(
        fitted_codes,
        f"{resolve_output_folder(spark, output, 'codes')}/codes_before_{fitted_before}",
    )
    encoded = _join_slot_names(apply_code_table(later_values, saved_codes), slots)
    return encoded.select(
        "form_id", "ordinal", "column_name", "value", "code", "unseen"
    )


def extend_saved_codes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    starts: Sequence[date] = DELIVERY_START_DATES,
) -> DataFrame:
    """Extend a stored code table with each delivery, without renumbering codes that analysts already use."""
    study = Study.of(spark, source)
    slots = study.slots()
    categories = get_history_categories(study, slots).select(
        *CATEGORY_KEYS, _delivery_number(starts).alias("delivery")
    )
    values = materialize(categories.distinct(), partition_by="delivery")
    store = Store(spark, resolve_output_folder(spark, output, "codes"))
    for delivery in range(1, len(starts) + 2):
        merge_delivery_codes(
            store, values.where(F.col("delivery") == delivery), delivery
        )
    return _join_slot_names(store.read(SAVED_CODES), slots).select(
        "ordinal", "value", "column_name", "code", "delivery"
    )


def _join_slot_names(df: DataFrame, slots: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(slots.select("slot_key", "ordinal", "column_name")),
        "slot_key",
    )


def _delivery_number(starts: Sequence[date]) -> Column:
    """Return a form's 1-based delivery number. Forms with a null date are assigned to the last delivery."""
    return sum(
        (F.when(F.col("form_date") < start, 0).otherwise(1) for start in starts),
        F.lit(1),
    )
