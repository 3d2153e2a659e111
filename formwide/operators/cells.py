"""Resolve saved responses to cells, where a cell is the latest answer for a form and input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.functions.text import null_to_empty
from formwide.operators.ticks import (
    MAX_MASK_BITS,
    build_checkbox_masks,
    explode_checkbox_masks,
)
from formwide.scale.scratch import materialize_if_large
from formwide.scale.skew import (
    SALT_BUCKETS_COL,
    find_hot_keys,
    get_hot_key_threshold,
    lookup_join,
    with_salt_buckets,
)
from formwide.scale.small import (
    broadcast_if_small,
    collect_if_small,
    is_broadcastable,
    filter_by_keys,
)

CELL_KEY = ("form_id", "input_id")


def filter_responses_by_entries(responses: DataFrame, entries: DataFrame) -> DataFrame:
    """Return responses with a non-null ``form_id`` and an ``input_id`` present in ``entries``."""
    return filter_by_keys(responses, entries, "input_id").where(
        F.col("form_id").isNotNull()
    )


def responses_on(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """Return the responses that belong to the given forms."""
    return lookup_join(
        responses,
        forms.select("form_id"),
        ["form_id"],
        spread_by="response_id",
        how="left_semi",
    )


def narrow_to_forms(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """Prefilter with :func:`responses_on` if ``responses`` is large and ``forms`` can be broadcast.

    Otherwise, return all responses. This is only an optimization: callers must still join with their forms.
    """
    if is_broadcastable(responses):
        return responses
    form_ids = materialize_if_large(forms.select("form_id"))
    return (
        responses_on(responses, form_ids) if is_broadcastable(form_ids) else responses
    )


def latest_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the row with the highest ``response_id`` per form and input. If ``strict``, fail on multiple responses.

    Uses an aggregate rather than a window so that partial aggregation reduces a frequently saved form to one
    row per input before the shuffle. Downstream, a form has at most one row per questionnaire input.
    """
    payload_cols = [
        name for name in responses.columns if name not in (*CELL_KEY, "response_id")
    ]
    latest = responses.groupBy(*CELL_KEY).agg(
        F.max("response_id").alias("response_id"),
        F.min("response_id").alias("_first_id"),
        *(F.max_by(name, "response_id").alias(name) for name in payload_cols),
    )
    if strict:
        error_message = F.format_string(
            "form %d has several responses to input %d", *CELL_KEY
        )
        latest = latest.where(
            F.assert_true(
                F.col("_first_id") == F.col("response_id"), error_message
            ).isNull()
        )
    return latest.drop("_first_id")


def repartition_by_form(responses: DataFrame) -> DataFrame:
    """Repartition responses by form so that :func:`build_current_cells` does not need to shuffle them again.

    Frequently saved forms (hot keys) are deduplicated to their latest responses first to avoid partition skew.
    """
    if is_broadcastable(responses):
        return responses
    hot_forms = find_hot_keys(responses, ["form_id"], get_hot_key_threshold(responses))
    if hot_forms is not None:
        bucketed = with_salt_buckets(responses, ["form_id"], hot_forms)
        is_hot = F.col(SALT_BUCKETS_COL) > 1
        responses = (
            bucketed.where(~is_hot)
            .drop(SALT_BUCKETS_COL)
            .unionByName(
                latest_responses(bucketed.where(is_hot).drop(SALT_BUCKETS_COL))
            )
        )
    return responses.repartition("form_id")


def latest_responses_for_entries(
    responses: DataFrame, entries: DataFrame, strict: bool = False
) -> DataFrame:
    """Apply :func:`latest_responses` to the responses for ``entries``, keeping text only where an entry uses it.

    Dropping the text columns lets the many checkbox-only responses use hash rather than sort aggregation.
    """
    text_responses = latest_responses(
        filter_responses_by_entries(responses, entries.where("NOT only_ticked")), strict
    )
    options = entries.where("only_ticked")
    if options.isEmpty():
        return text_responses
    checkbox_responses = latest_responses(
        filter_responses_by_entries(responses, options).drop(
            "var_name", "val", "resp_precision"
        ),
        strict,
    )
    return text_responses.unionByName(checkbox_responses, allowMissingColumns=True)


def cell_value() -> Column:
    """Return the label for a selected option, ignoring its stored value, or the entered text for a free-text field."""
    return F.when(F.col("nominal"), F.col("label")).otherwise(
        null_to_empty(F.col("val"))
    )


def cell_detail() -> Column:
    """Return the "please specify" text, or an empty string for inputs without a detail field."""
    return F.when(
        F.col("has_detail"), null_to_empty(F.col("resp_precision"))
    ).otherwise("")


def join_entries_and_forms(
    answers: DataFrame, entries: DataFrame, forms: DataFrame
) -> DataFrame:
    """Join answers to their forms and entries, dropping those whose input belongs to another questionnaire."""
    # Join entries last so that their names and labels are not shuffled with the answers.
    return answers.join(forms, "form_id").join(
        broadcast_if_small(entries), ["input_id", "form_type_id"]
    )


def build_current_cells(
    responses: DataFrame, entries: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return ``value`` and ``detail`` per form and answered entry, with entry, form and latest response columns."""
    cells = join_entries_and_forms(
        latest_responses_for_entries(responses, entries), entries, forms
    )
    return cells.withColumns({"value": cell_value(), "detail": cell_detail()})


def build_cell_values(
    responses: DataFrame, entries: DataFrame, forms: DataFrame
) -> DataFrame:
    """Like :func:`build_current_cells`, but omit the response columns so checkboxes can be shuffled as bitmasks."""
    options = collect_if_small(
        entries.where("only_ticked").select("input_id"), MAX_MASK_BITS
    )
    remaining_entries = entries.where("NOT only_ticked") if options else entries
    cells = build_current_cells(responses, remaining_entries, forms).drop(
        *(name for name in responses.columns if name not in CELL_KEY)
    )
    if not options:
        return cells
    input_ids = [input_id for (input_id,) in options]
    checked_inputs = explode_checkbox_masks(
        build_checkbox_masks(responses, input_ids).join(forms, "form_id"), input_ids
    )
    option_cells = checked_inputs.join(
        broadcast_if_small(entries), ["input_id", "form_type_id"]
    )
    return cells.unionByName(
        option_cells.withColumns({"value": F.col("label"), "detail": F.lit("")})
    )


def place_answers(
    responses: DataFrame, columns: DataFrame, strict: bool = False
) -> DataFrame:
    """Map answers to output columns, returning ``form_id``, ``column_no``, ``value`` and ``response_id``.

    Forms are not validated here; the caller's join with its forms drops answers that belong to other forms.
    """
    latest = latest_responses_for_entries(responses, columns, strict)
    value = F.when(F.col("is_detail"), cell_detail()).otherwise(cell_value())
    joined = latest.join(broadcast_if_small(columns), "input_id")
    return joined.select("form_id", "column_no", value.alias("value"), "response_id")
