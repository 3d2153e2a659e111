"""Validate incoming responses and write each one exactly once to the accepted or quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formwide.functions.text import null_to_empty
from formwide.functions.values import date_status
from formwide.operators.dictionary import DATE, variable_kind
from formwide.scale.skew import lookup_join
from formwide.scale.small import broadcast_if_small, push_down_key_filter
from formwide.sources.store import Table, Transaction
from formwide.streaming.resent import deduplicate_responses
from formwide.streaming.runner import rename_response_keys, start_store_stream
from formwide.study import Study

_VALIDATED_RESPONSE_SCHEMA = (
    "response_id bigint, form_id bigint, input_id bigint, var_name string, val string, resp_precision string, "
    "saved_at timestamp, status string"
)
ACCEPTED = Table("accepted", _VALIDATED_RESPONSE_SCHEMA, rebalance=False)
QUARANTINE = Table("quarantine", _VALIDATED_RESPONSE_SCHEMA)


def check_responses(responses: DataFrame, study: Study) -> DataFrame:
    """Add a ``status`` column with the first validation rule that each response fails, or ``accepted``."""
    candidate_forms = push_down_key_filter(study.forms, responses, "form_id")
    forms = candidate_forms.select(
        "form_id", "form_type_id", F.lit(True).alias("form_exists")
    )
    dictionary_entries = study.dictionary.select(
        "input_id",
        F.col("form_type_id").alias("entry_type"),
        variable_kind().alias("kind"),
        "has_detail",
    )
    is_invalid_date = (
        date_status(null_to_empty(F.col("val")), study.options.date_format) == "invalid"
    )
    status = (
        F.when(F.col("form_exists").isNull(), "unknown_form")
        .when(F.col("entry_type").isNull(), "unknown_input")
        .when(~F.equal_null("form_type_id", "entry_type"), "wrong_form_type")
        .when((F.col("kind") == DATE) & is_invalid_date, "bad_date")
        .when(~F.col("has_detail") & (F.col("resp_precision") != ""), "stray_detail")
        .otherwise("accepted")
    )
    with_forms = lookup_join(
        responses, forms, ["form_id"], spread_by="response_id", how="left"
    )
    enriched = with_forms.join(
        broadcast_if_small(dictionary_entries), "input_id", "left"
    )
    return enriched.select(*responses.columns, status.alias("status"))


def maintain_validation(
    responses: DataFrame, study: Study, folder: str, trigger: str | None = None
) -> StreamingQuery:
    """Append each new response, with all its columns and its status, to ``ACCEPTED`` or ``QUARANTINE``."""

    def route_responses(txn: Transaction, batch_df: DataFrame) -> None:
        validated = txn.cache(
            check_responses(txn.cache(deduplicate_responses(txn, batch_df)), study)
        )
        is_valid = F.col("status") == "accepted"
        txn.append(ACCEPTED, validated.where(is_valid))
        txn.append(QUARANTINE, validated.where(~is_valid))

    return start_store_stream(
        rename_response_keys(responses), folder, route_responses, trigger
    )
