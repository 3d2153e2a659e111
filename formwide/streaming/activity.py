"""Track data entry activity per day, per session, and during the first day of each new form.

These tables count responses, so each batch is deduplicated before it is aggregated.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formwide.functions.text import null_to_empty
from formwide.functions.values import utc_day
from formwide.operators.timelines import merge_intervals
from formwide.scale.skew import lookup_join
from formwide.scale.small import push_down_key_filter
from formwide.sources.store import Table, Transaction
from formwide.sources.tables import conform_to_schema, rename_key_columns
from formwide.streaming.resent import deduplicate_responses
from formwide.streaming.runner import rename_response_keys, start_store_stream
from formwide.study import Study

DAILY_ACTIVITY = Table(
    "daily_activity",
    "entry_day date, form_type_id bigint, n_responses bigint, n_blank bigint, n_forms bigint",
)
FORM_DAYS = Table(
    "form_days",
    "form_id bigint, entry_day date, form_type_id bigint",
    ("form_id", "entry_day"),
)
SESSIONS = Table(
    "sessions",
    "form_id bigint, started_at timestamp, ended_at timestamp, n_responses bigint",
    ("form_id",),
)
NEW_FORMS = Table(
    "new_forms",
    "form_id bigint, created_at timestamp, n_prompt bigint, first_saved_at timestamp, awaiting boolean",
    ("form_id",),
)
EARLY_SAVES = Table(
    "early_saves",
    "response_id bigint, form_id bigint, saved_at timestamp",
    ("form_id",),
    spread_by="response_id",
)

_MICROSECOND = timedelta(microseconds=1)


def _filter_timestamped_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with a non-null ``saved_at``, flagging blank values."""
    is_blank = (null_to_empty(F.col("val")) == "").alias("blank")
    return (
        rename_response_keys(responses)
        .dropna(subset="saved_at")
        .select("response_id", "form_id", "saved_at", is_blank)
    )


def _sum_or_zero(col_name: str) -> Column:
    return F.coalesce(F.sum(col_name), F.lit(0)).alias(col_name)


def maintain_daily_activity(
    responses: DataFrame, study: Study, folder: str, trigger: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_ACTIVITY``: response, blank and form counts per UTC day and form type, including late data."""
    saves = (
        _filter_timestamped_responses(responses)
        .withColumn("entry_day", utc_day(F.col("saved_at")))
        .drop("saved_at")
    )

    def update_daily_counts(txn: Transaction, batch_df: DataFrame) -> None:
        forms = push_down_key_filter(study.forms, txn.cache(batch_df), "form_id")
        form_counts = txn.cache(
            deduplicate_responses(txn, batch_df)
            .groupBy("form_id", "entry_day")
            .agg(
                F.count("*").alias("n_responses"), F.count_if("blank").alias("n_blank")
            )
            .join(forms.select("form_id", "form_type_id"), "form_id", "left")
        )
        new_form_days = txn.append_new(
            FORM_DAYS, form_counts.dropna(subset="form_id")
        ).withColumn("n_forms", F.lit(1))
        counts = (
            txn.read(DAILY_ACTIVITY)
            .unionByName(form_counts, True)
            .unionByName(new_form_days, True)
        )
        by_day = counts.groupBy("entry_day", "form_type_id")
        txn.replace(
            DAILY_ACTIVITY,
            by_day.agg(
                _sum_or_zero("n_responses"),
                _sum_or_zero("n_blank"),
                _sum_or_zero("n_forms"),
            ),
        )

    return start_store_stream(saves, folder, update_daily_counts, trigger)


def maintain_sessions(
    responses: DataFrame,
    folder: str,
    max_pause: timedelta = timedelta(minutes=30),
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain ``SESSIONS``: sessionize each form's saves with a ``max_pause`` gap. Late data may merge sessions."""

    def merge_sessions(sessions: DataFrame, saves: DataFrame) -> DataFrame:
        point_intervals = saves.select("form_id", "saved_at", "saved_at", F.lit(1))
        intervals = sessions.union(point_intervals).withColumns(
            {
                "start": F.unix_micros("started_at"),
                "end": F.unix_micros("ended_at"),
                "weight": F.col("n_responses"),
            }
        )
        return merge_intervals(intervals, "form_id", max_pause // _MICROSECOND).select(
            "form_id",
            F.timestamp_micros("start").alias("started_at"),
            F.timestamp_micros("end").alias("ended_at"),
            F.col("weight").alias("n_responses"),
        )

    def upsert_sessions(txn: Transaction, batch_df: DataFrame) -> None:
        txn.merge(SESSIONS, deduplicate_responses(txn, batch_df), merge_sessions)

    return start_store_stream(
        _filter_timestamped_responses(responses).dropna(subset="form_id"),
        folder,
        upsert_sessions,
        trigger,
    )


def maintain_new_forms(
    forms: DataFrame,
    responses: DataFrame,
    folder: str,
    grace: timedelta = timedelta(hours=24),
    trigger: str | None = None,
) -> StreamingQuery:
    """Maintain ``NEW_FORMS`` from two streams: count the responses saved within ``grace`` of each form's creation.

    A response that arrives before its form is buffered in ``EARLY_SAVES``, then counted and removed once it arrives.
    """
    form_events = (
        rename_key_columns(conform_to_schema(forms, "forms"), "forms")
        .select("form_id", "created_at")
        .dropna()
        .distinct()
    )
    events = form_events.unionByName(
        _filter_timestamped_responses(responses).dropna(subset="form_id"),
        allowMissingColumns=True,
    )

    def match_saves_to_forms(txn: Transaction, batch_df: DataFrame) -> None:
        new_forms = txn.cache(batch_df).select(*form_events.columns).dropna()
        buffered_saves = txn.cache(txn.look_up(EARLY_SAVES, new_forms))
        saves = txn.cache(
            deduplicate_responses(
                txn, batch_df.select(*buffered_saves.columns).dropna(subset="saved_at")
            )
        )
        known_forms = (
            txn.look_up(NEW_FORMS, saves).select(*form_events.columns).union(new_forms)
        )
        joined = lookup_join(
            saves.union(buffered_saves),
            known_forms,
            ["form_id"],
            spread_by="response_id",
            how="left",
        )
        txn.append(
            EARLY_SAVES,
            txn.cache(joined).where(F.col("created_at").isNull()),
            retiring=buffered_saves,
        )
        txn.merge(
            NEW_FORMS,
            _merge_prompt_counts(new_forms, _filter_saves_within_grace(joined, grace)),
            _merge_prompt_counts,
        )

    return start_store_stream(events, folder, match_saves_to_forms, trigger)


def _filter_saves_within_grace(saves: DataFrame, grace: timedelta) -> DataFrame:
    delay_micros = F.unix_micros("saved_at") - F.unix_micros("created_at")
    within_grace = saves.where(delay_micros.between(0, grace // _MICROSECOND))
    return within_grace.withColumns(
        {"n_prompt": F.lit(1), "first_saved_at": F.col("saved_at")}
    )


def _merge_prompt_counts(forms: DataFrame, more: DataFrame) -> DataFrame:
    by_form = forms.unionByName(more, allowMissingColumns=True).groupBy(
        "form_id", "created_at"
    )
    totals = by_form.agg(
        _sum_or_zero("n_prompt"), F.min("first_saved_at").alias("first_saved_at")
    )
    return totals.withColumn("awaiting", F.col("n_prompt") == 0)
