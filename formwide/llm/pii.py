"""Detect PII using weak supervision, with no hand-labelled spans.

Regex detectors propose candidate spans, and regex, gazetteer and context labeling functions vote on each one.
Expectation-maximisation uses their agreement across the corpus to estimate each function's reliability and each
span's probability of being PII. These soft labels train one logistic classifier per kind, which makes the final
prediction. Texts and spans are processed only with built-in DataFrame functions; only the counts of distinct vote
patterns are collected to the driver to fit the two models.
"""

import functools
import itertools
import operator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwide.functions.binding import let
from formwide.llm import label_model, pii_rules
from formwide.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    text_or_empty,
)
from formwide.llm.pii_rules import DETECTORS, PII_KINDS, SpanDetector
from formwide.llm.steps import store, stored_result
from formwide.scale.small import nested_literal

CONTEXT_CHARACTERS = 40


class SpanModel(NamedTuple):
    """Fitted parameters for one PII kind: labeling function reliabilities and classifier weights."""

    reliabilities: dict[str, float]
    weights: list[float]


def find_personal_data(docs: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Add ``pii_spans``, sorted by kind in ``PII_KINDS`` order and then by start; empty if no PII is found.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's ``score`` and a
    ``base`` flag. Base spans are well-formed email addresses, IP addresses, card numbers and international phone
    numbers, and are kept regardless of score. Other spans must reach ``min_score`` and must not overlap a base span.
    Duplicate rows are counted once when fitting.
    """
    return join_by_document_key(docs, _detect_spans(docs, min_score)).withColumn(
        "pii_spans", F.coalesce("pii_spans", F.array())
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the text's ``pii_spans`` with a tag such as ``[EMAIL]``. Returns null for null text."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        tagged = F.format_string(
            "%s%s[%s]", acc["text"], gap_text, F.upper(span["kind"])
        )
        masked = F.when(span["start"] >= acc["end"], tagged).otherwise(acc["text"])
        return F.struct(
            masked.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.aggregate(
        sorted_spans,
        initial,
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def build_candidate_votes(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span, with its labeling function ``votes`` and ``shape`` features."""
    texts = docs.select(
        document_key().alias(DOCUMENT_KEY), text_or_empty().alias("text")
    )
    candidate_spans = F.concat(
        *(
            _find_candidate_spans(detector_id, detector)
            for detector_id, detector in enumerate(DETECTORS)
        )
    )
    matches = texts.select(DOCUMENT_KEY, F.inline(candidate_spans)).distinct()
    running_window = (
        Window.partitionBy(DOCUMENT_KEY, "finder")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("gap") + F.length("value")).over(running_window).cast("int")
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )
    return with_offsets.where(~F.col("base") | pii_rules.is_well_formed()).select(
        *(DOCUMENT_KEY, "kind", "start", "end", "base"),
        F.array(*pii_rules.votes().values()).alias("votes"),
        F.array(*pii_rules.shape_features()).alias("shape"),
    )


def fit_span_models(candidates: DataFrame) -> dict[str, SpanModel]:
    """Fit a label model and a classifier for each kind that has candidates, without sampling."""
    # Safe to collect: there are at most kinds * 3**labelers * 2**features patterns, regardless of corpus size.
    pattern_counts = sorted(
        candidates.groupBy("kind", "votes", "shape").count().collect()
    )
    labeler_names = list(pii_rules.votes())
    models = {}
    for kind, rows in itertools.groupby(
        pattern_counts, key=operator.itemgetter("kind")
    ):
        _, votes, shapes, counts = map(np.array, zip(*rows))
        reliabilities = label_model.fit_reliabilities(votes, counts)
        features = np.column_stack([np.ones(len(votes)), votes, shapes])
        weights = label_model.fit_classifier(
            features, label_model.compute_posteriors(votes, reliabilities), counts
        )
        models[kind] = SpanModel(
            dict(zip(labeler_names, reliabilities.tolist())), weights.tolist()
        )
    return models


def _find_candidate_spans(detector_id: int, detector: SpanDetector) -> Column:
    """Return a detector's leftmost non-overlapping matches, with context and the ``gap`` since the previous match."""
    text = F.col("text")

    def build_spans(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(detector_id).alias("finder"),
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.base).alias("base"),
                index.alias("index"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                value.alias("value"),
                F.left(gaps[index + 1], F.lit(1)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(
                F.split(text, detector.pattern), lambda gaps: build_spans(values, gaps)
            ),
        )

    may_match = functools.reduce(
        operator.or_, map(text.contains, detector.needs), F.lit(not detector.needs)
    )
    spans = F.when(
        may_match,
        let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), with_gaps),
    )
    return F.coalesce(spans, F.array())


@stored_result
def _detect_spans(docs: DataFrame, min_score: float) -> DataFrame:
    candidates = store(build_candidate_votes(docs))
    models = fit_span_models(candidates)
    weights = nested_literal(
        {kind: model.weights for kind, model in models.items()},
        "map<string, array<double>>",
    )
    logit_terms = F.zip_with(
        weights[F.col("kind")],
        F.concat(F.array(F.lit(1)), "votes", "shape"),
        lambda w, x: w * x,
    )
    scored = candidates.withColumn(
        "score",
        1 / (1 + F.exp(-F.aggregate(logit_terms, F.lit(0.0), lambda acc, x: acc + x))),
    )
    accepted = _drop_overlapping_spans(
        scored.where(F.col("base") | (F.col("score") >= min_score))
    )
    span = F.struct("kind", "start", "end", "score", "base").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), span)
        )
    )
    return accepted.groupBy(DOCUMENT_KEY).agg(sorted_spans["span"].alias("pii_spans"))


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a base span."""
    doc_window = Window.partitionBy(DOCUMENT_KEY)
    is_base = F.col("base")
    prev_base_end = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_base_end > F.col("start")) | (next_base_start < F.col("end")),
        F.lit(False),
    )
    return spans.withColumn("overlaps", overlaps).where(is_base | ~F.col("overlaps"))
