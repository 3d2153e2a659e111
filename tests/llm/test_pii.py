"""Tests for base PII spans against a regex baseline, and for spans added by labeler votes. All PII is synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from formwide.llm import label_model
from formwide.llm.pii import (
    find_personal_data,
    fit_span_models,
    redact,
    build_candidate_votes,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def run_find_personal_data(spark, texts):
    return find_personal_data(documents(spark, enumerate(texts))).orderBy("doc_id")


def test_base_spans_match_regex_baseline_on_random_fragments(spark):
    rng = random.Random(0)
    fragments = [
        *(
            "a@b.cd",
            "_x@y.z",
            "10.0.255.0001",
            "1.2.3.256",
            "4111 1111-1111 1111",
            "4000000000000000006",
        ),
        *(
            "+33 1 23 45 67 89",
            "+1 (555) 010-0199",
            "12",
            "é\U0001f600",
            " and ",
            *" .-@+\n",
        ),
    ]
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(600)]
    results = find_personal_data(
        documents(spark, rows + rows[:20] + EDGE_CASE_ROWS)
    ).collect()
    assert len(results) == 620 + len(EDGE_CASE_ROWS)
    for row in results:
        base_spans, added_spans = (
            [span for span in row.pii_spans if span.base == is_base]
            for is_base in (True, False)
        )
        assert [span[:3] for span in base_spans] == find_baseline_spans(row.text or "")
        assert not any(
            base.start < added.end and added.start < base.end
            for base in base_spans
            for added in added_spans
        )


def test_long_repetitive_input_avoids_quadratic_time_and_stack_overflow(spark):
    prefixes = [token * 200_000 for token in ("7", "1 ", "a", "1.", "Ab ")] + [
        "a@b" + ".c" * 200_000,
        "+1" + " " * 200_000,
    ]
    for prefix, row in zip(
        prefixes,
        run_find_personal_data(
            spark, [f"{prefix}, x@y.org" for prefix in prefixes]
        ).collect(),
    ):
        assert ("email", len(prefix) + 2, len(prefix) + 9) in [
            span[:3] for span in row.pii_spans
        ]


def test_votes_add_spans_and_reject_false_positives(spark):
    expected = {
        "Please call 555-010-0199 today": "Please call [PHONE] today",
        "Tél : 01 23 45 67 89.": "Tél : [PHONE].",
        "My card is 3782 822463 10005.": "My card is [CARD].",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "write to jo [at] example [dot] org": "write to [EMAIL]",
        "Ask John Smith or Dr. Odile Quenot at 12 Maple Street": "Ask [NAME] or Dr. [NAME] at [ADDRESS]",
        "\U0001f600 a@b.cd 10.0.0.1@e.fr +44 20 7946 0000": "\U0001f600 [EMAIL] [EMAIL] [PHONE]",
    }
    clean_texts = [
        "ISBN 9780306406158",
        "key=ab4111111111111112cd",
        "The Long Winter",
        "New York",
        "3 Blind Mice",
        "",
        None,
    ]
    redacted_df = run_find_personal_data(spark, [*expected, *clean_texts]).select(
        redact(F.col("text"), F.col("pii_spans"))
    )
    assert [text for (text,) in redacted_df.collect()] == [
        *expected.values(),
        *clean_texts,
    ]


def test_contradicted_labeler_gets_low_reliability(spark):
    texts = ["my card 4111111111111111"] * 100 + ["order card 4111111111111111"] * 100
    (model,) = fit_span_models(
        build_candidate_votes(documents(spark, enumerate(texts)))
    ).values()
    assert (
        model.reliabilities["context_other_number"] < 0.6
        and model.reliabilities["regex_checksum"] > 0.95
    )


def test_label_model_recovers_reliabilities_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (50_000, 1))
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    votes = np.where(
        rng.random((50_000, 5)) < true_reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    reliabilities = label_model.fit_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)
    weights = label_model.fit_classifier(
        patterns, label_model.compute_posteriors(patterns, reliabilities), counts
    )
    model_accuracy, majority_accuracy = (
        np.mean((scores >= 0) == (true_labels[:, 0] > 0))
        for scores in (votes @ weights, votes.sum(axis=1))
    )
    assert model_accuracy > majority_accuracy + 0.05
