"""Test automaton-based contamination detection against a brute-force sliding-window lookup."""

import re
from collections import Counter, defaultdict

import pytest

from formwide.llm.decontamination import mark_contamination
from formwide.scale.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, word_ngrams


def run_mark_contamination(spark, rows, items, **options):
    benchmark_df = create_local_df(spark, items, "item_id bigint, text string")
    return mark_contamination(documents(spark, rows), benchmark_df, **options)


def tokens(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(tokens(text), min(window, len(tokens(text))) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    results = Counter()
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokens(text)
        hits = [
            (start, ngram)
            for n in ngram_sizes
            for start, ngram in enumerate(word_ngrams(words, n))
            if ngram in item_ids_by_ngram
        ]
        n_hit = len(
            {start + offset for start, ngram in hits for offset in range(len(ngram))}
        )
        matched_ids = {
            str(item_id)
            for _, ngram in hits
            for item_id in item_ids_by_ngram[ngram] - {None}
        }
        results[doc_id, len(words), n_hit, n_hit > 0, tuple(sorted(matched_ids))] += 1
    return results


@pytest.mark.parametrize(
    "automaton_bytes", [10_000, 150], ids=["one_automaton", "several"]
)
def test_matches_reference_for_overlapping_short_duplicate_and_edge_case_items(
    spark, automaton_bytes
):
    rows = [(n, generate_text(n, n, vocabulary=3)) for n in range(80)] + EDGE_CASE_ROWS
    items = [(n, generate_text(-n, n, vocabulary=3)) for n in range(4, 15)]
    items += [
        (20, None),
        (21, "?!"),
        (None, "ÉLAN"),
        (9, generate_text(1005, 8)),
        (100, generate_text(1005, 30)),
        *items[:2],
    ]
    result_rows = run_mark_contamination(
        spark, rows, items, window=6, automaton_bytes=automaton_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, row.contaminated, tuple(row.item_ids))
        for row in result_rows
    )
    assert actual == reference_contamination(rows, items, 6)


def test_hit_span_offsets_refer_to_original_text(spark):
    text = "\U0001f600 Voilà: WHAT is\n\nthe   capital—of... Perú?! somewhat is the capital—of Perú"
    (span,) = (
        run_mark_contamination(spark, [(1, text)], [(1, "What is the capital—of Perú")])
        .first()
        .hit_spans
    )
    assert (span.first_word, span.end_word) == (2, 7)
    assert text[span.start : span.end] == "WHAT is\n\nthe   capital—of... Perú"


def test_empty_benchmark_flags_no_documents(spark):
    assert run_mark_contamination(spark, EDGE_CASE_ROWS, []).where(
        "NOT contaminated"
    ).count() == len(EDGE_CASE_ROWS)
