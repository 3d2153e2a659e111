"""Tests that substring deduplication with difference-cover anchors matches a brute-force comparison of all windows."""

from collections import Counter

import pytest

from formwide.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    rank,
    word_ngrams,
    split_words,
)


def reference_substring_dedup(rows, window):
    min_rank_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for ngram in word_ngrams(split_words(text), window):
            min_rank_by_ngram.setdefault(ngram, rank(doc_id))
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, window))
            if min_rank_by_ngram[ngram] < rank(doc_id)
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def run_substring_dedup(spark, rows, window):
    deduplicated = remove_repeated_passages(documents(spark, rows), window).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in deduplicated
    )


@pytest.mark.parametrize(
    "period, size", [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_covers_every_distance(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((residue + distance) % period in cover for residue in cover)
        for distance in range(period)
    )


@pytest.mark.parametrize("window", [13, 50])
def test_finds_minimum_length_passage_at_every_alignment(spark, window):
    rows = list(EDGE_CASE_ROWS)
    for n in range(21 * 21):
        passage = generate_text(-n - 1, window - (n % 5 == 0))
        rows.append((2_000 + n, f"{generate_text(n, n // 21)} {passage} a{n}"))
        rows.append((3_000 + n, f"b{n} {generate_text(n + 500, n % 21)} {passage}"))
    assert run_substring_dedup(spark, rows, window) == reference_substring_dedup(
        rows, window
    )


@pytest.mark.parametrize("window", [1, 6, 13])
def test_matches_reference_on_highly_repetitive_text(spark, large, window):
    rows = [(n // 2, generate_text(n, n % 90, vocabulary=2)) for n in range(200)]
    assert run_substring_dedup(spark, rows, window) == reference_substring_dedup(
        rows, window
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " é\tx\na  b\nc y\n\nz a b c"), (3, None)]
    _, deduped_row, null_row = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        deduped_row.text,
        list(map(tuple, deduped_row.removed_spans)),
        null_row.text,
    ) == (" é\tx\ny\n\nz ", [(2, 5), (7, 10)], None)
