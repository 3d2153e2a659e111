"""Test backoff scoring with sharded count tables against an in-memory n-gram counter."""

import math
from collections import Counter

import pytest

from formwide.llm import backoff
from formwide.llm.backoff import score_backoff
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    word_ngrams,
    split_words,
)

ROWS = [
    (n, generate_text(n, n % 40, vocabulary=4 + n % 30)) for n in range(120)
] + EDGE_CASE_ROWS


def count_ngrams(texts, order):
    tokenized = [split_words(text, fold_case=True) for text in texts]
    counts = Counter(
        ngram
        for words in tokenized
        for n in range(1, order + 1)
        for ngram in word_ngrams(words, n)
    )
    counts[()] = sum(map(len, tokenized))
    return counts


def assert_scores_match_reference(row, get_count, order, discount):
    def score(ngram):
        if get_count(ngram):
            return get_count(ngram) / get_count(ngram[:-1])
        return discount * (
            score(ngram[1:]) if len(ngram) > 1 else 1 / max(get_count(()), 1)
        )

    words = split_words(row.text, fold_case=True)
    expected_score = sum(
        math.log10(score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )
    assert (row.n_words, row.n_unseen) == (
        len(words),
        sum(not get_count((word,)) for word in words),
    )
    assert row.log10_score == pytest.approx(expected_score)
    assert row.perplexity == (
        pytest.approx(10 ** (-expected_score / len(words))) if words else None
    )


@pytest.mark.parametrize("order, block_bytes", [(1, 10**6), (3, 300), (4, 10**6)])
def test_leave_one_out_scores_match_reference(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", block_bytes)
    counts = count_ngrams([text for _, text in ROWS], order)
    scored_rows = score_backoff(documents(spark, ROWS), order=order).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(ROWS)
    for row in scored_rows:
        doc_counts = count_ngrams([row.text], order)
        assert_scores_match_reference(
            row, lambda ngram: counts[ngram] - doc_counts[ngram], order, 0.4
        )


@pytest.mark.parametrize("corpus", [ROWS[::2], []], ids=["half", "empty"])
def test_scores_documents_against_separate_corpus(spark, corpus):
    counts = count_ngrams([text for _, text in corpus], 3)
    for row in score_backoff(
        documents(spark, ROWS), documents(spark, corpus), discount=0.5
    ).collect():
        assert_scores_match_reference(row, counts.__getitem__, 3, 0.5)
