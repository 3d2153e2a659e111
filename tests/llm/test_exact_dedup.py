"""Test block-based exact deduplication against grouping texts with a Python dict."""

import itertools
import re
from collections import Counter, defaultdict

import pytest

from formwide.llm import exact_dedup
from formwide.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, documents, rank

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    groups = ((ids, min(ids, key=rank)) for ids in ids_by_text.values())
    return Counter(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in groups
        for doc_id in ids
    )


def test_handles_edge_case_rows_and_whitespace(spark):
    text_variants = [
        "a b",
        "a \t\n b",
        "a\vb",
        " a b",
        "a b ",
        "a b",
        "A b",
        EDGE_CASE_ROWS[-1][1],
        EDGE_CASE_ROWS[-1][1] + "x",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(text_variants)]
    assert collect_row_counts(
        mark_exact_duplicates(documents(spark, rows)), *COLUMNS
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize(
    "sort_groups", [1, 2**30], ids=["every_hash_collides", "usual"]
)
def test_distinguishes_all_short_texts_at_every_block_level(
    spark, monkeypatch, sort_groups
):
    monkeypatch.setattr(exact_dedup, "_SORT_GROUPS", sort_groups)
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product("aé", repeat=length)
    ]
    rows = list(enumerate(texts + texts[::3]))
    assert collect_row_counts(
        mark_exact_duplicates(documents(spark, rows), block_bytes=3), *COLUMNS
    ) == reference_exact_dedup(rows)


def test_handles_skew_when_half_of_rows_share_one_text(spark, large):
    rows = [
        (n, "the same old text" if n % 2 else f"the same old {n % 700}")
        for n in range(3_000)
    ]
    assert collect_row_counts(
        mark_exact_duplicates(documents(spark, rows), block_bytes=4), *COLUMNS
    ) == reference_exact_dedup(rows)
