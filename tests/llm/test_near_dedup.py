"""Tests that sketching, LSH banding and tiling find the same connected components as an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from formwide.llm import hyperminhash, linking
from formwide.llm.hyperminhash import ShingleSets, estimate_jaccard, compute_sketches
from formwide.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    rank,
    word_ngrams,
    split_words,
)

COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def reference_near_dedup(rows, shingle_words):
    tokenized = (split_words(text, fold_case=True) for _, text in rows)
    shingle_sets = [
        set(word_ngrams(words, min(shingle_words, len(words)) or 1))
        for words in tokenized
    ]
    components = [{index} for index in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        if n_common and 100 * n_common >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    min_ids = [
        min((rows[member][0] for member in component), key=rank)
        for component in components
    ]
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_word_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def sketch_pairs(n_pairs, n_common, n_own):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_common + 2 * n_own), np.uint64
    )
    sizes = np.full(n_pairs, n_common + n_own)
    return (
        compute_sketches(ShingleSets(side.ravel(), sizes))
        for side in (hashes[:, n_own:], hashes[:, :-n_own])
    )


@pytest.mark.parametrize("n_own", [1, 10, 500])
def test_sets_at_threshold_pass_lsh_banding_and_jaccard_estimate(n_own):
    left, right = sketch_pairs(500, 8 * n_own, n_own)
    estimates = estimate_jaccard(left, 9 * n_own, right, np.array([9 * n_own]))
    assert estimates.mean() == pytest.approx(
        0.8, abs=0.005
    ) and estimates.min() > hyperminhash.estimate_lower_bound(0.8)
    assert (
        (left == right)
        .reshape(500, -1, hyperminhash.choose_band_width(0.8))
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_jaccard_estimate_corrects_for_register_collisions(monkeypatch):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 2)
    left, right = sketch_pairs(300, 0, 3_000)
    assert (left == right).mean() > 0.04
    assert estimate_jaccard(
        left, 3_000, right, np.array([3_000])
    ).mean() == pytest.approx(0, abs=0.005)


def test_matches_reference_on_borderline_pairs_chains_and_edge_cases(spark):
    at_threshold = [
        generate_text(n, n * size + 3) for n in range(1, 40) for size in (4, 5)
    ]
    below_threshold = [
        generate_text(-n - 100, length + 3)
        for n in range(1, 40)
        for length in (4 * n - 1, 5 * n)
    ]
    chain = [
        " ".join(generate_text(77, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts = [*at_threshold, *below_threshold, *chain, "a b", "A\tB", "a b c", "b a"]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (2_000, apply_random_word_edits(EDGE_CASE_ROWS[-1][1], 0, 50)),
    ]
    assert collect_row_counts(
        mark_near_duplicates(documents(spark, rows), shingle_words=4), *COLUMNS
    ) == reference_near_dedup(rows, 4)


def test_matches_reference_on_multi_chunk_cluster_with_outliers(spark, large):
    variants = [
        apply_random_word_edits(generate_text(1, 150), n, n % 5) for n in range(150)
    ]
    rows = list(
        enumerate(
            variants
            + [
                apply_random_word_edits(variant, -n - 500, 1)
                for n, variant in enumerate(variants[::2])
            ]
        )
    )
    expected = reference_near_dedup(rows, 5)
    assert 10 < sum(kept for *_, kept in expected) < 100
    assert (
        collect_row_counts(
            mark_near_duplicates(documents(spark, rows), chunk_documents=15), *COLUMNS
        )
        == expected
    )


def test_finds_rare_matches_among_templated_pages_without_all_pairs_comparison(
    spark, monkeypatch
):
    pages = [f"{generate_text(1, 74)} {generate_text(n + 2, 30)}" for n in range(600)]
    at_threshold = [
        " ".join(page.split()[:84]) + f" own{n}" * (n % 2)
        for n, page in enumerate(pages[:40])
    ]
    rows = list(enumerate(pages + at_threshold))
    original_search_tiles = linking.search_tiles
    tile_row_counts = []

    def search_tiles_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_search_tiles(tiles, *args)

    monkeypatch.setattr(linking, "search_tiles", search_tiles_spy)
    assert collect_row_counts(
        mark_near_duplicates(documents(spark, rows), chunk_documents=20), *COLUMNS
    ) == reference_near_dedup(rows, 5)
    assert sum(tile_row_counts) < 4 * len(rows)


def test_keeps_exactly_one_row_per_component(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (2, f"{text} more"),
        (3, text.upper()),
        (4, generate_text(2, 200)),
        (5, ""),
        (6, None),
    ]
    assert collect_row_counts(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == Counter([(2,), (4,), (5,), (6,)])
