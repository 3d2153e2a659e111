"""Tests for transitive record linkage and near-duplicate detection, checked against all-pairs comparisons."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from formwide.operators import similarity
from formwide.operators.components import link_by_shared_keys
from formwide.operators.similarity import (
    UNRELATED_SIMILARITY,
    band_shape,
    single_edit_keys,
)
from formwide.plans.linkage import copied_forms, identities
from formwide.scale.skew import HOT_KEY_ROWS_SETTING
from formwide.scale.small import create_local_df
from tests.brute_force import connected_components, edit_distance, fold
from tests.example_study import EXAMPLE_TABLES, form, make_response
from tests.sql_comparison import run_sql_file
from tests.support import evaluate, rows, settings, make_study


def test_linking_handles_long_chains_and_hot_keys(spark):
    shuffled_nodes = Random(4).sample(range(100, 160), 60)
    chains = [range(60), shuffled_nodes]
    memberships = [
        (node, f"{edge}")
        for chain in chains
        for edge in pairwise(chain)
        for node in edge
    ]
    memberships += [(node, "crowd") for node in range(200, 500)] + [(-1, "alone")] * 2
    roots = dict(
        rows(
            link_by_shared_keys(
                create_local_df(spark, memberships, "node bigint, key string")
            )
        )
    )
    assert roots == {
        node: min(group)
        for group in (*chains, range(200, 500))
        for node in group
        if node != min(group)
    }


def test_texts_share_key_iff_edit_distance_is_one(spark):
    rng = Random(5)
    texts = sorted(
        {"".join(rng.choices("ab😀", k=rng.randrange(6))) for _ in range(200)}
    )
    keys_by_text = dict(
        zip(texts, map(set, evaluate(spark, single_edit_keys(F.col("text")), texts)))
    )
    for left, right in combinations(texts, 2):
        assert bool(keys_by_text[left] & keys_by_text[right]) == (
            edit_distance(left, right) == 1
        )


def test_edit_keys_do_not_truncate_long_texts(spark):
    texts = ["x" * 100_000 + suffix for suffix in ("ab", "ac", "cd")]
    ab_keys, ac_keys, cd_keys = map(
        set, evaluate(spark, single_edit_keys(F.col("text")), texts)
    )
    assert ab_keys & ac_keys and not ab_keys & cd_keys


def test_edit_keys_match_across_block_boundaries_without_python_udfs(spark):
    text = "".join(Random(7).choices("abcdefgh", k=200))
    edits = ("x", 0), ("x", 1), ("", 1)
    edited_texts = [
        text[:pos] + inserted + text[pos + n_deleted :]
        for pos in (63, 64, 128, 136)
        for inserted, n_deleted in edits
    ]
    original_keys, *edited_keys = map(
        set, evaluate(spark, single_edit_keys(F.col("text")), [text, *edited_texts])
    )
    assert all(original_keys & keys for keys in edited_keys)
    keys_df = spark.range(1).select(single_edit_keys(F.col("id").cast("string")))
    assert "Python" not in keys_df._jdf.queryExecution().executedPlan().toString()


def test_spelling_groups_match_brute_force(spark, awkward_folder, large):
    slots = run_sql_file("history_slot_columns", awkward_folder)
    variables = {
        slot["ordinal"]: slot["var_name"].lower() for slot in slots if slot["nominal"]
    }
    values = [
        slot
        for slot in run_sql_file("history_slot_values", awkward_folder)
        if slot["ordinal"] in variables
    ]
    counts = Counter(
        (variables[slot["ordinal"]], fold(slot["value"]))
        for slot in values
        if fold(slot["value"])
    )

    def are_neighbours(left: tuple, right: tuple) -> bool:
        (variable, text), (other_variable, other_text) = left, right
        return (
            variable == other_variable
            and min(len(text), len(other_text)) >= 5
            and edit_distance(text, other_text) == 1
        )

    expected = [
        (
            *spelling,
            counts[spelling],
            min(group, key=lambda member: (-counts[member], member))[1],
            len(group),
        )
        for group in connected_components(counts, are_neighbours)
        for spelling in group
    ]
    assert max(size for *_, size in expected) > 2
    assert rows(identities.group_value_spellings(spark, awkward_folder)) == sorted(
        expected
    )


@pytest.fixture(scope="module")
def answer_sets() -> dict[int, set[tuple[int, str]]]:
    """Build unrelated forms, near-duplicates above and below the threshold, short forms and many exact duplicates."""
    rng = Random(6)
    originals = [{(field, rng.choice("abc")) for field in range(36)} for _ in range(40)]
    near_duplicates = [
        {(field, "new" if field < i % 7 else value) for field, value in original}
        for i, original in enumerate(originals)
    ]
    short_form = {(field, "a") for field in range(19)}
    return dict(
        enumerate(
            [*originals, *near_duplicates, short_form, short_form, *[originals[1]] * 40]
        )
    )


@pytest.fixture(scope="module")
def copies(spark, answer_sets):
    cells = [
        (form_id, *answer)
        for form_id, answers in answer_sets.items()
        for answer in sorted(answers)
    ]
    tables = {
        "form_part_elem_inputs": [
            (field, 301, f"q{field}", field, None, None, None, None)
            for field in range(36)
        ],
        "forms": [form(form_id, form_id % 4 or None, 3) for form_id in answer_sets],
        "form_responses": [
            make_response(response_id, *cell) for response_id, cell in enumerate(cells)
        ],
    }
    return make_study(spark, EXAMPLE_TABLES | tables)


@pytest.fixture(scope="module")
def true_pairs(answer_sets) -> dict[tuple[int, int], float]:
    eligible_forms = [
        (form_id, answers)
        for form_id, answers in answer_sets.items()
        if len(answers) >= 20
    ]
    pairs = {
        (a, b): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(eligible_forms, 2)
    }
    return {pair: jaccard for pair, jaccard in pairs.items() if jaccard >= 0.8}


def test_copied_form_pairs_have_exact_jaccard_similarity(
    spark, copies, true_pairs, large
):
    assert 0.8 in true_pairs.values()
    expected = [
        (a, b, jaccard, a % 4 == b % 4 != 0) for (a, b), jaccard in true_pairs.items()
    ]
    assert rows(copied_forms.copied_form_pairs(spark, copies)) == expected


def test_copied_form_groups_are_connected_components_of_pairs(
    spark, copies, answer_sets, true_pairs
):
    groups = connected_components(
        answer_sets, lambda left, right: (right, left) in true_pairs
    )
    expected = [
        (
            form_id,
            form_id % 4 or None,
            min(group),
            len(group),
            len({member % 4 for member in group} - {0}),
        )
        for group in groups
        for form_id in group
        if len(group) > 1
    ]
    assert rows(copied_forms.copied_form_groups(spark, copies)) == sorted(expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    near_duplicates = [
        (set_id, [*range(40), 1_000 + set_id]) for set_id in range(1, 2_000)
    ]
    below_threshold_set = (0, [*range(35), *range(100, 105)])
    raw_sets_df = create_local_df(
        spark,
        [below_threshold_set, *near_duplicates],
        "set_id bigint, tokens array<bigint>",
    )
    sets_df = raw_sets_df.withColumn(
        "tokens", F.transform("tokens", lambda token: F.xxhash64(token))
    )
    original_keep_similar = similarity._keep_similar
    candidate_counts = []

    def spy_keep_similar(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_keep_similar(candidates, *args)

    monkeypatch.setattr(similarity, "_keep_similar", spy_keep_similar)
    assert rows(similarity.cluster_similar_sets(sets_df, 0.8)) == [
        (set_id, 1) for set_id in range(2, 2_000)
    ]
    assert sum(candidate_counts) < 50 * len(near_duplicates)


@pytest.mark.parametrize("n_sets", [0, 10**4, 10**10])
def test_lsh_band_shape_preserves_recall_and_bounds_candidates(n_sets):
    n_bands, band_length = band_shape(n_sets, 0.8)
    assert (1 - 0.8**band_length) ** n_bands <= 1e-4
    assert n_sets * UNRELATED_SIMILARITY**band_length <= 1


@pytest.mark.parametrize(
    "n_sets", [0, 10**6], ids=["bands_of_a_small_table", "bands_of_a_large_one"]
)
def test_all_pairs_at_similarity_threshold_are_clustered(spark, monkeypatch, n_sets):
    monkeypatch.setattr(
        similarity, "band_shape", lambda _, threshold: band_shape(n_sets, threshold)
    )
    tokens_expr = "transform(sequence(id % 2 * 3, id % 2 * 3 + 26), token -> xxhash64(id div 2, token))"
    sets_df = spark.range(2_000).selectExpr("id AS set_id", f"{tokens_expr} AS tokens")
    assert rows(similarity.cluster_similar_sets(sets_df, 0.8)) == [
        (set_id + 1, set_id) for set_id in range(0, 2_000, 2)
    ]


@pytest.mark.parametrize("crowd", [4, 100_000])
def test_only_shared_bands_are_stored(spark, crowd):
    tokens_expr = "transform(sequence(0, 29), token -> xxhash64(if(id < 40, 0, least(id, 298)), token))"
    sets_df = spark.range(300).selectExpr("id AS set_id", f"{tokens_expr} AS tokens")
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(crowd)}):
        shared_bands_df = similarity._find_shared_bands(sets_df, 0.8)
    n_bands, _ = band_shape(300, 0.8)
    assert rows(shared_bands_df.groupBy("set_id").count()) == [
        (set_id, n_bands) for set_id in (*range(40), 298, 299)
    ]
