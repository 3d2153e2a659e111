"""Test the segment join and bit-parallel check against a dynamic-programming edit distance."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from formwide.llm import line_dedup, segment_index
from formwide.llm.edit_distance import char_count_signature, within_edit_distance
from formwide.llm.line_dedup import remove_repeated_lines
from formwide.scale.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, documents, rank

COLUMNS = "doc_id", "text", "n_lines", "n_removed_lines"
ALPHABET = "abé\U0001f600"


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_char_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *ALPHABET])
            + text[position + rng.randrange(2) :]
        )
    return text


def reference_line_dedup(rows, max_edits, min_length):
    def is_near_duplicate(left, right):
        comparable = (
            min(len(left), len(right)) >= min_length
            and abs(len(left) - len(right)) <= max_edits
        )
        return left == right or comparable and distance(left, right) <= max_edits

    results, seen_lines = Counter(), set()
    for (doc_id, text), n_rows in sorted(
        Counter(rows).items(), key=lambda item: rank(item[0][0])
    ):
        kept_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            content = line.strip(" \t\v\f\r")
            is_duplicate = bool(content) and any(
                is_near_duplicate(content, seen_line) for seen_line in seen_lines
            )
            seen_lines.add(content)
            n_lines = n_lines + bool(content)
            n_removed = n_removed + is_duplicate
            kept_lines += [] if is_duplicate else [line]
        results[doc_id, text and "\n".join(kept_lines), n_lines, n_removed] += n_rows
    return results


@pytest.mark.parametrize("bound", [0, 1, 2, 5])
def test_banded_edit_distance_and_char_count_signature_on_random_pairs(spark, bound):
    rng = random.Random(bound)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(25))) for _ in range(2_000)]
    pairs = [
        (text, apply_random_char_edits(rng, text, rng.randrange(2 * bound + 3)))
        for text in texts
    ]
    left_col, right_col = F.col("one"), F.col("other")
    hamming_distance = F.bit_count(
        char_count_signature(left_col).bitwiseXOR(char_count_signature(right_col))
    )
    pairs_df = create_local_df(spark, pairs, "one string, other string").repartition(2)
    for left, right, is_within, n_differing_bits in pairs_df.select(
        left_col,
        right_col,
        within_edit_distance(left_col, right_col, bound),
        hamming_distance,
    ).collect():
        assert is_within == (distance(left, right) <= bound)
        assert n_differing_bits + abs(len(left) - len(right)) <= 2 * distance(
            left, right
        )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_matches_reference_near_min_length_and_length_bucket_boundaries(
    spark, max_edits
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices(ALPHABET, k=length))
        for length in (9, 10, 11, 20, 31, 32, 33, 63, 64) * 3
    ]
    lines = [
        apply_random_char_edits(
            rng, rng.choice(base_lines), rng.randrange(max_edits + 3)
        )
        for _ in range(240)
    ]
    rows = [(n, "\n".join(lines[n::60])) for n in range(60)]
    deduplicated_df = remove_repeated_lines(
        documents(spark, rows), max_edits, min_fuzzy_length=10
    )
    assert collect_row_counts(deduplicated_df, *COLUMNS) == reference_line_dedup(
        rows, max_edits, 10
    )


def test_skewed_segment_is_compared_in_tiles(spark, large, monkeypatch):
    monkeypatch.setattr(segment_index, "TILE_LINES", 20)
    rows = [(n, f"Page visit no. {n * n * 7_919 % 10**5}\nHome") for n in range(150)]
    assert collect_row_counts(
        remove_repeated_lines(documents(spark, rows), 2, 12), *COLUMNS
    ) == reference_line_dedup(rows, 2, 12)


@pytest.mark.parametrize(
    "template", ["Your session has the key {}", "{} has joined the channel"]
)
def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch, template):
    rng = random.Random(0)
    original_verify = line_dedup._with_earlier_neighbour
    comparison_counts = []
    lines = [
        template.format("".join(rng.choices("cdefghij", k=rng.randrange(8, 12))))
        for _ in range(130)
    ]
    rows = list(
        enumerate(
            lines
            + [
                apply_random_char_edits(rng, line, 1 + n % 3)
                for n, line in enumerate(lines[:90])
            ]
        )
    )

    def count_comparisons_and_verify(entries, max_edits):
        comparisons_per_key = F.count("*") * F.count_if(F.col("slot") <= max_edits)
        comparison_counts.extend(
            count
            for _, count in entries.groupBy("key").agg(comparisons_per_key).collect()
        )
        return original_verify(entries, max_edits)

    monkeypatch.setattr(segment_index, "TILE_LINES", 20)
    monkeypatch.setattr(
        line_dedup, "_with_earlier_neighbour", count_comparisons_and_verify
    )
    assert collect_row_counts(
        remove_repeated_lines(documents(spark, rows), 2, 12), *COLUMNS
    ) == reference_line_dedup(rows, 2, 12)
    assert sum(comparison_counts) < len(rows) ** 2 / 3


def test_handles_blank_padded_short_and_edge_case_lines(spark):
    rows = [
        (1, "Yes\n\n  Home \r\nYes\n"),
        (2, "Yet\n \nHome\n\n"),
        (2_000, EDGE_CASE_ROWS[-1][1]),
        *EDGE_CASE_ROWS,
    ]
    assert collect_row_counts(
        remove_repeated_lines(documents(spark, rows)), *COLUMNS
    ) == reference_line_dedup(rows, 2, 40)


def test_handles_edits_at_both_ends_of_very_long_line(spark):
    line = EDGE_CASE_ROWS[-1][1]
    rows = [(1, line), (2, f"<{line}>"), (3, f"(({line}))")]
    deduplicated_df = remove_repeated_lines(documents(spark, rows))
    assert collect_row_counts(deduplicated_df, "doc_id", "n_removed_lines") == Counter(
        [(1, 0), (2, 1), (3, 0)]
    )
