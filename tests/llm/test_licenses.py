"""Test the suffix automaton against brute-force search, and license detection on realistic file contents."""

import textwrap

from hypothesis import given
from hypothesis import strategies as st

from formwide.llm.license_texts import TEMPLATES
from formwide.llm.licenses import scan_licenses
from formwide.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

LONGEST_TEMPLATE_BY_LICENSE = dict(
    sorted(TEMPLATES, key=lambda template: len(template[1]))
)


def scan(spark, *texts, **options):
    return (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def common_suffix_length(left, right):
    return max(
        n
        for n in range(min(len(left), len(right)) + 1)
        if left[len(left) - n :] == right[len(right) - n :]
    )


@given(
    st.lists(st.text("abc", max_size=12), max_size=4),
    st.text("abcd", max_size=20),
    st.integers(1, 3),
)
def test_matching_statistics_and_occurrences_match_brute_force(
    sequences, text, min_length
):
    automaton = SuffixAutomaton(sequences)
    statistics = automaton.matching_statistics(text, min_length)
    occurrences_by_end = {
        end: automaton.occurrences(state, length, min_length)
        for end, length, state in statistics
    }
    positions = [
        (seq_index, end)
        for seq_index, sequence in enumerate(sequences)
        for end in range(1, len(sequence) + 1)
    ]
    for end in range(1, len(text) + 1):
        lengths = {
            (seq_index, seq_end): common_suffix_length(
                text[:end], sequences[seq_index][:seq_end]
            )
            for seq_index, seq_end in positions
        }
        assert occurrences_by_end.get(end, {}) == {
            position: length
            for position, length in lengths.items()
            if length >= min_length
        }


def test_distinguishes_each_template_from_similar_licenses(spark):
    rows = scan(
        spark,
        *(f"Ça va. {text.strip()} {generate_text(1, 9)}" for _, text in TEMPLATES),
    )
    for (label, _), row in zip(TEMPLATES, rows):
        assert [
            (span.label, span.coverage, span.start) for span in row.license_spans
        ] == [(label, 1.0, 7)]


def test_modified_license_in_comment_yields_one_span_per_occurrence(spark):
    modified_license = LONGEST_TEMPLATE_BY_LICENSE["bsd-3-clause"].replace(
        "the copyright holder", "Zéphyr Widgets Incorporated"
    )
    comment = textwrap.indent(textwrap.fill(modified_license.upper(), 40), " * ")
    (row,) = scan(spark, f"/*{comment}*/ {generate_text(1, 30_000)} /*{comment}*/")
    assert [span.label for span in row.license_spans] == [
        "bsd-3-clause"
    ] * 2 and 0.9 < row.license_score < 1
    for span in row.license_spans:
        matched_text = row.text[span.start : span.end]
        assert matched_text.startswith(
            "REDISTRIBUTION AND USE"
        ) and matched_text.endswith("PERMISSION")


def test_ignores_license_fragments_and_reordered_text(spark):
    words = LONGEST_TEMPLATE_BY_LICENSE["mit"].split()
    reordered_words = [
        word for start in range(len(words), -1, -8) for word in words[start : start + 8]
    ]
    rows = scan(
        spark,
        " ".join(words[:30]),
        " ".join(reordered_words),
        *(text for _, text in EDGE_CASE_ROWS),
    )
    assert {(len(row.license_labels), row.license_score) for row in rows} == {(0, 0.0)}


def test_phrases_match_consecutive_whole_words(spark):
    text = "MIT-License, submit license, mit licensed, éMIT license; the Apache\nLicense, Version 2 mit_LICENSE"
    (row,) = scan(spark, text)
    assert list(map(tuple, row.license_mentions)) == [
        ("mit", 0),
        ("apache", 9),
        ("mit", 13),
    ]
    assert (row.n_words, row.license_labels) == (15, ["apache", "mit"])


def test_supports_overlapping_and_single_word_custom_phrases(spark):
    (row,) = scan(
        spark,
        "a a a WTFPL",
        phrases=[("twice", "a a"), ("single", "wtfpl"), ("void", "")],
        templates=[],
    )
    assert list(map(tuple, row.license_mentions)) == [
        ("twice", 0),
        ("twice", 1),
        ("single", 3),
    ]
