"""Detect licences in documents with a word-level suffix automaton of the licence texts.

Streaming a document through the automaton gives its matching statistics. Long matches that appear in the same order
in the document and a template are chained, so a licence is still detected when names, years or comment markers
have been inserted. The scan is a single pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from formwide.llm.documents import text_bytes, with_struct_fields
from formwide.llm.license_texts import LICENSE_PHRASES, TEMPLATES
from formwide.llm.suffix_automaton import SuffixAutomaton
from formwide.llm.tokens import character_spans, tokens_of

# Minimum length of a match in a chain, and maximum gap between consecutive matches.
MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 20

# Templates shorter than this require full coverage, since every word matters (e.g. the version number).
EXACT_MATCH_WORD_LIMIT = 15

_SCAN_SCHEMA = (
    "n_words bigint, license_labels array<string>, license_score double, "
    "license_mentions array<struct<label: string, word: bigint>>, "
    "license_spans array<struct<label: string, coverage: double, start: bigint, end: bigint>>"
)

LabeledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = TEMPLATES,
    phrases: LabeledTexts = LICENSE_PHRASES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Find licence texts and mentions of licences, ignoring ASCII case and punctuation.

    ``templates`` and ``phrases`` are (label, text) pairs. Adds ``n_words`` and:

    - ``license_mentions``: every exact occurrence of a phrase, with the zero-based index of its first word.
    - ``license_spans``: the code point ranges that cover at least ``min_coverage`` of a template's words.
      When matches for similar templates overlap, only the best one is reported.
    - ``license_labels``: the sorted distinct labels from both.
    - ``license_score``: the highest span coverage, or 0 if there are no spans.

    Texts without words get empty arrays.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, phrases, min_coverage)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], arrow_type)

    return with_struct_fields(docs, scan(text_bytes()))


class _Match(NamedTuple):
    """A run of words common to a document and a template, identified by its end offset in each."""

    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    """A sequence of matches spanning document words ``[first, end)`` and matching ``covered`` template words."""

    covered: int
    first: int
    end: int


class _LicenseScanner:
    def __init__(
        self, templates: LabeledTexts, phrases: LabeledTexts, min_coverage: float
    ) -> None:
        patterns = [*phrases, *templates]
        sequences = [tokens_of(text.encode()) for _, text in patterns]
        self._automaton = SuffixAutomaton(sequences)
        self._labels = [label for label, _ in patterns]
        self._sizes = [len(sequence) for sequence in sequences]
        self._needed = [
            size if size < EXACT_MATCH_WORD_LIMIT else size * min_coverage
            for size in self._sizes
        ]
        self._n_phrases = len(phrases)
        self._min_length = min(size for size in [MIN_MATCH_WORDS, *self._sizes] if size)

    def scan(self, data: bytes) -> dict:
        tokens = tokens_of(data)
        mentions, candidates = [], []
        for pattern_id, matches in self._maximal_matches(tokens).items():
            size = self._sizes[pattern_id]
            if pattern_id < self._n_phrases:
                mentions += [
                    (self._labels[pattern_id], match.end - size)
                    for match in matches
                    if match.length == size
                ]
            else:
                candidates += [
                    (pattern_id, chain)
                    for chain in _build_match_chains(matches)
                    if chain.covered >= self._needed[pattern_id]
                ]
        selected = self._best_fitting(candidates)
        detections = [
            (self._labels[pattern_id], chain.covered / self._sizes[pattern_id])
            for pattern_id, chain in selected
        ]
        char_spans = character_spans(
            data, [(chain.first, chain.end) for _, chain in selected]
        )
        return {
            "n_words": len(tokens),
            "license_labels": sorted({label for label, _ in mentions + detections}),
            "license_score": max((coverage for _, coverage in detections), default=0.0),
            "license_mentions": sorted(mentions, key=lambda mention: mention[1]),
            "license_spans": [
                detection + char_span
                for detection, char_span in zip(detections, char_spans)
            ],
        }

    def _maximal_matches(self, tokens: list[bytes]) -> dict[int, list[_Match]]:
        """Return each pattern's maximal matches that reach ``MIN_MATCH_WORDS`` or cover the whole pattern."""
        matches_by_start = {}
        for end, max_length, state in self._automaton.matching_statistics(
            tokens, self._min_length
        ):
            occurrences = self._automaton.occurrences(
                state, max_length, self._min_length
            )
            for (pattern_id, template_end), length in occurrences.items():
                if length >= MIN_MATCH_WORDS or length == self._sizes[pattern_id]:
                    matches_by_start[
                        pattern_id, end - length, template_end - length
                    ] = _Match(end, template_end, length)
        matches = defaultdict(list)
        for (pattern_id, _, _), match in matches_by_start.items():
            matches[pattern_id].append(match)
        return matches

    def _best_fitting(
        self, candidates: list[tuple[int, _Chain]]
    ) -> list[tuple[int, _Chain]]:
        """Greedily select non-overlapping chains by matched minus missed template words; return them in text order."""
        selected, used_positions = [], set()
        for pattern_id, chain in sorted(
            candidates,
            key=lambda candidate: self._sizes[candidate[0]] - 2 * candidate[1].covered,
        ):
            positions = range(chain.first, chain.end)
            if used_positions.isdisjoint(positions):
                used_positions.update(positions)
                selected.append((pattern_id, chain))
        return sorted(selected, key=lambda candidate: candidate[1].first)


def _build_match_chains(matches: list[_Match]) -> list[_Chain]:
    """Return the highest-coverage chain ending at each match. All matches must be against the same template."""
    matches = sorted(matches)
    chains: list[_Chain] = []
    for index, match in enumerate(matches):
        best = _Chain(match.length, match.end - match.length, match.end)
        max_delta = match.length + MAX_GAP_WORDS
        for prev_index in reversed(range(index)):
            doc_delta = match.end - matches[prev_index].end
            template_delta = match.template_end - matches[prev_index].template_end
            if doc_delta > max_delta:
                break
            if doc_delta > 0 and 0 < template_delta <= max_delta:
                covered = chains[prev_index].covered + min(
                    match.length, doc_delta, template_delta
                )
                best = max(best, _Chain(covered, chains[prev_index].first, match.end))
        chains.append(best)
    return chains
