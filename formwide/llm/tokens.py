"""Tokenization for passage matching that ignores ASCII case and punctuation and maps back to the original text."""

import re
from collections.abc import Iterable

Range = tuple[int, int]

# Matches ASCII letters and digits, and all non-ASCII characters.
_TOKEN_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    code if _TOKEN_PATTERN.match(chr(code)) else 0x20 for code in range(256)
).lower()


def tokens_of(data: bytes) -> list[bytes]:
    """Split UTF-8 text into tokens, lowercasing ASCII letters."""
    return data.translate(_NORMALISATION_TABLE).split()


def character_spans(data: bytes, word_ranges: list[Range]) -> list[Range]:
    """Convert word ranges to code point ranges in the original text. End offsets are exclusive."""
    if not word_ranges:
        return []
    token_spans = [
        match.span() for match in _TOKEN_PATTERN.finditer(data.decode(errors="replace"))
    ]
    return [
        (token_spans[start][0], token_spans[end - 1][1]) for start, end in word_ranges
    ]


def merge_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Merge overlapping and adjacent ranges and return them in sorted order."""
    merged: list[Range] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
