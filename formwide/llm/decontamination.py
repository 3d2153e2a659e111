"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised by lowercasing A to Z and treating all non-alphanumeric ASCII characters as word
separators. The automaton contains every word n-gram of the normalised benchmark, so a single scan of a document
finds them all, regardless of case, punctuation and spacing. Hits are mapped back to offsets in the original text.
"""

import functools
import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from formwide.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    text_bytes,
    with_struct_fields,
)
from formwide.llm.steps import store
from formwide.llm.tokens import character_spans, merge_ranges, tokens_of

_HITS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, contaminated boolean, "
    "hit_spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)

BenchmarkItems = list[tuple[str | None, bytes]]


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    automaton_bytes: int = 512 * 1024,
) -> DataFrame:
    """Mark the words covered by any n-gram of ``window`` words that also occurs in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; a question and its answers may be several rows with one id.
    Items shorter than ``window`` are matched whole, and items without words are ignored. Adds ``n_words``,
    ``n_hit``, ``contaminated``, the sorted ``item_ids`` as strings (a null id marks words but is not listed) and
    ``hit_spans``, each with its word range and code point range (end-exclusive).

    The automaton needs about 400 bytes per worker for each byte of benchmark text. A benchmark larger than
    ``automaton_bytes`` is therefore split into chunks of about that size. Each chunk costs one scan of the
    documents; the result is the same.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("data")
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.length("data") + F.coalesce(F.octet_length("item_id"), F.lit(0)))
    ).first()[0]
    n_chunks = max(math.ceil((n_bytes or 0) / automaton_bytes), 1)
    final_chunk, *other_chunks = (
        items.where(F.pmod(F.xxhash64("item_id", "data"), n_chunks) == i)
        for i in range(n_chunks)
    )
    if not other_chunks:
        return with_struct_fields(docs, _scan(final_chunk, window))
    chunk_hits = [
        store(_find_contaminated_docs(docs, chunk, window)) for chunk in other_chunks
    ]
    prior_hits = (
        functools.reduce(DataFrame.union, chunk_hits)
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("hits").alias("hits"))
    )
    return join_by_document_key(
        docs, prior_hits, lambda match: _scan(final_chunk, window, match["hits"])
    )


def _find_contaminated_docs(
    docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    return docs.select(
        document_key().alias(DOCUMENT_KEY), _scan(items, window).alias("hits")
    ).where("hits.contaminated")


def _scan(items: DataFrame, window: int, prior_hits: Column | None = None) -> Column:
    """Return the hits for one size-checked benchmark chunk, merged with an array of hits from other chunks."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        [(item_id, bytes(data)) for item_id, data in items.collect()]
    )
    schema = StructType.fromDDL(_HITS_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _build_automaton(broadcast_items.value, window)
        for texts, prior_batch in batches:
            hits = [
                _find_hits(automaton, text.as_py(), prior.as_py() or [])
                for text, prior in zip(texts, prior_batch)
            ]
            yield pa.array(hits, arrow_type)

    return scan(
        text_bytes(), F.array().cast("array<int>") if prior_hits is None else prior_hits
    )


def _join_tokens(tokens: list[bytes]) -> str:
    """Join tokens with single spaces, one character per byte. The outer spaces prevent mid-word matches."""
    return b" ".join([b"", *tokens, b""]).decode("latin-1")


def _build_automaton(items: BenchmarkItems, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and the ids of the items containing it."""
    automaton = ahocorasick.Automaton()
    for item_id, data in items:
        tokens = tokens_of(data)
        width = min(window, len(tokens))
        for start in range(len(tokens) - width + 1 if tokens else 0):
            ngram = _join_tokens(tokens[start : start + width])
            if ngram not in automaton:
                automaton.add_word(ngram, (width, set()))
            automaton.get(ngram)[1].add(item_id)
    automaton.make_automaton()
    return automaton


def _find_hits(
    automaton: ahocorasick.Automaton, data: bytes, prior_hits: list[dict]
) -> dict:
    tokens = tokens_of(data)
    normalised_text = _join_tokens(tokens)
    ranges = [
        (span["first_word"], span["end_word"])
        for hits in prior_hits
        for span in hits["hit_spans"]
    ]
    item_ids = {item_id for hits in prior_hits for item_id in hits["item_ids"]}
    end_word = prev_offset = 0
    for end_offset, (width, matched_ids) in (
        automaton.iter(normalised_text) if len(automaton) else ()
    ):
        end_word += normalised_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        ranges.append((end_word - width, end_word))
        item_ids |= matched_ids
    ranges = merge_ranges(ranges)
    return {
        "n_words": len(tokens),
        "n_hit": sum(end - start for start, end in ranges),
        "item_ids": sorted(item_ids - {None}),
        "contaminated": bool(ranges),
        "hit_spans": [
            word_span + char_span
            for word_span, char_span in zip(ranges, character_spans(data, ranges))
        ],
    }
