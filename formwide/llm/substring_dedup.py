"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues such that, for any two positions, some shift smaller than the
period moves both into the set (Burkhardt and Karkkainen, 2003). Two copies of a window therefore contain the same
shorter anchor at cover positions in both documents, so hashing only those positions misses no duplicates. Shared
anchors are then extended to the surrounding windows. These are grouped by 96-bit fingerprint instead of compared
pairwise, so the cost of a passage is linear in its number of copies.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from formwide.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    text_bytes,
)
from formwide.llm.shards import (
    group_by_shard,
    count_shards,
    pack_by_shard,
    assign_shards,
    unpack_column,
)
from formwide.llm.steps import store, stored_result
from formwide.llm.words import (
    TokenizedTexts,
    factorize,
    iter_sub_batches,
    unfold,
    window_hashes,
)

_LOCATION_COLUMNS = "rank", "digest", "place"
_LOCATIONS_SCHEMA = (
    "shard int, rank array<bigint>, digest array<bigint>, place array<int>"
)
_OCCURRENCES_SCHEMA = (
    f"{_LOCATIONS_SCHEMA}, hash array<bigint>, check array<int>, settled array<boolean>"
)
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<first_word: bigint, end_word: bigint>>, rest binary"

# Maps a sub-batch of documents and their word counts to the document index and start position of each n-gram to hash.
PositionSelector = Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Maps each occurrence's rank, and the minimum and maximum rank containing the same n-gram, to a selection mask.
RankPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input, not the deduplicated text.
    Repeats within a document, or across documents with tied ids, are kept. Each word is removed from ``text`` along
    with its trailing whitespace, and null text stays null. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``, the ranges of removed words.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def build_result(repeated: Column) -> Column:
        removal = _remove_windows(repeated["places"], window)
        stats = (
            removal[name].alias(name)
            for name in ("n_words", "n_removed", "removed_spans")
        )
        return F.struct(
            F.coalesce(removal["rest"].cast("string"), F.col("text")).alias("text"),
            *stats,
        )

    return join_by_document_key(
        docs, _find_repeated_windows(docs, window), build_result
    )


def difference_cover(period: int) -> list[int]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo ``period``."""
    candidates = (
        [0, *rest]
        for size in range(period)
        for rest in itertools.combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@stored_result
def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's start positions (``places``) of windows that also occur in an earlier document."""
    # These periods have perfect difference covers. Use the largest that keeps anchors longer than half a window.
    period = max(period for period in (1, 3, 7, 13, 21, 31) if 2 * period - 1 <= window)
    anchor_width = window - period + 1
    in_cover = np.isin(np.arange(period), difference_cover(period))

    def select_anchors(
        _: pa.RecordBatch, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_index, position = unfold(
            np.where(n_words >= window, n_words - anchor_width + 1, 0)
        )
        is_anchor = in_cover[position % period]
        return doc_index[is_anchor], position[is_anchor]

    def select_windows(
        sub_batch: pa.RecordBatch, n_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_index = pc.list_parent_indices(sub_batch["places"]).to_numpy()[:, None]
        position = sub_batch["places"].flatten().to_numpy()[:, None] - np.arange(period)
        in_bounds = (position >= 0) & (position + window <= n_words[doc_index])
        return np.divmod(
            factorize(((doc_index << 32) + position)[in_bounds])[0], 1 << 32
        )

    texts = docs.select(document_key().alias(DOCUMENT_KEY), text_bytes().alias("data"))
    n_shards = count_shards(texts, texts.agg(F.sum(F.length("data"))).first()[0])
    shared_anchors = store(
        _find_matching_positions(
            texts,
            select_anchors,
            anchor_width,
            lambda _, min_rank, max_rank: min_rank < max_rank,
            n_shards,
        )
    )
    candidates = texts.join(shared_anchors, DOCUMENT_KEY)
    return _find_matching_positions(
        candidates,
        select_windows,
        window,
        lambda rank, min_rank, _: min_rank < rank,
        n_shards,
        is_final=True,
    )


def _find_matching_positions(
    texts: DataFrame,
    select_positions: PositionSelector,
    width: int,
    predicate: RankPredicate,
    n_shards: int,
    is_final: bool = False,
) -> DataFrame:
    """Group n-grams of ``width`` words by fingerprint and return each document's ``places`` that satisfy ``predicate``.

    Only the final pass needs the 32 extra ``check`` bits: an anchor hash collision just causes a needless extension.
    """

    def pack_occurrences(sub_batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(sub_batch["data"])
        doc_index, position = select_positions(sub_batch, words.counts())
        word_hashes = words.hashes()
        starts = words.offsets[doc_index] + position
        hashes = window_hashes(word_hashes, starts, width).view(np.int64)
        checksums = (
            window_hashes(word_hashes, starts, width, seed=2)
            if is_final
            else 0 * hashes
        ).astype(np.int32)
        rank, digest = (
            field.to_numpy()[doc_index] for field in sub_batch[DOCUMENT_KEY].flatten()
        )
        min_rank, max_rank = _rank_bounds(hashes, checksums, rank)
        # To avoid hot shards, only an n-gram's lowest-ranked occurrences in the sub-batch go to that n-gram's shard.
        # The others are already resolved locally and are sharded by document digest.
        shard_ids = assign_shards(np.where(rank == min_rank, hashes, digest), n_shards)
        locations = {"rank": rank, "digest": digest, "place": position.astype(np.int32)}
        return pack_by_shard(
            shard_ids,
            {
                **locations,
                "hash": hashes,
                "check": checksums,
                "settled": predicate(rank, min_rank, max_rank),
            },
        )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_occurrences(batch[row_slice])
            for batch in batches
            for row_slice in iter_sub_batches(batch["data"])
        )

    def filter_matches(shard: pa.Table) -> pa.Table:
        rank = unpack_column(shard, "rank")
        bounds = _rank_bounds(
            unpack_column(shard, "hash"), unpack_column(shard, "check"), rank
        )
        is_match = unpack_column(shard, "settled") | predicate(rank, *bounds)
        matches = {
            name: unpack_column(shard, name)[is_match] for name in _LOCATION_COLUMNS
        }
        return pa.table(
            pack_by_shard(assign_shards(matches["digest"], n_shards), matches)
        )

    def collect_positions(shard: pa.Table) -> pa.Table:
        matches = pa.table(
            {name: unpack_column(shard, name) for name in _LOCATION_COLUMNS}
        )
        return matches.group_by(["rank", "digest"], use_threads=False).aggregate(
            [("place", "list")]
        )

    # Shard assignment depends on sub-batch boundaries, so a retried task must see its rows in the same order.
    by_content = group_by_shard(
        texts.sortWithinPartitions(DOCUMENT_KEY).mapInArrow(
            emit_occurrences, _OCCURRENCES_SCHEMA
        )
    )
    by_document = group_by_shard(
        by_content.applyInArrow(filter_matches, _LOCATIONS_SCHEMA)
    )
    doc_positions = by_document.applyInArrow(
        collect_positions, "rank bigint, digest bigint, place_list array<int>"
    )
    return doc_positions.select(
        F.struct("rank", "digest").alias(DOCUMENT_KEY),
        F.sort_array("place_list").alias("places"),
    )


def _rank_bounds(
    hashes: np.ndarray, checksums: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each occurrence, the minimum and maximum rank among occurrences with the same fingerprint."""
    uniques, group_ids = factorize(hashes)
    if checksums.any():
        uniques, group_ids = factorize((group_ids << 32) + checksums)
    min_rank, max_rank = (
        np.full(len(uniques), bound)
        for bound in (np.iinfo(np.int64).max, np.iinfo(np.int64).min)
    )
    np.minimum.at(min_rank, group_ids, ranks)
    np.maximum.at(max_rank, group_ids, ranks)
    return min_rank[group_ids], max_rank[group_ids]


def _remove_windows(sorted_positions: Column, window: int) -> Column:
    schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def remove_spans(text: pa.Array, positions: pa.ListScalar) -> tuple:
        if not positions.is_valid:
            return len(text[0].as_py().split()), 0, [], None
        window_starts = positions.values.to_numpy()
        gaps = np.flatnonzero(np.diff(window_starts) > window)
        spans = np.column_stack(
            [
                window_starts[np.append(0, gaps + 1)],
                window_starts[np.append(gaps, -1)] + window,
            ]
        )
        data = text[0].as_py()
        word_starts = TokenizedTexts.of(text).starts - 1
        bounds = [0, *np.append(word_starts, len(data))[spans.ravel()], len(data)]
        remaining = b"".join(
            data[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
        )
        return (
            len(word_starts),
            int(np.diff(spans).sum()),
            list(map(tuple, spans.tolist())),
            remaining,
        )

    @F.arrow_udf(schema)
    def remove_spans_udf(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_spans(texts.slice(row, 1), positions[row])
                for row in range(len(texts))
            ],
            arrow_type,
        )

    return remove_spans_udf(text_bytes(), sorted_positions)
