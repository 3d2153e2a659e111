"""Score documents with a fully distributed stupid-backoff language model (Brants et al., 2007).

The corpus is stored in blocks of a few megabytes. For each order, every block's n-grams are exploded, counted and
hash-partitioned. Each partition aggregates its shard of the count table and joins it back to the blocks' n-grams.
Each block then sums its word scores per document. Pre-aggregation limits a frequent n-gram to one row per block.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from formwide.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    join_by_document_key,
    document_key,
    text_bytes,
)
from formwide.llm.shards import (
    group_by_shard,
    count_shards,
    pack_by_shard,
    assign_shards,
    shard_sort_order,
    unpack_column,
)
from formwide.llm.steps import shuffle_partitions, store, stored_result
from formwide.llm.words import (
    TokenizedTexts,
    factorize,
    counts_to_offsets,
    iter_sub_batches,
    unfold,
    window_hashes,
)

BLOCK_BYTES = 4 * 1024 * 1024

_GOLDEN_RATIO = (1 + 5**0.5) / 2

_BLOCK_SCHEMA = f"documents array<{DOCUMENT_KEY_TYPE}>, texts array<binary>, n_words bigint, n_bytes bigint"


def score_backoff(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus``, or by default leave-one-out counts from ``docs``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and n-grams are identified by 64-bit hashes. A word's
    score is the count of its longest observed n-gram divided by the count of that n-gram's context, or by the total
    word count for a unigram. Each backoff from an unseen n-gram multiplies the score by ``discount``, and an unseen
    word is then given a count of one. The first words of a text start at a lower order with no backoff penalty.

    Adds ``n_words``, ``n_unseen``, ``log10_score`` (summed over words) and ``perplexity``, which is null for
    documents with no words. Duplicate texts and rows count as separate rows, so they inflate each other's scores.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be at least 1, and the discount above 0 and at most 1"
        )
    scored_df = join_by_document_key(
        docs, _compute_scores(docs, corpus, order, discount)
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


class _Ngrams(NamedTuple):
    """A block's n-grams of one order: ``distinct`` hashes, plus each occurrence's hash index and ``last`` word index."""

    distinct: np.ndarray
    indices: np.ndarray
    last: np.ndarray


def _extract_ngrams(word_hashes: np.ndarray, places: np.ndarray, n: int) -> _Ngrams:
    end_indices = np.flatnonzero(places >= n - 1)
    return _Ngrams(
        *factorize(window_hashes(word_hashes, end_indices - (n - 1), n).view(np.int64)),
        end_indices,
    )


@stored_result
def _compute_scores(
    docs: DataFrame, corpus: DataFrame | None, order: int, discount: float
) -> DataFrame:
    blocks = _build_blocks(docs, is_counted=corpus is None, is_scored=True)
    if corpus is not None:
        blocks = blocks.union(_build_blocks(corpus, is_counted=True, is_scored=False))
    blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_bytes, n_words = blocks.agg(
        F.sum("n_bytes"), F.sum(F.when(F.col("is_counted"), F.col("n_words")))
    ).first()
    n_shards = count_shards(blocks, n_bytes)
    counts = functools.reduce(
        DataFrame.union,
        [store(_join_counts(blocks, n, n_shards)) for n in range(1, order + 1)],
    )

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            block, block_counts, order, discount, n_words or 0, n_shards
        )

    cogrouped = _group_by_block(blocks.where("is_scored")).cogroup(
        _group_by_block(counts)
    )
    schema = f"{DOCUMENT_KEY} {DOCUMENT_KEY_TYPE}, n_words bigint, n_unseen bigint, log10_score double"
    return cogrouped.applyInArrow(score, schema).dropDuplicates([DOCUMENT_KEY])


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block, balancing tasks by assigning each input partition's blocks round-robin from a golden-ratio offset."""
    partition_id = F.shiftright("block", 33)
    block_index = F.col("block") % 2**33
    offset = (partition_id * _GOLDEN_RATIO % 1 * shuffle_partitions(df)).cast("int")
    return group_by_shard(
        df.withColumn("shard", (offset + block_index).cast("int")), "block"
    )


def _build_blocks(docs: DataFrame, is_counted: bool, is_scored: bool) -> DataFrame:
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_sub_batches(batch["data"], BLOCK_BYTES):
                doc_keys, texts = (
                    pa.ListArray.from_arrays([0, len(column)], column)
                    for column in batch[row_slice].columns
                )
                words = TokenizedTexts.of(texts.values)
                sizes = {"n_words": [len(words.starts)], "n_bytes": [len(words.data)]}
                yield pa.record_batch({"documents": doc_keys, "texts": texts, **sizes})

    blocks = docs.select(
        document_key().alias(DOCUMENT_KEY), text_bytes().alias("data")
    ).mapInArrow(pack_blocks, _BLOCK_SCHEMA)
    return blocks.withColumns(
        {"is_counted": F.lit(is_counted), "is_scored": F.lit(is_scored)}
    )


def _join_counts(blocks: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Count occurrences of each scored block's n-grams in other blocks, preserving the order they were packed in."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = TokenizedTexts.of(batch["texts"][row].values, fold_case=True)
                ngrams = _extract_ngrams(words.hashes(), unfold(words.counts())[1], n)
                counts = (
                    np.bincount(ngrams.indices).astype(np.int32)
                    * batch["is_counted"][row].as_py()
                )
                packed = pack_by_shard(
                    assign_shards(ngrams.distinct, n_shards),
                    {"ngram": ngrams.distinct, "count": counts},
                )
                for name in ("block", "is_scored"):
                    packed = packed.append_column(
                        name, pa.repeat(batch[name][row], packed.num_rows)
                    )
                yield packed

    def join_count_table(shard: pa.Table) -> pa.Table:
        counts = unpack_column(shard, "count")
        distinct, ngram_indices = factorize(unpack_column(shard, "ngram"))
        count_table = np.bincount(ngram_indices, counts, len(distinct)).astype(np.int64)
        offsets = pa.array(
            counts_to_offsets(pc.list_value_length(shard["count"]).to_numpy()),
            pa.int32(),
        )
        other_block_counts = pa.ListArray.from_arrays(
            offsets, count_table[ngram_indices] - counts
        )
        return (
            shard.select(["block", "shard"])
            .append_column("elsewhere", other_block_counts)
            .filter(shard["is_scored"])
        )

    schema = "shard int, ngram array<bigint>, count array<int>, block bigint, is_scored boolean"
    exploded_df = blocks.select("block", "texts", "is_counted", "is_scored").mapInArrow(
        explode_ngrams, schema
    )
    joined_df = group_by_shard(exploded_df).applyInArrow(
        join_count_table, "block bigint, shard int, elsewhere array<bigint>"
    )
    return joined_df.withColumn("n", F.lit(n)).withColumnRenamed("shard", "table_shard")


def _score_block(
    block: pa.Table,
    counts: pa.Table,
    order: int,
    discount: float,
    n_corpus_words: int,
    n_shards: int,
) -> pa.Table:
    words = TokenizedTexts.of(block["texts"][0].values, fold_case=True)
    is_counted = block["is_counted"][0].as_py()
    word_hashes = words.hashes()
    n_words = words.counts()
    doc_indices, positions = unfold(n_words)

    def count_in_other_docs(n: int) -> np.ndarray:
        """For each word, count how often the n-gram ending at that word occurs in other documents."""
        ngrams = _extract_ngrams(word_hashes, positions, n)
        other_block_counts = np.empty(len(ngrams.distinct), np.int64)
        shard_counts = counts.filter(pc.field("n") == n).sort_by("table_shard")
        other_block_counts[
            shard_sort_order(assign_shards(ngrams.distinct, n_shards))
        ] = unpack_column(shard_counts, "elsewhere")
        other_doc_counts = np.zeros(len(positions), np.int64)
        other_doc_counts[ngrams.last] = other_block_counts[ngrams.indices]
        if is_counted:
            _, ngram_doc_ids = factorize(
                ngrams.indices * len(n_words) + doc_indices[ngrams.last]
            )
            other_doc_counts[ngrams.last] += (
                np.bincount(ngrams.indices)[ngrams.indices]
                - np.bincount(ngram_doc_ids)[ngram_doc_ids]
            )
        return other_doc_counts

    lower_order_counts = count_in_other_docs(1)
    is_unseen = lower_order_counts == 0
    n_other_words = np.maximum(n_corpus_words - n_words * is_counted, 1)
    scores = (
        np.where(is_unseen, discount, lower_order_counts) / n_other_words[doc_indices]
    )
    for n in range(2, order + 1):
        ngram_counts = count_in_other_docs(n)
        scores[positions >= n - 1] *= discount
        seen_indices = np.flatnonzero(ngram_counts)
        scores[seen_indices] = (
            ngram_counts[seen_indices] / lower_order_counts[seen_indices - 1]
        )
        lower_order_counts = ngram_counts
    return pa.table(
        {
            DOCUMENT_KEY: block["documents"][0].values,
            "n_words": n_words,
            "n_unseen": np.bincount(doc_indices[is_unseen], minlength=len(n_words)),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(n_words)
            ).astype(float),
        }
    )
