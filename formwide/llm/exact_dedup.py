"""Exact deduplication using the block naming technique of Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks. Sorting assigns two blocks the same integer id (``name``) if and only if
they are equal. Adjacent ids are then paired and assigned new ids, level by level, until one id remains per text.
Hashes are used only for partitioning, so a collision cannot merge different texts. Uses only built-in DataFrame
functions.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwide.functions.binding import let
from formwide.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    rank_to_id,
    collapse_whitespace,
    text_or_empty,
)
from formwide.llm.steps import shuffle_partitions, store, stored_result
from formwide.scale.skew import MAX_HOT_KEYS, lookup_join

# A symbol id packs the symbol's rank within its sort group into the high bits and the group into the low 30 bits.
_SORT_GROUPS = 2**30

# Symbol frequencies are estimated from 1 in _SAMPLE_MODULUS documents, ignoring counts below _MIN_SAMPLE_COUNT.
_SAMPLE_MODULUS = 32
_MIN_SAMPLE_COUNT = 10


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace.

    Adds ``keep_id`` (the group's smallest id), ``group_size`` (its row count, including duplicate rows) and ``kept``
    (whether the row has that id; all tied rows are kept). Null and empty texts form one group.
    """

    def build_result(group: Column) -> Column:
        keep_id = rank_to_id(group["first_rank"])
        is_kept = keep_id.eqNullSafe(F.col("doc_id"))
        return F.struct(
            keep_id.alias("keep_id"),
            group["group_size"].alias("group_size"),
            is_kept.alias("kept"),
        )

    return join_by_document_key(
        docs, _find_duplicate_groups(docs, block_bytes), build_result
    )


@stored_result
def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = _assign_content_ids(docs, block_bytes)
    agg_exprs = F.min(F.col(DOCUMENT_KEY)["rank"]).alias("first_rank"), F.sum(
        "n_rows"
    ).alias("group_size")
    groups = store(content_ids.groupBy("level", "name").agg(*agg_exprs))
    members = lookup_join(
        content_ids, groups, ["level", "name"], spread_by=DOCUMENT_KEY
    )
    return members.select(DOCUMENT_KEY, "first_rank", "group_size")


@stored_result
def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each document's final id (``name``) and its ``level``, which together uniquely identify the text."""
    sampled_docs = docs.where(_is_sampled(document_key()))
    symbol_ids = _assign_symbol_ids(
        _split_into_blocks(docs, block_bytes),
        _split_into_blocks(sampled_docs, block_bytes),
    )
    finished = []
    for level in itertools.count():
        finished.append(
            symbol_ids.where("n_symbols = 1").withColumn("level", F.lit(level))
        )
        unfinished = symbol_ids.where("n_symbols > 1")
        if unfinished.isEmpty():
            break
        symbol_ids = _assign_symbol_ids(
            _pair_adjacent_ids(unfinished),
            _pair_adjacent_ids(unfinished.where(_is_sampled(F.col(DOCUMENT_KEY)))),
        )
    content_ids = functools.reduce(DataFrame.unionByName, finished)
    return content_ids.groupBy(DOCUMENT_KEY, "level", "name").agg(
        F.sum("n_rows").alias("n_rows")
    )


def _is_sampled(doc_key: Column) -> Column:
    return F.pmod(doc_key["digest"], _SAMPLE_MODULUS) == 0


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into blocks, the level 0 symbols. An empty text yields one empty block."""

    def split_bytes(data: Column) -> Column:
        n_blocks = F.greatest(
            F.ceil(F.length(data) / block_bytes).cast("int"), F.lit(1)
        )
        return F.transform(
            F.sequence(F.lit(0), n_blocks - 1),
            lambda index: F.struct(
                index.alias("place"),
                n_blocks.alias("n_symbols"),
                F.substring(data, index * block_bytes + 1, block_bytes).alias("symbol"),
            ),
        )

    keyed = docs.select(document_key().alias(DOCUMENT_KEY), "text")
    blocks = let(collapse_whitespace(text_or_empty()).cast("binary"), split_bytes)
    return keyed.select(
        DOCUMENT_KEY, F.lit(1).cast("bigint").alias("n_rows"), F.inline(blocks)
    )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols. Duplicate rows are merged and counted in ``n_rows``."""
    is_left = F.col("place") % 2 == 0
    pair_keys = F.shiftright("place", 1).alias("pair"), F.shiftright(
        F.col("n_symbols") + 1, 1
    ).alias("n_pairs")
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(~is_left, F.col("name")))
    pairs = symbol_ids.groupBy(DOCUMENT_KEY, *pair_keys).agg(
        F.sum(F.when(is_left, F.col("n_rows"))), F.struct(left, right)
    )
    return pairs.toDF(DOCUMENT_KEY, "place", "n_symbols", "n_rows", "symbol")


def _assign_symbol_ids(symbols: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with an id (``name``) shared only by equal symbols.

    To avoid skew, hot symbols get their ids from a broadcast lookup table and are salted across all sort groups.
    """
    joined = symbols.join(F.broadcast(_assign_hot_symbol_ids(sample)), "symbol", "left")
    is_rare = F.col("listed_name").isNull()
    partition_hash = F.when(is_rare, F.xxhash64("symbol")).otherwise(
        F.xxhash64(DOCUMENT_KEY, "place")
    )
    bucketed = joined.withColumns(
        {
            "group": F.pmod(partition_hash, _SORT_GROUPS),
            "symbol": F.when(is_rare, F.col("symbol")),
        }
    )
    rank = (
        F.dense_rank()
        .over(Window.partitionBy("group").orderBy("symbol"))
        .cast("bigint")
    )
    symbol_id = F.coalesce("listed_name", rank * _SORT_GROUPS + F.col("group"))
    return store(
        bucketed.select(
            DOCUMENT_KEY, "place", "n_symbols", "n_rows", symbol_id.alias("name")
        )
    )


def _assign_hot_symbol_ids(sample: DataFrame) -> DataFrame:
    """Assign negative ids to the most frequent symbols: two per shuffle partition, capped at ``MAX_HOT_KEYS``.

    Every other symbol is rarer than these, so it accounts for at most about half of a partition's rows.
    """
    sort_order = F.desc("count"), "symbol"
    max_hot_symbols = min(2 * shuffle_partitions(sample), MAX_HOT_KEYS)
    hot_symbols = (
        sample.groupBy("symbol")
        .count()
        .where(F.col("count") >= _MIN_SAMPLE_COUNT)
        .orderBy(*sort_order)
        .limit(max_hot_symbols)
    )
    sorted_symbols = hot_symbols.agg(
        F.array_sort(F.collect_list("symbol")).alias("symbols")
    )
    indexed = sorted_symbols.select(F.posexplode("symbols").alias("index", "symbol"))
    return indexed.select(
        "symbol", (-1 - F.col("index")).cast("bigint").alias("listed_name")
    )
