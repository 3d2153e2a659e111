"""Link matching members within groups without materializing all pairs.

Each task runs a graph search over a tile of members and emits at most one edge per member, so n near-duplicates
cost about n edges and n comparisons. Members have a ``group``, an integer ``node`` and a ``load``, the fraction of
a chunk they occupy. A tile holds two chunks; the functions here also split larger groups into tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.llm.steps import store, stored_result
from formwide.scale.skew import lookup_join

SINGLE_TILE_CONDITION = "n_chunks <= 2"

# Takes a tile and returns a function that compares one row with several others, producing a boolean match mask.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def search_tiles(tiled: DataFrame, nodes: DataFrame, matcher: Matcher) -> DataFrame:
    """Link each ``node`` to its ``root``, the smallest node in its connected component per ``group`` and ``tile``.

    ``nodes`` has one row per ``node``, with the columns that ``matcher`` reads.
    """

    def find_roots(tile: pa.Table) -> pa.Table:
        matches = matcher(tile)
        node_ids = tile["node"].to_numpy()
        roots = node_ids.copy()
        unvisited = np.argsort(node_ids)
        while len(unvisited) > 1:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            while frontier and len(unvisited):
                row = frontier.pop()
                is_match = matches(row, unvisited)
                roots[unvisited[is_match]] = roots[row]
                frontier.extend(unvisited[is_match])
                unvisited = unvisited[~is_match]
        return pa.table({"node": node_ids, "root": roots}).filter(node_ids != roots)

    tile_rows = tiled.select("group", "tile", "node").join(nodes, "node")
    return tile_rows.groupBy("group", "tile").applyInArrow(
        find_roots, "node bigint, root bigint"
    )


@stored_result
def mixed_groups(members: DataFrame, label: str) -> DataFrame:
    """Return the members of groups with more than one distinct ``label`` value.

    Adds ``n_chunks`` and the group's ``lowest`` node. Groups with identical members are deduplicated.
    """
    signature = {
        "lowest": F.min("node"),
        "checksum": F.bit_xor(F.xxhash64("node")),
        "n_chunks": _count_chunks(),
    }
    is_mixed = (F.min(label) < F.max(label)).alias("is_mixed")
    group_stats = members.groupBy("group").agg(
        is_mixed, *(expr.alias(name) for name, expr in signature.items())
    )
    distinct_groups = (
        group_stats.where("is_mixed")
        .groupBy(*signature)
        .agg(F.min("group").alias("group"))
    )
    return lookup_join(
        members, store(distinct_groups.drop("checksum")), ["group"], spread_by="node"
    )


def single_group_tiles(members: DataFrame) -> DataFrame:
    """Assign a single tile to each group that is small enough to fit in one."""
    return members.where(SINGLE_TILE_CONDITION).select(
        "group", F.lit(-1).alias("tile"), "node"
    )


def with_chunk_counts(members: DataFrame) -> DataFrame:
    """Add ``n_chunks``, the number of chunks in each member's group."""
    large_groups = store(
        members.groupBy("group")
        .agg(_count_chunks().alias("n_chunks"))
        .where("n_chunks > 1")
    )
    return lookup_join(
        members, large_groups, ["group"], spread_by="node", how="left"
    ).fillna({"n_chunks": 1})


def pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair every chunk with its group's first chunk, which connects members with many matches."""
    chunk_id = _chunk_id("n_chunks")
    n_chunks = F.col("n_chunks")
    tile_ids = F.when(
        (chunk_id == 0) & (n_chunks > 1), F.sequence(F.lit(1), n_chunks - 1)
    ).otherwise(F.array(chunk_id))
    return members.select("group", F.explode(tile_ids).alias("tile"), "node")


@stored_result
def stray_tiles(members: DataFrame) -> DataFrame:
    """Build tiles so that any two members of a group with different ``root`` values share a tile.

    Only strays, the members outside their group's largest component, need to be paired with every chunk.
    """
    component_sizes = members.groupBy("group", "root").count()
    largest_roots = store(
        component_sizes.groupBy("group").agg(
            F.max(F.struct("count", "root"))["root"].alias("largest")
        )
    )
    annotated = store(
        lookup_join(
            with_chunk_counts(members), largest_roots, ["group"], spread_by="node"
        )
    )
    is_stray = F.col("root") != F.col("largest")
    stray_chunk_counts = store(
        annotated.where(is_stray)
        .groupBy("group")
        .agg(_count_chunks().alias("n_stray_chunks"))
    )

    def tile_id(stray_chunk_id: Column, chunk_id: Column) -> Column:
        return stray_chunk_id * F.col("n_chunks") + chunk_id

    def map_chunks(n_chunks: str, to_tile_id: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(n_chunks) - 1), to_tile_id)

    member_tile_ids = map_chunks(
        "n_stray_chunks", lambda i: tile_id(i, _chunk_id("n_chunks"))
    )
    stray_tile_ids = map_chunks(
        "n_chunks", lambda i: tile_id(_chunk_id("n_stray_chunks"), i)
    )
    tile_ids = F.when(
        is_stray, F.array_union(member_tile_ids, stray_tile_ids)
    ).otherwise(member_tile_ids)
    unresolved = lookup_join(annotated, stray_chunk_counts, ["group"], spread_by="node")
    return unresolved.select("group", F.explode(tile_ids).alias("tile"), "node")


def _count_chunks() -> Column:
    return F.ceil(F.sum(F.least("load", F.lit(1.0))))


def _chunk_id(n_chunks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_chunks))
