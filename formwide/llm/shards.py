"""Hash-partition tables with one row per word while avoiding Spark's per-row overhead.

Each task packs its rows into a single row of arrays per shard. Spark shuffles the packed rows, and the task that
receives a shard unpacks them. The shard count scales with the corpus size so that each shard fits in memory.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from formwide.llm.steps import shuffle_partitions

# Target shard size, measured in bytes of the input text that its rows are derived from.
SHARD_TEXT_BYTES = 16 * 1024 * 1024


def count_shards(df: DataFrame, corpus_bytes: int | None) -> int:
    """Return the shard count for a corpus of this size, as a multiple of the shuffle partition count."""
    n_partitions = shuffle_partitions(df)
    return n_partitions * max(
        round((corpus_bytes or 0) / SHARD_TEXT_BYTES / n_partitions), 1
    )


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard id, using the smallest dtype because numpy sorts it fastest."""
    return (hashes.view(np.uint64) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )


def shard_sort_order(shard_ids: np.ndarray) -> np.ndarray:
    """Return the row order used by :func:`pack_by_shard`: a stable sort by shard id."""
    return np.argsort(shard_ids, kind="stable")


def pack_by_shard(
    shard_ids: np.ndarray, columns: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Pack rows into one row per non-empty ``shard``, with an array of values for each column."""
    order = shard_sort_order(shard_ids)
    sorted_ids = shard_ids[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": sorted_ids[starts], **arrays})


def unpack_column(packed: pa.Table, name: str) -> np.ndarray:
    """Flatten one column of packed rows into a single array, preserving row order."""
    return pc.list_flatten(packed[name]).to_numpy()


def group_by_shard(packed: DataFrame, *extra_keys: str) -> GroupedData:
    """Group packed rows by shard, assigning shards to partitions round-robin to avoid hash partitioning skew."""
    return packed.repartitionById(shuffle_partitions(packed), "shard").groupBy(
        "shard", *extra_keys
    )
