"""Exact prefix filtering for large clusters that sketches cannot separate, such as pages built from one template.

Under a global shingle ordering, two sets that reach a similarity threshold must share a shingle in their prefixes
(Xiao, Wang, Lin and Yu, 2008). Rare shingles sort first, so boilerplate common to a cluster yields no candidate pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.llm.hyperminhash import ShingleSets
from formwide.llm.linking import mixed_groups
from formwide.llm.steps import store
from formwide.llm.words import counts_to_offsets, iter_sub_batches, unfold
from formwide.scale.skew import lookup_join

# The ordering is based on the most frequent shingles in a sample. It affects performance only, not correctness.
_SAMPLE_MODULUS = 16
_MAX_FREQUENT_SHINGLES = 1_000_000

# Tolerance so that floating-point rounding never excludes a pair exactly at the threshold.
_EPSILON = 1e-6


def group_by_shared_prefix(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Group texts by prefix shingle so that any pair with different roots that reaches the threshold shares a group.

    ``texts`` has a ``node``, its current ``root``, ``family``, ``load``, ``n_shingles`` and the text in ``data``.
    Returns the members of each ``group`` in the format of :func:`mixed_groups`.
    """
    prefix = _rarest_shingles(
        shingle_words, 1 - threshold, _broadcast_frequent_shingles(texts, shingle_words)
    )
    prefixes = store(texts.withColumn("prefix", prefix).drop("data"))
    members = prefixes.select("*", F.posexplode("prefix").alias("place", "group")).drop(
        "prefix"
    )
    is_mixed = (F.min("root") < F.max("root")).alias("is_mixed")
    min_size = F.min("n_shingles").alias("smallest")
    groups = store(
        members.groupBy("group")
        .agg(is_mixed, min_size)
        .where("is_mixed")
        .drop("is_mixed")
    )
    # Positional filter: if this is the first shingle two sets share, their overlap is at most the shingles from here on.
    min_overlap = (
        threshold / (1 + threshold) * (F.col("n_shingles") + F.col("smallest"))
        - _EPSILON
    )
    joined = lookup_join(members, groups, ["group"], spread_by="node")
    candidates = joined.where(F.col("n_shingles") - F.col("place") >= min_overlap)
    return mixed_groups(
        store(candidates.select("group", "node", "root", "family", "load")), "root"
    )


def _broadcast_frequent_shingles(texts: DataFrame, shingle_words: int) -> Broadcast:
    """Broadcast the sampled counts of up to ``_MAX_FREQUENT_SHINGLES`` most frequent shingles as a pandas Series."""
    sample = texts.where(F.pmod(F.xxhash64("node"), _SAMPLE_MODULUS) == 0)
    counts = (
        sample.select(F.explode(_rarest_shingles(shingle_words, 1)).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    top_counts = (
        store(counts.where("count > 1"))
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_FREQUENT_SHINGLES)
    )
    return texts.sparkSession.sparkContext.broadcast(
        top_counts.toArrow().to_pandas().set_index("shingle")["count"]
    )


def _rarest_shingles(
    shingle_words: int, fraction: float, frequencies: Broadcast | None = None
) -> Column:
    """Return the rarest ``fraction`` of a text's shingles plus one more, in ascending order of frequency.

    Shingles missing from ``frequencies`` come first, ordered by hash.
    """

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        hashes, sizes = ShingleSets.of(texts, shingle_words)
        text_idx, position = unfold(sizes)
        shingles = hashes.view(np.int64)
        if frequencies is not None:
            shingles = shingles[
                np.lexsort(
                    (frequencies.value.reindex(shingles, fill_value=0), text_idx)
                )
            ]
        lengths = np.minimum((fraction * sizes + _EPSILON).astype(np.int64) + 1, sizes)
        return pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(lengths), pa.int32()),
            shingles[position < lengths[text_idx]],
        )

    @F.arrow_udf("array<bigint>")
    def prefixes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_prefixes(texts[sub_batch])
                for sub_batch in iter_sub_batches(texts)
            ]
        )

    return prefixes("data")
