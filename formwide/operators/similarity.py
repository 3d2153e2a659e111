"""Find near-duplicate sets and strings without an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwide.functions.binding import let
from formwide.operators.components import link_by_shared_keys
from formwide.scale.scratch import materialize
from formwide.scale.skew import (
    SALT_BUCKETS_COL,
    find_hot_keys,
    get_hot_key_threshold,
    lookup_join,
    many_to_many_join,
    with_salt_buckets,
)

# Approximate upper bound on the similarity of unrelated questionnaires, which choose from the same few options.
UNRELATED_SIMILARITY = 0.3

# Probability of missing a pair exactly at the threshold, at any table size. It drops sharply for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-4

# Target number of band keys per task, chosen so that the sort fits in memory.
_BANDS_PER_TASK = 2_000_000

# Hot bands are detected on a sample, sized so that a band at the hot key threshold contributes about this many sets.
_SETS_PER_SAMPLE = 100

# Prefixes are hashed in blocks of this many characters.
_PREFIX_BLOCK_SIZE = 64


def band_shape(n_sets: int, threshold: float) -> tuple[int, int]:
    """Return the number of MinHash bands and the number of hashes per band.

    Band length grows logarithmically with the table size, so each set collides with about one unrelated set
    per band at any scale. The number of bands grows accordingly to preserve recall.
    """
    band_length = max(
        6, math.ceil(math.log(max(n_sets, 1)) / -math.log(UNRELATED_SIMILARITY))
    )
    return (
        math.ceil(-math.log(FALSE_NEGATIVE_RATE) / threshold**band_length),
        band_length,
    )


def minhash_band_keys(tokens: Column, n_bands: int, band_length: int) -> Column:
    """Compute the MinHash band keys of a non-empty array of 64-bit hashes. Similar arrays likely share a key."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**63, size=(n_bands, band_length), dtype=np.uint64
        )
        * 2
        + 1
    )

    @F.arrow_udf("array<bigint>")
    def minhash_bands(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        start_offsets = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        keys = np.zeros((len(sets), n_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] += np.minimum.reduceat(hashes * multiplier, start_offsets)
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * n_bands, keys.ravel().view(np.int64)
        )

    return minhash_bands(tokens)


def find_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs ``set_a < set_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``sets`` is a materialized table of ``set_id`` and distinct ``tokens``. Candidate pairs come from shared
    MinHash bands, and each is then verified by its exact similarity.
    """
    bands = _find_shared_bands(sets, threshold)
    return _keep_similar(_join_on_band(bands, bands), sets, threshold)


def cluster_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_id`` and ``root`` for the components of :func:`find_similar_pairs`, without listing all pairs.

    Each set is first compared only with the minimum ``set_id`` in each of its bands, which already merges large
    clusters of near-duplicates. Then only the sets outside a band's largest component are compared with the
    whole band.
    """
    bands = _find_shared_bands(sets, threshold)
    min_ids = bands.groupBy("band").agg(F.min("set_id").alias("other_id"))
    initial_edges = materialize(
        _keep_similar(lookup_join(bands, min_ids, ["band"], "set_id"), sets, threshold)
    )
    with_roots = bands.join(_find_component_roots(initial_edges), "set_id", "left")
    components = materialize(
        with_roots.withColumn("root", F.coalesce("root", "set_id"))
    )
    component_sizes = components.groupBy("band", "root").count()
    largest_components = component_sizes.groupBy("band").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    remaining_sets = lookup_join(
        components, largest_components, ["band"], "set_id"
    ).where(F.col("root") != F.col("largest"))
    remaining_edges = _keep_similar(
        _join_on_band(materialize(remaining_sets), bands), sets, threshold
    )
    return _find_component_roots(initial_edges.union(remaining_edges))


def _find_shared_bands(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_id`` and ``band`` for the bands shared by multiple sets.

    Nearly all bands contain a single set and yield no candidates, so they are shuffled once and never
    materialized. Hot bands are known to be shared, and are salted across several tasks.
    """
    n_sets = sets.count()
    hot_key_threshold = get_hot_key_threshold(sets)
    n_bands, band_length = band_shape(n_sets, threshold)
    band = F.explode(minhash_band_keys(F.col("tokens"), n_bands, band_length)).alias(
        "band"
    )
    bands = sets.select("set_id", band)
    partition_keys = ["band"]
    is_hot = F.lit(False)
    if n_sets > hot_key_threshold:
        sample_threshold = min(hot_key_threshold, _SETS_PER_SAMPLE)
        hot_bands = find_hot_keys(
            sets.sample(sample_threshold / hot_key_threshold, seed=0).select(band),
            ["band"],
            sample_threshold,
        )
        if hot_bands is not None:
            bands = with_salt_buckets(bands, ["band"], hot_bands).withColumn(
                "share", F.pmod(F.xxhash64("set_id"), SALT_BUCKETS_COL)
            )
            partition_keys = ["band", "share"]
            is_hot = F.col(SALT_BUCKETS_COL) > 1
    n_partitions = max(
        sets.sparkSession.sparkContext.defaultParallelism,
        n_sets * n_bands // _BANDS_PER_TASK,
    )
    with_counts = bands.repartition(n_partitions, *partition_keys).withColumn(
        "n_sets", F.count("*").over(Window.partitionBy(*partition_keys))
    )
    return materialize(
        with_counts.where(is_hot | (F.col("n_sets") > 1)).select("set_id", "band")
    )


def _join_on_band(left_bands: DataFrame, right_bands: DataFrame) -> DataFrame:
    return many_to_many_join(
        left_bands, right_bands.withColumnRenamed("set_id", "other_id"), ["band"]
    )


def _keep_similar(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Deduplicate the (``set_id``, ``other_id``) pairs and keep those whose Jaccard similarity meets the threshold."""
    ordered_ids = (
        F.least("set_id", "other_id").alias("set_a"),
        F.greatest("set_id", "other_id").alias("set_b"),
    )
    pairs = materialize(
        candidates.where(F.col("set_id") != F.col("other_id"))
        .select(*ordered_ids)
        .distinct()
    )
    with_tokens = pairs
    for side, other_side in (("a", "b"), ("b", "a")):
        tokens = sets.select("set_id", "tokens").toDF(f"set_{side}", f"tokens_{side}")
        with_tokens = lookup_join(
            with_tokens,
            tokens,
            [f"set_{side}"],
            spread_by=f"set_{other_side}",
            sized_by=pairs,
        )
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similarity = intersection_size / (
        F.size("tokens_a") + F.size("tokens_b") - intersection_size
    )
    return with_tokens.select("set_a", "set_b", similarity.alias("similarity")).where(
        F.col("similarity") >= threshold
    )


def _find_component_roots(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(
        F.explode(F.array("set_a", "set_b")).alias("node"), F.col("set_a").alias("key")
    )
    return link_by_shared_keys(endpoints).toDF("set_id", "root")


def single_edit_keys(text: Column) -> Column:
    """Return blocking keys that two different strings share if and only if their Levenshtein distance is 1.

    Each key encodes the prefix and suffix around one character, or around one gap between characters.
    Incremental prefix and suffix digests keep the cost linear in the string length.
    """

    def build_keys(forward_digests: Column, backward_digests: Column) -> Column:
        n_characters = F.size(forward_digests) - 1
        prefixes = F.concat(forward_digests, F.slice(forward_digests, 1, n_characters))
        suffixes = F.concat(
            backward_digests, F.slice(backward_digests, 2, n_characters)
        )
        return F.zip_with(
            prefixes, suffixes, lambda prefix, suffix: F.concat(prefix, suffix)
        )

    suffix_digests = F.reverse(let(F.reverse(text), _prefix_digests))
    return let(
        F.array(_prefix_digests(text), suffix_digests),
        lambda digests: build_keys(digests[0], digests[1]),
    )


def _prefix_digests(text: Column) -> Column:
    """Hash every prefix, starting with the empty one, by chaining the digest of its full blocks with the remainder."""

    def chain_digest(digest: Column, chunk: Column) -> Column:
        return F.unhex(F.md5(F.concat(digest, chunk.cast("binary"))))

    def hash_block_prefixes(block: Column, digest: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(block)),
            lambda n: chain_digest(digest, F.left(block, n)),
        )

    initial = F.array(F.lit(bytes(16)))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PREFIX_BLOCK_SIZE}}}"), 0)
    hash_chain = F.reverse(
        F.aggregate(
            blocks,
            initial,
            lambda acc, block: F.array_prepend(acc, chain_digest(acc[0], block)),
        )
    )
    digests_per_block = let(
        hash_chain,
        lambda digests: F.transform(
            blocks, lambda block, i: hash_block_prefixes(block, digests[i])
        ),
    )
    return F.concat(initial, F.flatten(digests_per_block))
