"""Near-duplicate detection with HyperMinHash.

1. A single scan sketches every document, and documents with identical shingle sets collapse into one node.
2. The compressed registers are split into LSH bands. Nodes that share a band, and whose collision-corrected
   similarity estimate does not rule out the threshold, are linked into candidate clusters (the ``family`` column).
3. Texts are fetched only for candidates. Links are verified on full shingle sets and merged into components.
4. A cluster too large for one task is first linked through a sample of its members, then resolved exactly by prefix
   filtering. This avoids all-pairs comparison in large clusters, whether of near-duplicates or of false positives.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.llm import linking
from formwide.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    rank_to_id,
    text_bytes,
    temp_column_name,
    with_struct_fields,
)
from formwide.llm.hyperminhash import (
    N_REGISTERS,
    REGISTER_DTYPE,
    ShingleSets,
    choose_band_width,
    estimate_jaccard,
    estimate_lower_bound,
    compute_sketches,
)
from formwide.llm.linking import SINGLE_TILE_CONDITION, Matcher
from formwide.llm.prefix_filter import group_by_shared_prefix
from formwide.llm.steps import store, stored_result
from formwide.llm.words import factorize, iter_sub_batches
from formwide.operators.components import connected_components
from formwide.scale.skew import lookup_join

# Approximate per-chunk limits on document count and text size. A task compares two chunks at a time.
CHUNK_DOCUMENTS = 2_000
CHUNK_BYTES = 8 * 1024 * 1024

_SKETCH_COLUMNS = "node", "n_shingles", "registers"


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_documents: int = CHUNK_DOCUMENTS,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Shingles are the distinct n-grams of ``shingle_words`` words, with ASCII letters lowercased. A shorter text is a
    single shingle, and a text without words is never linked. Adds ``n_shingles``, ``component_id`` (the smallest id
    in the component) and ``kept`` (whether the row has that id; true for all tied rows).

    Every link is verified on the full shingle sets. The sketches miss a pair exactly at the threshold with probability
    below one in two million, and more similar pairs far less often. ``chunk_documents`` only affects task size.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )

    def build_result(component: Column) -> Column:
        component_id = rank_to_id(component["first_rank"])
        is_kept = component_id.eqNullSafe(F.col("doc_id"))
        return F.struct(
            component["n_shingles"].alias("n_shingles"),
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    return join_by_document_key(
        docs,
        _find_components(docs, shingle_words, threshold, chunk_documents),
        build_result,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`mark_near_duplicates` component; exactly one, even on ties."""
    key_col = temp_column_name()
    components = _find_components(docs, shingle_words, threshold, CHUNK_DOCUMENTS)
    canonical_keys = components.where("is_first").select(
        F.col(DOCUMENT_KEY).alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


@stored_result
def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float, chunk_documents: int
) -> DataFrame:
    """Return each document's ``n_shingles``, its component's ``first_rank`` and whether it ``is_first`` in it."""
    texts = docs.select(document_key().alias(DOCUMENT_KEY), text_bytes().alias("data"))
    sketches = store(
        texts.select(
            DOCUMENT_KEY, _sketch_text("data", shingle_words).alias("s")
        ).select(DOCUMENT_KEY, "s.*")
    )
    distinct_sets = sketches.where("n_shingles > 0").groupBy(
        "set", "n_shingles", "registers"
    )
    representatives = distinct_sets.agg(F.min(DOCUMENT_KEY).alias(DOCUMENT_KEY))
    nodes = store(representatives.withColumn("node", F.monotonically_increasing_id()))
    # The candidates grow with the corpus, so use a sort-merge join to fetch their texts at every scale.
    clusters = _find_candidate_clusters(nodes, threshold, chunk_documents).hint("merge")
    roots = _verify_candidates(
        texts.join(clusters, DOCUMENT_KEY), shingle_words, threshold, chunk_documents
    )

    with_roots = store(
        nodes.join(roots, "node", "left").select(
            "set", DOCUMENT_KEY, F.coalesce("root", "node").alias("root")
        )
    )
    canonical_by_root = store(
        with_roots.groupBy("root").agg(F.min(DOCUMENT_KEY).alias("first"))
    )
    canonical_by_set = store(
        lookup_join(with_roots, canonical_by_root, ["root"], spread_by="set").select(
            "set", "first"
        )
    )
    doc_sets = sketches.select(DOCUMENT_KEY, "set", "n_shingles")
    joined = lookup_join(
        doc_sets, canonical_by_set, ["set"], spread_by=DOCUMENT_KEY, how="left"
    )
    canonical_key = F.coalesce("first", DOCUMENT_KEY)
    is_first = (canonical_key == F.col(DOCUMENT_KEY)).alias("is_first")
    return joined.select(
        DOCUMENT_KEY, "n_shingles", canonical_key["rank"].alias("first_rank"), is_first
    ).distinct()


def _sketch_text(text_col: str, shingle_words: int) -> Column:
    def to_binary_array(rows: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in rows], pa.binary())

    def sketch_sub_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        fields = (
            to_binary_array(shingle_sets.digests()),
            pa.array(shingle_sets.sizes),
            to_binary_array(compute_sketches(shingle_sets)),
        )
        return pa.StructArray.from_arrays(fields, ["set", "n_shingles", "registers"])

    @F.arrow_udf("set binary, n_shingles bigint, registers binary")
    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_sub_batch(texts[sub_batch])
                for sub_batch in iter_sub_batches(texts)
            ]
        )

    return sketch_batch(text_col)


@stored_result
def _find_candidate_clusters(
    nodes: DataFrame, threshold: float, chunk_documents: int
) -> DataFrame:
    """Return the candidate nodes, each with its cluster id in ``family``.

    An LSH bucket too large for one tile is merged into a cluster without comparing its sketches.
    """
    n_bands = N_REGISTERS // choose_band_width(threshold)
    band_bytes = choose_band_width(threshold) * REGISTER_DTYPE.itemsize
    band_keys = (
        F.xxhash64(F.lit(i), F.substring("registers", i * band_bytes + 1, band_bytes))
        for i in range(n_bands)
    )
    bands = nodes.select(
        F.explode(F.array(*band_keys)).alias("group"),
        "node",
        F.lit(1 / chunk_documents).alias("load"),
    )
    buckets = linking.mixed_groups(bands, "node")
    sketch_edges = linking.search_tiles(
        linking.single_group_tiles(buckets),
        nodes.select(*_SKETCH_COLUMNS),
        _make_sketch_matcher(threshold),
    )
    large_bucket_edges = buckets.where(
        f"NOT {SINGLE_TILE_CONDITION} AND node > lowest"
    ).select("node", "lowest")
    components = connected_components(sketch_edges.union(large_bucket_edges))
    clusters = components.union(components.select("root", "root").distinct()).toDF(
        "node", "family"
    )
    return clusters.join(nodes.select("node", DOCUMENT_KEY), "node")


@stored_result
def _verify_candidates(
    suspects: DataFrame, shingle_words: int, threshold: float, chunk_documents: int
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is connected to a smaller node by verified links."""
    load = F.greatest(F.lit(1 / chunk_documents), F.length("data") / CHUNK_BYTES)
    # Recomputing sketches for the few candidates is cheaper than shuffling the sketches of all documents.
    sketched = with_struct_fields(
        suspects.dropDuplicates([DOCUMENT_KEY]), _sketch_text("data", shingle_words)
    )
    suspects = store(
        sketched.select(*_SKETCH_COLUMNS, "data", "family", load.alias("load"))
    )

    def find_verified_edges(tiles: DataFrame) -> DataFrame:
        return linking.search_tiles(
            tiles,
            suspects.select(*_SKETCH_COLUMNS, "data"),
            _make_jaccard_matcher(shingle_words, threshold),
        )

    members = linking.with_chunk_counts(suspects.withColumn("group", F.col("family")))
    roots = connected_components(find_verified_edges(linking.pivot_tiles(members)))
    large_clusters = members.where(f"NOT {SINGLE_TILE_CONDITION}").drop(
        "group", "n_chunks", "registers"
    )
    if large_clusters.isEmpty():
        return roots
    with_roots = store(
        large_clusters.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    prefix_groups = group_by_shared_prefix(with_roots, shingle_words, threshold)
    oversized = prefix_groups.where(f"NOT {SINGLE_TILE_CONDITION}").selectExpr(
        "family AS group", "node", "root", "load"
    )
    tiles = linking.single_group_tiles(prefix_groups).union(
        linking.stray_tiles(store(oversized.distinct()))
    )
    return connected_components(find_verified_edges(tiles).union(roots))


def _make_sketch_matcher(threshold: float) -> Matcher:
    """Build a matcher that accepts pairs whose sketches indicate they may reach the threshold."""
    min_estimate = estimate_lower_bound(threshold)

    def matcher(tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = tile["n_shingles"].to_numpy()
        registers = np.frombuffer(
            b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE
        ).reshape(-1, N_REGISTERS)

        def matches(row: int, other_rows: np.ndarray) -> np.ndarray:
            return (
                estimate_jaccard(
                    registers[row], sizes[row], registers[other_rows], sizes[other_rows]
                )
                >= min_estimate
            )

        return matches

    return matcher


def _make_jaccard_matcher(shingle_words: int, threshold: float) -> Matcher:
    """Build a matcher that prefilters by sketch, then checks exact Jaccard similarity in integer arithmetic."""
    sketch_matcher = _make_sketch_matcher(threshold)
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()

    def matcher(tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sketch_matches = sketch_matcher(tile)
        texts = tile["data"].combine_chunks()
        hashes, sizes = map(
            np.concatenate,
            zip(
                *(
                    ShingleSets.of(texts[sub_batch], shingle_words)
                    for sub_batch in iter_sub_batches(texts)
                )
            ),
        )
        uniques, codes = factorize(hashes)
        shingle_sets = ShingleSets(codes, sizes)
        last_seen_row = np.full(len(uniques), -1)

        def matches(row: int, other_rows: np.ndarray) -> np.ndarray:
            is_match = sketch_matches(row, other_rows)
            candidates = other_rows[is_match]
            last_seen_row[shingle_sets.take(np.array([row]))[1]] = row
            candidate_idx, shingles = shingle_sets.take(candidates)
            overlap = np.bincount(
                candidate_idx[last_seen_row[shingles] == row], minlength=len(candidates)
            )
            is_match[is_match.copy()] = denominator * overlap >= numerator * (
                sizes[row] + sizes[candidates] - overlap
            )
            return is_match

        return matches

    return matcher
