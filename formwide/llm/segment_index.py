"""Blocking keys for finding lines within a small edit distance, implemented with built-in column expressions.

If two lines are at most k edits apart, then at least one of any k + 1 disjoint segments of one line appears
unchanged in the other, near the same position (Li, Deng, Wang and Feng, 2011). Each line therefore gets an array of
keys: its own segments in the first k + 1 slots, followed by the substrings that probe for other lines' segments.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.functions.binding import let
from formwide.llm.documents import DOCUMENT_KEY
from formwide.llm.edit_distance import common_prefix_length
from formwide.llm.steps import shuffle_partitions, store, stored_result
from formwide.scale.skew import lookup_join

# Length bucket size in characters. Lines in the same bucket share a segment width, which avoids most probes.
LENGTH_STEP = 32

# Lines that share a key are compared in tiles of about this many lines per side. A hot key needs more than one tile.
TILE_LINES = 500

# Number of reference lines sampled per hot key. Several are used in case some are outliers.
_N_MODELS = 4


def segment_keys(
    line: Column, length: Column, max_edits: int, min_length: int
) -> Column:
    """Return the blocking keys for a line of ``length`` characters, or null if it is shorter than ``min_length``.

    Segment width is fixed per length bucket. The last segment is aligned to the end of the line, so it is never
    shifted. A line also probes an adjacent bucket if a matching line could fall into it.
    """

    def length_bucket(n_chars: Column) -> Column:
        return F.greatest(n_chars - n_chars % LENGTH_STEP, F.lit(min_length))

    def hash_segments(encoded: Column, bucket: Column, width: Column) -> Column:
        starts = [width * n for n in range(max_edits)] + [length - width]
        slots = (
            (n, starts[n] + shift)
            for n, shift in _segment_shifts(max_edits)
            if n < max_edits or not shift
        )
        segments = (
            (n, F.substring(encoded, 4 * start + 1, 4 * width)) for n, start in slots
        )
        return F.array(
            *(F.xxhash64(bucket, F.lit(n), substring) for n, substring in segments)
        )

    def build_all_keys(encoded: Column) -> Column:
        def build_bucket_keys(bucket: Column) -> Column:
            return let(
                (bucket / (max_edits + 1)).cast("int"),
                lambda width: hash_segments(encoded, bucket, width),
            )

        buckets = F.array(
            length_bucket(length),
            length_bucket(length - max_edits),
            length_bucket(length + max_edits),
        )
        return F.flatten(F.transform(F.array_distinct(buckets), build_bucket_keys))

    # UTF-32 is fixed-width, so a substring can be located without scanning the line from the start.
    return F.when(length >= min_length, let(F.encode(line, "UTF-32"), build_all_keys))


def find_colliding_entries(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return entries whose ``key`` repeats and is a segment of some line, with the key's ``tiles`` per side."""
    key_counts = entries.groupBy("key").agg(
        F.count("*").alias("count"), F.min("slot").alias("slot")
    )
    tiles = F.least(
        F.ceil(F.col("count") / TILE_LINES),
        F.lit(math.isqrt(4 * shuffle_partitions(entries))),
    )
    shared_keys = store(
        key_counts.where(f"count > 1 AND slot <= {max_edits}").select(
            "key", tiles.alias("tiles")
        )
    )
    return lookup_join(entries, shared_keys, ["key"], spread_by=DOCUMENT_KEY)


@stored_result
def varying_parts(crowds: DataFrame, max_edits: int) -> DataFrame:
    """Find the region where the lines of each hot ``key`` differ, and return its ``start`` and segment ``width``.

    Lines generated from one template share most of their text, so only the variable region is segmented. A key is
    returned only if this at least halves its comparisons. The choice of segments does not affect which lines match.
    """

    def common_affix_length(orient: Callable[[Column], Column]) -> Column:
        def max_prefix_length(line: Column) -> Column:
            references = F.transform("models", lambda reference: orient(reference))
            return F.array_max(
                F.transform(
                    references, lambda reference: common_prefix_length(line, reference)
                )
            )

        return let(orient(F.col("line")), max_prefix_length)

    sampled_lines = F.array(
        *(
            F.min_by("line", F.xxhash64(F.lit(seed), "line"))
            for seed in range(_N_MODELS)
        )
    )
    reference_lines = store(crowds.groupBy("key").agg(sampled_lines.alias("models")))
    start = F.percentile_approx(common_affix_length(lambda text: text), 0.5)
    end = F.percentile_approx(F.length("line") - common_affix_length(F.reverse), 0.25)
    width = F.greatest(F.round((end - start) / (max_edits + 1)).cast("int"), F.lit(1))
    with_references = lookup_join(
        crowds, reference_lines, ["key"], spread_by=DOCUMENT_KEY
    )
    regions = store(
        with_references.groupBy("key").agg(start.alias("start"), width.alias("width"))
    )

    counts = F.count("*").alias("n_entries"), F.count_if(
        F.col("slot") <= max_edits
    ).cast("double").alias("n_segments")
    key_counts = (
        refine_entries(crowds, regions, max_edits).groupBy("parent", "key").agg(*counts)
    )
    n_comparisons = F.sum(F.col("n_entries") * F.col("n_segments"))
    n_lines = F.sum("n_segments") / (max_edits + 1)
    savings = key_counts.groupBy(F.col("parent").alias("key")).agg(
        (2 * n_comparisons <= n_lines**2).alias("pays")
    )
    return regions.join(savings.where("pays"), "key", "left_semi")


def refine_entries(crowds: DataFrame, regions: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``slot`` and ``key`` of each line's segments and probes in its ``parent`` key's variable region."""
    start, width = F.col("start"), F.col("width")
    # Pad short lines so they have full-width segments. Identical padding preserves edit distances.
    padded = F.concat(
        "line",
        F.repeat(
            F.lit("\n"), start + (max_edits + 1) * width + max_edits - F.length("line")
        ),
    )
    positions = (
        (n, start + n * width + shift + 1) for n, shift in _segment_shifts(max_edits)
    )
    keys = F.array(
        *(
            F.xxhash64("key", F.lit(n), F.substring("line", pos, width))
            for n, pos in positions
        )
    )
    lines = lookup_join(crowds, regions, ["key"], spread_by=DOCUMENT_KEY).withColumn(
        "line", padded
    )
    return lines.select(
        DOCUMENT_KEY,
        "number",
        F.col("key").alias("parent"),
        F.posexplode(keys).alias("slot", "key"),
    )


def _segment_shifts(max_edits: int) -> list[tuple[int, int]]:
    """Return each slot's ``(segment, shift)``.

    Some segment n is unchanged and preceded by exactly n edits, so its shift is at most n in either direction.
    """
    slots = ((n, shift) for n in range(max_edits + 1) for shift in range(-n, n + 1))
    return sorted(slots, key=lambda slot: abs(slot[1]))
