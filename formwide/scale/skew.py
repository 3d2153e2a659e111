"""Detect hot keys and salt them to mitigate skew in joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. Most joins
here are between a table and its own aggregate (a file's header, a visit's retained form), which AQE does not split.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.scale.small import nested_literal, is_broadcastable

# Session config: a key with more rows than this is split across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.formwide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the top MAX_HOT_KEYS holds under 0.01% of the rows and is not salted.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 10_000

# Expected number of sampled rows for a key right at the hot key threshold.
_ROWS_PER_SAMPLE = 100

SALT_BUCKETS_COL = "_shares"
_KEY_HASH_COL = "_key_hash"
_SALT_COL = "_salt"


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count above which a key is considered hot in this session."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so int and bigint join keys produce the same hash.
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the hash and salt bucket count of each key with more than about ``rows_per_task`` rows, or ``None``.

    Row counts are estimated from a sample. They affect only partitioning, never the result.
    """
    fraction = min(1.0, _ROWS_PER_SAMPLE / rows_per_task)
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(_key_hash(keys)).count()
    )
    top_keys = (
        key_counts.where(F.col("count") > rows_per_task * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    bucket_counts = [
        {
            _KEY_HASH_COL: key,
            SALT_BUCKETS_COL: min(
                math.ceil(n / fraction / rows_per_task), MAX_SALT_BUCKETS
            ),
        }
        for key, n in top_keys
    ]
    hot_key_array = nested_literal(
        bucket_counts,
        f"array<struct<{_KEY_HASH_COL}: bigint, {SALT_BUCKETS_COL}: bigint>>",
    )
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(hot_key_array))


def with_salt_buckets(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the salt bucket count for each row's key, 1 if it is not hot.

    ``hot_keys`` has at most ``MAX_HOT_KEYS`` rows, so it is safe to broadcast.
    """
    hashed = df.withColumn(_KEY_HASH_COL, _key_hash(keys))
    joined = hashed.join(F.broadcast(hot_keys), _KEY_HASH_COL, "left").drop(
        _KEY_HASH_COL
    )
    return joined.withColumn(SALT_BUCKETS_COL, F.coalesce(SALT_BUCKETS_COL, F.lit(1)))


def _salt_join_sides(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    row_hash: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate their rows in ``other`` to every salt bucket."""
    salted = with_salt_buckets(df, keys, hot_keys).withColumn(
        salt_col, F.pmod(row_hash, SALT_BUCKETS_COL)
    )
    replicated = with_salt_buckets(other, keys, hot_keys).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS_COL) - 1))
    )
    return salted.drop(SALT_BUCKETS_COL), replicated.drop(SALT_BUCKETS_COL)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` that has few rows per key.

    A lookup below the session's broadcast threshold needs no shuffle. Otherwise, hot keys are salted with
    a hash of the ``spread_by`` column, which keeps partitioning deterministic across task retries. Hot keys
    are detected on ``df``, or on ``sized_by`` if a DataFrame with the same keys is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    keys = list(keys)
    if is_broadcastable(lookup) or is_broadcastable(df):
        return df.join(lookup, keys, how)
    hot_keys = find_hot_keys(
        df if sized_by is None else sized_by, keys, get_hot_key_threshold(df)
    )
    if hot_keys is None:
        return df.join(lookup, keys, how)
    salted, replicated = _salt_join_sides(
        df, lookup, keys, hot_keys, F.xxhash64(spread_by), _SALT_COL
    )
    return salted.join(replicated, [*keys, _SALT_COL], how).drop(_SALT_COL)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may have many distinct rows on both sides, making the output far larger than the input.

    Hot keys are salted on each side so their cross product is split across tasks. The threshold per side is
    the square root of the usual hot key threshold, regardless of the inputs' size in bytes.
    """
    keys, salt_cols = list(keys), []
    side_threshold = math.isqrt(get_hot_key_threshold(left))
    left_hot_keys = find_hot_keys(left, keys, side_threshold)
    right_hot_keys = find_hot_keys(right, keys, side_threshold)
    left_row_hash = F.xxhash64(*left.columns)
    right_row_hash = F.xxhash64(*right.columns)
    if left_hot_keys is not None:
        salt_cols.append(f"{_SALT_COL}_left")
        left, right = _salt_join_sides(
            left, right, keys, left_hot_keys, left_row_hash, salt_cols[-1]
        )
    if right_hot_keys is not None:
        salt_cols.append(f"{_SALT_COL}_right")
        right, left = _salt_join_sides(
            right, left, keys, right_hot_keys, right_row_hash, salt_cols[-1]
        )
    if salt_cols:
        # An explicit partition count prevents AQE from coalescing the small input partitions.
        num_partitions = left.sparkSession.sparkContext.defaultParallelism
        left, right = (
            side.repartition(num_partitions, *keys, *salt_cols)
            for side in (left, right)
        )
    return left.join(right, keys + salt_cols).drop(*salt_cols)
