"""Window functions for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from formwide.scale.scratch import materialize, materialize_if_large
from formwide.scale.skew import (
    SALT_BUCKETS_COL,
    find_hot_keys,
    get_hot_key_threshold,
    with_salt_buckets,
)
from formwide.scale.small import is_broadcastable

_GROUP_COL = "_group"
_CHUNK_COL = "_piece"
_SUMMARY_COL = "_summary"
_CARRY_COL = "_carried"
_ORIGINAL_COL = "_original"


def _get_chunk_count(spark: SparkSession) -> int:
    """Return a count of several chunks per core, since hash partitioning only balances tasks with many chunks."""
    return max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def _chunk_window() -> WindowSpec:
    return Window.partitionBy(_GROUP_COL).orderBy(_CHUNK_COL)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within a group.

    A regular group is a single window partition. A hot group is range-partitioned into chunks; each chunk is
    windowed independently and then adjusted using one-row summaries of the other chunks.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, splitting hot groups into chunks.

        Hot keys are detected on ``sized_by``, a DataFrame with the same keys that is cheap to scan. If it is
        omitted, a large ``df`` is materialized first to avoid computing it twice.
        """
        if sized_by is None:
            df = sized_by = materialize_if_large(df)
        hot_keys = (
            None
            if is_broadcastable(sized_by)
            else find_hot_keys(sized_by, keys, get_hot_key_threshold(df))
        )
        if hot_keys is None:
            return cls(df, keys, order, is_cut=False)
        with_buckets = with_salt_buckets(df, keys, hot_keys).withColumn(
            _GROUP_COL, F.struct(*keys)
        )
        regular_df = with_buckets.where(F.col(SALT_BUCKETS_COL) == 1).withColumn(
            _CHUNK_COL, F.lit(0)
        )
        hot_df = with_buckets.where(F.col(SALT_BUCKETS_COL) > 1).repartitionByRange(
            _get_chunk_count(df.sparkSession), *keys, *order
        )
        # Range boundaries vary between evaluations, so materialize to keep the chunk ids stable.
        chunked_df = materialize(
            hot_df.withColumn(_CHUNK_COL, F.spark_partition_id() + 1)
        )
        return cls(
            regular_df.unionByName(chunked_df).drop(SALT_BUCKETS_COL),
            keys,
            order,
            is_cut=True,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far, without the internal helper columns."""
        return self.frame.drop(_GROUP_COL, _CHUNK_COL)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows; subsequent window operations see only the matching ones."""
        return replace(self, frame=self.frame.where(condition))

    def row_number(self, col_name: str) -> OrderedGroups:
        """Add the 1-based row number within each group, as a bigint."""
        return self.running_sum(col_name, F.lit(1))

    def running_sum(self, col_name: str, amount: Column) -> OrderedGroups:
        """Add the cumulative sum of a non-null ``amount``, including the current row."""
        own = F.sum(amount).over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_sum = F.sum(_SUMMARY_COL).over(
            _chunk_window().rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._add(col_name, own, F.sum(amount), preceding_sum, _add_carry)

    def group_sum(self, col_name: str, amount: Column) -> OrderedGroups:
        """Add the sum of a non-null ``amount`` over each row's whole group."""
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        own = F.sum(amount).over(self._window().rowsBetween(*unbounded_frame))
        total = F.sum(_SUMMARY_COL).over(_chunk_window().rowsBetween(*unbounded_frame))
        return self._add(
            col_name,
            own,
            F.sum(amount),
            total,
            lambda own, carried: F.coalesce(carried, own),
        )

    def lag(self, col_name: str, *columns: str) -> OrderedGroups:
        """Add the previous row's ``columns`` as a struct, null on a group's first row."""
        value = F.struct(*columns)
        last_value = F.max_by(value, F.struct(*self.order))
        own = F.lag(value).over(self._window())
        return self._add(
            col_name,
            own,
            last_value,
            F.lag(_SUMMARY_COL).over(_chunk_window()),
            F.coalesce,
        )

    def lead(self, col_name: str, *columns: str) -> OrderedGroups:
        """Add the next row's ``columns`` as a struct, null on a group's last row."""
        value = F.struct(*columns)
        first_value = F.min_by(value, F.struct(*self.order))
        own = F.lead(value).over(self._window())
        return self._add(
            col_name,
            own,
            first_value,
            F.lead(_SUMMARY_COL).over(_chunk_window()),
            F.coalesce,
        )

    def _window(self) -> WindowSpec:
        partition_cols = (_GROUP_COL, _CHUNK_COL) if self.is_cut else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _add(
        self,
        col_name: str,
        own: Column,
        summary: Column,
        carried: Column,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Add a column that combines the chunk-local result ``own`` with the cross-chunk value ``carried``.

        ``summary`` aggregates each chunk to one row, and ``carried`` is a window expression over those rows.
        """
        if not self.is_cut:
            return replace(self, frame=self.frame.withColumn(col_name, own))
        summaries = (
            self.frame.where(F.col(_CHUNK_COL) > 0)
            .groupBy(_GROUP_COL, _CHUNK_COL)
            .agg(summary.alias(_SUMMARY_COL))
        )
        carries = materialize(
            summaries.select(_GROUP_COL, _CHUNK_COL, carried.alias(_CARRY_COL))
        )
        joined = self.frame.join(carries, [_GROUP_COL, _CHUNK_COL], "left")
        return replace(
            self,
            frame=joined.withColumn(col_name, combine(own, F.col(_CARRY_COL))).drop(
                _CARRY_COL
            ),
        )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` distinct rows of each group, with their rank in the int column ``rank_col``.

    Rows that tie on ``order`` must be exact duplicates. For small ``n``, Spark's window group limit prunes each
    group before the only shuffle, so hot groups need no extra skew handling.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order)
        is_first_occurrence = F.row_number().over(window) == F.rank().over(window)
        ranked = df.withColumns(
            {rank_col: F.dense_rank().over(window), _ORIGINAL_COL: is_first_occurrence}
        )
        deduplicated = ranked.where(_ORIGINAL_COL).drop(_ORIGINAL_COL)
    else:
        deduplicated = (
            OrderedGroups.of(df.distinct(), keys, order).row_number(rank_col).rows()
        )
    return deduplicated.where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )
