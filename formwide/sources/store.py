"""Parquet tables with atomic multi-table commits, for environments without a table format.

A table consists of a few layers, each sorted by the table's keys. A transaction writes only its changed rows as a
new layer, with a tombstone for each key whose older rows it supersedes. It commits by adding a numbered manifest to
``versions/`` that lists every table's files with their min/max keys. Readers use the latest manifest, so they never
see a partial commit, and lookups skip files that cannot contain their keys. Small layers are compacted periodically.
Files are never overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formwide.scale.skew import lookup_join
from formwide.scale.small import (
    broadcast_if_small,
    collect_if_small,
    is_broadcastable,
    create_local_df,
)
from formwide.sources import files

# When a table exceeds this many layers, its newest layers are compacted into one.
MAX_LAYERS = 16

# Lookups of up to this many keys push down an IN filter; larger lookups push down a range filter.
MAX_IN_LIST_KEYS = 200

_LAYER_COL = "store_layer"
_TOMBSTONE_COL = "store_retires"
_STORED_COL = "store_stored"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    Attributes:
        name: Table name within the store.
        schema: Table schema as a DDL string.
        keys: Columns used to sort, look up and replace rows; the first must be an integer or string column.
            A table without keys is either append-only or small enough to be overwritten in full.
        spread_by: Column used to distribute the rows of a skewed key across partitions.
        rebalance: Whether to shuffle a table without keys into evenly sized files on write.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    spread_by: str | None = None
    rebalance: bool = True

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join rows of this table to a lookup DataFrame with one row per key."""
        if self.spread_by is None:
            return df.join(lookup_df, list(self.keys), how)
        return lookup_join(df, lookup_df, self.keys, self.spread_by, how)


class _Snapshot:
    """Read-only view of a store's tables as of one manifest."""

    def __init__(self, spark: SparkSession, folder: str, state: dict):
        self.spark = spark
        self.folder = folder
        self._state = state

    def read(self, table: Table) -> DataFrame:
        """Return all current rows of a table, or an empty DataFrame if it was never written."""
        layers = self._layers(table)
        tombstone_layers = [
            idx
            for idx, layer in enumerate(layers)
            if any(file["n_markers"] for file in layer)
        ]
        # Tombstones only affect older layers, so the newest layer with tombstones and those above it skip the join.
        split_idx = max(tombstone_layers, default=0)
        newer = self._rows(table, _flatten_layers(layers[split_idx:])).to(
            StructType.fromDDL(table.schema)
        )
        if not split_idx:
            return newer
        older = self._rows(table, _flatten_layers(layers[:split_idx]))
        tombstones = self._markers(table, _flatten_layers(layers))
        return _apply_tombstones(table, older, tombstones).to(newer.schema).union(newer)

    def look_up(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``."""
        keys = df.select(*table.keys).dropna()
        candidate_files, key_filter, collected_keys = self._locate(table, keys)
        if collected_keys == []:
            return self._current(table, [])
        if not is_broadcastable(keys):
            return self._look_up_many(table, keys, candidate_files, key_filter)
        lookup_keys = F.broadcast(keys.distinct())
        return self._current(
            table,
            candidate_files,
            lambda scan: table.join(scan.where(key_filter), lookup_keys, "left_semi"),
        )

    def _look_up_many(
        self, table: Table, keys: DataFrame, data_files: list[dict], near: Column
    ) -> DataFrame:
        """Look up a key set that is too large to broadcast, using a single join. ``near`` is the scan filter.

        Joins and aggregations on the same keys run in one task, and each holds its own buffer. Keys and tombstones
        are therefore aggregated together first, giving the oldest layer that is still valid for each requested key.
        """
        requested = keys.withColumns(
            {_LAYER_COL: F.lit(0), _TOMBSTONE_COL: F.lit(False)}
        )
        tombstones = (
            self._markers(table, data_files).where(near).select(*requested.columns)
        )
        by_key = requested.union(tombstones).groupBy(*table.keys)
        cutoffs = by_key.agg(
            F.max(_LAYER_COL).alias("_newest"),
            F.bool_or(~F.col(_TOMBSTONE_COL)).alias("_asked"),
        )
        # Force a sort-merge join: Spark may otherwise broadcast the stored rows based on their compressed file size.
        lookup_keys = cutoffs.where("_asked").hint("merge")
        matched = table.join(
            self._rows(table, data_files).where(near), lookup_keys, "inner"
        )
        return matched.where(F.col(_LAYER_COL) >= F.col("_newest")).to(
            StructType.fromDDL(table.schema)
        )

    def _locate(
        self, table: Table, keys: DataFrame
    ) -> tuple[list[dict], Column, list[Row] | None]:
        """Return the files that may contain ``keys``, a scan filter, and the first key's values (None if too many)."""
        data_files = _flatten_layers(self._layers(table))
        first_key = F.col(table.keys[0])
        collected_keys = (
            collect_if_small(keys.select(first_key).distinct()) if data_files else []
        )
        if collected_keys == []:
            return [], F.lit(False), collected_keys
        values = (
            sorted(value for (value,) in collected_keys)
            if collected_keys
            else keys.agg(F.min(first_key), F.max(first_key)).first()
        )

        def may_contain_keys(file: dict) -> bool:
            if collected_keys is None:
                return file["low"] <= values[-1] and values[0] <= file["high"]
            return bisect_left(values, file["low"]) < bisect_right(values, file["high"])

        use_in_list = collected_keys is not None and len(values) <= MAX_IN_LIST_KEYS
        key_filter = (
            first_key.isin(values)
            if use_in_list
            else first_key.between(values[0], values[-1])
        )
        return (
            [
                file
                for file in data_files
                if file["low"] is not None and may_contain_keys(file)
            ],
            key_filter,
            collected_keys,
        )

    def _layers(self, table: Table) -> list[list[dict]]:
        entry = self._state["tables"].get(table.name)
        if entry is None:
            return []
        if (entry["schema"], entry.get("keys")) != (table.schema, list(table.keys)):
            raise ValueError(
                f"table {table.name} in {self.folder} has another layout; build it anew"
            )
        return entry["layers"]

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        schema = f"{table.schema}, {_LAYER_COL} int, {_TOMBSTONE_COL} boolean"
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def _rows(self, table: Table, data_files: list[dict]) -> DataFrame:
        return self._scan(table, *(file["path"] for file in data_files)).where(
            ~F.col(_TOMBSTONE_COL)
        )

    def _markers(self, table: Table, data_files: list[dict]) -> DataFrame:
        return self._scan(
            table, *(file["path"] for file in data_files if file["n_markers"])
        ).where(_TOMBSTONE_COL)

    def _current(
        self,
        table: Table,
        data_files: list[dict],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the given files, excluding rows deleted by a tombstone in a newer one."""
        df = filter_fn(self._rows(table, data_files))
        if any(file["n_markers"] for file in data_files):
            df = _apply_tombstones(
                table, df, filter_fn(self._markers(table, data_files))
            )
        return df.to(StructType.fromDDL(table.schema))


class Store(_Snapshot):
    """A versioned set of tables stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        versions = files.list_names(spark, f"{folder}/versions")
        if versions:
            state = json.loads(
                files.read_text(spark, f"{folder}/versions/{versions[-1]}")
            )
        else:
            state = {"version": 0, "last_batch": -1, "tables": {}}
        super().__init__(spark, folder, state)

    @property
    def version(self) -> int:
        """The number of commits that have changed the store."""
        return self._state["version"]

    @property
    def last_batch(self) -> int:
        """The id of the last committed micro-batch, or -1 if there is none."""
        return self._state["last_batch"]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or failed transactions, for a retention job to expire between updates."""
        data_files = (
            file
            for table in self._state["tables"].values()
            for file in _flatten_layers(table["layers"])
        )
        referenced_dirs = {
            f"{self.folder}/{file['path']}".rpartition("/")[0] for file in data_files
        }
        table_dirs = (
            f"{self.folder}/tables/{name}"
            for name in files.list_names(self.spark, f"{self.folder}/tables")
        )
        layer_dirs = (
            f"{table}/{name}"
            for table in table_dirs
            for name in files.list_names(self.spark, table)
        )
        return [folder for folder in layer_dirs if folder not in referenced_dirs]

    @contextmanager
    def update(self, batch: int | None = None) -> Iterator[Transaction]:
        """Open a transaction and commit all of its changes atomically if the block exits without error."""
        txn = Transaction(self)
        try:
            yield txn
        finally:
            txn.release()
        state = txn._state if batch is None else {**txn._state, "last_batch": batch}
        if state != self._state:
            state = {**state, "version": self.version + 1}
            manifest_path = f"{self.folder}/versions/{state['version']:012d}.json"
            files.write_text(self.spark, manifest_path, json.dumps(state))
            self._state = state


class Transaction(_Snapshot):
    """Uncommitted changes to a store. Reads see the transaction's own writes."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.folder, copy.deepcopy(store._state))
        self._cached: list[DataFrame] = []

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a reused DataFrame until the transaction ends."""
        if not df.is_cached:
            self._cached.append(df.persist())
        return df

    def release(self) -> None:
        """Unpersist every DataFrame persisted by :meth:`cache`."""
        while self._cached:
            self._cached.pop().unpersist()

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(table, [], df)

    def append(
        self, table: Table, df: DataFrame, retiring: DataFrame | None = None
    ) -> DataFrame:
        """Append ``df``, delete existing rows whose key appears in ``retiring``, and return the rows as written."""
        new_files = self._write(table, self._layers(table), df, retiring)
        if len(self._layers(table)) > MAX_LAYERS:
            self._compact(table)
        return self._current(table, new_files)

    def append_new(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert one row for each key that is not yet in the table, and return the inserted rows."""
        keys = list(table.keys)
        return self.append(
            table,
            df.dropDuplicates(keys).join(self.look_up(table, df), keys, "left_anti"),
        )

    def merge(
        self,
        table: Table,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the existing rows for the keys in ``changes`` with ``merge_fn(existing, changes)``."""
        changes = self.cache(changes)
        if not self._layers(table):
            self.append(table, merge_fn(self.read(table), changes))
            return
        existing = self.cache(self.look_up(table, changes))
        self.append(table, merge_fn(existing, changes), retiring=existing)

    def upsert(self, table: Table, changes: DataFrame, version: str) -> None:
        """Keep the row with the highest ``version`` per key. The table must only be modified through this method.

        Keys and versions must not be null. A single shuffle both selects the latest rows and sorts the new layer, and
        includes only the key and version of existing rows. Tombstoned rows need no filtering, as they never rank first.
        """
        changes = self.cache(changes).to(StructType.fromDDL(table.schema))
        candidate_files, key_filter, collected_keys = self._locate(table, changes)
        existing = (
            self._rows(table, candidate_files)
            .where(key_filter)
            .select(*table.keys, version, F.lit(True).alias(_STORED_COL))
        )
        if collected_keys:
            lookup_keys = create_local_df(
                self.spark, collected_keys, changes.select(table.keys[0]).schema
            )
            existing = existing.join(
                broadcast_if_small(lookup_keys), table.keys[0], "left_semi"
            )
        combined = changes.withColumn(_STORED_COL, F.lit(False)).unionByName(
            existing, allowMissingColumns=True
        )
        rank_window = Window.partitionBy(*table.keys).orderBy(
            F.desc(version), F.desc(_STORED_COL)
        )
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = combined.repartitionByRange(*table.keys).withColumns(
            {
                "_place": F.row_number().over(rank_window),
                "_replaces": F.max(_STORED_COL).over(full_window),
            }
        )
        is_tombstone = F.explode(
            F.when(F.col("_replaces"), F.lit([False, True])).otherwise(F.lit([False]))
        )
        layer = ranked.where((F.col("_place") == 1) & ~F.col(_STORED_COL)).withColumn(
            _TOMBSTONE_COL, is_tombstone
        )
        self._add_layer(
            table, self._layers(table), layer.drop("_place", "_replaces", _STORED_COL)
        )
        if len(self._layers(table)) > MAX_LAYERS:
            self._compact(table)

    def _compact(self, table: Table) -> None:
        """Merge the newest layers using size-tiered compaction, so that large layers are rarely rewritten."""

        def count_rows(selected_layers: list[list[dict]]) -> int:
            return sum(file["n_rows"] for file in _flatten_layers(selected_layers))

        layers = self._layers(table)
        start_idx = len(layers) - 2
        while start_idx > 0 and count_rows([layers[start_idx - 1]]) <= count_rows(
            layers[start_idx:]
        ):
            start_idx -= 1
        files_to_compact = _flatten_layers(layers[start_idx:])
        retained_tombstones = (
            self._markers(table, files_to_compact) if start_idx else None
        )
        self._write(
            table,
            layers[:start_idx],
            self._current(table, files_to_compact),
            retained_tombstones,
        )

    def _write(
        self,
        table: Table,
        base_layers: list[list[dict]],
        df: DataFrame,
        retiring: DataFrame | None = None,
    ) -> list[dict]:
        """Set the table to ``base_layers`` plus a new layer written from ``df``, and return the new layer's files."""
        layer = df.to(StructType.fromDDL(table.schema)).withColumn(
            _TOMBSTONE_COL, F.lit(False)
        )
        if retiring is not None:
            tombstones = (
                retiring.select(*table.keys)
                .distinct()
                .withColumn(_TOMBSTONE_COL, F.lit(True))
            )
            layer = layer.unionByName(tombstones, allowMissingColumns=True)
        sort_cols = list(filter(None, [*table.keys, table.spread_by]))
        if sort_cols:
            return self._add_layer(table, base_layers, layer.orderBy(*sort_cols))
        return self._add_layer(
            table, base_layers, layer.hint("rebalance") if table.rebalance else layer
        )

    def _add_layer(
        self, table: Table, base_layers: list[list[dict]], layer_df: DataFrame
    ) -> list[dict]:
        """Write pre-sorted rows and tombstones as a new layer on top of ``base_layers``, and record its file stats."""
        folder = f"tables/{table.name}/{uuid.uuid4().hex}"
        layer_df.withColumn(_LAYER_COL, F.lit(len(base_layers))).write.parquet(
            f"{self.folder}/{folder}", compression="zstd"
        )

        first_key = F.col(table.keys[0]) if table.keys else F.lit(None).cast("int")
        by_file = self._scan(table, folder).groupBy(
            F.concat(F.lit(f"{folder}/"), "_metadata.file_name").alias("path")
        )
        file_stats = by_file.agg(
            F.min(first_key), F.max(first_key), F.count("*"), F.count_if(_TOMBSTONE_COL)
        )
        new_files = [
            file.asDict()
            for file in file_stats.toDF(
                "path", "low", "high", "n_rows", "n_markers"
            ).collect()
        ]
        layers = [*base_layers, new_files] if new_files else base_layers
        self._state["tables"][table.name] = {
            "schema": table.schema,
            "keys": list(table.keys),
            "layers": layers,
        }
        return new_files


def _apply_tombstones(table: Table, df: DataFrame, tombstones: DataFrame) -> DataFrame:
    latest_tombstones = tombstones.groupBy(*table.keys).agg(
        F.max(_LAYER_COL).alias("_newest")
    )
    return table.join(df, latest_tombstones, "left").where(
        F.col(_LAYER_COL) >= F.coalesce("_newest", F.lit(0))
    )


def _flatten_layers(layers: list[list[dict]]) -> list[dict]:
    return [file for layer in layers for file in layer]
