"""Tests that store updates are atomic across tables and avoid rewriting unaffected data."""

from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwide.scale.small import collect_if_small, create_local_df
from formwide.sources import files, store
from formwide.sources.store import Store, Table
from tests.support import force_large_table_paths, rows, settings, collect_stage_metrics

NOTES_TABLE = Table("notes", "id bigint, note string", keys=("id",))
LOG_TABLE = Table("log", "id bigint")


@pytest.fixture
def notes(spark):
    return lambda *records: create_local_df(spark, records, NOTES_TABLE.schema)


@pytest.fixture
def filled(spark, tmp_path, notes) -> Store:
    table_store = Store(spark, str(tmp_path))
    with table_store.update() as update:
        update.replace(NOTES_TABLE, notes((0, "a"), (1, "b"), (5, "c")))
    return table_store


def count_parquet_rows(paths) -> int:
    return sum(pq.read_metadata(path).num_rows for path in paths)


def test_merge_does_not_rewrite_existing_files(spark, filled, notes):
    files_before = set(filled.read(NOTES_TABLE).inputFiles())
    with filled.update(batch=3) as update:
        update.merge(NOTES_TABLE, notes((9, "d"), (1, "e")), DataFrame.union)
    reopened = Store(spark, filled.folder)
    assert rows(reopened.read(NOTES_TABLE)) == [
        (0, "a"),
        (1, "b"),
        (1, "e"),
        (5, "c"),
        (9, "d"),
    ]
    assert (reopened.version, reopened.last_batch) == (2, 3)
    assert (
        files_before < set(reopened.read(NOTES_TABLE).inputFiles())
        and reopened.unused_folders() == []
    )


def test_batch_io_is_independent_of_table_size(spark, tmp_path, notes):
    batch_df = notes((3, "late"), (720, "changed"), (10**6, "new"))
    io_row_counts = []
    for size in (1_000, 10_000):
        table_store = Store(spark, f"{tmp_path}/{size}")
        with settings(
            spark, {"spark.sql.files.maxRecordsPerFile": "100"}
        ), table_store.update() as update:
            update.replace(
                NOTES_TABLE, spark.range(size).withColumn("note", F.lit("old"))
            )
        files_before = table_store.read(NOTES_TABLE).inputFiles()
        matched_df = table_store.look_up(NOTES_TABLE, batch_df)
        with table_store.update() as update:
            update.merge(NOTES_TABLE, batch_df, lambda _, new_df: new_df)
        io_row_counts.append(
            (
                count_parquet_rows(matched_df.inputFiles()),
                count_parquet_rows(
                    {*table_store.read(NOTES_TABLE).inputFiles()} - {*files_before}
                ),
            )
        )
        assert (
            rows(table_store.read(NOTES_TABLE).where("note <> 'old'")) == rows(batch_df)
            and table_store.read(NOTES_TABLE).count() == size + 1
        )
    assert io_row_counts == [(200, 5)] * 2


def test_lookup_falls_back_to_key_range_when_keys_cannot_be_collected(
    filled, notes, monkeypatch
):
    monkeypatch.setattr(store, "collect_if_small", lambda _: None)
    assert rows(filled.look_up(NOTES_TABLE, notes((0, ""), (5, ""), (None, "")))) == [
        (0, "a"),
        (5, "c"),
    ]


def test_large_lookup_peak_memory_is_comparable_to_full_scan(
    spark, filled, notes, large
):
    def measure_peak_memory(df: DataFrame) -> int:
        return max(
            stage.peakExecutionMemory()
            for stage in collect_stage_metrics(spark, df.collect)
        )

    batch_df = notes(*((key, "new") for key in range(100)))
    for _ in range(2):
        with filled.update() as update:
            update.append(NOTES_TABLE, batch_df, retiring=batch_df)
    assert measure_peak_memory(
        filled.look_up(NOTES_TABLE, batch_df)
    ) < 1.25 * measure_peak_memory(filled.read(NOTES_TABLE))


@pytest.mark.parametrize("spread_by", [None, "note"])
def test_small_and_large_lookups_return_only_current_rows(
    spark, tmp_path, notes, spread_by
):
    table = replace(NOTES_TABLE, spread_by=spread_by)
    table_store = Store(spark, str(tmp_path))
    old_rows = [(key, "old") for key in range(1, 6)]
    hot_key_rows = [(5, f"note {i}") for i in range(10)]
    with table_store.update() as update:
        update.replace(
            table, notes((None, "no key"), (0, "twice"), (0, "twice"), *old_rows)
        )
        update.append(
            table,
            notes((1, "newer"), (3, "not asked"), *hot_key_rows),
            retiring=spark.range(1, 6),
        )
        update.append(table, notes((1, "newest"), (4, "back")), retiring=notes((1, "")))
    keys_df = notes(*((key, "") for key in (None, 0, 1, 1, 2, 4, 5, 9)))
    expected = [(0, "twice"), (0, "twice"), (1, "newest"), (4, "back"), *hot_key_rows]
    assert rows(table_store.look_up(table, keys_df)) == expected
    with force_large_table_paths(spark):
        assert rows(table_store.look_up(table, keys_df)) == expected


def test_failed_update_leaves_all_tables_unchanged(spark, filled, notes):
    with pytest.raises(InterruptedError), filled.update() as update:
        update.replace(NOTES_TABLE, notes())
        update.append(LOG_TABLE, spark.range(3))
        raise InterruptedError
    reopened = Store(spark, filled.folder)
    assert (reopened.read(NOTES_TABLE).count(), reopened.read(LOG_TABLE).count()) == (
        3,
        0,
    )


def test_append_new_skips_existing_keys(filled, notes):
    incoming_df = notes((1, "again"), (2, "new"), (2, "new"))
    for expected in ([(2, "new")], []):
        with filled.update() as update:
            assert rows(update.append_new(NOTES_TABLE, incoming_df)) == expected
    assert filled.version == 2


def test_compaction_preserves_updates_and_deletes(filled, notes, monkeypatch):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    rng, expected = Random(0), dict.fromkeys(range(15), "old")
    with filled.update() as update:
        update.replace(NOTES_TABLE, notes(*expected.items()))
    for i in range(10):
        updated_key, deleted_key = rng.sample(range(20), 2)
        with filled.update() as update:
            update.append(
                NOTES_TABLE,
                notes((updated_key, str(i))),
                retiring=notes((updated_key, ""), (deleted_key, "")),
            )
            update.append(LOG_TABLE, notes((i, "")))
        expected = {
            key: note for key, note in expected.items() if key != deleted_key
        } | {updated_key: str(i)}
        assert rows(filled.read(NOTES_TABLE)) == sorted(expected.items())
    assert filled.read(LOG_TABLE).count() == 10
    assert (
        len(filled.read(NOTES_TABLE).inputFiles()) <= 2 < len(filled.unused_folders())
    )


def test_read_rejects_schema_mismatch(filled):
    with pytest.raises(ValueError, match="another layout"):
        filled.read(Table("notes", "id bigint, remark string", keys=("id",)))


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    files.write_text(spark, path, "été")
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "hiver")
    assert files.read_text(spark, path) == "été"


@pytest.mark.parametrize("few_keys", [True, False])
def test_upsert_keeps_highest_version_across_compactions(
    filled, notes, monkeypatch, few_keys
):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    if not few_keys:
        monkeypatch.setattr(
            store,
            "collect_if_small",
            lambda keys_df: collect_if_small(keys_df, max_rows=0),
        )
    expected = {0: "a", 1: "b", 5: "c"}
    for changes in (
        [(1, "d"), (1, "c"), (5, "a")],
        [(1, "c"), (0, "a"), (7, "a")],
        [],
        [(1, "e"), (7, "b")],
    ):
        with filled.update() as update:
            update.upsert(NOTES_TABLE, notes(*changes), version="note")
        expected = dict(sorted([*expected.items(), *changes]))
        assert rows(filled.read(NOTES_TABLE)) == sorted(expected.items())
