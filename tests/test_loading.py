"""Tests that values are preserved when loaded from a dump or a database."""

import pytest

from formwide.plans.loading import dumps
from formwide.scale.small import create_local_df
from formwide.sources.dumps import parse_dump, read_dump, write_dump
from formwide.sources.store import Store
from formwide.sources.tables import load_table
from tests.support import rows


@pytest.mark.parametrize("name", ["patients", "forms", "form_responses"])
def test_table_round_trips_through_dump(spark, awkward_folder, tmp_path, large, name):
    source_df = load_table(spark, awkward_folder, name)
    write_dump(source_df, f"{tmp_path}/dump")
    parsed_df = parse_dump(read_dump(spark, f"{tmp_path}/dump"), name)
    assert rows(parsed_df.where("fault IS NULL"), *source_df.columns) == rows(source_df)


def test_invalid_lines_are_quarantined_and_reload_is_idempotent(spark, tmp_path):
    # The dump is intentionally malformed.
    (tmp_path / "dump").write_bytes(
        b"1\t000123\n1\t000123\n2\t\n3\t\\N\n4\nfive\t900005\n\\N\t900006\n7\t\xff\n"
    )
    for _ in range(2):
        report = dumps.load_dump(
            read_dump(spark, f"{tmp_path}/dump"), "patients", str(tmp_path)
        )
        assert rows(report) == [("patients", 8, 1, 5, 2, 0, 6)]
    store = Store(spark, f"{tmp_path}/patients")
    assert rows(dumps.read_loaded_table(spark, str(tmp_path), "patients")) == [
        (1, "000123"),
        (2, ""),
    ]
    reasons = [reason for (reason,) in rows(store.read(dumps.QUARANTINE), "reason")]
    assert reasons == [
        "bad_encoding",
        "bad_type",
        "field_count",
        "no_id",
        "no_subject_id",
    ]
    assert store.version == 1
