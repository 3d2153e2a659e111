"""Tests for quarantining, renaming and merging archived files. File contents and corruption are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from formwide import Study
from formwide.operators.renames import RenameMap
from formwide.plans.archive import current_records
from formwide.plans.archive.files import (
    archive_file_audit,
    load_archived_extracts,
    rename_archived_columns,
)
from formwide.plans.delivery.runs import run_extraction
from formwide.sources.reports import read_report
from formwide.sources.store import Store
from formwide.sources.text_files import (
    read_archive_folder,
    read_numbered_lines,
    read_rename_file,
)
from tests.example_study import extend_example_tables
from tests.support import rows, settings, make_study

OLDER = "extr_home_2021-01-01_10~00~00.csv"
NEWER = "extr_home_2022-01-01_10~00~00.csv"
FILES = {
    OLDER: "idsubj;chauffage__1;note;FIN\r\n\r\n900001;Poêle;vu;FIN\r\n900002;Gaz;;FIN\r\n900003;Gaz;FIN\r\n900004;Ga",
    NEWER: "idsubj;note;chauffage__1_pr;FIN\n900001;;bois;FIN\n",
    "copie.csv": "idsubj;note;FIN\n900001;copie;FIN\n",
    "fragment.csv": "900005;Gaz;;FIN\n",
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Study:
    archive_dir = tmp_path_factory.mktemp("archive")
    renames_path = tmp_path_factory.mktemp("map") / "renames.tsv"
    for name, content in FILES.items():
        (archive_dir / name).write_bytes(content.encode("latin-1"))
    renames_path.write_bytes(
        b"chauffage\tchf\r\nnote\tn1\r\nnote\tn2\r\nincomplete\r\n"
    )
    lines_df = read_archive_folder(spark, str(archive_dir))
    renames_df = read_rename_file(spark, str(renames_path))
    return Study(spark, frames={"archive_lines": lines_df, "rename_vars": renames_df})


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, large):
    (tmp_path / "long.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 501))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert rows(lines_df, "line_no", "raw_line") == [
        (line_no, str(line_no)) for line_no in range(1, 501)
    ]


def test_rejected_lines_are_quarantined_with_reason(spark, archive, tmp_path):
    values_df = load_archived_extracts(spark, archive, tmp_path)
    assert ("900001", "chauffage__1", "Poêle") in rows(
        values_df, "idsubj", "column_name", "value"
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "line", "line_no", "reason"
    ) == [
        ("900003;Gaz;FIN", 5, "field_count"),
        ("900004;Ga", 6, "bad_terminator"),
        ("900005;Gaz;;FIN", 1, "no_header"),
    ]


def test_files_are_rewritten_as_ordered_part_files_with_renamed_header(
    spark, archive, tmp_path
):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        rename_archived_columns(spark, archive, tmp_path)
    partition_dirs = tmp_path.glob("renamed/encoding=ISO-8859-1/*")
    assert {
        path.name: [part.read_text("latin-1") for part in sorted(path.glob("part-*"))]
        for path in partition_dirs
    } == {
        f"file={OLDER}": [
            "idsubj;chf__1;note;FIN\n900001;Poêle;vu;FIN\n",
            "900002;Gaz;;FIN\n",
        ],
        f"file={NEWER}": ["idsubj;note;chf__1_pr;FIN\n900001;;bois;FIN\n"],
        "file=copie.csv": [FILES["copie.csv"]],
    }
    assert read_report(spark, f"{tmp_path}/renamed") == {
        "conflicting_renames": {"note": ["n1", "n2"]}
    }


def test_rewrite_preserves_special_file_names_and_non_latin1_characters(
    spark, tmp_path
):
    notes = {
        "Copie de été (2).csv": "très",
        "a/b+c=%41*.csv": "cœur \U0001f600",
        "_notes": 'a\tb "c"',
    }
    files = [
        (name, ["idsubj;note;FIN", f"900001;{note};FIN"])
        for name, note in notes.items()
    ]
    lines = [
        (name, line_no, line)
        for name, content in files
        for line_no, line in enumerate(content, start=1)
    ]
    study = make_study(
        spark,
        {"archive_lines": [(line_id, *line) for line_id, line in enumerate(lines)]},
    )
    rename_archived_columns(spark, study, tmp_path)
    assert rows(
        read_archive_folder(spark, f"{tmp_path}/renamed").drop("line_id")
    ) == sorted(lines)


def test_generated_delivery_round_trips_through_audit_merge_and_rename(
    spark, tmp_path, large
):
    study = make_study(
        spark,
        extend_example_tables(
            cohort_lines=[(9, "900004")], rename_vars=[("niveau", "niv")]
        ),
    )
    delivery = run_extraction(study, f"{tmp_path}/delivered", n_files=3)
    assert len(list(Path(delivery.extract_folder).glob("part-*"))) == 3

    def load_archive_study(archive_dir: str) -> Study:
        return replace(
            study,
            frames={
                **study.frames,
                "archive_lines": read_archive_folder(spark, archive_dir),
            },
        )

    rename_archived_columns(
        spark, load_archive_study(delivery.extract_folder), tmp_path
    )
    merged = []
    for archive_study in map(
        load_archive_study, (f"{tmp_path}/delivered", f"{tmp_path}/renamed")
    ):
        audit = rows(
            archive_file_audit(spark, archive_study),
            "file_name",
            "form_code",
            "n_accepted",
            "n_subjects",
        )
        assert audit == [(delivery.output_name, "base", 4, 4)]
        line_prefixes = [
            line[:6]
            for _, line in rows(
                archive_study.table("archive_lines"), "line_no", "raw_line"
            )
        ]
        assert [prefix for prefix in line_prefixes if prefix != "idsubj"] == [
            "900002",
            "000903",
            "900001",
            "900004",
        ]
        merged.append(
            rows(
                current_records.merge_archived_records(spark, archive_study),
                "idsubj",
                "column_names",
                "vals",
            )
        )
    assert merged[0] == merged[1]
    assert merged[0][-1] == (
        "900004",
        ["date_formulaire", "mois_visite", "niv__1"],
        ["2020-05-01", "0", "Élevé"],
    )


def test_merge_is_order_independent_and_idempotent(spark, archive, tmp_path):
    lines_df = archive.table("archive_lines")
    rename_map = RenameMap.of(archive.table("rename_vars"))
    store = Store(spark, str(tmp_path))
    for batch_df in (lines_df.where(lines_df.file_name == NEWER), lines_df, lines_df):
        current_records.merge_archive(store, batch_df, rename_map)
    assert rows(
        store.read(current_records.CURRENT_RECORDS),
        "idsubj",
        "n_records",
        "column_names",
        "vals",
    ) == [
        ("900001", 2, ["chf__1_pr"], ["bois"]),
        ("900002", 1, ["chf__1"], ["Gaz"]),
    ]
    reasons = [
        reason for (reason,) in rows(store.read(current_records.QUARANTINE), "reason")
    ]
    assert reasons == [
        "bad_terminator",
        "field_count",
        "irregular_file_name",
        "no_header",
    ]
    assert store.version == 2
