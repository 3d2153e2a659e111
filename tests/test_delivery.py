"""Tests for the files written when delivering extracts and scripts, including interrupted runs and reruns."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from formwide import Study
from formwide.plans.delivery import reloads, resumable
from formwide.plans.delivery.runs import run_extraction
from formwide.sources import files
from formwide.sources.tables import MissingInputError
from tests.example_study import LONG_NAME, SHORTENED_NAME, extend_example_tables
from tests.support import rows, make_study

RUN_TIME = datetime(2024, 2, 3, 4, 5, 6)

EXPECTED_CSV = (
    "idsubj;date_formulaire;mois_visite;niveau__1;niveau__2;niveau__10;canal__1;canal__888;canal__888_pr;canal_nom;"
    f"date_envoi;quantite;date_dernier_achat__1;accord;{SHORTENED_NAME};FIN\n"
    "900002;;3;;;;;;;;;;;;;FIN\n"
    "000903;;;;;;;;;;;;;;;FIN\n"
    "900001;2020-03-07;0;;Moyen| faible;;1;Autre;radio|web;;2020-02-01;12;Moins d'un an;Oui;;FIN\n"
    "900004;2020-05-01;0;Élevé;;;;;;;;;;;;FIN\n"
)


def parts(folder: str | Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(folder).glob("part-*"))]


def get_modification_times(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_delivery_writes_expected_csv_and_scripts(spark, tmp_path):
    study = make_study(spark, extend_example_tables(cohort_lines=[(9, "900004")]))
    delivery = run_extraction(study, str(tmp_path), run_time=RUN_TIME, n_files=1)
    assert delivery.extract_folder == f"{tmp_path}/extr_base_2024-02-03_04~05~06.csv"
    assert parts(delivery.extract_folder) == [EXPECTED_CSV.encode("latin-1")]
    recode_lines = Path(delivery.recode_script).read_text().splitlines()
    assert (
        recode_lines[0]
        == "AUTORECODE niveau__1 /INTO niveau__1Rc /BLANK missing /PRINT."
    )
    assert [line for line in recode_lines if "date9" in line] == [
        "ALTER TYPE date_envoi(date9).",
        "ALTER TYPE date_formulaire(date9).",
    ]
    assert (
        Path(delivery.label_script)
        .read_text()
        .endswith(f"VARIABLE LABELS {SHORTENED_NAME} '{LONG_NAME}__0'.\n")
    )


def test_reload_applies_short_column_names(spark):
    study = make_study(
        spark,
        extend_example_tables(rename_vars=[("canal", "c"), ("quantite", "accord")]),
    )
    reloaded_df = reloads.reload_with_short_names(spark, study)
    assert "FIN" not in reloaded_df.columns
    assert rows(
        reloaded_df, "idsubj", "c__888", "c__888_pr", "accord", "accord_col14"
    ) == [
        ("000903", "", "", "", ""),
        ("900001", "Autre", "radio|web", "12", "Oui"),
        ("900002", "", "", "", ""),
    ]


def test_missing_inputs_raise_before_writing_output(spark, example, tmp_path):
    with pytest.raises(MissingInputError, match="form_types does not exist"):
        run_extraction(Study(spark, str(tmp_path)), str(tmp_path))
    incomplete_study = replace(
        example,
        frames={**example.frames, "idxs": example.table("idxs").drop("max_occ")},
    )
    with pytest.raises(MissingInputError, match="idxs lacks the columns max_occ"):
        run_extraction(incomplete_study, str(tmp_path), do_history=True)
    assert not list(tmp_path.iterdir())


def test_resumed_export_skips_completed_batches(spark, tmp_path):
    patients_with_same_id = [(patient_id, "900002") for patient_id in range(10, 40)]
    export = resumable.BatchedExport(
        make_study(spark, extend_example_tables(patients=patients_with_same_id)),
        str(tmp_path),
    )
    with pytest.raises(resumable.ExportStoppedError):
        export.run(should_stop=lambda: bool(export.finished_batches()))
    assert export.records().count() == 31
    files.write_text(
        spark,
        f"{tmp_path}/records/_draft-of-a-killed-run/part-0.csv",
        "900001;;;;;;FIN\n",
    )
    mtimes_after_stop = get_modification_times(tmp_path)
    assert len(export.run()) == 1
    mtimes_after_resume = get_modification_times(tmp_path)
    assert mtimes_after_stop.items() <= mtimes_after_resume.items()
    assert (
        export.run() == [] and get_modification_times(tmp_path) == mtimes_after_resume
    )
    assert export.records().count() == 33
