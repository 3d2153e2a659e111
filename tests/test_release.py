"""Tests that a de-identified release contains the expected data and excludes identifying information."""

import hmac
from collections import Counter
from contextlib import nullcontext
from datetime import date

import pytest
from pyspark.sql import functions as F

from formwide import cli
from formwide.operators.privacy import pseudonym
from formwide.plans.delivery import release
from formwide.plans.delivery.release import ReleasePolicy, release_deidentified_dataset
from tests.example_study import EXAMPLE_TABLES, form, make_response
from tests.sql_comparison import run_sql_file
from tests.support import force_large_table_paths, rows, make_study, write_study

# Dummy secret, for tests only.
SECRET = b"not a real secret"


def alias(patient_id: int) -> str:
    return hmac.digest(SECRET, str(patient_id).encode(), "sha256").hex()


@pytest.mark.parametrize("study", ["realistic", "awkward"])
def test_release_matches_reference_sql(spark, data_dir, awkward_folder, study):
    folder = awkward_folder if study == "awkward" else str(data_dir / "sf0.01")
    with force_large_table_paths(spark) if study == "awkward" else nullcontext():
        released_rows = release_deidentified_dataset(
            spark, folder, secret=SECRET
        ).collect()
    expected = [
        (alias(row.pop("patient_id")), *row.values())
        for row in run_sql_file("released_forms", folder)
    ]
    assert expected and Counter(repr(tuple(row)) for row in released_rows) == Counter(
        map(repr, expected)
    )


def test_profiles_with_fewer_than_five_patients_are_suppressed(spark):
    patient_ids = range(1, 11)
    option_by_form = dict.fromkeys(range(1, 6), 101) | dict.fromkeys(range(6, 10), 102)
    tables = EXAMPLE_TABLES | {
        "patients": [(patient_id, f"{patient_id:06d}") for patient_id in patient_ids],
        "cohort_lines": [
            (patient_id, f"{patient_id:06d}") for patient_id in patient_ids
        ],
        "forms": [form(patient_id, patient_id, 1) for patient_id in patient_ids],
        "form_responses": [
            make_response(form_id, form_id, option)
            for form_id, option in option_by_form.items()
        ]
        + [make_response(20, 9, 107, " 1,5")],
    }
    released_df = release_deidentified_dataset(
        spark, make_study(spark, tables), policy=ReleasePolicy(profile=("niveau",))
    )
    assert rows(released_df, "suppressed", "vals") == [(False, ["Élevé"])] * 5 + [
        (True, [])
    ] * 4 + [(True, [" 1,5"])]
    assert len(
        set(rows(released_df, "pseudonym"))
        - {(alias(patient_id),) for patient_id in patient_ids}
    ) == len(patient_ids)


def test_released_files_exclude_ids_dates_and_free_text(spark, tmp_path):
    (tmp_path / "secret").write_bytes(SECRET)
    path_args = [
        f"--source={write_study(tmp_path, EXAMPLE_TABLES)}",
        f"--output={tmp_path}/out",
    ]
    cli.main(
        [
            "run",
            "release_deidentified_dataset",
            *path_args,
            f"--secret-file={tmp_path}/secret",
        ]
    )
    (follow_up,) = spark.read.parquet(
        f"{tmp_path}/out/release/questionnaire_3"
    ).collect()
    leading_values = {
        "pseudonym": alias(1),
        "form_type_id": 3,
        "visit_month": 3,
        "study_day": 92,
        "suppressed": True,
    }
    assert follow_up.asDict() == leading_values | {"poids_kg": "70,5", "note": None}
    baseline_df = spark.read.parquet(f"{tmp_path}/out/release/questionnaire_1")
    assert not {"idsubj", "patient_id", "form_id", "date_envoi", "canal__888_pr"} & set(
        baseline_df.columns
    )
    link_rows = rows(
        spark.read.parquet(f"{tmp_path}/out/confidential_link"),
        "patient_id",
        "pseudonym",
        "first_day",
    )
    assert link_rows == [(1, alias(1), date(2020, 3, 7)), (2, alias(2), None)]
    assert not any(
        SECRET in path.read_bytes()
        for path in (tmp_path / "out").rglob("*")
        if path.is_file()
    )


def test_failed_release_leaves_no_partial_output(spark, example, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(release, "_wide_table", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        release_deidentified_dataset(spark, example, tmp_path, SECRET)
    assert not list(tmp_path.iterdir())


def test_secret_is_absent_from_query_plans_and_cannot_be_empty(spark):
    plans = (
        spark.range(1)
        .select(pseudonym(F.col("id"), SECRET))
        ._jdf.queryExecution()
        .toString()
        .lower()
    )
    assert SECRET.decode() not in plans and SECRET.hex() not in plans
    with pytest.raises(ValueError, match="not empty"):
        pseudonym(F.col("id"), b"")
