"""End-to-end tests for the CLI commands, from arguments to output files."""

import json
from pathlib import Path

import pytest

from formwide import cli
from formwide.plans.catalog import list_jobs
from formwide.plans.loading.dumps import read_loaded_table
from formwide.sources.tables import load_table
from tests.example_study import EXAMPLE_TABLES, form
from tests.support import (
    create_embedded_database,
    create_database_table,
    rows,
    write_study,
)


def test_writes_extract_for_cohort_file(spark, tmp_path, capsys):
    source_dir = write_study(tmp_path, EXAMPLE_TABLES)
    # Synthetic cohort list, including a comment line in the wrong encoding.
    (tmp_path / "ids.txt").write_bytes(b"900004\r\n\n# retir\xe9\n900001")
    common_args = [
        "--source",
        source_dir,
        "--output",
        str(tmp_path / "out"),
        "--cohort-file",
        str(tmp_path / "ids.txt"),
    ]
    cli.main(["extract", *common_args, "--form-type", "3", "--files", "1", "--dataset"])
    extract_dir, _, _, dataset_dir = capsys.readouterr().out.splitlines()
    (part_file,) = Path(extract_dir).glob("part-*")
    assert part_file.read_text("latin-1").splitlines() == [
        "idsubj;date_formulaire;mois_visite;poids_kg;Date_rdv;note;FIN",
        "900004;;;;;;FIN",
        "900001;2020-06-07;3;70,5;;non exportée;FIN",
    ]
    assert spark.read.parquet(f"{dataset_dir}/table").count() == 2
    cli.main(["run", "read_cohort_list", *common_args])
    assert rows(spark.read.parquet(f"{tmp_path}/out/read_cohort_list")) == [
        ("900001", 4, 1, 1),
        ("900004", 1, 1, 1),
    ]


def test_ingests_tables_from_database_or_dump(spark, example, tmp_path):
    url = create_embedded_database(spark)
    create_database_table(url, "patients", example.table("patients"))
    (tmp_path / "connection.json").write_text(json.dumps({"url": url}))
    cli.main(
        [
            "ingest",
            f"--connection={tmp_path}/connection.json",
            f"--output={tmp_path}",
            "--tables",
            "patients",
        ]
    )
    assert (
        rows(load_table(spark, str(tmp_path), "patients")) == EXAMPLE_TABLES["patients"]
    )

    (tmp_path / "dump.tsv").write_text("1\tbase\n")
    cli.main(["load", "form_types", str(tmp_path / "dump.tsv"), f"--output={tmp_path}"])
    assert rows(read_loaded_table(spark, str(tmp_path), "form_types")) == [(1, "base")]
    (tmp_path / "prefixes.tsv").write_text("poids\npoids\n\\N\n")
    cli.main(
        ["load", "std_vars", str(tmp_path / "prefixes.tsv"), f"--output={tmp_path}"]
    )
    assert rows(read_loaded_table(spark, str(tmp_path), "std_vars")) == [("poids",)]


def test_every_job_is_listed_and_documented_in_readme(capsys):
    cli.main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert job_names == list(list_jobs())
    assert [name for name in job_names if f"`{name}`" not in readme] == []
