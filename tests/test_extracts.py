"""Tests for wide extracts of the hand-computed example study and their query plans."""

import re
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from formwide import Study, extract_form, extract_history, extract_subset
from formwide.conventions import BASELINE, LABORATORY
from formwide.operators.history import fill_slots
from formwide.operators.layout import make_unique_names
from formwide.operators.renames import RenameMap, rename_variables
from formwide.plans.extraction import subjects, variables, wide
from formwide.sources.reports import read_report
from formwide.sources.store import Store
from tests.example_study import (
    EXAMPLE_TABLES,
    SHORTENED_NAME,
    extend_example_tables,
    form,
    make_history_response,
    make_response,
)
from tests.sql_comparison import run_sql_file
from tests.support import rows, settings, make_study


def test_columns_match_form_definition_even_if_unanswered(example):
    assert extract_form(example).to_wide().columns == [
        *("patient_id", "form_id", "idsubj", "date_formulaire", "mois_visite"),
        *(
            "niveau__1",
            "niveau__2",
            "niveau__10",
            "canal__1",
            "canal__888",
            "canal__888_pr",
            "canal_nom",
        ),
        *("date_envoi", "quantite", "date_dernier_achat__1", "accord", SHORTENED_NAME),
    ]


def test_extract_uses_option_labels_and_keeps_subjects_without_answers_or_forms(
    example,
):
    answers = (
        "",
        "Moyen; faible",
        "",
        "1",
        "Autre (précisez) :",
        "radio;web",
        "",
        "2020-02-01",
        "12",
    )
    assert rows(extract_form(example).to_wide()) == [
        (1, 10, "900001", "2020-03-07", "0", *answers, "Moins d’un an", "Oui", ""),
        (2, 20, "900002", "", "3", *[""] * 12),
        (3, None, "000903", "", "", *[""] * 12),
    ]


def test_each_form_produces_a_separate_record(spark):
    study = make_study(
        spark,
        extend_example_tables(
            forms=[form(12, 1, 1)], form_responses=[make_response(20, 12, 107, "3")]
        ),
    )
    records = extract_form(study).to_wide().where("patient_id = 1")
    assert rows(records, "form_id", "quantite") == [(10, "12"), (12, "3")]


def test_deduplication_keeps_latest_response_even_if_null(spark):
    tables = extend_example_tables(
        form_responses=[
            make_response(21, 10, 107, None),
            make_response(20, 10, 107, "5"),
        ]
    )
    assert rows(
        extract_form(make_study(spark, tables)).to_wide().where("form_id = 10"),
        "quantite",
    ) == [("",)]
    with pytest.raises(
        PySparkException, match="form 10 has several responses to input 107"
    ):
        extract_form(make_study(spark, tables, strict=True)).records.collect()


def test_strict_mode_ignores_exact_duplicates_and_errors_in_other_forms(spark):
    other_form_responses = [
        make_response(20, 40, 101),
        *(
            make_history_response(response_id, 40, "epi_name_1", "a")
            for response_id in (21, 22, 23)
        ),
    ]
    study = make_study(
        spark,
        extend_example_tables(
            form_responses=EXAMPLE_TABLES["form_responses"] + other_form_responses
        ),
        strict=True,
    )
    assert (
        len(extract_form(study).records.collect())
        == len(extract_history(study).records.collect())
        == 3
    )


def test_overlapping_prefixes_select_a_variable_once(example):
    assert rows(extract_subset(example).to_wide().dropna()) == [
        (1, 13, "900001", "2020-06-07", "3", "70,5", "")
    ]


def test_history_values_fill_slots_in_entry_order(spark):
    tables = extend_example_tables(
        form_responses=[make_history_response(0, 11, "epi_name_1", "toux")]
    )
    extract = extract_history(make_study(spark, tables))
    assert extract.layout.names == [
        "epi_name_1_1",
        "epi_name_1_2",
        "epi_date_debut_1",
        "epi_name_2_1",
        "epi_name_2_2",
    ]
    assert rows(extract.records.where("form_exists"), "cells") == [
        (["toux", "rhume", "2019-05-01", "", ""],)
    ]
    with pytest.raises(PySparkException, match="more values for epi_name_1 than slots"):
        extract_history(make_study(spark, tables, strict=True)).records.collect()


def test_invalid_column_names_are_reported_and_disambiguated_on_write(spark, tmp_path):
    names = ["QUANTITE", "fin", "x" * 65]
    inputs = [
        (200 + index, 104, name, 9, None, None, None, None)
        for index, name in enumerate(names)
    ]
    tables = extend_example_tables(form_part_elem_inputs=inputs)
    wide.wide_answer_table(spark, make_study(spark, tables), tmp_path)
    assert read_report(spark, f"{tmp_path}/answers") == {
        "clashing_names": ["quantite", "QUANTITE", "fin"],
        "over_long_names": ["x" * 65],
    }
    assert {"quantite", "QUANTITE_col10"} <= set(
        spark.read.parquet(f"{tmp_path}/answers").columns
    )
    with pytest.raises(ValueError, match="unusable column names"):
        extract_form(make_study(spark, tables, strict=True))


def test_make_unique_names_resolves_collisions():
    assert make_unique_names(["a_col3", "a", "A", "", "id"], ["ID"]) == [
        "a_col3",
        "a",
        "A_col3_col3",
        "_col4",
        "id_col5",
    ]


def test_ids_can_be_matched_whatever_their_case_and_accents(spark):
    patients = [
        (5, "DÉP-01"),
        (6, "de\u0301p-０1 "),
        (7, " DEP-01"),
        (8, "DEP01"),
        (9, "DEP-1"),
        (10, None),
    ]
    cohort_lines = [
        (1, "dep-01\r"),
        (2, "DÉP-01"),
        (3, "dep-02"),
        (4, " "),
        (5, None),
        (6, "000000"),
    ]
    tables = {"patients": patients, "cohort_lines": cohort_lines}
    matches = subjects.match_cohort_collated(spark, make_study(spark, tables))
    expected = [
        (1, 5, False),
        (1, 6, False),
        (2, 5, True),
        (2, 6, False),
        (3, None, False),
    ]
    assert rows(matches, "line_no", "patient_id", "is_exact") == expected
    for collated, expected_subjects in ((False, [(5, 2)]), (True, [(5, 1), (6, 1)])):
        study = make_study(
            spark, tables, subject_id_pattern=".+", collated_ids=collated
        )
        assert rows(study.subjects, "patient_id", "first_line_no") == expected_subjects


def test_collated_matching_gives_same_result_with_shuffle_join(spark, large):
    test_ids_can_be_matched_whatever_their_case_and_accents(spark)


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark, large):
    id_variants = [(row_id, ("DÉP-01", "dep-01")[row_id % 2]) for row_id in range(60)]
    matches = subjects.match_cohort_collated(
        spark, make_study(spark, {"patients": id_variants, "cohort_lines": id_variants})
    )
    partition_sizes = [
        count for _, count in matches.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60 * 60 and max(partition_sizes) < 0.6 * sum(
        partition_sizes
    )


def test_history_slot_limit_is_applied_before_the_first_shuffle(spark, data_dir):
    study = Study(spark, str(data_dir / "sf0.001"))
    plan = (
        fill_slots(study.responses, study.slots())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit.*Partial", before_shuffle)


def test_renames_match_whole_stems_and_do_not_chain(spark, example):
    rename_pairs = [
        ("canal", "c\r"),
        ("canal", "c"),
        ("c", "d"),
        ("niveau", "n"),
        ("niveau", "m"),
        ("date", "d"),
    ]
    renames_df = make_study(spark, {"rename_vars": rename_pairs}).table("rename_vars")
    renamed_df = rename_variables(
        extract_form(example).to_wide(), RenameMap.of(renames_df)
    )
    assert renamed_df.columns[7:13] == [
        "niveau__10",
        "c__1",
        "c__888",
        "c__888_pr",
        "canal_nom",
        "date_envoi",
    ]
    with pytest.raises(ValueError, match="niveau"):
        RenameMap.of(renames_df, strict=True)


def test_store_column_names_is_idempotent(spark, example, tmp_path):
    first_run_rows = rows(variables.store_column_names(spark, example, tmp_path))
    version = Store(spark, str(tmp_path)).version
    assert (
        rows(variables.store_column_names(spark, example, tmp_path)) == first_run_rows
    )
    assert Store(spark, str(tmp_path)).version == version


@pytest.mark.parametrize(
    ("job", "mode", "form_type"),
    [
        (wide.full_extract_table, "full", 1),
        (wide.subset_extract_table, "subset", 3),
        (wide.history_extract_table, "history", 11),
    ],
)
def test_wide_tables_match_a_cell_by_cell_lookup(
    spark, awkward_folder, job, mode, form_type
):
    query_name, lookup_key = (
        ("history_slot_values", "ordinal")
        if mode == "history"
        else ("answer_cells", "input_id")
    )
    cells = {
        (cell["form_id"], cell[lookup_key]): cell
        for cell in run_sql_file(query_name, awkward_folder)
    }
    columns = [
        column
        for column in run_sql_file("mode_columns", awkward_folder)
        if column["mode"] == mode
    ]
    columns.sort(key=lambda column: column["column_no"])

    def build_expected_record(visit: dict) -> tuple:
        leading_values = [
            visit[name]
            for name in (
                "patient_id",
                "form_id",
                "idsubj",
                "date_formulaire",
                "mois_visite",
            )
        ]
        visit_cells = [
            (cells.get((visit["form_id"], column[lookup_key]), {}), column["is_detail"])
            for column in columns
        ]
        return (
            *leading_values,
            *(
                cell.get("detail" if is_detail else "value", "")
                for cell, is_detail in visit_cells
            ),
        )

    visits = [
        visit
        for visit in run_sql_file("subject_visits", awkward_folder)
        if visit["form_type_id"] == form_type
    ]
    assert sorted(rows(job(spark, awkward_folder)), key=repr) == sorted(
        map(build_expected_record, visits), key=repr
    )


def test_answers_are_unchanged_when_definition_exceeds_bitmask_limit(
    spark, data_dir, monkeypatch
):
    study = Study(spark, str(data_dir / "sf0.001"))

    def collect_answers() -> tuple[list, list]:
        cells = study.cells(study.dictionary)
        return rows(extract_form(study, clean=True).records), rows(
            cells, "form_id", "input_id", "value", "detail"
        )

    bitmask_answers = collect_answers()
    monkeypatch.setattr("formwide.extracts.MAX_MASK_BITS", 64)
    monkeypatch.setattr("formwide.operators.cells.MAX_MASK_BITS", 64)
    assert collect_answers() == bitmask_answers


def test_plan_avoids_python_udfs_and_pushes_down_filters(spark, data_dir):
    records = extract_form(Study(spark, str(data_dir / "sf0.001")), clean=True).records
    plan = spark._jvm.PythonSQLUtils.explainString(
        records._jdf.queryExecution(), "formatted"
    )
    assert not any(
        node in plan
        for node in (
            "Python",
            "CartesianProduct",
            "NestedLoop",
            "SinglePartition",
            "Window",
        )
    )
    assert "In(form_part_elem_input_id" in plan
    assert "partial_max_by" in plan and "partial_bit_or" in plan
    assert "saved_at" not in plan


def test_responses_bucketed_by_form_are_not_shuffled(spark, example, tmp_path):
    writer = (
        example.table("form_responses")
        .write.bucketBy(4, "form_id")
        .option("path", str(tmp_path / "responses"))
    )
    writer.saveAsTable("bucketed_responses")
    bucketed_study = replace(
        example,
        frames={**example.frames, "form_responses": spark.table("bucketed_responses")},
    )
    records = extract_form(bucketed_study).records
    plan = records._jdf.queryExecution().executedPlan().toString()
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(form_id.*\n(.*)", plan)
    assert len(shuffle_inputs) <= 1 and all(
        "idsubj" in shuffle_input for shuffle_input in shuffle_inputs
    )
    assert rows(records) == rows(extract_form(example).records)


def test_job_count_does_not_grow_with_subjects_or_columns(spark, data_dir):
    def count_jobs(scale: str, form_type: int) -> int:
        spark.sparkContext.setJobGroup(
            f"extract-{scale}", "count the jobs of an extract"
        )
        extract_form(
            Study(spark, str(data_dir / scale)), form_type
        ).to_wide().write.save(format="noop", mode="append")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"extract-{scale}")
        )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_jobs("sf0.01", BASELINE) <= count_jobs("sf0.001", LABORATORY)
