"""Tests for incremental merges into a stored wide table, including out-of-order batches."""

from dataclasses import replace

from formwide.plans.refresh.wide_table import WideTable
from tests.example_study import extend_example_tables, form, make_response
from tests.support import rows, settings, collect_stage_metrics, make_study

DISTANT_FORM_ID = 2**12


def measure_row_io(spark, action) -> tuple[int, int]:
    """Return the number of rows an action's stages read from files and caches, and the number they write."""
    stages = collect_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.outputRecords() for stage in stages
    )


def test_small_batch_merge_io_is_independent_of_table_size(spark, example, tmp_path):
    batch_df = make_study(
        spark, {"form_responses": [make_response(1, 700, 301, "70")]}
    ).responses
    io_counts = []
    for n_forms in (2_000, 20_000):
        columns = (
            "id",
            "id patient_id",
            "3 form_type_id",
            "current_date() form_date",
            "3 visit_month",
        )
        forms_df = spark.range(n_forms, numPartitions=1).selectExpr(*columns)
        forms_df.write.option("maxRecordsPerFile", 500).parquet(
            f"{tmp_path}/forms{n_forms}"
        )
        study = replace(
            example,
            frames={
                **example.frames,
                "forms": spark.read.parquet(f"{tmp_path}/forms{n_forms}"),
            },
        )
        table = WideTable(study, f"{tmp_path}/wide{n_forms}")
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "500"}):
            table.merge(batch_df.limit(0), 0, add_unanswered_forms=True)
        io_counts.append(measure_row_io(spark, lambda: table.merge(batch_df, 1)))
        assert rows(table.read().where("poids_kg <> ''"), "form_id") == [(700,)]
    assert io_counts[0] == io_counts[1] and io_counts[0][1] == 2


def test_merge_keeps_highest_response_id_and_rewrites_only_affected_forms(
    spark, tmp_path
):
    table = WideTable(
        make_study(spark, extend_example_tables(forms=[form(DISTANT_FORM_ID, 2, 3)])),
        str(tmp_path),
    )

    def merge_batch(batch_id, *responses):
        table.merge(
            make_study(spark, {"form_responses": responses}).responses,
            batch_id,
            add_unanswered_forms=batch_id == 0,
        )

    merge_batch(
        0, make_response(5, 13, 301, "70"), make_response(6, 13, 303, "à revoir")
    )
    initial_files = set(table.read().inputFiles())
    merge_batch(2, make_response(9, 13, 303, None))
    merge_batch(
        1,
        make_response(4, 13, 301, "7"),
        make_response(7, 13, 303, "revue"),
        make_response(8, 13, 302, "2020-09-01"),
    )
    assert rows(
        table.read(), "form_id", "poids_kg", "Date_rdv", "note", "last_batch"
    ) == [
        (13, "70", "2020-09-01", "", 2),
        (DISTANT_FORM_ID, "", "", "", 0),
    ]
    new_files = set(table.read().inputFiles()) - initial_files
    assert set(rows(spark.read.parquet(*new_files), "form_id")) == {(13,)}
