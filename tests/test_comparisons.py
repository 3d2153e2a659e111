"""Tests for diffing consecutive deliveries. File contents and corruption are synthetic."""

from datetime import datetime

from formwide.plans.archive.comparisons import compare_deliveries
from formwide.plans.delivery.runs import run_extraction
from formwide.sources.reports import read_report
from tests.example_study import extend_example_tables, make_response
from tests.support import rows, make_study

FIRST, HEADLESS, SECOND, THIRD = (
    f"extr_home_202{year}-01-01_00~00~00.csv" for year in range(4)
)
REVISED_LINES = [
    "idsubj;mois_visite;short;new;short;FIN",
    "1;3;a;;x;FIN",
    "1;3;;;x;FIN\r",
    "3;;d;;x;FIN",
]
FILES = {
    FIRST: [
        "idsubj;long;gone;mois_visite;FIN",
        "1;a;;3;FIN",
        "1;a;;3;FIN",
        "1;b;;3;FIN",
        "2;c;;3;FIN\r",
        "4;cut",
    ],
    HEADLESS: ["1;z;;3;FIN"],
    SECOND: REVISED_LINES,
    THIRD: REVISED_LINES,
    "copy.csv": REVISED_LINES,
}


def test_diffs_records_columns_and_cells_and_reports_skipped_input(spark, tmp_path):
    lines = [
        (name, line_no, line)
        for name, content in FILES.items()
        for line_no, line in enumerate(content, start=1)
    ]
    tables = {
        "archive_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "rename_vars": [("long", "short")],
    }
    assert rows(compare_deliveries(spark, make_study(spark, tables), tmp_path)) == [
        (SECOND, "cell_changed", "1", "3", 2, "short", FIRST, "b", ""),
        (SECOND, "column_added", None, None, None, "new", FIRST, None, None),
        (SECOND, "column_removed", None, None, None, "gone", FIRST, None, None),
        (SECOND, "record_added", "3", "", 1, None, FIRST, None, "3;;d;;x;FIN"),
        (SECOND, "record_removed", "2", "3", 1, None, FIRST, "2;c;;3;FIN", None),
    ]
    output_dir = tmp_path / "comparison"
    summary, skipped_files = (
        rows(spark.read.parquet(f"{output_dir}/{name}"))
        for name in ("summary", "skipped_files")
    )
    assert [path.name for path in output_dir.glob("differences/*=*")] == [
        f"delivery={SECOND}"
    ]
    assert summary == [(SECOND, FIRST, 1, 1, 1, 1, 1), (THIRD, SECOND, 0, 0, 0, 0, 0)]
    assert skipped_files == [
        ("copy.csv", "irregular_file_name"),
        (HEADLESS, "no_header"),
    ]
    assert read_report(spark, str(output_dir)) == {
        "skipped_files": 2,
        "rejected_lines": 2,
        "conflicting_renames": {},
    }


def test_compares_generated_deliveries_regardless_of_part_file_count(
    spark, example, tmp_path
):
    updated_study = make_study(
        spark,
        extend_example_tables(
            cohort_lines=[(9, "900004")],
            form_responses=[make_response(99, 10, 107, "dû")],
        ),
    )
    run_extraction(example, str(tmp_path), run_time=datetime(2024, 1, 1), n_files=1)
    run_extraction(
        updated_study, str(tmp_path), run_time=datetime(2024, 2, 1), n_files=3
    )
    diff_df = compare_deliveries(spark, example, delivered=tmp_path)
    assert rows(
        diff_df, "change", "idsubj", "column_name", "old_value", "new_value"
    ) == [
        ("cell_changed", "900001", "quantite", "12", "dû"),
        (
            "record_added",
            "900004",
            None,
            None,
            "900004;2020-05-01;0;Élevé;;;;;;;;;;;;FIN",
        ),
    ]
