"""Contract tests for operator behavior on edge-case inputs and for runtime requirements."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from formwide.llm import steps
from formwide.llm.backoff import score_backoff
from formwide.llm.decontamination import mark_contamination
from formwide.llm.exact_dedup import mark_exact_duplicates
from formwide.llm.licenses import scan_licenses
from formwide.llm.line_dedup import remove_repeated_lines
from formwide.llm.mixing import MixConfig, plan_mix
from formwide.llm.near_dedup import mark_near_duplicates
from formwide.llm.pii import find_personal_data
from formwide.llm.quality import fit_quality_model, score_quality
from formwide.llm.substring_dedup import remove_repeated_passages
from formwide.llm.tokens import tokens_of
from formwide.scale.scratch import new_temp_path
from formwide.sources.files import list_names
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, documents


def fit_and_score(docs):
    return score_quality(
        docs, fit_quality_model(docs, docs.withColumn("label", F.lit(1)))
    )


OPERATORS = {
    "exact": (mark_exact_duplicates, "kept"),
    "passages": (remove_repeated_passages, "n_removed"),
    "mixing": (lambda docs: plan_mix(docs, MixConfig((1,))), "taken"),
    "licenses": (scan_licenses, "n_words"),
    "quality": (fit_and_score, "quality_score"),
    "benchmark": (
        lambda docs: mark_contamination(docs, docs.withColumn("item_id", F.lit(1))),
        "contaminated",
    ),
    "near": (mark_near_duplicates, "n_shingles"),
    "lines": (remove_repeated_lines, "n_lines"),
    "backoff": (score_backoff, "log10_score"),
    "personal": (find_personal_data, "pii_spans"),
}
INTERNAL_COLUMN_NAMES = "document digest rank data name place symbol line key node group count value kind hits block total"


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_existing_output_column_and_preserves_other_columns(spark, name):
    operator, output_column = OPERATORS[name]
    extra_columns = [*INTERNAL_COLUMN_NAMES.split(), "odd.name"]
    docs = documents(
        spark, [(*row, None) for row in EDGE_CASE_ROWS[:-1]], "source string"
    )
    result_df = operator(
        docs.select(
            "*",
            *(
                F.lit("mine").alias(column)
                for column in (*extra_columns, output_column.upper())
            ),
        )
    )
    assert [column.lower() for column in result_df.columns].count(output_column) == 1
    assert (
        result_df.where(F.col(output_column).cast("string") != "mine").count()
        == len(EDGE_CASE_ROWS) - 1
    )
    passthrough_counts = collect_row_counts(
        result_df, "doc_id", *(f"`{column}`" for column in extra_columns)
    )
    assert passthrough_counts == Counter(
        (doc_id, *["mine"] * len(extra_columns)) for doc_id, _ in EDGE_CASE_ROWS[:-1]
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no_rows", "only_nulls"]
)
def test_handles_empty_and_all_null_input(spark, name, rows):
    operator, output_column = OPERATORS[name]
    result_df = operator(documents(spark, rows, "source string"))
    assert len(result_df.collect()) == len(rows) and output_column in result_df.columns


@pytest.mark.parametrize(
    "operator", [mark_exact_duplicates, remove_repeated_lines, find_personal_data]
)
def test_native_operators_avoid_python_workers_and_clean_up_intermediate_files(
    spark, monkeypatch, operator
):
    written_dfs, original_write = [], steps._write
    monkeypatch.setattr(
        steps,
        "_write",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )
    scratch_dir = new_temp_path(spark, "any").rpartition("/")[0]
    n_entries_before = len(list_names(spark, scratch_dir))
    result_df = operator(documents(spark, EDGE_CASE_ROWS[:-1]))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written_dfs, result_df]
    )
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert len(list_names(spark, scratch_dir)) == n_entries_before + 1


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['formwide'] = None; print(pickle.load(sys.stdin.buffer)(b'A,b'))"
    process = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tokens_of),
        capture_output=True,
    )
    assert process.stdout == b"[b'a', b'b']\n"
