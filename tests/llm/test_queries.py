"""End-to-end tests for the report queries and the pipeline on a full corpus directory."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formwide.llm import queries, statements
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, documents
from tests.llm.test_pii import find_baseline_spans
from tests.sql_comparison import assert_matches_sql

SQL_BY_QUERY = {
    queries.exact_duplicates: statements.EXACT_DUPLICATES,
    queries.repeated_passages: statements.REPEATED_PASSAGES,
    queries.benchmark_overlaps: statements.BENCHMARK_OVERLAPS,
    queries.near_duplicates: statements.NEAR_DUPLICATES,
}


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


def copy_corpus_with_tables(spark, corpus, output_dir, **overrides) -> str:
    for name in ("documents", "labels", "benchmark"):
        overrides.get(name, queries.read_table(spark, corpus, name)).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, corpus, tmp_path_factory) -> str:
    docs_df = queries.read_table(spark, corpus).unionByName(
        documents(spark, EDGE_CASE_ROWS), allowMissingColumns=True
    )
    return copy_corpus_with_tables(
        spark, corpus, tmp_path_factory.mktemp("corpus"), documents=docs_df
    )


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_reports_match_reference_sql(spark, odd_corpus, report):
    assert (
        assert_matches_sql(report(spark, odd_corpus), SQL_BY_QUERY[report], odd_corpus)
        > 1_000
    )


def test_predicts_quality_of_held_out_documents_without_label_leakage(
    spark, corpus, tmp_path
):
    scores_df = queries.quality_scores(spark, corpus)
    labels_df = queries.read_table(spark, corpus, "labels")
    confusion_matrix = collect_row_counts(
        scores_df.where("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert all(
        confusion_matrix[label, label] > 20 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )
    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("quality"))
        .otherwise(F.col("quality"))
        .alias("quality")
    )
    flipped_corpus = copy_corpus_with_tables(
        spark,
        corpus,
        tmp_path,
        labels=labels_df.join(scores_df, "doc_id").select("doc_id", flipped_label),
    )
    columns = "doc_id", F.round("score", 9)
    assert collect_row_counts(
        queries.quality_scores(spark, flipped_corpus), *columns
    ) == collect_row_counts(scores_df, *columns)


def test_source_totals_are_within_tolerance_of_targets(spark, odd_corpus):
    mix_df = queries.source_mix(spark, odd_corpus)
    max_doc_size, total_size = mix_df.agg(F.max("size"), F.sum("size")).first()
    source_totals = (
        mix_df.groupBy("source_size", "target").agg(F.sum("taken")).collect()
    )
    assert sum(target for _, target, _ in source_totals) == pytest.approx(total_size)
    assert all(
        target <= 3 * size and abs(taken - target) <= max_doc_size
        for size, target, taken in source_totals
    )


def test_reports_licenses_and_pii_without_flagging_other_documents(spark, corpus):
    docs_df = queries.read_table(spark, corpus)
    for row in (
        queries.license_findings(spark, corpus).join(docs_df, "doc_id").collect()
    ):
        assert bool(row.labels) == ("license" in row.text.lower())
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.n_base > 0) == (row.first_word is not None) == bool(row.base_labels)
    for row in queries.personal_data(spark, corpus).join(docs_df, "doc_id").collect():
        baseline_spans = find_baseline_spans(row.text)
        counts = Counter(
            email=row.n_email, ip=row.n_ip, card=row.n_card, phone=row.n_phone
        )
        assert counts == Counter(kind for kind, _, _ in baseline_spans)
        assert {"%s:%d:%d" % span for span in baseline_spans} <= set(
            row.spans.split(",")
        )
        assert not row.spans or any(map(str.isdigit, row.text))


def test_exact_duplicates_have_all_lines_removed_and_low_perplexity(spark, corpus):
    duplicates_df = queries.exact_duplicates(spark, corpus).where("NOT kept")
    assert (
        queries.repeated_lines(spark, corpus)
        .join(duplicates_df, "doc_id")
        .where("n_removed_lines < n_lines")
        .isEmpty()
    )
    scores_df = queries.backoff_scores(spark, corpus)
    median = scores_df.agg(F.median("perplexity")).first()[0]
    assert (
        scores_df.join(duplicates_df, "doc_id").agg(F.max("perplexity")).first()[0]
        < median
    )


def test_pipeline_applies_every_stage(spark, corpus, tmp_path):
    docs_df = queries.read_table(spark, corpus)
    high_quality_df = docs_df.join(
        queries.read_table(spark, corpus, "labels"), "doc_id"
    ).where("quality = 1 AND n_chars > 6000")
    words = high_quality_df.orderBy("doc_id").first().text.split()[::-1]
    original, second_text, third_text = (
        " ".join(words[start::3]) for start in range(3)
    )
    injected_texts = {
        "original": original,
        "junk": "BUY!! NOW!! " * 100,
        "copy": original,
        "near_copy": f"{original} and so on.",
        "leak": f"{second_text} {queries.read_table(spark, corpus, 'benchmark').first().text}",
        "shared_line": f"{third_text}\n{original}!",
    }
    rows = [
        (5_000 + n, text, "planted", name)
        for n, (name, text) in enumerate(injected_texts.items())
    ]
    docs_df = docs_df.unionByName(
        documents(spark, rows, "source string, lang string"), allowMissingColumns=True
    )
    mixed_df = corpus_pipeline.run(
        spark, copy_corpus_with_tables(spark, corpus, tmp_path, documents=docs_df)
    ).where("source = 'planted'")
    expected = {
        ("original", original, len(original)): 3,
        ("shared_line", third_text, len(third_text)): 3,
    }
    assert collect_row_counts(mixed_df, "lang", "text", "n_chars") == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_input_columns(spark, corpus, name, stage):
    conflicting_columns = {
        column: F.lit("mine")
        for column in ("source", "quality_score", "n_lines", "kept", "contaminated")
    }
    sample_df = queries.read_table(spark, corpus).where("doc_id < 9")
    docs_df = (
        documents(spark, EDGE_CASE_ROWS)
        .unionByName(sample_df, allowMissingColumns=True)
        .withColumns(conflicting_columns)
    )
    result_df = stage(spark, docs_df, corpus)
    assert result_df.drop("mix_offset").dtypes == docs_df.dtypes
    assert set(collect_row_counts(result_df, *conflicting_columns)) == {
        ("mine",) * len(conflicting_columns)
    }
    assert stage(spark, docs_df.limit(0), corpus).collect() == []
