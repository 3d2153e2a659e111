"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which contains the ``labels``
and ``benchmark`` tables. Every stage except the last preserves the input columns. See ``formwide.llm`` and each
operator for edge-case handling. To run on a cluster: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide import build_session
from formwide.llm.decontamination import mark_contamination
from formwide.llm.documents import temp_column_name
from formwide.llm.line_dedup import remove_repeated_lines
from formwide.llm.mixing import mix_sources
from formwide.llm.near_dedup import drop_near_duplicates
from formwide.llm.quality import score_quality
from formwide.llm.queries import (
    MIN_QUALITY_SCORE,
    MIX_CONFIG,
    corpus_quality_model,
    read_table,
)
from formwide.llm.steps import store
from formwide.scale.scratch import discarding_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the corpus's quality model, including documents with no words."""
    model = corpus_quality_model(spark, sf_dir)
    return _filter_by_operator(
        docs,
        lambda df: score_quality(df, model),
        F.col("quality_score") >= MIN_QUALITY_SCORE,
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that lose every line, and recompute ``n_chars`` if present."""
    has_lines_left = (F.col("n_removed_lines") < F.col("n_lines")) | (
        F.col("n_lines") == 0
    )
    deduped_df = _filter_by_operator(docs, remove_repeated_lines, has_lines_left)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or contain a shorter item in full."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: mark_contamination(df, benchmark_df), ~F.col("contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, with its ``mix_offset``."""
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_near_duplicate),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on an operator's output columns, temporarily renaming input columns to avoid name collisions."""
    temp_names = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return (
        operator(docs.toDF(*temp_names))
        .where(condition)
        .select(*temp_names)
        .toDF(*docs.columns)
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="new folder for the mix, whose files follow each other in its order",
    )
    args = parser.parse_args()
    spark = build_session()
    with discarding_scratch(spark):
        run(spark, args.corpus).orderBy("mix_offset").write.parquet(args.output)


if __name__ == "__main__":
    main()
