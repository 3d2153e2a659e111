"""Reports that run each operator on a whole corpus folder and return one row per document.

A corpus folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``,
``quality``) and ``benchmark`` (``item_id``, ``text``). Reports return digests instead of texts and long lists,
which makes two runs cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.llm.attention import AttentionModel
from formwide.llm.backoff import score_backoff
from formwide.llm.decontamination import mark_contamination
from formwide.llm.documents import collapse_whitespace, text_or_empty
from formwide.llm.exact_dedup import mark_exact_duplicates
from formwide.llm.licenses import scan_licenses
from formwide.llm.line_dedup import remove_repeated_lines
from formwide.llm.mixing import MixConfig, plan_mix
from formwide.llm.near_dedup import mark_near_duplicates
from formwide.llm.pii import find_personal_data
from formwide.llm.quality import fit_quality_model, score_quality
from formwide.llm.substring_dedup import remove_repeated_passages
from formwide.sources.tables import table_path

MIN_QUALITY_SCORE = 0.7
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


def corpus_quality_model(spark: SparkSession, folder: str) -> AttentionModel | None:
    """Fit the quality model for a corpus folder, holding out a quarter of the ids for evaluation."""
    train_labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return fit_quality_model(
        read_table(spark, folder),
        train_labels.select("doc_id", F.col("quality").alias("label")),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's exact-duplicate group and the SHA-256 of its text with whitespace collapsed."""
    docs = read_table(spark, folder).withColumn(
        "text_sha256", F.sha2(collapse_whitespace(text_or_empty()), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words removed per document by 13-word substring deduplication, and the remaining text's SHA-256."""
    deduplicated = remove_repeated_passages(read_table(spark, folder), window=13)
    digest = F.sha2(F.trim(collapse_whitespace(text_or_empty())), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words ``MIX_CONFIG`` samples from each document, along with its source's size and target."""
    return plan_mix(read_table(spark, folder), MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licence name mentions (``base`` columns), all its labels and best template coverage."""
    mentions = F.col("license_mentions")
    return scan_licenses(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(mentions["word"]).alias("first_word"),
        F.array_max(mentions["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("license_labels", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality score, its predicted label and whether it was held out from training."""
    scored = score_quality(
        read_table(spark, folder), corpus_quality_model(spark, folder)
    )
    score = F.col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, and the count and SHA-256 of the matched item ids."""
    marked = mark_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark"), window=10
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on 4-word shingles."""
    marked = mark_near_duplicates(
        read_table(spark, folder), shingle_words=4, threshold=0.8
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's line counts and its text after removing lines within two edits of an earlier line."""
    return remove_repeated_lines(read_table(spark, folder)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's score and perplexity under a trigram model trained on all other documents."""
    return score_backoff(read_table(spark, folder)).select(
        "doc_id", "n_words", "n_unseen", "log10_score", "perplexity"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the counts and SHA-256 of each document's base PII spans, and all its spans as ``kind:start:end``."""
    spans = F.col("pii_spans")
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
