"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, once per allowed repeat. A document's virtual finish time is
the cumulative word count of its queue divided by the source's target. Sorting all queues by finish time interleaves
the sources proportionally, and the mix is truncated at the budget. Only ids and sizes are sorted, never texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwide.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    text_or_empty,
)
from formwide.llm.steps import shuffle_partitions, store, stored_result
from formwide.scale.skew import lookup_join
from formwide.scale.small import create_local_df


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is instead assigned cyclically to the
    sources in code point order, nulls last. ``budget`` is the size of the mix as a fraction of the total word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "a recipe needs weights and a budget of at least 0, and at least one repeat"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute how many times, and at which offsets, each document of each ``source`` appears in the mix.

    Adds the word counts ``size``, ``source_size``, ``target`` (per source) and ``taken``, plus ``mix_offsets``, the
    word offsets at which the document starts in the mix. Targets are capped at ``max_repeats`` times the source size,
    and the excess is redistributed to the other sources by weight. Documents are sampled whole, and those without
    words are never sampled. Null is treated as a separate source. Rows with the same id, text and source are queued
    together and share their offsets.
    """
    return join_by_document_key(
        docs, _build_plan(docs, recipe), key=document_key("source")
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the mix: one row per document occurrence in :func:`plan_mix`, to be read in ``mix_offset`` order."""
    offsets = _build_plan(docs, recipe).select(
        DOCUMENT_KEY, F.col("mix_offsets").alias("mix_offset")
    )
    return join_by_document_key(docs, offsets, key=document_key("source")).withColumn(
        "mix_offset", F.explode("mix_offset")
    )


@stored_result
def _build_plan(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    # Wrap the source in a struct so that null sorts last and works as a join key.
    queue_key = F.struct(
        F.isnull("source").alias("is_null"),
        F.col("source").cast("string").alias("source"),
    )
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )
    row_sizes = docs.select(
        document_key("source").alias(DOCUMENT_KEY),
        queue_key.alias("queue"),
        word_count.alias("size"),
    )
    sizes = store(
        row_sizes.groupBy(DOCUMENT_KEY, "queue").agg(
            F.max("size").alias("size"), F.sum("size").alias("words")
        )
    )
    with_targets = store(
        lookup_join(
            sizes, _compute_targets(sizes, recipe), ["queue"], spread_by=DOCUMENT_KEY
        )
    )
    samples = (
        _schedule_samples(with_targets, recipe)
        .groupBy(DOCUMENT_KEY)
        .agg(F.array_sort(F.collect_list("offset")).alias("offsets"))
    )
    offsets = F.coalesce("offsets", F.array())
    sampled_words = (F.size(offsets) * F.col("size")).alias("taken")
    plan = with_targets.join(samples, DOCUMENT_KEY, "left")
    return plan.select(
        DOCUMENT_KEY,
        "size",
        "source_size",
        "target",
        sampled_words,
        offsets.alias("mix_offsets"),
    )


@stored_result
def _compute_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each queue's ``source_size`` and ``target``, along with the overall ``budget``."""
    sources = store(
        _with_weights(
            sizes.groupBy("queue").agg(F.sum("words").alias("source_size")), recipe
        )
    )
    budget = recipe.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * recipe.max_repeats
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(cap.cast("double"), weight * words_per_weight)
    return sources.select(
        "queue", "source_size", target.alias("target"), F.lit(budget).alias("budget")
    )


def _with_weights(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        weights_df = create_local_df(
            sources.sparkSession, recipe.weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df, F.col("queue.source").eqNullSafe(weights_df["source"]), "left"
        ).fillna({"weight": 0.0})
    weight_cycle = F.array(*(F.lit(float(weight)) for weight in recipe.weights))
    numbered = _with_running_total(
        sources.withColumn("one", F.lit(1)), [], ["queue"], "one"
    )
    return numbered.withColumn(
        "weight", weight_cycle[((F.col("total") - 1) % len(recipe.weights)).cast("int")]
    )


def _schedule_samples(with_targets: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the ``offset`` of every document occurrence that ends within the budget."""
    eligible = with_targets.where("words > 0 AND target > 0").select(
        DOCUMENT_KEY, "queue", "words", "target", "budget"
    )
    repeats = eligible.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(recipe.max_repeats)))
    )
    shuffled = repeats.withColumn(
        "lot", F.xxhash64(F.lit(recipe.seed), "repeat", DOCUMENT_KEY)
    )
    queued = _with_running_total(
        shuffled, ["queue"], ["repeat", "lot", DOCUMENT_KEY], "words"
    )
    finish_times = queued.select(
        DOCUMENT_KEY,
        "repeat",
        "words",
        "budget",
        (F.col("total") / F.col("target")).alias("finish"),
    )
    scheduled = _with_running_total(
        store(finish_times), [], ["finish", DOCUMENT_KEY, "repeat"], "words"
    )
    return scheduled.where("total <= budget").select(
        DOCUMENT_KEY, (F.col("total") - F.col("words")).alias("offset")
    )


def _with_running_total(
    df: DataFrame, keys: list[str], order_by: list[str], value_col: str
) -> DataFrame:
    """Add ``total``, the cumulative sum of ``value_col`` per key, without moving a whole key into one task.

    Rows are range-partitioned, and each partition's running total is offset by the sum of the preceding partitions.
    """
    # Range boundaries can change between evaluations, so materialize the partitions to keep them stable.
    partitioned = store(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "piece", F.spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(*keys, "piece").agg(
        F.sum(value_col).alias(value_col)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_sums.withColumns(
        {value_col: F.sum(value_col).over(preceding_window), "is_row": F.lit(False)}
    )
    combined = partitioned.withColumn("is_row", F.lit(True)).unionByName(
        offsets, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy("piece", *keys)
        .orderBy("is_row", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_totals = combined.repartitionById(shuffle_partitions(df), "piece").withColumn(
        "total", F.sum(value_col).over(running_window)
    )
    return with_totals.where("is_row").drop("piece", "is_row")
