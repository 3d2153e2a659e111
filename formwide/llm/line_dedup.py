"""Remove exact and near-duplicate lines using a segment-partition edit distance join.

Exact duplicates are removed first. The distinct lines are then indexed by segment and probed against that index.
Candidates are verified in a semi join, which stops at a line's first earlier match and never materialises pairs.
Uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.functions.binding import let
from formwide.llm.documents import (
    DOCUMENT_KEY,
    join_by_document_key,
    document_key,
    text_or_empty,
)
from formwide.llm.edit_distance import char_count_signature, within_edit_distance
from formwide.llm.segment_index import (
    find_colliding_entries,
    refine_entries,
    segment_keys,
    varying_parts,
)
from formwide.llm.steps import store, stored_result
from formwide.scale.skew import lookup_join


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_fuzzy_length: int = 40
) -> DataFrame:
    """Remove each line that equals, or is within ``max_edits`` of, an earlier line in the corpus.

    Lines are split on line feeds, trimmed for comparison, and ordered by document id and then line number. They are
    compared against all input lines, including removed ones. Fuzzy matching applies only between lines of at least
    ``min_fuzzy_length`` characters, since edits change the meaning of short lines. Blank lines are always kept, and
    null text stays null. Distinct rows with the same id are ordered arbitrarily but deterministically; duplicate
    rows do not remove each other's lines. Replaces ``text`` and adds ``n_lines`` (non-blank lines before removal)
    and ``n_removed_lines``.
    """
    if not 0 <= max_edits < min_fuzzy_length:
        raise ValueError("max_edits must be at least 0 and less than min_fuzzy_length")

    def build_result(match: Column) -> Column:
        kept_indices = F.coalesce(match["kept"], F.array())

        def rebuild_text(lines: Column, blank_indices: Column) -> Column:
            deduped_text = F.array_join(
                F.transform(
                    F.sort_array(F.concat(kept_indices, blank_indices)),
                    lambda i: lines[i],
                ),
                "\n",
            )
            n_lines = (F.size(lines) - F.size(blank_indices)).cast("bigint")
            return F.struct(
                F.when(F.col("text").isNotNull(), deduped_text).alias("text"),
                n_lines.alias("n_lines"),
                (n_lines - F.size(kept_indices)).alias("n_removed_lines"),
            )

        def rebuild_with_blank_lines(lines: Column) -> Column:
            blank_indices = F.array_compact(
                F.transform(lines, lambda line, i: F.when(_trim_line(line) == "", i))
            )
            return let(blank_indices, lambda indices: rebuild_text(lines, indices))

        return let(_split_lines(), rebuild_with_blank_lines)

    return join_by_document_key(
        docs, _find_lines_to_keep(docs, max_edits, min_fuzzy_length), build_result
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


@stored_result
def _find_lines_to_keep(docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return the indices of the non-blank lines to keep in each document, as the ``kept`` column."""
    texts = docs.select(document_key().alias(DOCUMENT_KEY), "text")
    firsts = store(_find_first_occurrences(texts, max_edits, min_length))
    candidates = _join_line_text(texts, _find_candidate_lines(firsts, max_edits))
    near_duplicates = store(
        _with_earlier_neighbour(_build_index_entries(candidates, max_edits), max_edits)
    )
    flagged = firsts.select(DOCUMENT_KEY, "number").unionByName(
        near_duplicates.withColumnRenamed("number", "near"), True
    )
    return flagged.groupBy(DOCUMENT_KEY).agg(
        F.array_except(F.collect_list("number"), F.collect_set("near")).alias("kept")
    )


def _find_first_occurrences(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each distinct line's first position and segment ``keys``. Shuffles 128-bit fingerprints, not text."""
    lines = texts.select(
        DOCUMENT_KEY,
        F.posexplode(F.transform(_split_lines(), _trim_line)).alias("number", "line"),
    )
    keys = segment_keys(F.col("line"), F.col("length"), max_edits, min_length)
    non_blank_lines = lines.where(F.col("line") != "").withColumn(
        "length", F.length("line")
    )
    fingerprints = non_blank_lines.select(
        F.xxhash64("line").alias("hash"),
        F.xxhash64("length", "line").alias("check"),
        F.struct(DOCUMENT_KEY, "number", keys.alias("keys")).alias("place"),
    )
    return (
        fingerprints.groupBy("hash", "check")
        .agg(F.min("place").alias("first"))
        .select("first.*")
    )


@stored_result
def _find_candidate_lines(firsts: DataFrame, max_edits: int) -> DataFrame:
    """Collect each document's lines that share segment ``keys`` with other lines into the ``wanted`` column."""
    entries = firsts.select(
        DOCUMENT_KEY, "number", F.posexplode("keys").alias("slot", "key")
    )
    collisions = find_colliding_entries(entries, max_edits).repartition(DOCUMENT_KEY)
    lines = collisions.groupBy(DOCUMENT_KEY, "number").agg(
        F.collect_list(F.struct("slot", "key", "tiles")).alias("keys")
    )
    return lines.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("number", "keys")).alias("wanted")
    )


def _join_line_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``line`` text, ``length`` and character count signature (``tally``) for candidate lines only."""

    def add_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField("line", _trim_line(lines[entry["number"]])),
        )

    lines = (
        texts.join(candidates, DOCUMENT_KEY)
        .dropDuplicates([DOCUMENT_KEY])
        .select(DOCUMENT_KEY, F.inline(let(_split_lines(), add_line_text)))
    )
    return store(
        lines.withColumns(
            {"length": F.length("line"), "tally": char_count_signature(F.col("line"))}
        )
    )


def _build_index_entries(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per line and shared key, replacing hot keys caused by templated lines with more selective ones."""
    entries = candidates.select("*", F.inline("keys")).drop("keys")
    hot_entries = entries.where("tiles > 1")
    if hot_entries.isEmpty():
        return entries
    variable_parts = varying_parts(hot_entries, max_edits)
    refined = find_colliding_entries(
        refine_entries(hot_entries, variable_parts, max_edits).drop("parent"), max_edits
    )
    unrefined = entries.where("tiles = 1").unionByName(
        lookup_join(hot_entries, variable_parts, ["key"], DOCUMENT_KEY, "left_anti")
    )
    return store(
        unrefined.unionByName(
            refined.join(candidates.drop("keys"), [DOCUMENT_KEY, "number"])
        )
    )


def _with_earlier_neighbour(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier line. The result may contain duplicates."""
    entries = entries.withColumn("place", F.struct(DOCUMENT_KEY, "number"))
    salt = F.pmod(F.xxhash64("place"), "tiles")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    later = entries.select("*", salt.alias("row"), all_salts.alias("column")).alias(
        "later"
    )
    segments = entries.where(F.col("slot") <= max_edits)
    earlier = segments.select("*", all_salts.alias("row"), salt.alias("column")).alias(
        "earlier"
    )
    same_tile = F.expr(
        "later.key = earlier.key AND later.row = earlier.row AND later.column = earlier.column"
    )
    signature_distance = F.expr(
        "bit_count(later.tally ^ earlier.tally) + abs(later.length - earlier.length)"
    )
    is_near_duplicate = (
        (signature_distance <= 2 * max_edits)
        & (F.col("earlier.place") < F.col("later.place"))
        & within_edit_distance(F.col("later.line"), F.col("earlier.line"), max_edits)
    )
    return later.join(earlier, same_tile & is_near_duplicate, "left_semi").select(
        "place.*"
    )
