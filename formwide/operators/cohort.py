"""Parse the manually edited cohort list of subjects to export and match it to patients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.conventions import PLACEHOLDER_SUBJECT, SUBJECT_ID_PATTERN
from formwide.functions.text import escape_controls
from formwide.scale.scratch import materialize, materialize_if_large
from formwide.scale.skew import lookup_join, many_to_many_join


def list_subjects(patients: DataFrame) -> DataFrame:
    """Return one text line per patient with the stored subject id, as a starting point for a cohort list."""
    return patients.select(
        F.coalesce(escape_controls(F.col("idsubj")), F.lit("NULL")).alias("line")
    )


def parse_cohort_entries(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and the trimmed ``entry`` of each line, skipping blank lines and the placeholder subject."""
    entries = lines.select(
        "line_no", F.btrim("raw_line", F.lit(" \t\r")).alias("entry")
    )
    return entries.where(~F.col("entry").isin("", PLACEHOLDER_SUBJECT))


def build_valid_cohort(
    lines: DataFrame, id_pattern: str = SUBJECT_ID_PATTERN
) -> DataFrame:
    """Return one row per valid subject id, with its first line number and occurrence count."""
    valid_entries = parse_cohort_entries(lines).where(
        F.col("entry").rlike(rf"\A(?:{id_pattern})\z")
    )
    return valid_entries.groupBy(F.col("entry").alias("idsubj")).agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("times_listed")
    )


def collation_key(subject_id: Column) -> Column:
    """Return a comparison key that ignores case, accents, character width and trailing spaces."""
    return F.collate(F.rtrim(subject_id), "UNICODE_CI_AI")


def filter_patients_by_cohort(
    patients: DataFrame, cohort: DataFrame, collated: bool = False
) -> DataFrame:
    """Return the patients in the cohort, with the ``first_line_no`` that determines their order in an extract.

    ``idsubj`` uses the spelling from that line, so the ids in the extract match those the list's author supplied.
    """
    cohort_ids = cohort.select("idsubj", "first_line_no")
    if not collated:
        return lookup_join(patients, cohort_ids, ["idsubj"], spread_by="patient_id")
    join_key = collation_key(F.col("idsubj")).alias("key")
    first_lines = cohort_ids.groupBy(join_key).agg(
        F.min("first_line_no").alias("first_line_no"),
        F.min_by("idsubj", "first_line_no").alias("entry"),
    )
    distinct_ids = patients.select("idsubj").distinct().select("idsubj", join_key)
    matched = lookup_join(
        patients,
        distinct_ids.join(first_lines, "key").drop("key"),
        ["idsubj"],
        spread_by="patient_id",
    )
    return matched.withColumn("idsubj", F.col("entry")).drop("entry")


def select_all_patients(patients: DataFrame) -> DataFrame:
    """Return all non-placeholder patients, with ``patient_id`` as the ``first_line_no`` sort key.

    The result has the same columns as that of :func:`filter_patients_by_cohort`.
    """
    valid_patients = patients.where(~F.col("idsubj").eqNullSafe(PLACEHOLDER_SUBJECT))
    return valid_patients.withColumn("first_line_no", F.col("patient_id"))


def collated_join(entries: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join entries to patients on :func:`collation_key`.

    Only distinct ids are compared under the collation. Rows are then joined on the minimum id of their
    equivalence class, an uncollated key that can be salted when it is skewed on both sides.
    """
    distinct_ids = (
        entries.select("entry")
        .union(patients.select("idsubj"))
        .toDF("spelling")
        .dropna()
        .distinct()
    )
    keyed_ids = distinct_ids.withColumn("key", collation_key(F.col("spelling")))
    canonical_ids = keyed_ids.groupBy("key").agg(F.min("spelling").alias("class_id"))
    class_lookup = materialize(
        keyed_ids.join(canonical_ids, "key").select("spelling", "class_id")
    )

    def with_class_id(df: DataFrame, id_col: str, spread_by: str) -> DataFrame:
        return materialize_if_large(
            lookup_join(df, class_lookup.toDF(id_col, "class_id"), [id_col], spread_by)
        )

    keyed_entries = with_class_id(entries, "entry", "line_no")
    keyed_patients = with_class_id(patients, "idsubj", "patient_id")
    unmatched = lookup_join(
        keyed_entries,
        keyed_patients.select("class_id").distinct(),
        ["class_id"],
        "line_no",
        "left_anti",
    )
    return (
        many_to_many_join(keyed_entries, keyed_patients, ["class_id"])
        .unionByName(unmatched, allowMissingColumns=True)
        .drop("class_id")
    )
