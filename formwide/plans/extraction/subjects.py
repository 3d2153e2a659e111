"""Select the subjects to include in an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, FOLLOW_UP, HISTORY
from formwide.operators.cohort import parse_cohort_entries, collated_join, list_subjects
from formwide.operators.visits import attach_forms
from formwide.scale.scratch import resolve_output_folder
from formwide.study import Source, Study


def dump_subject_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every patient's subject id to text files for building a cohort list, and return the lines."""
    folder = f"{resolve_output_folder(spark, output, 'subjects')}/subject_ids"
    list_subjects(Study.of(spark, source).patients).write.text(folder)
    return spark.read.text(folder).toDF("line")


def read_cohort_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid ids in the cohort list. An ``n_patients`` other than 1 indicates a typo or a shared id."""
    study = Study.of(spark, source)
    patient_counts = study.patients.groupBy("idsubj").agg(
        F.count("*").alias("n_patients")
    )
    return study.cohort.join(patient_counts, "idsubj", "left").fillna({"n_patients": 0})


def match_cohort_collated(spark: SparkSession, source: Source) -> DataFrame:
    """Match each cohort line to candidate patients, ignoring case, accents and trailing spaces."""
    study = Study.of(spark, source)
    matches = collated_join(
        parse_cohort_entries(study.table("cohort_lines")), study.patients
    )
    is_exact = F.equal_null("entry", "idsubj").alias("is_exact")
    return matches.select("line_no", "patient_id", "entry", "idsubj", is_exact)


def subject_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort patient's forms for the three extracts, without answers. Missing forms get a blank row."""
    study = Study.of(spark, source)
    records = attach_forms(study.subjects, study.forms, [BASELINE, FOLLOW_UP, HISTORY])
    return records.select(
        "patient_id",
        "form_type_id",
        "form_id",
        "idsubj",
        "form_exists",
        "date_formulaire",
        "mois_visite",
    )
