"""Join forms to subjects and deduplicate them to one form per visit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, BASELINE_MONTH, FOLLOW_UP, RETENTION_MONTH
from formwide.functions.text import null_to_empty
from formwide.operators.dictionary import select_form_type
from formwide.scale.skew import lookup_join

VISIT_KEYS = ("patient_id", "form_type_id", "visit_month")


def join_forms_to_subjects(forms: DataFrame, subjects: DataFrame) -> DataFrame:
    """Join forms to subjects on ``patient_id``, keeping only the forms of those subjects."""
    return lookup_join(forms, subjects, ["patient_id"], spread_by="form_id")


def attach_forms(
    subjects: DataFrame,
    forms: DataFrame,
    form_types: Sequence[int],
    *content_dfs: DataFrame
) -> DataFrame:
    """Return one record per subject and form, plus a blank record for each form type a subject is missing.

    ``content_dfs`` are left-joined on ``form_id``. They are joined before the blank records are added,
    because those records' null join keys would otherwise all be shuffled to one task.
    """
    forms = select_form_type(forms, *form_types)
    subject_forms = join_forms_to_subjects(forms, subjects)
    for content_df in content_dfs:
        subject_forms = subject_forms.join(content_df, "form_id", "left")
    expected = subjects.withColumn(
        "form_type_id", F.explode(F.lit(list(form_types)).cast("array<bigint>"))
    )
    existing = forms.select("patient_id", "form_type_id").distinct()
    missing = expected.join(existing, ["patient_id", "form_type_id"], "left_anti")
    return add_visit_fields(
        subject_forms.unionByName(missing, allowMissingColumns=True)
    )


def add_visit_fields(records: DataFrame) -> DataFrame:
    """Add a ``form_exists`` flag, and the form date and visit month as strings for the extract."""
    return records.withColumns(
        {
            "form_exists": F.col("form_id").isNotNull(),
            "date_formulaire": null_to_empty(F.col("form_date")),
            "mois_visite": null_to_empty(F.col("visit_month")),
        }
    )


def kept_forms(forms: DataFrame) -> DataFrame:
    """Return the last entered (highest) ``form_id`` for each visit."""
    return (
        forms.dropna(subset=list(VISIT_KEYS))
        .groupBy(*VISIT_KEYS)
        .agg(F.max("form_id").alias("form_id"))
    )


def get_baseline_forms(forms: DataFrame) -> DataFrame:
    """Return the last entered baseline form for each patient."""
    return kept_forms(
        select_form_type(forms, BASELINE).where(F.col("visit_month") == BASELINE_MONTH)
    )


def flag_retained_patients(
    patients: DataFrame, forms: DataFrame, month: int = RETENTION_MONTH
) -> DataFrame:
    """Add a ``stayed`` flag that is true if the patient has a follow-up form at ``month`` or later."""
    late_visits = select_form_type(forms, FOLLOW_UP).where(
        F.col("visit_month") >= month
    )
    retained_patients = (
        late_visits.select("patient_id").distinct().withColumn("stayed", F.lit(True))
    )
    return patients.join(retained_patients, "patient_id", "left").fillna(
        {"stayed": False}
    )
