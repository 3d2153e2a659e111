"""Build a de-identified release of the cohort's answers for analysts outside the study.

The release contains selected options and numeric answers. IDs are replaced with pseudonyms and visit dates with
study days; date answers, other free text and "please specify" text are excluded. Fields that hold numeric identifiers
must be listed in the :class:`ReleasePolicy`, because they cannot be distinguished from measurements.
"""

import logging
import secrets
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, FOLLOW_UP
from formwide.functions.values import parse_number
from formwide.operators.dictionary import DATE, select_form_type, variable_kind
from formwide.operators.pivot import (
    pack_columns,
    pivot_and_join,
    expand_cells_to_columns,
)
from formwide.operators.privacy import flag_rare_profiles, pseudonym
from formwide.operators.visits import join_forms_to_subjects
from formwide.scale.scratch import materialize, resolve_output_folder, save_table
from formwide.scale.skew import lookup_join
from formwide.scale.small import (
    broadcast_if_small,
    collect_small,
    nested_literal,
    create_local_df,
)
from formwide.sources.files import publishing
from formwide.study import Source, Study

logger = logging.getLogger(__name__)

_LEADING_COLUMNS = (
    "pseudonym",
    "form_type_id",
    "visit_month",
    "study_day",
    "suppressed",
)


@dataclass(frozen=True)
class ReleasePolicy:
    """Rules for which data may be released. Variable names are matched exactly.

    Attributes:
        form_types: The questionnaires to release.
        identifiers: Direct identifiers, which are never released.
        profile: Quasi-identifiers: choice variables that, combined across a patient's forms, could re-identify them.
        min_patients: The k-anonymity threshold. Profiles shared by fewer patients are suppressed.
    """

    form_types: tuple[int, ...] = (BASELINE, FOLLOW_UP)
    identifiers: tuple[str, ...] = ("code_carte",)
    profile: tuple[str, ...] = ("scolarite", "budget_loisirs")
    min_patients: int = 5


def release_deidentified_dataset(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    secret: bytes | None = None,
    link_folder: str | None = None,
    policy: ReleasePolicy = ReleasePolicy(),
) -> DataFrame:
    """Write the cohort's pseudonymised answers, without dates, free text or rare quasi-identifier profiles.

    ``<output>/release`` holds one wide table per questionnaire and is the only output that may be shared. The
    re-identification table is written to ``link_folder``, by default ``<output>/confidential_link``. Releases with the
    same ``secret`` have the same pseudonyms; if it is omitted, a random secret is used for the lifetime of the process.

    Returns each released form with the names and values of its non-null columns.
    """
    study, output = Study.of(spark, source), resolve_output_folder(
        spark, output, "release"
    )
    pseudonym_col = pseudonym(
        F.col("patient_id"), _generate_ephemeral_secret() if secret is None else secret
    )
    entries = study.entries(*policy.form_types).where(
        (variable_kind() != DATE) & ~F.col("name").isin(list(policy.identifiers))
    )
    columns = sorted(
        collect_small(entries, "variables"),
        key=lambda entry: (entry.form_type_id, entry.ordinal),
    )
    personal = [
        index
        for index, entry in enumerate(columns)
        if entry.nominal and entry.name in policy.profile
    ]

    link_folder = str(link_folder or f"{output}/confidential_link").rstrip("/")
    with publishing(spark, f"{output}/release") as staging_dir, publishing(
        spark, link_folder
    ) as link_staging_dir:
        records = materialize(_build_release_records(study, policy, entries, columns))
        patients = flag_rare_profiles(
            _summarise_patients(records, personal),
            "patient_id",
            "profile",
            policy.min_patients,
            "suppressed",
        )
        link_table = patients.select(
            pseudonym_col.alias("pseudonym"),
            "patient_id",
            "idsubj",
            "first_day",
            "suppressed",
        )
        deidentified = _deidentify_records(
            records, save_table(link_table, link_staging_dir), personal
        )
        for form_type in policy.form_types:
            _wide_table(deidentified, form_type, columns).write.parquet(
                f"{staging_dir}/questionnaire_{form_type}"
            )
    released_tables = (
        _pack_non_null_columns(
            spark.read.parquet(f"{output}/release/questionnaire_{form_type}"),
            _names(columns, form_type),
        )
        for form_type in policy.form_types
    )
    return reduce(DataFrame.unionByName, released_tables)


@cache
def _generate_ephemeral_secret() -> bytes:
    logger.warning(
        "no secret was given, so releases of other runs will have other pseudonyms"
    )
    return secrets.token_bytes(32)


def _names(columns: list[Row], form_type: int) -> list[str]:
    return [entry.column_name for entry in columns if entry.form_type_id == form_type]


def _build_release_records(
    study: Study, policy: ReleasePolicy, entries: DataFrame, columns: list[Row]
) -> DataFrame:
    """Return the cohort's forms, with an option label, numeric answer or null in ``cells`` for each of ``columns``."""
    subjects = study.subjects.select("patient_id", "idsubj")
    forms = materialize(
        join_forms_to_subjects(
            study.forms_of(*policy.form_types).drop("created_at"), subjects
        )
    )
    cells = study.cells(entries, forms.select("form_id", "form_type_id"))
    releasable_cells = cells.where(
        F.col("nominal") | parse_number(F.col("value")).isNotNull()
    )
    numbered_inputs = enumerate((entry.input_id for entry in columns), start=1)
    positions = create_local_df(
        study.spark, numbered_inputs, "column_no int, input_id bigint"
    )
    return pivot_and_join(
        forms,
        releasable_cells.join(broadcast_if_small(positions), "input_id"),
        "form_id",
        len(columns),
        None,
    )


def _summarise_patients(records: DataFrame, personal: list[int]) -> DataFrame:
    """Return each patient's ``first_day`` and ``profile``, the ``personal`` cell indices non-null in any of their forms."""
    non_null_indices = F.filter(
        nested_literal(personal, "array<int>"),
        lambda index: F.get("cells", index).isNotNull(),
    )
    profile = F.sort_array(F.collect_set("chosen")).cast("string")
    by_patient = records.withColumn(
        "chosen", F.explode_outer(non_null_indices)
    ).groupBy("patient_id", "idsubj")
    return materialize(
        by_patient.agg(F.min("form_date").alias("first_day"), profile.alias("profile"))
    )


def _deidentify_records(
    records: DataFrame, link_table: DataFrame, personal: list[int]
) -> DataFrame:
    """Replace IDs and dates with pseudonyms and study days, and null the ``personal`` cells of suppressed patients."""
    personal_indices = nested_literal(personal, "array<int>")
    masked_cells = F.transform(
        "cells",
        lambda cell, index: F.when(~F.array_contains(personal_indices, index), cell),
    )
    return (
        lookup_join(
            records, link_table.drop("idsubj"), ["patient_id"], spread_by="form_id"
        )
        .withColumn("study_day", F.datediff("form_date", "first_day"))
        .select(
            *_LEADING_COLUMNS,
            F.when(F.col("suppressed"), masked_cells)
            .otherwise(F.col("cells"))
            .alias("cells"),
        )
    )


def _wide_table(
    deidentified: DataFrame, form_type: int, columns: list[Row]
) -> DataFrame:
    """Build one questionnaire's wide table, partitioned and sorted by pseudonym so that row order does not leak IDs."""
    names = _names(columns, form_type)
    offset = sum(entry.form_type_id < form_type for entry in columns)
    form_records = select_form_type(deidentified, form_type).withColumn(
        "cells", F.slice("cells", offset + 1, len(names))
    )
    return expand_cells_to_columns(
        form_records.hint("rebalance", "pseudonym").sortWithinPartitions(
            *_LEADING_COLUMNS
        ),
        _LEADING_COLUMNS,
        names,
    )


def _pack_non_null_columns(table: DataFrame, names: list[str]) -> DataFrame:
    values = pack_columns(table.columns[len(_LEADING_COLUMNS) :])
    cells = F.arrays_zip(
        nested_literal(names, "array<string>").alias("name"), values.alias("value")
    )
    packed = table.select(
        *_LEADING_COLUMNS,
        F.filter(cells, lambda cell: cell["value"].isNotNull()).alias("filled"),
    )
    return packed.select(
        *_LEADING_COLUMNS,
        F.col("filled.name").alias("column_names"),
        F.col("filled.value").alias("vals"),
    )
