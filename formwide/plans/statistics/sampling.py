"""Stratified sampling of forms for monitoring, and raking weights that adjust for patient attrition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE
from formwide.operators.dictionary import CODE, select_kind
from formwide.operators.visits import get_baseline_forms, flag_retained_patients
from formwide.scale.ordering import OrderedGroups
from formwide.scale.scratch import materialize, resolve_output_folder
from formwide.scale.small import broadcast_if_small, collect_small, create_local_df
from formwide.study import Source, Study

# Baseline questions known to correlate with attrition: education, leisure budget and sleep quality.
RAKING_VARIABLES = ("scolarite", "budget_loisirs", "sommeil_qualite")


def monitoring_form_sample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    one_in: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``one_in`` forms, stratified by questionnaire and year, to verify against the paper originals.

    Forms are selected in order of a seeded hash of their id, so the sample is deterministic. Writes the
    sampled forms as CSV and returns all forms with their stratum, weight and a ``drawn`` flag.
    """
    stratum_keys = ("form_type_id", "form_year")
    sort_hash = F.xxhash64("form_id", F.lit(seed))
    forms = Study.of(spark, source).forms.withColumns(
        {"form_year": F.year("form_date"), "lot": sort_hash}
    )
    strata = OrderedGroups.of(forms, stratum_keys, ["lot", "form_id"], sized_by=forms)
    ranked = strata.row_number("place").group_sum("stratum_size", F.lit(1)).rows()
    stratum_size = F.col("stratum_size")
    sample_size = F.ceil(stratum_size / one_in)
    sample_cols = (
        (stratum_size / sample_size).alias("weight"),
        (F.col("place") <= sample_size).alias("drawn"),
    )
    flagged_forms = materialize(
        ranked.select("form_id", *stratum_keys, stratum_size, *sample_cols)
    )
    folder = f"{resolve_output_folder(spark, output, 'monitoring')}/drawn_forms"
    flagged_forms.where("drawn").drop("drawn").write.csv(folder, header=True)
    return flagged_forms


def _fit_raking_weights(
    table: Sequence[Row], n_variables: int, n_iterations: int
) -> list[float]:
    """Run iterative proportional fitting on a contingency table; return each cell's weight per retained patient."""
    weights = [1.0] * len(table)
    for variable_index in list(range(n_variables)) * n_iterations:
        target, current = Counter(), Counter()
        for cell, weight in zip(table, weights):
            target[cell.categories[variable_index]] += cell.n_patients
            current[cell.categories[variable_index]] += cell.n_stayers * weight
        factors = {
            category: target[category] / total
            for category, total in current.items()
            if total
        }
        weights = [
            weight * factors.get(cell.categories[variable_index], 1.0)
            for cell, weight in zip(table, weights)
        ]
    return weights


def rake_attrition_weights(
    spark: SparkSession,
    source: Source,
    variables: Sequence[str] = RAKING_VARIABLES,
    n_iterations: int = 25,
) -> DataFrame:
    """Weight the patients retained at two years to match the full baseline cohort's marginals on ``variables``.

    Patients with the same categories get the same weight, so the data is read once and the iterations run on
    the contingency table, whose size is bounded by the questions' options.
    """
    study = Study.of(spark, source)
    forms = get_baseline_forms(study.forms)
    options = select_kind(study.entries(BASELINE), CODE).where(
        F.col("name").isin(*variables)
    )

    def get_category(variable: str) -> Column:
        selected_id = F.when(F.col("name") == variable, F.col("input_id"))
        return F.when(F.count(selected_id) == 1, F.max(selected_id))

    answers = forms.join(
        study.cells(options).select("form_id", "name", "input_id"), "form_id", "left"
    )
    categorized = answers.groupBy("patient_id").agg(
        F.array(*map(get_category, variables)).alias("categories")
    )
    patients = materialize(flag_retained_patients(categorized, study.forms))
    counts = patients.groupBy("categories").agg(
        F.count("*").alias("n_patients"), F.count_if("stayed").alias("n_stayers")
    )
    table = sorted(collect_small(counts, "combinations of categories"), key=str)
    weight_rows = zip(
        (cell.categories for cell in table),
        _fit_raking_weights(table, len(variables), n_iterations),
    )
    weights = broadcast_if_small(
        create_local_df(spark, weight_rows, "categories array<bigint>, weight double")
    )
    return (
        patients.where("stayed")
        .join(weights, "categories")
        .select("patient_id", "weight")
    )
