"""Tests for descriptive statistics jobs with no exact SQL equivalent, using brute-force results or error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from formwide import Study
from formwide.plans.statistics import choices, details, measurements, sampling
from tests.brute_force import edit_distance, fold
from tests.example_study import EXAMPLE_TABLES, form, make_response
from tests.sql_comparison import run_sql_file
from tests.support import rows, make_study


def test_details_are_back_coded_to_the_nearest_option(spark, awkward_folder):
    entries = {
        entry["input_id"]: entry
        for entry in run_sql_file("dictionary_entries", awkward_folder)
    }
    options = [
        entry
        for entry in entries.values()
        if entry["nominal"] and not entry["has_detail"]
    ]
    expected = []
    for cell in run_sql_file("answer_cells", awkward_folder):
        if fold(cell["detail"]):
            candidates = [
                (
                    edit_distance(fold(cell["detail"]), fold(option["label"])),
                    option["ordinal"],
                    option["input_id"],
                )
                for option in options
                if option["elem_id"] == entries[cell["input_id"]]["elem_id"]
                and len(fold(option["label"])) >= 4
            ]
            distance, _, proposed_id = min(
                (candidate for candidate in candidates if candidate[0] <= 2),
                default=[None] * 3,
            )
            expected.append(
                (
                    cell["form_id"],
                    cell["input_id"],
                    cell["detail"],
                    proposed_id,
                    distance,
                )
            )
    assert {distance for *_, distance in expected} == {None, 0, 1}
    assert rows(details.back_code_details(spark, awkward_folder)) == sorted(expected)


def test_top_details_are_ranked_by_count_then_text(spark, awkward_folder):
    counts_by_input = defaultdict(Counter)
    for cell in run_sql_file("answer_cells", awkward_folder):
        counts_by_input[cell["input_id"]].update(filter(None, [fold(cell["detail"])]))
    expected = [
        (input_id, rank, text, counts[text], counts[text] / counts.total())
        for input_id, counts in sorted(counts_by_input.items())
        for rank, text in enumerate(
            sorted(counts, key=lambda text: (-counts[text], text))[:3], start=1
        )
    ]
    assert rows(details.top_detail_texts(spark, awkward_folder, places=3)) == expected


def test_itemset_exactly_at_min_support_is_frequent(spark):
    def get_frequent_itemsets(n_forms: int) -> list[tuple]:
        responses = [make_response(i, i, 103) for i in range(n_forms)]
        responses += [make_response(1_000 + i, i, 104) for i in range(7)]
        tables = EXAMPLE_TABLES | {
            "forms": [form(i, 1, 1) for i in range(200)],
            "form_responses": responses,
        }
        return rows(
            choices.frequent_option_sets(spark, make_study(spark, tables), form_type=1)
        )

    assert get_frequent_itemsets(140) == [("103,104", 2, 7, 0.05)]
    assert get_frequent_itemsets(141) == []


def test_approx_cardinality_is_within_tolerance_and_ignores_duplicates(spark):
    high_cardinality_df = spark.range(200_000).selectExpr(
        "id",
        "id div 3 AS form_id",
        "1 AS form_part_elem_input_id",
        "NULL var_name",
        "id val",
        "NULL resp_precision",
    )
    edge_cases = [
        make_response(1, None, 2, None),
        make_response(2, 7, 3, ""),
        make_response(3, 7, 3, " "),
        make_response(4, 7, None),
    ]
    responses_df = Study(spark, frames={"form_responses": high_cardinality_df}).table(
        "form_responses"
    )
    responses_df = responses_df.union(
        make_study(spark, {"form_responses": edge_cases}).table("form_responses")
    )
    original_stats, duplicated_stats = (
        rows(
            measurements.approx_variable_cardinality(
                spark, Study(spark, frames={"form_responses": df})
            )
        )
        for df in (responses_df, responses_df.union(responses_df).repartition(5))
    )
    expected_estimates = (
        pytest.approx(200_000, rel=0.05),
        pytest.approx(66_667, rel=0.05),
    )
    assert original_stats == [
        (1, 200_000, *expected_estimates),
        (2, 1, 0, 0),
        (3, 2, 2, 1),
    ]
    assert duplicated_stats == [
        (input_id, 2 * n_rows, *distinct_counts)
        for input_id, n_rows, *distinct_counts in original_stats
    ]


def test_approx_quantiles_are_within_rank_error(spark):
    rng = Random(3)
    values_by_month = {
        month: [rng.randrange(-999, 999) / 4 for _ in range(size)]
        for month, size in ((3, 9_000), (None, 2))
    }
    observations = list(
        enumerate(
            (month, value)
            for month in values_by_month
            for value in values_by_month[month]
        )
    )
    forms = [form(form_id, 1, 3, month=month) for form_id, (month, _) in observations]
    responses = [
        make_response(form_id, form_id, 301, str(value).replace(".", ","))
        for form_id, (_, value) in observations
    ]
    study = make_study(
        spark,
        EXAMPLE_TABLES
        | {
            "forms": forms,
            "form_responses": [*responses, make_response(-1, 0, 303, "NaN")],
        },
    )
    quantiles = rows(measurements.approx_numeric_quantiles(spark, study))
    assert len(quantiles) == 10
    for _, month, percentile, size, estimate in quantiles:
        ranks = [
            rank
            for rank, value in enumerate(sorted(values_by_month[month]), start=1)
            if value == estimate
        ]
        assert size == len(values_by_month[month])
        assert (
            min(abs(rank - size * percentile / 100) for rank in ranks) <= 1 + size / 100
        )


def test_stratified_sample_is_exact_uniform_and_deterministic(spark, tmp_path, large):
    stratum_sizes = {(3, 2020): 6_001, (3, None): 20, (None, 2020): 21, (None, None): 1}
    form_strata = [
        stratum for stratum, size in stratum_sizes.items() for _ in range(size)
    ]
    forms = [
        form(form_id, 1, form_type, year and date(year, 5, 1))
        for form_id, (form_type, year) in enumerate(form_strata)
    ]
    result = rows(
        sampling.monitoring_form_sample(
            spark, make_study(spark, {"forms": forms}), tmp_path
        )
    )
    assert result == rows(
        sampling.monitoring_form_sample(
            spark, make_study(spark, {"forms": forms[::-1]})
        )
    )
    sampled_ids = [form_id for form_id, *_, is_sampled in result if is_sampled]
    assert Counter(form_strata[form_id] for form_id in sampled_ids) == {
        stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()
    }
    assert {row[3:5] for row in result} == {
        (size, size / math.ceil(size / 20)) for size in stratum_sizes.values()
    }
    assert 0.35 <= sum(form_id < 3_000 for form_id in sampled_ids) / 301 <= 0.65
    written_df = spark.read.csv(f"{tmp_path}/drawn_forms", header=True).select(
        F.col("form_id").cast("int")
    )
    assert rows(written_df) == [(form_id,) for form_id in sampled_ids]


@pytest.mark.parametrize("awkward", [True, False])
def test_raking_matches_per_patient_reweighting(
    spark, awkward_folder, data_dir, awkward
):
    folder = awkward_folder if awkward else str(data_dir / "sf0.01")
    entries = run_sql_file("dictionary_entries", folder)
    variable_by_option = {
        entry["input_id"]: entry["name"] for entry in entries if entry["nominal"]
    }
    selected_options = defaultdict(list)
    for cell in run_sql_file("answer_cells", folder):
        selected_options[
            cell["form_id"], variable_by_option.get(cell["input_id"])
        ].append(cell["input_id"])
    visits = [tuple(visit.values()) for visit in run_sql_file("kept_forms", folder)]
    baseline_forms = {
        patient: form_id
        for patient, form_type, month, form_id in visits
        if (form_type, month) == (1, 0)
    }
    retained_patients = {
        patient
        for patient, form_type, month, _ in visits
        if form_type == 3 and month >= 24
    }
    weights = dict.fromkeys(retained_patients & baseline_forms.keys(), 1.0)
    for variable in sampling.RAKING_VARIABLES * 25:
        patients_by_category = defaultdict(set)
        for patient, form_id in baseline_forms.items():
            patients_by_category[
                (
                    selected_options[form_id, variable][0]
                    if len(selected_options[form_id, variable]) == 1
                    else None
                )
            ].add(patient)
        for patients in patients_by_category.values():
            total_weight = sum(weights.get(patient, 0) for patient in patients)
            weights |= {
                patient: weights[patient] * len(patients) / total_weight
                for patient in patients & retained_patients
            }
    assert len(set(weights.values())) > 1
    assert dict(rows(sampling.rake_attrition_weights(spark, folder))) == pytest.approx(
        weights
    )
