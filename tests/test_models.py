"""Tests for models on generated studies with known ground truth. All answers are synthetic."""

from dataclasses import dataclass

import numpy as np
import pytest

from formwide.operators.features import fit_scales, standardize
from formwide.operators.imputation import SamplerConfig
from formwide.plans.analysis.datasets import read_dataset
from formwide.plans.models import imputations, predictions, profiles
from formwide.scale.small import TableTooLargeError, create_local_df
from formwide.sources.reports import read_report
from tests.example_study import form, make_response
from tests.support import rows, make_study

N_PATIENTS, N_QUESTIONS, N_OPTIONS = 800, 10, 4
WEIGHT, WAIST, NOTE = 90, 91, 92
FOLLOW_UP_OFFSET = 1_000


@dataclass(frozen=True)
class SyntheticPopulation:
    """Patients from four latent classes that differ in preferred option, body weight and retention."""

    picks: np.ndarray
    weights: np.ndarray
    waists: np.ndarray
    stays: np.ndarray

    @property
    def ticks(self) -> np.ndarray:
        return np.eye(N_OPTIONS)[self.picks].reshape(len(self.picks), -1)

    def answers(self, patient_id: int) -> dict[int, str]:
        selected_options = {
            N_OPTIONS * question + int(option): "1"
            for question, option in enumerate(self.picks[patient_id])
        }
        waist = (
            "999"
            if patient_id % 50 == 1
            else f"{self.waists[patient_id]:.1f}".replace(".", ",")
        )
        return {
            **selected_options,
            WEIGHT: f"{self.weights[patient_id]:.1f}",
            WAIST: waist,
            NOTE: "3" if patient_id < 9 else "rien",
        }


@pytest.fixture(scope="module")
def population() -> SyntheticPopulation:
    rng = np.random.default_rng(7)
    latent_classes = rng.choice(4, N_PATIENTS, p=[0.4, 0.3, 0.2, 0.1])
    shape = (N_PATIENTS, N_QUESTIONS)
    choices = np.where(
        rng.random(shape) < 0.75,
        latent_classes[:, None],
        rng.integers(N_OPTIONS, size=shape),
    )
    weights = np.round(60 + 8 * latent_classes + rng.normal(0, 8, N_PATIENTS), 1)
    is_retained = rng.random(N_PATIENTS) < np.where(latent_classes == 0, 0.15, 0.85)
    return SyntheticPopulation(
        choices, weights, weights + 20 + rng.normal(0, 3, N_PATIENTS), is_retained
    )


def make_study_tables(
    answers: dict[int, dict[int, str]], form_type: int = 1, stayers=()
) -> dict[str, list[tuple]]:
    """Build study tables with one form of ``form_type`` per patient, using the patient ID as the form ID."""
    options = [
        divmod(input_id, N_OPTIONS) for input_id in range(N_QUESTIONS * N_OPTIONS)
    ]
    inputs = [
        (input_id, question, f"q{question}", code, code)
        for input_id, (question, code) in enumerate(options)
    ]
    inputs += [
        (WEIGHT, 99, "poids_kg", 1, None),
        (WAIST, 99, "taille", 2, None),
        (NOTE, 99, "note", 3, None),
    ]
    cells = [
        (patient_id, *answer)
        for patient_id, patient_answers in answers.items()
        for answer in patient_answers.items()
    ]
    follow_up_forms = [
        form(FOLLOW_UP_OFFSET + int(patient_id), int(patient_id), 3, month=24)
        for patient_id in stayers
    ]
    return {
        "form_parts": [(1, form_type, 1)],
        "form_part_elems": [
            (question, 1, question, "r") for question in range(N_QUESTIONS)
        ]
        + [(99, 1, 99, "t")],
        "form_part_elem_inputs": [(*row, None, None, None) for row in inputs],
        "patients": [(patient_id, f"9{patient_id:05d}") for patient_id in answers],
        "cohort_lines": [(patient_id, f"9{patient_id:05d}") for patient_id in answers],
        "forms": [form(patient_id, patient_id, form_type) for patient_id in answers]
        + follow_up_forms,
        "form_responses": [
            make_response(response_id, *cell) for response_id, cell in enumerate(cells)
        ],
    }


@pytest.fixture(scope="module")
def answers(population) -> dict[int, dict[int, str]]:
    return {
        patient_id: population.answers(patient_id) for patient_id in range(N_PATIENTS)
    } | {N_PATIENTS + 1: {}}


def test_profiles_are_compact_ordered_by_size_and_deterministic(
    spark, population, answers, tmp_path
):
    result = rows(
        profiles.respondent_profiles(
            spark, make_study(spark, make_study_tables(answers)), tmp_path
        )
    )
    reversed_study = make_study(
        spark, make_study_tables(dict(reversed(answers.items())))
    )
    assert result == rows(profiles.respondent_profiles(spark, reversed_study))
    form_ids, n_options, profile, distance = map(np.array, zip(*result))
    assert list(form_ids) == list(range(N_PATIENTS)) and set(n_options) == {N_QUESTIONS}
    cluster_sizes = list(np.bincount(profile)[1:])
    assert len(cluster_sizes) == 4 and cluster_sizes == sorted(
        cluster_sizes, reverse=True
    )
    centroids = np.array(
        [
            population.ticks[profile == profile_id].mean(axis=0)
            for profile_id in (1, 2, 3, 4)
        ]
    )
    distances = ((population.ticks[:, None] - centroids) ** 2).sum(axis=2)
    assert distance == pytest.approx(distances[form_ids, profile - 1])
    assert (distances.argmin(axis=1) == profile - 1).mean() >= 0.95
    assert list(centroids[:, :N_OPTIONS].argmax(axis=1)) == [0, 1, 2, 3]
    stored_shares = rows(
        spark.read.parquet(f"{tmp_path}/shares"), "profile", "input_id", "share"
    )
    assert [share for *_, share in stored_shares] == pytest.approx(centroids.ravel())


def test_profile_count_is_capped_by_distinct_forms(spark):
    study = make_study(
        spark,
        make_study_tables({1: {0: "1"}, 2: {1: "1"}, 3: {1: "1"}, 4: {1: "1", 5: "1"}}),
    )
    assert rows(profiles.respondent_profiles(spark, study)) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
        (3, 1, 1, 0),
        (4, 2, 3, 0),
    ]


def test_principal_components_match_numpy_svd(spark, population, answers, tmp_path):
    result = np.array(
        rows(
            profiles.answer_components(
                spark, make_study(spark, make_study_tables(answers)), tmp_path
            )
        )
    )
    centred = population.ticks - population.ticks.mean(axis=0)
    _, singular_values, principal_axes = np.linalg.svd(centred, full_matrices=False)
    stored_loadings = rows(
        spark.read.parquet(f"{tmp_path}/loadings"), "component", "input_id", "loading"
    )
    loadings = np.array(stored_loadings)[:, 2].reshape(3, -1)
    assert np.abs(loadings @ principal_axes[:3].T) == pytest.approx(np.eye(3), abs=1e-8)
    assert result[:3, 2] == pytest.approx(singular_values[:3] ** 2 / (N_PATIENTS - 1))
    assert result[:, 3] == pytest.approx((centred @ loadings.T).ravel())


def test_zero_variance_components_are_dropped(spark):
    two_form_study = make_study(spark, make_study_tables({1: {0: "1"}, 2: {1: "1"}}))
    assert rows(
        profiles.answer_components(spark, two_form_study), "form_id", "component"
    ) == [(1, 1), (2, 1)]
    assert profiles.answer_components(
        spark, make_study(spark, make_study_tables({1: {0: "1"}}))
    ).isEmpty()


def test_dropout_is_predicted_without_leaking_held_out_labels(
    spark, population, answers, tmp_path
):
    def compute_risk_scores(is_retained: np.ndarray, output=None) -> np.ndarray:
        study = make_study(
            spark, make_study_tables(answers, stayers=np.flatnonzero(is_retained))
        )
        return np.array(rows(predictions.dropout_risk_scores(spark, study, output)))

    patient_ids, held_out, dropped_out, risk = compute_risk_scores(
        population.stays, tmp_path
    ).T
    assert list(held_out) == list(patient_ids % 5 == 0) and list(dropped_out) == [
        *~population.stays,
        True,
    ]
    positive_scores, negative_scores = (
        risk[(held_out == 1) & (dropped_out == outcome)] for outcome in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.75
    assert read_report(spark, f"{tmp_path}/dropout_model")[
        "held_out_area_under_roc"
    ] == pytest.approx(auc)
    flipped_labels = population.stays ^ (np.arange(N_PATIENTS) % 5 == 0)
    assert compute_risk_scores(flipped_labels)[:, 3] == pytest.approx(risk, abs=1e-6)


def test_dropout_model_handles_single_class_labels(spark):
    scores_df = predictions.dropout_risk_scores(
        spark, make_study(spark, make_study_tables({1: {0: "1"}, 2: {}, 5: {1: "1"}}))
    )
    assert [0.5 < risk < 1 for (risk,) in rows(scores_df, "risk")] == [True] * 3


def test_weight_model_outperforms_median_baseline(spark, population, answers, tmp_path):
    invalid_weights = {1: "nsp", 2: "999", 3: "19,9"}
    input_answers = answers | {
        patient_id: answers[patient_id] | {WEIGHT: text}
        for patient_id, text in invalid_weights.items()
    }
    result = rows(
        predictions.impute_body_weight(
            spark,
            make_study(spark, make_study_tables(input_answers, form_type=3)),
            tmp_path,
        )
    )
    form_ids, held_out, observed, predicted, completed = np.array(result, dtype=float).T
    assert list(form_ids[np.isnan(observed)]) == [*invalid_weights, N_PATIENTS + 1]
    assert np.isfinite(predicted).all() and list(completed) == list(
        np.where(np.isnan(observed), predicted, observed)
    )
    mae = np.abs(observed - predicted)[held_out == 1].mean()
    assert (
        mae
        < 0.5
        * np.abs(observed - np.nanmedian(observed[held_out == 0]))[held_out == 1].mean()
    )
    assert read_report(spark, f"{tmp_path}/weight_model")[
        "held_out_mean_absolute_error"
    ] == pytest.approx(mae)


def test_held_out_weights_are_excluded_from_training(spark):
    study = make_study(
        spark, make_study_tables({1: {0: "1"}, 5: {WEIGHT: "70"}}, form_type=3)
    )
    assert rows(predictions.impute_body_weight(spark, study)) == [
        (1, False, None, None, None),
        (5, True, 70, None, 70),
    ]


def test_imputation_reduces_nonresponse_bias(spark, population, tmp_path):
    nonrespondents = {
        patient_id
        for patient_id in range(0, N_PATIENTS, 2)
        if population.waists[patient_id] > 88
    }
    input_answers = {
        patient_id: population.answers(patient_id) for patient_id in range(N_PATIENTS)
    }
    for patient_id in nonrespondents:
        del (
            input_answers[patient_id][WEIGHT],
            input_answers[patient_id][population.picks[patient_id, 0]],
        )
    pooled_df = imputations.multiple_imputation_datasets(
        spark, make_study(spark, make_study_tables(input_answers)), tmp_path
    )
    estimates = {row.input_id: row for row in pooled_df.collect()}
    assert NOTE not in estimates and estimates[WEIGHT].n_imputed == estimates[
        0
    ].n_imputed == len(nonrespondents)
    assert (
        estimates[N_OPTIONS].missing_information
        == 0
        < estimates[WEIGHT].missing_information
        < 1
    )
    for input_id, true_values in (
        (WEIGHT, population.weights),
        (0, population.picks[:, 0] == 0),
    ):
        complete_case_bias = abs(
            np.delete(true_values, list(nonrespondents)).mean() - true_values.mean()
        )
        assert (
            abs(estimates[input_id].estimate - true_values.mean())
            < complete_case_bias / 4
        )

    option_columns = [f"q0__{code}" for code in range(N_OPTIONS)]
    completed_df = read_dataset(spark, f"{tmp_path}/completed").table
    imputed_data = np.array(
        rows(completed_df, "form_id", "imputation", "poids_kg", *option_columns), float
    ).reshape(N_PATIENTS, 5, -1)
    assert (np.nansum(imputed_data[:, :, 3:], axis=2) == 1).all()
    weights = imputed_data[:, :, 2]
    choices = np.nanargmax(imputed_data[:, :, 3:], axis=2)
    is_imputed = np.isin(np.arange(N_PATIENTS), list(nonrespondents))
    assert (weights == population.weights[:, None])[~is_imputed].all() and (
        choices == population.picks[:, :1]
    )[~is_imputed].all()
    assert 2 < weights[is_imputed].std(axis=1, ddof=1).mean() < 4
    assert np.abs(weights.mean(axis=1) - population.weights)[is_imputed].mean() < 3.5
    assert (choices == population.picks[:, :1])[is_imputed].mean() > 0.5


def test_imputation_handles_many_numeric_fields(spark):
    fields = range(100, 230)
    input_answers = {
        patient_id: {
            field: str(patient_id + field)
            for field in fields
            if field % 9 != patient_id
        }
        for patient_id in range(30)
    }
    inputs = [
        (field, 99, f"m{field}", field, None, None, None, None) for field in fields
    ]
    study = make_study(
        spark, make_study_tables(input_answers) | {"form_part_elem_inputs": inputs}
    )
    pooled_df = imputations.multiple_imputation_datasets(
        spark, study, sampler=SamplerConfig(max_sweeps=3)
    )
    assert rows(pooled_df.dropna(subset="estimate"), "input_id", "n_imputed") == [
        (field, 1) for field in fields
    ]


def test_standardize_preserves_rare_values_of_near_constant_field(spark):
    input_rows = [
        (1, False, float(amount)) for amount in [0] * 16 + [60, 120, 180, 100_000]
    ]
    amounts_df = create_local_df(
        spark, input_rows, "input_id bigint, nominal boolean, amount double"
    )
    scores = [
        score
        for (score,) in rows(standardize(amounts_df, fit_scales(amounts_df)), "score")
    ]
    assert len(scores) == 20 and len(set(scores)) == 5


def test_profiles_support_more_options_than_crosstab_limit(spark, monkeypatch):
    monkeypatch.setattr("formwide.operators.choices.MAX_OPTIONS", 3)
    study = make_study(spark, make_study_tables({1: {0: "1"}, 2: {39: "1"}}))
    assert rows(profiles.respondent_profiles(spark, study), "profile") == [(1,), (2,)]
    with pytest.raises(TableTooLargeError):
        profiles.answer_components(spark, study)
