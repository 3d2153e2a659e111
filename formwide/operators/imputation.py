"""Multiple imputation by data augmentation under a latent class model (Schafer, 1997; Vermunt et al., 2008).

Each form belongs to a latent class. Within a class, answers are conditionally independent and measurements
are multivariate normal, with a covariance shared by all classes. A sweep is one Spark pass: tasks sample the
classes and missing values of their forms and aggregate sufficient statistics, then new parameters are sampled
from the posterior. All imputations advance in the same pass, as independent chains.

Input rows have a ``form_id``, ``answers`` (the selected option index per question, or -1 if missing) and
``scores`` (the standardized value per measurement, or NaN if missing).
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The chains have converged when no estimate's potential scale reduction (Gelman and Rubin, 1992) exceeds this.
MAX_SCALE_REDUCTION = 1.3

# Batches are sliced so that each array in a task stays below this many elements.
_MAX_ARRAY_ELEMENTS = 2**22


class SamplerConfig(NamedTuple):
    """Sampler settings: number of imputations and latent classes, sweep limits and random seed."""

    n_imputations: int = 5
    n_classes: int = 6
    min_sweeps: int = 15
    max_sweeps: int = 60
    seed: int = 0


class ConvergenceStats(NamedTuple):
    """The number of sweeps run and the final maximum potential scale reduction (1 is ideal)."""

    sweeps: int
    scale_reduction: float


class LatentClassModel(NamedTuple):
    """Parameters of one chain. ``options`` holds each option's probability within its question, per class."""

    classes: np.ndarray
    options: np.ndarray
    means: np.ndarray
    covariance: np.ndarray


def impute(
    forms: DataFrame,
    question_of_option: Sequence[int],
    n_measurements: int,
    config: SamplerConfig,
) -> tuple[DataFrame, ConvergenceStats]:
    """Return one row per form and ``imputation`` with complete ``answers`` and ``scores``, plus convergence stats."""
    questions = np.asarray(question_of_option, dtype=np.int64)
    rng = np.random.default_rng(config.seed)
    shape = (
        config.n_imputations,
        config.n_classes + n_measurements,
        1 + len(questions) + n_measurements,
    )

    def with_seed(sweep: int) -> DataFrame:
        seed = F.xxhash64("form_id", F.lit(config.seed), F.lit(sweep))
        return forms.select("form_id", "answers", "scores", seed.alias("seed"))

    def sample_models(stats: np.ndarray) -> list[LatentClassModel]:
        return [
            _sample_posterior(chain_stats, questions, config.n_classes, rng)
            for chain_stats in stats
        ]

    models, trace = sample_models(np.zeros(shape)), []
    for sweep in range(config.max_sweeps):
        models = sample_models(
            _compute_sufficient_stats(with_seed(sweep), models, questions, shape)
        )
        trace.append(
            np.array(
                [model.classes @ np.c_[model.options, model.means] for model in models]
            )
        )
        if (
            len(trace) >= config.min_sweeps
            and _max_scale_reduction(trace) <= MAX_SCALE_REDUCTION
        ):
            break

    def impute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, models[0]):
            for chain, model in enumerate(models):
                _, answers, scores = _impute_batch(batch, model, questions, chain)
                imputation_no = np.full(len(batch), chain + 1, np.int32)
                columns = [
                    imputation_no,
                    batch["form_id"],
                    _to_list_array(answers.astype(np.int32)),
                    _to_list_array(scores),
                ]
                yield pa.record_batch(
                    columns, ["imputation", "form_id", "answers", "scores"]
                )

    schema = "imputation int, form_id bigint, answers array<int>, scores array<double>"
    return with_seed(len(trace)).mapInArrow(impute_partition, schema), ConvergenceStats(
        len(trace), _max_scale_reduction(trace)
    )


def pool_estimates(estimates: DataFrame, *keys: str) -> DataFrame:
    """Pool each imputation's ``estimate`` and sampling ``variance`` using Rubin's rules."""
    between_variance = (1 + 1 / F.count("*")) * F.var_samp("estimate")
    total_variance = F.avg("variance") + between_variance
    return estimates.groupBy(*keys).agg(
        F.avg("estimate").alias("estimate"),
        F.sqrt(total_variance).alias("std_error"),
        F.try_divide(between_variance, total_variance).alias("missing_information"),
    )


def _max_scale_reduction(trace: list[np.ndarray]) -> float:
    """Return the largest potential scale reduction of any proportion or mean, over the second half of the trace."""
    post_burn_in = np.array(trace[len(trace) // 2 :])
    within_variance = post_burn_in.var(axis=0).mean(axis=0)
    total_variance = post_burn_in.var(axis=(0, 1))
    has_variance = within_variance > 1e-24
    return float(
        np.sqrt(
            (total_variance[has_variance] / within_variance[has_variance]).max(
                initial=1
            )
        )
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], model: LatentClassModel
) -> Iterator[pa.RecordBatch]:
    batch_size = max(
        _MAX_ARRAY_ELEMENTS // max(model.covariance.size, model.options.shape[1], 1), 1
    )
    return (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, len(batch), batch_size)
    )


def _compute_sufficient_stats(
    forms: DataFrame,
    models: list[LatentClassModel],
    questions: np.ndarray,
    shape: tuple,
) -> np.ndarray:
    """Sum the cross products of (class, scores) and (1, options, scores) over all imputed forms, per chain.

    Only observed answers are counted. Imputed ones add no information and would slow mixing for questions
    that are mostly missing.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape)
        for batch in _slice_batches(batches, models[0]):
            indicators = np.zeros((len(batch), 1 + len(questions)))
            np.put_along_axis(
                indicators,
                batch["answers"].flatten().to_numpy().reshape(len(batch), -1) + 1,
                1,
                axis=1,
            )
            indicators[:, 0] = 1
            for chain, model in enumerate(models):
                classes, _, scores = _impute_batch(batch, model, questions, chain)
                membership = np.eye(len(model.classes))[classes]
                stats[chain] += np.c_[membership, scores].T @ np.c_[indicators, scores]
        yield pa.record_batch(
            {"position": np.arange(stats.size), "total": stats.ravel()}
        )

    sums = (
        forms.mapInArrow(aggregate_partition, "position bigint, total double")
        .groupBy("position")
        .sum("total")
    )
    return sums.toArrow().sort_by("position")["sum(total)"].to_numpy().reshape(shape)


def _sample_posterior(
    stats: np.ndarray, questions: np.ndarray, n_classes: int, rng: np.random.Generator
) -> LatentClassModel:
    """Sample parameters from the posterior: Dirichlet for proportions, normal-inverse-Wishart for measurements."""
    score_offset = 1 + len(questions)
    class_sizes = stats[:n_classes, :1] + 1
    score_sums = stats[:n_classes, score_offset:]
    weights = rng.gamma(stats[:n_classes, 1:score_offset] + 1)
    option_probs = weights / (weights @ np.equal.outer(questions, questions))
    identity = np.eye(score_sums.shape[1])
    scatter = (
        identity
        + stats[n_classes:, score_offset:]
        - score_sums.T @ (score_sums / class_sizes)
    )
    dof = stats[:n_classes, 0].sum() + len(identity) + 2 - np.arange(len(identity))
    bartlett = np.tril(rng.standard_normal(identity.shape), -1) + np.diag(
        np.sqrt(rng.chisquare(dof))
    )
    cov_factor = np.linalg.cholesky(scatter) @ np.linalg.inv(bartlett).T
    means = score_sums / class_sizes + rng.standard_normal(
        score_sums.shape
    ) @ cov_factor.T / np.sqrt(class_sizes)
    return LatentClassModel(
        rng.dirichlet(class_sizes[:, 0]), option_probs, means, cov_factor @ cov_factor.T
    )


def _impute_batch(
    batch: pa.RecordBatch, model: LatentClassModel, questions: np.ndarray, chain: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample each form's class given its observed values, then its missing answers and scores given the class."""
    answers, scores = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("answers", "scores")
    )
    widths = (len(model.classes), len(questions), scores.shape[1], scores.shape[1])
    u_class, u_options, u_radius, u_angle = _generate_uniforms(
        batch["seed"].to_numpy(), chain, widths
    )

    observed = ~np.isnan(scores)
    both_observed = observed[:, :, None] & observed[:, None, :]
    precision = (
        np.linalg.inv(
            np.where(both_observed, model.covariance, np.eye(scores.shape[1]))
        )
        * both_observed
    )
    residuals = np.nan_to_num(scores)[:, None, :] - model.means
    # Append a row of zeros so that a missing answer (index -1) adds nothing to the log posterior.
    log_option_probs = np.r_[np.log(model.options).T, np.zeros((1, len(model.classes)))]
    mahalanobis_sq = (residuals @ precision * residuals).sum(axis=2)
    log_posterior = (
        np.log(model.classes)
        + log_option_probs[answers].sum(axis=1)
        - mahalanobis_sq / 2
    )
    # Sample classes with the Gumbel-max trick, and answers with its exponential equivalent.
    classes = (log_posterior - np.log(-np.log(u_class))).argmax(axis=1)

    sampled_answers = np.empty_like(answers)
    sampling_keys = np.log(u_options) / model.options[classes]
    for question in range(answers.shape[1]):
        option_indices = np.flatnonzero(questions == question)
        sampled_answers[:, question] = option_indices[
            sampling_keys[:, option_indices].argmax(axis=1)
        ]

    # Matheron's rule: correcting an unconditional sample by its residual on the observed scores gives a
    # conditional sample.
    noise = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
    unconditional = (
        model.means[classes] + noise @ np.linalg.cholesky(model.covariance).T
    )
    conditional = (
        unconditional
        + np.einsum("fab,fb->fa", precision, np.nan_to_num(scores) - unconditional)
        @ model.covariance
    )
    return (
        classes,
        np.where(answers < 0, sampled_answers, answers),
        np.where(observed, scores, conditional),
    )


def _generate_uniforms(
    seeds: np.ndarray, chain: int, widths: Sequence[int]
) -> list[np.ndarray]:
    """Generate SplitMix64 uniforms in (0, 1) from each form's seed, so task retries are deterministic."""
    counters = np.arange(sum(widths), dtype=np.uint64) + np.uint64(
        chain * sum(widths) + 1
    )
    state = seeds.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return np.split(
        ((state >> np.uint64(12)) + 0.5) / 2**52, np.cumsum(widths)[:-1], axis=1
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
