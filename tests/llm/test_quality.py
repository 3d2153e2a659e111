"""Tests that the attention model learns passage importance from document-level labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from formwide.llm.attention import AttentionModel, Bags
from formwide.llm.quality import fit_quality_model, score_quality
from formwide.scale.small import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def generate_quality_sample(seed, spoiled, n_words=600):
    """Generate synthetic text. If ``spoiled``, 80 consecutive words are uppercased and suffixed with "!!"."""
    words = generate_text(seed, n_words).split()
    start = seed * 37 % (n_words - 80)
    passage = [
        f"{word.upper()}!!" if spoiled else word for word in words[start : start + 80]
    ]
    return " ".join(words[:start] + passage + words[start + 80 :])


def generate_multi_instance_bags(seed, n_bags):
    """Generate bags of Gaussian noise. In bags labelled 0, the first instance is an outlier."""
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 30, n_bags)
    labels = rng.integers(0, 2, n_bags)
    features = rng.normal(size=(sizes.sum(), 4))
    bag_offsets = np.cumsum(sizes) - sizes
    features[bag_offsets[labels == 0], 2] = 7
    return Bags(features, sizes), labels, bag_offsets[labels == 0]


def test_gradients_match_finite_differences():
    bags, labels, _ = generate_multi_instance_bags(0, 12)
    model = AttentionModel.fit(*generate_multi_instance_bags(1, 3)[:2])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.evaluate(bags).scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        perturbation = np.random.default_rng(2).normal(size=gradient.shape) * 1e-7
        initial_loss = compute_loss()
        model.weights[name] += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        model.weights[name] -= perturbation


def test_attention_concentrates_on_key_instance():
    model = AttentionModel.fit(*generate_multi_instance_bags(0, 500)[:2])
    bags, labels, outlier_indices = generate_multi_instance_bags(1, 500)
    result = model.evaluate(bags)
    assert (result.scores.round() == labels).mean() > 0.98 and result.attention[
        outlier_indices
    ].mean() > 0.8


def test_one_low_quality_passage_lowers_score_of_held_out_document(spark):
    docs_df = documents(
        spark,
        [(n, generate_quality_sample(n, spoiled=n % 3 == 0)) for n in range(450)]
        + EDGE_CASE_ROWS,
    )
    labels_df = make_labels_df(
        spark,
        [(n, int(n % 3 > 0)) for n in range(300)]
        + [(None, 1), (5, None), (4, 1), (1002, 1)],
    )
    model = fit_quality_model(docs_df, labels_df)
    scores = dict(
        score_quality(docs_df, model).select("doc_id", "quality_score").collect()
    )
    assert all((scores[n] >= 0.7) == (n % 3 > 0) for n in range(300, 450))
    assert scores[1001] == scores[1002] == scores[1003] == 0 and all(
        0 <= score <= 1 for score in scores.values()
    )

    retrained_model = fit_quality_model(
        docs_df.repartition(5), labels_df.repartition(2)
    )
    rescored_df = score_quality(
        docs_df.where("doc_id = 7").withColumn("doc_id", F.lit(-1)), retrained_model
    )
    assert rescored_df.first().quality_score == pytest.approx(scores[7], abs=1e-12)


@pytest.mark.parametrize("bounds", [{"max_documents": 10}, {"max_bytes": 100}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds):
    monkeypatch.setattr(AttentionModel, "fit", lambda bags, labels, seed: len(labels))
    docs_df = documents(spark, [(n, f"text {n:05}") for n in range(50)])
    assert (
        fit_quality_model(
            docs_df, make_labels_df(spark, [(n, 1) for n in range(50)]), **bounds
        )
        == 10
    )


def test_accepts_non_empty_text_when_no_labels_are_usable(spark):
    docs_df = documents(spark, [(1, "word"), (2, None)])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, [(2, 0), (3, 0)]))
    )
    assert dict(scored_df.select("doc_id", "quality_score").collect()) == {
        1: 1.0,
        2: 0.0,
    }
