"""Predict study dropout and impute missing body weight from a form's answers.

One in five ids goes to the holdout set. Those rows are scored like all others, but are excluded from model
fitting and feature scaling, so they measure performance on unseen data.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, FOLLOW_UP
from formwide.operators.dictionary import TEXT, select_kind
from formwide.operators.features import (
    count_features,
    build_feature_vectors,
    fit_scales,
    numeric_answers,
)
from formwide.operators.visits import get_baseline_forms, flag_retained_patients
from formwide.scale.scratch import materialize, resolve_output_folder, save_table
from formwide.scale.small import filter_by_keys, localize_if_small
from formwide.sources.reports import write_report
from formwide.study import Source, Study

HOLDOUT_MODULUS = 5

# Ridge penalties, expressed as pseudo-observations favoring a zero coefficient. Their effect shrinks as data grows.
DROPOUT_L2_PENALTY = 50
WEIGHT_L2_PENALTY = 30

WEIGHT_VARIABLE = "poids_kg"
PLAUSIBLE_WEIGHT_RANGE = (20, 300)


def _is_held_out(key: str) -> Column:
    return (F.col(key) % HOLDOUT_MODULUS == 0).alias("held_out")


def _fit_training_scales(answers: DataFrame, forms: DataFrame) -> DataFrame:
    return fit_scales(
        answers.join(forms.where(~F.col("held_out")), "form_id", "left_semi")
    )


def _fit_dropout_model(
    training: DataFrame, n_rows: int, n_features: int
) -> LogisticRegressionModel:
    # Add one all-zero row per class as a prior, so the fit stays finite when the data has one class or is empty.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), n_features))
    prior = training.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), zero_vector
    )
    rows = training.select(
        F.col("dropped_out").cast("double").alias("label"), "features"
    ).union(prior)
    return LogisticRegression(
        regParam=DROPOUT_L2_PENALTY / (n_rows + 2), standardization=False, tol=1e-4
    ).fit(rows)


def _evaluate_dropout_model(scored: DataFrame) -> dict:
    holdout = scored.where("held_out").withColumn(
        "label", F.col("dropped_out").cast("double")
    )
    n_holdout, n_dropouts = holdout.agg(F.count("*"), F.count_if("dropped_out")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(holdout) if 0 < n_dropouts < n_holdout else None
    return {"held_out_patients": n_holdout, "held_out_area_under_roc": auc}


def score_dropout_risk(forms: DataFrame, answers: DataFrame, folder: str) -> DataFrame:
    """Add ``risk`` to baseline forms by scoring their :func:`numeric_answers` with the model saved in ``folder``.

    Features are indexed by position in the questionnaire, so the model must be retrained when that changes.
    """
    model = LogisticRegressionModel.load(f"{folder}/model")
    scales = forms.sparkSession.read.parquet(f"{folder}/scales")
    scored = model.transform(
        build_feature_vectors(forms, answers, scales, model.numFeatures)
    )
    return scored.select(
        *forms.columns, vector_to_array("probability")[1].alias("risk")
    )


def dropout_risk_scores(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each enrolled cohort patient's two-year dropout risk by logistic regression on baseline answers.

    Saves the model, scores with the saved copy, and reports the ROC AUC on the holdout set.
    """
    study = Study.of(spark, source)
    folder = f"{resolve_output_folder(spark, output, 'dropout')}/dropout_model"
    entries = study.entries(BASELINE)
    n_features = count_features(entries)
    enrolled = flag_retained_patients(
        get_baseline_forms(study.forms).join(study.subjects, "patient_id"), study.forms
    )
    patients = materialize(
        enrolled.select(
            "form_id",
            "patient_id",
            _is_held_out("patient_id"),
            (~F.col("stayed")).alias("dropped_out"),
        )
    )
    answers = materialize(numeric_answers(study.cells(entries)))
    scales = save_table(_fit_training_scales(answers, patients), f"{folder}/scales")
    training_patients = patients.where(~F.col("held_out"))
    training = build_feature_vectors(training_patients, answers, scales, n_features)
    _fit_dropout_model(training, training_patients.count(), n_features).save(
        f"{folder}/model"
    )

    scored = materialize(score_dropout_risk(patients, answers, folder).drop("form_id"))
    write_report(spark, folder, figures=_evaluate_dropout_model(scored))
    return scored


def _predict_weights(forms: DataFrame) -> DataFrame:
    """Add ``predicted``, by ridge regression of ``observed`` on ``features``, and the training ``median``."""
    training = forms.where(~F.col("held_out")).dropna(subset="observed")
    summary = training.agg(
        F.count("*"), F.stddev_pop("observed"), F.percentile_approx("observed", 0.5)
    )
    n_training, stddev, median = summary.first()
    forms = forms.withColumn("median", F.lit(median).cast("double"))
    if not stddev:
        return forms.withColumn("predicted", F.col("median"))
    # Spark expresses this penalty in units of the label's standard deviation.
    penalty = WEIGHT_L2_PENALTY * stddev / n_training
    model = LinearRegression(
        labelCol="observed", predictionCol="predicted", regParam=penalty
    ).fit(training)
    return model.transform(forms)


def impute_body_weight(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each follow-up form's observed, predicted and completed body weight, using its other answers as features.

    Reports the mean absolute error on the holdout set, alongside that of always predicting the median.
    """
    study = Study.of(spark, source)
    entries = study.entries(FOLLOW_UP)
    answers = materialize(numeric_answers(study.cells(entries)))
    is_weight = F.col("name") == WEIGHT_VARIABLE
    weight_entry = select_kind(
        entries.where(is_weight).orderBy("ordinal").limit(1), TEXT
    )
    weights = filter_by_keys(answers, weight_entry, "input_id").where(
        F.col("amount").between(*PLAUSIBLE_WEIGHT_RANGE)
    )
    forms = study.forms_of(FOLLOW_UP).select("form_id", _is_held_out("form_id"))
    observed = forms.join(
        weights.select("form_id", F.col("amount").alias("observed")), "form_id", "left"
    )
    predictors = answers.where(~is_weight)
    features = build_feature_vectors(
        observed,
        predictors,
        localize_if_small(_fit_training_scales(predictors, forms)),
        count_features(entries),
    )
    predicted = _predict_weights(materialize(features))

    metrics = predicted.where("held_out").agg(
        F.count("observed").alias("held_out_forms"),
        F.avg(F.abs(F.col("observed") - F.col("predicted"))).alias(
            "held_out_mean_absolute_error"
        ),
        F.avg(F.abs(F.col("observed") - F.col("median"))).alias(
            "error_of_guessing_the_median"
        ),
    )
    write_report(
        spark,
        f"{resolve_output_folder(spark, output, 'weights')}/weight_model",
        figures=metrics.first().asDict(),
    )
    completed = F.coalesce("observed", "predicted").alias("completed")
    return predicted.select("form_id", "held_out", "observed", "predicted", completed)
