"""Multiple imputation of the baseline table, so that estimates account for missing-data uncertainty."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import MISSING_CODES
from formwide.extracts import RECORD_COLUMNS
from formwide.functions.text import is_blank
from formwide.functions.values import parse_measurement, parse_number
from formwide.operators.choices import single_choice_options
from formwide.operators.dictionary import TEXT
from formwide.operators.imputation import (
    MAX_SCALE_REDUCTION,
    SamplerConfig,
    impute,
    pool_estimates,
)
from formwide.operators.layout import collect_columns, build_output_columns
from formwide.operators.pivot import unpivot_cells
from formwide.plans.analysis.datasets import write_dataset
from formwide.plans.delivery.modes import FULL
from formwide.scale.scratch import materialize, resolve_output_folder
from formwide.scale.small import (
    broadcast_if_small,
    collect_small,
    nested_literal,
    filter_by_keys,
    create_local_df,
    localize_if_small,
)
from formwide.sources.reports import write_report
from formwide.study import Source, Study

# Imputed measurements are drawn from this many evenly spaced quantiles of the observed values.
N_QUANTILES = 400


@dataclass(frozen=True)
class _ImputationVariables:
    """The variables to impute: single-choice ``options`` and numeric ``measurements``, in column order."""

    options: Sequence[Row]
    measurements: Sequence[Row]

    @property
    def question_of_option(self) -> list[int]:
        question_indices: dict[int, int] = {}
        return [
            question_indices.setdefault(option.elem_id, len(question_indices))
            for option in self.options
        ]


def multiple_imputation_datasets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    sampler: SamplerConfig = SamplerConfig(),
    missing_codes: Collection[float] = MISSING_CODES,
) -> DataFrame:
    """Write multiply imputed copies of the baseline analysis table and return the pooled estimates.

    The dataset ``<output>/completed`` has ``imputation`` and ``form_id``, then every column and label of the analysis
    table. Skipped single-choice questions are imputed jointly with measurements that are blank, unparseable or one
    of the ``missing_codes``. All other cells are unchanged, as are the blank records of subjects without a form.
    The report in ``output`` states whether the sampler converged.

    The result contains each option's proportion and each measurement's mean, with a standard error and the
    fraction of its variance attributable to missing data.
    """
    study = Study.of(spark, source)
    output = resolve_output_folder(spark, output, "imputations")
    extract = FULL.extract(study)
    records = materialize(extract.records)
    forms = records.dropna(subset="form_id")
    columns = localize_if_small(
        build_output_columns(extract.variables).where("NOT is_detail")
    )
    variables = _ImputationVariables(
        collect_columns(single_choice_options(columns), study.options.dialect),
        _collect_numeric_variables(
            forms, columns.where(F.col("kind") == TEXT), missing_codes
        ),
    )
    observed = materialize(_add_model_inputs(forms, variables, missing_codes))
    draws, convergence = impute(
        observed, variables.question_of_option, len(variables.measurements), sampler
    )
    imputed_records = materialize(
        _fill_imputed_cells(observed, draws, variables, extract.layout.width)
    )

    imputation_no = F.explode(F.sequence(F.lit(1), F.lit(sampler.n_imputations)))
    blank_records = records.where(F.isnull("form_id")).withColumn(
        "imputation", imputation_no
    )
    table = imputed_records.unionByName(blank_records, allowMissingColumns=True)
    settings = study.options
    folder = f"{output}/completed"
    keys = ("imputation", "form_id")
    write_dataset(
        table, extract.layout, folder, settings.date_format, settings.code_blanks, keys
    )
    not_converged = convergence.scale_reduction > MAX_SCALE_REDUCTION
    write_report(
        spark, output, {"chains_still_differ": not_converged}, convergence._asdict()
    )
    return _pool_imputations(imputed_records, variables)


def _collect_numeric_variables(
    forms: DataFrame, text_columns: DataFrame, missing_codes: Collection[float]
) -> list[Row]:
    """Collect distribution statistics for the free-text fields whose non-blank values are mostly numeric."""
    cells = filter_by_keys(
        unpivot_cells(forms.select("cells")), text_columns, "column_no"
    )
    non_blank_cells = cells.where(~is_blank(F.col("value")))
    value = parse_measurement(F.col("value"), missing_codes)
    summaries = non_blank_cells.groupBy("column_no").agg(
        (2 * F.count(parse_number(F.col("value"))) > F.count("*")).alias("numeric"),
        F.avg(value).alias("center"),
        F.coalesce(F.nullifzero(F.stddev_pop(value)), F.lit(1.0)).alias("spread"),
        F.percentile_approx(
            value, [(i + 0.5) / N_QUANTILES for i in range(N_QUANTILES)]
        ).alias("quantiles"),
    )
    names = text_columns.select("column_no", "input_id", "column_name")
    return sorted(
        collect_small(
            summaries.where("numeric").dropna().join(names, "column_no"), "measurements"
        )
    )


def _cell_value(column: Column) -> Column:
    return F.element_at("cells", column["column_no"])


def _add_model_inputs(
    forms: DataFrame, variables: _ImputationVariables, missing_codes: Collection[float]
) -> DataFrame:
    """Add the model inputs ``answers`` and ``scores`` (z-scores), and a ``skipped`` flag per question."""
    options_by_question: dict[int, list[dict]] = {}
    for index, (option, question) in enumerate(
        zip(variables.options, variables.question_of_option)
    ):
        options_by_question.setdefault(question, []).append(
            {"column_no": option.column_no, "number": index}
        )
    questions = nested_literal(
        list(options_by_question.values()),
        "array<array<struct<column_no:int, number:int>>>",
    )
    scales = nested_literal(
        [row.asDict() for row in variables.measurements],
        "array<struct<column_no:int, center:double, spread:double>>",
    )

    def standardize(scale: Column) -> Column:
        value = parse_measurement(_cell_value(scale), missing_codes)
        return F.coalesce(
            (value - scale["center"]) / scale["spread"], F.lit(float("nan"))
        )

    selected = F.transform(
        questions,
        lambda options: F.filter(options, lambda option: _cell_value(option) != "")[
            "number"
        ],
    )
    # A question with multiple selections is missing as far as the model is concerned, but is not overwritten.
    answers = F.transform(
        "chosen", lambda indices: F.when(F.size(indices) == 1, indices[0]).otherwise(-1)
    )
    skipped = F.transform("chosen", lambda indices: F.size(indices) == 0)
    model_inputs = {
        "answers": answers,
        "skipped": skipped,
        "scores": F.transform(scales, standardize),
    }
    return forms.withColumn("chosen", selected).withColumns(model_inputs).drop("chosen")


def _fill_imputed_cells(
    observed: DataFrame, draws: DataFrame, variables: _ImputationVariables, width: int
) -> DataFrame:
    """Fill the missing ``cells`` with each imputation's draws and flag them in ``imputed``."""
    column_specs: list[dict] = [{} for _ in range(width)]
    for index, (option, question) in enumerate(
        zip(variables.options, variables.question_of_option)
    ):
        column_specs[option.column_no - 1] = {
            "question": question,
            "number": index,
            "label": option.exported_label,
        }
    for index, measurement in enumerate(variables.measurements):
        formatted_quantiles = [
            np.format_float_positional(quantile, trim="-")
            for quantile in measurement.quantiles
        ]
        column_specs[measurement.column_no - 1] = {
            "measurement": index,
            "quantiles": formatted_quantiles,
        }
    spec_schema = "array<struct<question:int, number:int, label:string, measurement:int, quantiles:array<string>>>"

    def impute_cell(spec: Column) -> Column:
        label = F.when(
            F.get("drawn_answers", spec["question"]) == spec["number"], spec["label"]
        ).otherwise("")
        probability = _normal_cdf(F.get("drawn_scores", spec["measurement"]))
        value = F.get(
            spec["quantiles"],
            F.least(
                F.floor(probability * N_QUANTILES).cast("int"), F.lit(N_QUANTILES - 1)
            ),
        )
        is_missing_measurement = F.isnan(F.get("scores", spec["measurement"]))
        return F.when(F.get("skipped", spec["question"]), label).when(
            is_missing_measurement, value
        )

    joined = observed.join(
        draws.withColumnsRenamed(
            {"answers": "drawn_answers", "scores": "drawn_scores"}
        ),
        "form_id",
    )
    filled_columns = {
        "cells": F.zip_with("draws", "cells", lambda new, old: F.coalesce(new, old)),
        "imputed": F.transform("draws", lambda new: new.isNotNull()),
    }
    completed = joined.withColumn(
        "draws", F.transform(nested_literal(column_specs, spec_schema), impute_cell)
    ).withColumns(filled_columns)
    return completed.select("imputation", *RECORD_COLUMNS, *filled_columns)


def _normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Page, 1977).

    Mapping drawn scores through the CDF onto the observed quantiles preserves skewed or zero-inflated distributions.
    """
    return 1 / (1 + F.exp(-1.5976 * score - 0.070566 * score**3))


def _pool_imputations(
    imputed_records: DataFrame, variables: _ImputationVariables
) -> DataFrame:
    """Pool estimates across imputations, encoding options as 0/1 indicators so that proportions pool like means."""
    statistics = [(row, "share") for row in variables.options] + [
        (row, "mean") for row in variables.measurements
    ]
    column_metadata = create_local_df(
        imputed_records.sparkSession,
        [
            (row.column_no - 1, row.input_id, row.column_name, statistic)
            for row, statistic in statistics
        ],
        "at int, input_id bigint, column_name string, statistic string",
    )
    cells = imputed_records.select(
        "imputation", F.posexplode(F.arrays_zip("cells", "imputed")).alias("at", "cell")
    )
    text = F.col("cell.cells")
    value = F.when(
        F.col("statistic") == "share", (text != "").cast("double")
    ).otherwise(parse_number(text))
    estimates = (
        cells.join(broadcast_if_small(column_metadata), "at")
        .groupBy("input_id", "column_name", "statistic", "imputation")
        .agg(
            F.count("*").alias("n_forms"),
            F.count_if("cell.imputed").alias("n_imputed"),
            F.avg(value).alias("estimate"),
            (F.var_samp(value) / F.count("*")).alias("variance"),
        )
    )
    return pool_estimates(
        estimates, "input_id", "column_name", "statistic", "n_forms", "n_imputed"
    )
