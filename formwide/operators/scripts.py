"""Generate SPSS syntax that recodes variables, converts dates and labels an exported extract outside Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwide.operators.dictionary import (
    CODE,
    TEXT,
    select_renamed_variables,
    variable_kind,
)
from formwide.scale.small import create_local_df

# Statement templates for the analysts' scripts. The first placeholder is the variable name, the second its label.
RECODE_STATEMENTS = (
    "AUTORECODE %1$s /INTO %1$sRc /BLANK missing /PRINT.",
    "ADD FILES FILE */KEEP idsubj TO %1$s %1$sRc ALL.",
    "EXECUTE.",
    "DELETE VARIABLES %1$s.",
    "RENAME VARIABLES (%1$sRc=%1$s).",
    "VARIABLE LEVEL %1$s (ORDINAL).",
)
DATE_STATEMENTS = ("ALTER TYPE %1$s(date9).",)
LABEL_STATEMENTS = ("VARIABLE LABELS %1$s '%2$s'.",)
RECODE_TRAILER = ("ALTER TYPE date_formulaire(date9).", "DELETE VARIABLES FIN.")


def _format_statements(templates: Sequence[str], *arguments: str) -> Column:
    return F.array(*(F.format_string(template, *arguments) for template in templates))


def select_recode_targets(variables: DataFrame) -> DataFrame:
    """Return the non-text variables with the ``action`` to apply: ``code`` or ``date``."""
    return variables.withColumn("action", variable_kind()).where(
        F.col("action") != TEXT
    )


def build_recode_codebook(variables: DataFrame) -> DataFrame:
    """Return the recode targets with the ``statements`` that convert each to codes or dates in place."""
    recode_statements = _format_statements(RECODE_STATEMENTS, "column_name")
    date_statements = _format_statements(DATE_STATEMENTS, "column_name")
    statements = F.when(F.col("action") == CODE, recode_statements).otherwise(
        date_statements
    )
    return select_recode_targets(variables).withColumn("statements", statements)


def build_label_codebook(variables: DataFrame, only_renamed: bool = False) -> DataFrame:
    """Return the variables with the ``statements`` that label each with its full qualified name.

    Use ``only_renamed`` for datasets that use the stored names: it labels only the renamed variables, whose
    names are no longer descriptive.
    """
    if only_renamed:
        variables = select_renamed_variables(variables)
    name_col = "stored_name" if only_renamed else "column_name"
    return variables.withColumn(
        "statements", _format_statements(LABEL_STATEMENTS, name_col, "qualified_name")
    )


def render_codebook_lines(
    codebook: DataFrame, trailer: Sequence[str] = ()
) -> DataFrame:
    """Return ``line_no`` and ``line`` for a codebook's statements in column order, followed by the trailer."""
    body_lines = codebook.select(
        "ordinal", F.posexplode("statements").alias("step", "line")
    )
    trailer_lines = create_local_df(
        codebook.sparkSession, enumerate(trailer), "step int, line string"
    )
    order_window = Window.partitionBy(F.lit(0)).orderBy(
        F.asc_nulls_last("ordinal"), "step"
    )
    lines = body_lines.unionByName(trailer_lines, allowMissingColumns=True)
    return lines.select(F.row_number().over(order_window).alias("line_no"), "line")


def recode_script(variables: DataFrame) -> DataFrame:
    """Return the lines of the script that recodes an extract, converts its dates and drops its terminator column."""
    return render_codebook_lines(build_recode_codebook(variables), RECODE_TRAILER)


def label_script(variables: DataFrame) -> DataFrame:
    """Return the lines of the script that labels an extract's variables."""
    return render_codebook_lines(build_label_codebook(variables))
