"""Build the variable dictionary: one entry per answerable input, with its names, flags and ordinal position."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwide.functions import names
from formwide.scale.small import broadcast_if_small, collect_small, nested_literal

# Variable kinds, which determine the column type in an analysis table.
CODE = "code"
DATE = "date"
TEXT = "text"


def select_form_type(df: DataFrame, *form_types: int) -> DataFrame:
    """Filter sections, entries or forms to the given questionnaires."""
    return df.where(F.col("form_type_id").isin(list(form_types)))


def select_answerable_elements(elements: DataFrame) -> DataFrame:
    """Drop titles and other elements that do not accept an answer."""
    return elements.where(F.col("type_resp_inputs").isNotNull())


def column_order() -> Column:
    """Number each questionnaire's inputs in print order: by section, question, position, code and name."""
    sort_cols = ("part_idx", "elem_idx", "pos", "val", "name", "input_id")
    return F.row_number().over(Window.partitionBy("form_type_id").orderBy(*sort_cols))


def build_dictionary(
    parts: DataFrame, elements: DataFrame, inputs: DataFrame, rules: names.NamingRules
) -> DataFrame:
    """Flatten the three levels of the form definition, dropping unnamed and orphaned inputs."""
    sections = parts.select(
        F.col("id").alias("form_part_id"), "form_type_id", "part_idx"
    )
    questions = select_answerable_elements(elements).withColumnRenamed("id", "elem_id")
    input_definitions = (
        inputs.withColumnsRenamed({"id": "input_id", "form_part_elem_id": "elem_id"})
        .join(questions, "elem_id")
        .join(sections, "form_part_id")
        .dropna(subset=["name", "form_type_id"])
    )
    name = F.col("name")
    text = F.col("text_fr")
    code = F.col("val")
    nominal = names.is_nominal(F.col("type_resp_inputs"), text, code, name)
    qualified_name = names.qualify_name(name, code, nominal)
    return input_definitions.select(
        "input_id",
        "form_type_id",
        "elem_id",
        column_order().alias("ordinal"),
        "name",
        qualified_name.alias("qualified_name"),
        names.shorten_name(qualified_name, rules).alias("column_name"),
        names.option_label(text, code, F.col("pos")).alias("label"),
        nominal.alias("nominal"),
        names.is_date(name, rules.date_overrides).alias("date_var"),
        F.col("type_fld_details").isNotNull().alias("has_detail"),
        (nominal & F.col("type_fld_details").isNull()).alias("only_ticked"),
        F.col("type_resp_inputs").alias("question_type"),
        code.alias("option_code"),
        "pos",
        F.col("spss_var_name").alias("stored_name"),
    )


def variable_kind() -> Column:
    """Classify an entry as ``code``, ``date`` or ``text``. An option is a code even if its name suggests a date."""
    return F.when(F.col("nominal"), CODE).when(F.col("date_var"), DATE).otherwise(TEXT)


def select_kind(entries: DataFrame, kind: str) -> DataFrame:
    """Filter entries to options (``CODE``), date fields (``DATE``) or other free-text fields (``TEXT``)."""
    return entries.where(variable_kind() == kind)


def select_by_prefix(entries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Select entries whose name matches any prefix, without duplicating them, and renumber their ordinals."""
    distinct_prefixes = sorted(
        {row.varname for row in collect_small(prefixes.dropna(), "name prefixes")}
    )
    matching_prefixes = F.filter(
        nested_literal(distinct_prefixes, "array<string>"),
        lambda prefix: names.matches_like_prefix(F.col("name"), prefix),
    )
    new_ordinal = F.row_number().over(
        Window.partitionBy("form_type_id").orderBy("ordinal")
    )
    selected = entries.withColumn("n_prefixes", F.size(matching_prefixes)).where(
        F.col("n_prefixes") > 0
    )
    return selected.withColumn("ordinal", new_ordinal)


def select_renamed_variables(entries: DataFrame) -> DataFrame:
    """Select entries whose stored export name no longer starts with the variable name."""
    return entries.where(
        ~names.matches_like_prefix(F.col("stored_name"), F.col("name"))
    )


def update_column_names(inputs: DataFrame, entries: DataFrame) -> DataFrame:
    """Set each input's stored name to its entry's computed column name. Inputs without an entry are unchanged."""
    computed_names = entries.select(F.col("input_id").alias("id"), "column_name")
    joined = inputs.join(broadcast_if_small(computed_names), "id", "left")
    return joined.withColumn(
        "spss_var_name", F.coalesce("column_name", "spss_var_name")
    ).drop("column_name")
