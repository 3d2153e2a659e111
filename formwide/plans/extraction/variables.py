"""List questionnaire variables and manage their export column names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE, FOLLOW_UP
from formwide.operators.dictionary import update_column_names
from formwide.operators.scripts import build_label_codebook
from formwide.scale.scratch import resolve_output_folder
from formwide.sources.store import Store, Table
from formwide.sources.tables import SCHEMAS
from formwide.study import Source, Study

STORED_INPUTS = Table("form_part_elem_inputs", SCHEMAS["form_part_elem_inputs"])

_FLAG_COLUMNS = ("nominal", "date_var", "has_detail")


def variable_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Return every answerable input with its column order, full and shortened names, label and flags."""
    name_cols = ("name", "qualified_name", "column_name", "label")
    dictionary = Study.of(spark, source).dictionary
    return dictionary.select(
        "input_id", "form_type_id", "elem_id", "ordinal", *name_cols, *_FLAG_COLUMNS
    )


def prefix_selected_variables(
    spark: SparkSession, source: Source, form_type: int = FOLLOW_UP
) -> DataFrame:
    """Return the variables in the subset extract, each with the number of listed prefixes it matches."""
    selected = Study.of(spark, source).selected_entries(form_type)
    return selected.select(
        "input_id",
        "ordinal",
        "qualified_name",
        "column_name",
        *_FLAG_COLUMNS,
        "n_prefixes"
    )


def history_slot_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the columns of the history extract: one per variable, episode (``idx``) and slot."""
    slots = Study.of(spark, source).slots()
    return slots.select(
        "ordinal",
        "var_name",
        "idx",
        "slot",
        "group_name",
        "column_name",
        "nominal",
        "date_var",
    )


def renamed_variable_labels(
    spark: SparkSession, source: Source, form_type: int = BASELINE
) -> DataFrame:
    """Return the renamed variables, each with a statement that sets its original name as the label."""
    codebook = build_label_codebook(
        Study.of(spark, source).entries(form_type), only_renamed=True
    )
    statement = F.col("statements")[0].alias("statement")
    return codebook.select("input_id", "stored_name", "qualified_name", statement)


def merge_column_names(store: Store, entries: DataFrame) -> None:
    """Merge the entries' computed names into the stored input table, skipping the write if nothing changed."""
    stored = store.read(STORED_INPUTS)
    updated = update_column_names(stored, entries)
    if not _flag_changes(updated, stored).where("changed").isEmpty():
        with store.update() as update:
            update.replace(STORED_INPUTS, updated)


def store_column_names(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    form_type: int = BASELINE,
) -> DataFrame:
    """Update the export names in a stored copy of the input table and flag those that changed."""
    study = Study.of(spark, source)
    original = study.table(STORED_INPUTS.name)
    store = Store(spark, resolve_output_folder(spark, output, "inputs"))
    if store.version == 0:
        with store.update() as update:
            update.replace(STORED_INPUTS, original)
    merge_column_names(store, study.entries(form_type))
    return _flag_changes(store.read(STORED_INPUTS), original)


def _flag_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    joined = current.join(
        previous.select("id", F.col("spss_var_name").alias("earlier_name")), "id"
    )
    return joined.withColumn(
        "changed", ~F.equal_null("spss_var_name", "earlier_name")
    ).drop("earlier_name")
