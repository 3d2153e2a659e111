"""Build the analysis table, which has one typed column per variable, described by its field metadata.

Each variable column has ``name`` (as in the exported header) and ``kind`` metadata, plus ``label``, ``level``,
``format`` and ``value_labels`` where applicable. Parquet preserves all of them. A column can have as many value
labels as the table has rows, so ``value_labels`` references rows in the code table stored alongside the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from formwide.conventions import LEADING_COLUMNS
from formwide.functions.names import quoted
from formwide.functions.text import is_blank
from formwide.functions.values import format_date9, parse_date
from formwide.operators.codes import CodeTable, apply_codes
from formwide.operators.dictionary import CODE, DATE, TEXT
from formwide.operators.layout import Layout, OutputColumn, make_unique_names
from formwide.operators.pivot import pack_columns
from formwide.scale.skew import lookup_join
from formwide.scale.small import nested_literal, create_local_df

ORDINAL_LEVEL = "ordinal"
DATE_DISPLAY_FORMAT = "date9"

# Name of the code table within a dataset directory.
CODE_TABLE = "codes"

# Array column name and element type for each variable kind in a packed record.
PACKED_ARRAY_COLUMNS = {
    CODE: ("codes", "int"),
    DATE: ("dates", "date"),
    TEXT: ("texts", "string"),
}


def cast_dates(
    records: DataFrame, layout: Layout, date_format: str | None = None
) -> DataFrame:
    """Cast the form date and visit month, and add a ``dates`` array parsed from the date columns of ``cells``."""
    date_strings = F.expr(
        f"array({', '.join(f'cells[{number - 1}]' for number in layout.numbers_of(DATE))})"
    )
    return records.withColumns(
        {
            "date_formulaire": parse_date(F.col("date_formulaire")),
            "mois_visite": F.col("mois_visite").try_cast("int"),
            "dates": F.transform(
                date_strings.cast("array<string>"),
                lambda text: parse_date(text, date_format),
            ),
        }
    )


def build_analysis_table(
    records: DataFrame,
    layout: Layout,
    codes: CodeTable,
    date_format: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Expand ``cells`` into encoded, typed and labelled columns, keeping their names and order, after any ``keys``."""
    typed = cast_dates(
        apply_codes(records, codes, layout.numbers_of(CODE), layout.width),
        layout,
        date_format,
    )
    source_exprs = {
        number: f"cells[{number - 1}]" for number in layout.numbers_of(TEXT)
    }
    source_exprs |= {
        number: f"codes[{number - 1}]" for number in layout.numbers_of(CODE)
    }
    source_exprs |= {
        number: f"dates[{index}]"
        for index, number in enumerate(layout.numbers_of(DATE))
    }
    names = make_unique_names(layout.header_names, taken=[*keys, *LEADING_COLUMNS])
    variable_exprs = (
        f"{source_exprs[number]} AS {quoted(name)}"
        for number, name in enumerate(names, start=1)
    )
    return label_variables(
        typed.selectExpr(*keys, *LEADING_COLUMNS, *variable_exprs), layout
    )


def label_variables(table: DataFrame, layout: Layout) -> DataFrame:
    """Attach label, level and format metadata. Call this last, as recomputing a column drops its metadata."""
    fields = table.schema.fields
    leading_fields = fields[: len(fields) - layout.width]
    metadata = [
        {"format": DATE_DISPLAY_FORMAT} if field.dataType == DateType() else {}
        for field in leading_fields
    ]
    metadata += [
        _metadata(column, number)
        for number, column in enumerate(layout.columns, start=1)
    ]
    labelled_fields = [
        StructField(field.name, field.dataType, metadata=field_metadata)
        for field, field_metadata in zip(fields, metadata)
    ]
    # The optimizer drops metadata on bare column references; re-aliasing each column preserves it.
    return table.to(StructType(labelled_fields)).toDF(*table.columns)


def _metadata(column: OutputColumn, column_no: int) -> dict:
    metadata_by_kind = {
        CODE: {
            "level": ORDINAL_LEVEL,
            "value_labels": {"table": CODE_TABLE, "column_no": column_no},
        },
        DATE: {"format": DATE_DISPLAY_FORMAT},
    }
    label = {} if column.label is None else {"label": column.label}
    return {
        "name": column.header_name,
        "kind": column.kind,
        **label,
        **metadata_by_kind.get(column.kind, {}),
    }


def format_date_columns(table: DataFrame) -> DataFrame:
    """Format the date columns of an analysis table using the display format in their metadata."""
    date_cols = [
        field.name
        for field in table.schema
        if field.metadata.get("format") == DATE_DISPLAY_FORMAT
    ]
    return table.withColumns(
        {name: format_date9(F.col(quoted(name))) for name in date_cols}
    )


def variable_fields(table: DataFrame, kind: str | None = None) -> list[StructField]:
    """Return the variable and detail fields of an analysis table, optionally filtered by ``kind``."""
    fields = [field for field in table.schema if "kind" in field.metadata]
    return [field for field in fields if kind in (None, field.metadata["kind"])]


def pack_by_kind(table: DataFrame) -> DataFrame:
    """Pack an analysis table into a fixed schema: the leading columns, then ``codes``, ``dates`` and ``texts``."""
    array_cols = (
        pack_columns(
            [field.name for field in variable_fields(table, kind)], element_type
        ).alias(name)
        for kind, (name, element_type) in PACKED_ARRAY_COLUMNS.items()
    )
    return table.select(*LEADING_COLUMNS, *array_cols)


def describe_columns(table: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per variable column with its metadata and counts of codes, valid values and missing values."""
    fields = variable_fields(table)
    column_metadata = create_local_df(
        table.sparkSession,
        [
            (
                number,
                *(
                    field.metadata.get(key)
                    for key in ("name", "kind", "label", "level")
                ),
            )
            for number, field in enumerate(fields, start=1)
        ],
        "column_no int, column_name string, kind string, label string, level string",
    )
    predicate_templates = {
        CODE: "{} IS NOT NULL",
        DATE: "{} IS NOT NULL",
        TEXT: "(trim({}) <> '') IS TRUE",
    }
    predicates_sql = ", ".join(
        predicate_templates[field.metadata["kind"]].format(quoted(field.name))
        for field in fields
    )
    value_counts = (
        table.selectExpr(
            f"posexplode(CAST(array({predicates_sql}) AS array<boolean>)) AS (at, filled)"
        )
        .groupBy((F.col("at") + 1).alias("column_no"))
        .agg(
            F.count_if("filled").alias("n_valid"),
            F.count_if(~F.col("filled")).alias("n_missing"),
        )
    )
    code_counts = codes.groupBy("column_no").agg(
        F.count("*").cast("int").alias("n_codes")
    )
    summary = (
        column_metadata.join(code_counts, "column_no", "left")
        .join(value_counts, "column_no", "left")
        .fillna(0)
    )
    return summary.withColumn(
        "n_codes", F.when(F.col("kind") == CODE, F.col("n_codes"))
    )


def list_cases(table: DataFrame, codes: DataFrame) -> DataFrame:
    """Unpivot an analysis table to one row per non-missing value, with its ``caption`` and display text (``shown``).

    Only coded values are joined to the code table, which may be as large as the data. Text and date values
    are not shuffled.
    """
    fields = variable_fields(table)
    formatted = format_date_columns(table).withColumnRenamed(
        "date_formulaire", "form_date_shown"
    )
    record_cols = ("idsubj", "form_date_shown", "mois_visite")

    def unpivot_values(kinds: set[str], value_col: str, element_type: str) -> DataFrame:
        names_by_number = {
            number: field.name
            for number, field in enumerate(fields, 1)
            if field.metadata["kind"] in kinds
        }
        numbers = nested_literal(list(names_by_number), "array<int>")
        values = pack_columns(list(names_by_number.values()), element_type)

        def has_value(cell: Column) -> Column:
            return ~is_blank(cell[value_col].cast("string"))

        cells = F.arrays_zip(numbers.alias("column_no"), values.alias(value_col))
        return formatted.select(*record_cols, F.inline(F.filter(cells, has_value)))

    coded_values = unpivot_values({CODE}, "code", "int").withColumn(
        "record", F.xxhash64(*record_cols)
    )
    labels = codes.select("column_no", "code", F.col("value").alias("shown"))
    labelled = lookup_join(
        coded_values, labels, ["column_no", "code"], spread_by="record"
    )
    values = labelled.unionByName(
        unpivot_values({DATE, TEXT}, "shown", "string"), allowMissingColumns=True
    )
    captions = nested_literal(
        [field.metadata.get("label", field.metadata["name"]) for field in fields],
        "array<string>",
    )
    caption = F.element_at(captions, F.col("column_no")).alias("caption")
    return values.select(*record_cols, "column_no", caption, "code", "shown")
