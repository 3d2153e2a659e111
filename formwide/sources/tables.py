"""Study table schemas and loaders. Schemas are never inferred, so subject ids keep their leading zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "form_types": "id bigint, code string",
    "form_parts": "id bigint, form_type_id bigint, part_idx int",
    "form_part_elems": "id bigint, form_part_id bigint, elem_idx int, type_resp_inputs string",
    "form_part_elem_inputs": (
        "id bigint, form_part_elem_id bigint, name string, pos int, val int, text_fr string, "
        "type_fld_details string, spss_var_name string"
    ),
    "patients": "id bigint, idsubj string",
    "forms": (
        "id bigint, patient_id bigint, form_type_id bigint, form_date date, visit_month int, "
        "created_at timestamp"
    ),
    "form_responses": (
        "id bigint, form_id bigint, form_part_elem_input_id bigint, var_name string, val string, "
        "resp_precision string, saved_at timestamp"
    ),
    "idxs": "id bigint, var_name string, idx int, max_occ int",
    "std_vars": "varname string",
    "rename_vars": "long_name string, short_name string",
    "cohort_lines": "line_no bigint, raw_line string",
    "archive_lines": "line_id bigint, file_name string, line_no int, raw_line string",
}

# Older databases do not record entry timestamps. Extracts need neither column, so both are optional.
OPTIONAL_COLUMNS = frozenset({"created_at", "saved_at"})

# Operators use the same join key names in every table, so that tables can be joined by column name.
KEY_RENAMES = {
    "patients": {"id": "patient_id"},
    "forms": {"id": "form_id"},
    "form_responses": {"id": "response_id", "form_part_elem_input_id": "input_id"},
}


class MissingInputError(ValueError):
    """Raised when a table or column required by a job does not exist."""


def table_schema(table_name: str) -> StructType:
    """Return the declared schema of a study table."""
    return StructType.fromDDL(SCHEMAS[table_name])


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in a study folder. It may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from a study folder using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast a table's declared columns, raising ``MissingInputError`` if any required ones are missing."""
    schema = table_schema(table_name)
    missing_cols = set(schema.names) - {column.lower() for column in df.columns}
    if missing_required := sorted(missing_cols - OPTIONAL_COLUMNS):
        raise MissingInputError(
            f"table {table_name} lacks the columns {', '.join(missing_required)}"
        )
    padded_df = df.withColumns({column: F.lit(None) for column in missing_cols})
    return padded_df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def rename_key_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rename a study table's key columns to the join key names used by operators."""
    return df.withColumnsRenamed(KEY_RENAMES[table_name])
