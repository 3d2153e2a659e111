"""Load dumps into typed tables and quarantine invalid rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.operators.totals import control_totals
from formwide.scale.threads import map_concurrently
from formwide.sources.dumps import parse_dump
from formwide.sources.store import Store, Table
from formwide.sources.tables import SCHEMAS, table_schema

# Per table, maps each rejection reason to the SQL predicate that rejects a successfully parsed row.
REJECTION_RULES = {
    "patients": {"no_subject_id": "idsubj IS NULL"},
    "forms": {
        "no_patient": "patient_id IS NULL",
        "no_form_type": "form_type_id IS NULL",
    },
    "form_responses": {
        "no_form": "form_id IS NULL",
        "no_input_or_name": "form_part_elem_input_id IS NULL AND var_name IS NULL",
    },
}

QUARANTINE = Table(
    "quarantine", "line string, reason string, digest string", keys=("digest",)
)


def get_target_table(name: str) -> Table:
    """Return the target table for a study table's dumps, keyed on its first column (usually the id)."""
    return Table(name, SCHEMAS[name], keys=(table_schema(name).names[0],))


def read_loaded_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read all rows loaded so far for a study table. The result can be used in a study's ``frames``."""
    return Store(spark, f"{output}/{name}").read(get_target_table(name))


def load_dump(lines: DataFrame, name: str, output: str) -> DataFrame:
    """Append a dump's new rows to ``<output>/<name>``, and malformed or invalid lines to a quarantine table there.

    Rows are identified by key, so reloading a dump is idempotent. Returns one row with the dump's line counts
    and the control totals of the stored table.
    """
    store = Store(lines.sparkSession, f"{output}/{name}")
    table = get_target_table(name)
    rules = {"no_id": f"{table.keys[0]} IS NULL", **REJECTION_RULES.get(name, {})}
    reason = F.coalesce(
        "fault",
        *(
            F.when(F.expr(predicate), rule_name)
            for rule_name, predicate in rules.items()
        ),
    )
    with store.update() as update:
        parsed = update.cache(
            parse_dump(lines.groupBy("line").count(), name).withColumn("reason", reason)
        )
        n_read, n_distinct, n_rejected = parsed.agg(
            F.sum("count"), F.count("*"), F.count("reason")
        ).first()
        update.append_new(
            table, parsed.where(F.isnull("reason")).select(*table_schema(name).names)
        )
        update.append_new(
            QUARANTINE,
            parsed.select("line", "reason", F.md5("line").alias("digest")).dropna(),
        )
    line_counts = {
        "n_read": n_read or 0,
        "n_repeats": (n_read or 0) - n_distinct,
        "n_rejected": n_rejected,
    }
    return control_totals(store.read(table), name).select(
        "table_name",
        *(
            F.lit(count).cast("bigint").alias(column)
            for column, count in line_counts.items()
        ),
        F.col("n_rows").alias("n_stored"),
        "n_nulls",
        "n_chars",
    )


def load_dumps(
    spark: SparkSession, dumps: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Run :func:`load_dump` concurrently for each table in ``dumps``, which maps table names to dump lines."""
    reports = map_concurrently(
        spark, lambda name: load_dump(dumps[name], name, output), dumps
    )
    return reduce(DataFrame.unionByName, reports)
