"""Read a study table as a stream and apply each micro-batch to a store exactly once."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formwide.scale.scratch import discarding_scratch
from formwide.sources.store import Store, Transaction
from formwide.sources.tables import SCHEMAS, conform_to_schema, rename_key_columns

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the declared schema of ``table_name``.

    Files must appear atomically: write them elsewhere and then move them in.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def rename_response_keys(stream: DataFrame) -> DataFrame:
    """Conform a stream to the ``form_responses`` schema and rename its keys to the names used by operators."""
    return rename_key_columns(
        conform_to_schema(stream, "form_responses"), "form_responses"
    )


def start_store_stream(
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger: str | None,
) -> StreamingQuery:
    """Apply micro-batches to the store in ``folder``, every ``trigger`` (e.g. ``"1 minute"``) or until caught up."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, folder)
        if batch_id <= store.last_batch:
            # Already committed, but Spark only saves streaming state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with discarding_scratch(batch_df.sparkSession), store.update(batch_id) as txn:
            apply_batch(txn, batch_df)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger)
        if trigger
        else writer.trigger(availableNow=True)
    )
    return _start_query(stream.sparkSession, triggered_writer)


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the RocksDB state store unless a provider is set. Spark's default keeps state on heap."""
    with _start_lock:
        if spark.conf.get(_STATE_PROVIDER_SETTING, None):
            return writer.start()
        spark.conf.set(_STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_PROVIDER_SETTING)
