"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlake.schemas import TABLE_SCHEMAS
from marketlake.session import is_local, settings
from marketlake.sources import storage


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with the schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not storage.is_file(spark, path):
        return reader.parquet(storage.escape_glob(path))
    # The file source requires a directory or glob, so use a glob that matches only this file.
    folder, _, name = storage.escape_glob(storage.qualify_path(spark, path)).rpartition(
        "/"
    )
    return reader.parquet(f"{folder}/{{{name}}}")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query. Without a ``trigger_interval``, it processes the available input and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # State partitions are never coalesced at runtime, so avoid creating hundreds in local mode.
    cores = str(spark.sparkContext.defaultParallelism)
    with settings(
        spark, {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}
    ):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def start_batches(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``sink`` with adaptive execution enabled."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            sink(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, checkpoint, trigger_interval)
