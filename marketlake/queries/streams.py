"""Queries that run a streaming job over a stored table until all available input is processed.

Input files are not ordered by time, and results do not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.catalog.database import scratch_database
from marketlake.jobs.publish import published_bars_table
from marketlake.plans.workspace import new_scratch_path
from marketlake.sources.tables import read_table, table_path
from marketlake.streaming import lake, trades
from marketlake.streaming.replies import ReplyAssembler
from marketlake.streaming.runner import read_stream
from marketlake.streaming.timeouts import TimeoutMonitor

FILES_PER_BATCH = 5000


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each request's bars once its response completes or is idle for five seconds."""
    assembler = ReplyAssembler(spark, new_scratch_path(spark, "replies"))
    assembler.start(_read_table_stream(spark, data_dir, "captures")).awaitTermination()
    assembler.close()
    return assembler.bars()


def stream_request_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request received a response within five seconds."""
    monitor = TimeoutMonitor(spark, new_scratch_path(spark, "timeouts"))
    requests, captures = (
        _read_table_stream(spark, data_dir, name) for name in ("requests", "captures")
    )
    monitor.start(requests, captures).awaitTermination()
    monitor.close()
    return monitor.verdicts()


def stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each subscribed symbol."""
    scratch_dir = new_scratch_path(spark, "quotes")
    quotes = trades.QuoteTable(spark, f"{scratch_dir}/quotes")
    ticks = _read_table_stream(spark, data_dir, "ticks")
    watchlist = read_table(spark, data_dir, "watchlist")
    trades.start_quotes(
        ticks, watchlist, quotes, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return quotes.read()


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated ticks in daily partitions and summarize them by symbol and day."""
    scratch_dir = new_scratch_path(spark, "archive")
    archive = trades.tick_archive_table(spark, f"{scratch_dir}/ticks")
    ticks = _read_table_stream(spark, data_dir, "ticks")
    trades.start_tick_archive(
        ticks, archive, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return trades.summarize_archive(archive)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into one-minute bars, updating them as late ticks arrive."""
    scratch_dir = new_scratch_path(spark, "minute-bars")
    archive = trades.tick_archive_table(spark, f"{scratch_dir}/ticks")
    bars = trades.minute_bars_table(spark, f"{scratch_dir}/bars")
    ticks = _read_table_stream(spark, data_dir, "ticks")
    trades.start_minute_bars(
        ticks, archive, bars, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return bars.read().drop(*trades.HOURLY_PARTITION_COLUMNS)


def stream_lake_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert master rows into the monthly lake as they arrive and return the merged bars."""
    scratch_dir = new_scratch_path(spark, "merged-lake")
    lake_table = published_bars_table(spark, f"{scratch_dir}/lake")
    master_rows = _read_table_stream(spark, data_dir, "master_rows")
    lake.start_lake_merge(
        master_rows, lake_table, f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    lineage = lake.line_order_table(lake_table).read().drop("row_id")
    return lake_table.read().join(lineage, ["year", "month", "datetime", "symbol"])


def stream_lake_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register tables and partitions as files arrive and return per-partition statistics."""
    database = scratch_database(spark)
    files = _read_table_stream(spark, data_dir, "lake_files")
    lake.start_lake_discovery(
        files, database, f"{database.store}/checkpoint"
    ).awaitTermination()
    return lake.partition_statistics(database)


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table, FILES_PER_BATCH)
