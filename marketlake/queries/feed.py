"""Queries over the feed's captured messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.symbols import extract_exchange
from marketlake.jobs.download import (
    EXCHANGE_TIME,
    download_and_publish,
    download_history,
)
from marketlake.jobs.upserts import load_captured_bars
from marketlake.operators import captures, feed_health, frames
from marketlake.operators.sessions import with_zone
from marketlake.plans.workspace import new_scratch_path
from marketlake.sources.master_csv import read_exported_bars
from marketlake.sources.tables import read_table, read_tables


def history_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all responses into the master CSV, and read it back."""
    output_dir = new_scratch_path(spark, "download")
    messages = read_table(spark, data_dir, "captures")
    download_history(messages, f"{output_dir}/master", f"{output_dir}/reports")
    return read_exported_bars(spark, f"{output_dir}/master")


def exchange_time_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download bars in exchange local time, publish them by local month, and read the lake back."""
    messages, sessions = read_tables(spark, data_dir, "captures", "sessions")
    output_dir = new_scratch_path(spark, "download")
    return download_and_publish(messages, output_dir, EXCHANGE_TIME, sessions).read()


def capture_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's messages up to and including its completion marker."""
    return captures.truncate_at_completion(read_table(spark, data_dir, "captures"))


def messages_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into frames, each with its method and parameters."""
    return frames.messages_split(read_table(spark, data_dir, "captures"))


def bars_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw bars in each response's first block, leaving missing values null."""
    return captures.decode_bars(read_table(spark, data_dir, "captures"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing bar values, and zero volumes from a response's first incomplete bar on."""
    return captures.fill_missing(bars_decode(spark, data_dir))


def fill_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill only the missing values, and add the :func:`fill_missing` volume for comparison."""
    return captures.fill_missing_cells(bars_decode(spark, data_dir))


def epoch_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded bars, including prices, with epochs converted to exchange local time."""
    sessions = read_table(spark, data_dir, "sessions")
    bars_with_zone = with_zone(
        bars_decode(spark, data_dir), sessions, extract_exchange("symbol")
    )
    return captures.epoch_to_local(bars_with_zone, F.col("zone"))


def bars_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded bars in the stored bar schema and exchange local time, ready to load."""
    return captures.select_bar_columns(epoch_to_local(spark, data_dir))


def bars_exchange_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decoded bar's UTC and exchange local time, flagging month mismatches."""
    sessions = read_table(spark, data_dir, "sessions")
    return captures.compare_utc_and_exchange_time(
        bars_decode(spark, data_dir), sessions
    )


def empty_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that produced no bars, with the reason."""
    return captures.find_empty_requests(
        *read_tables(spark, data_dir, "requests", "captures")
    )


def captured_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping downloads into one table, keeping the latest version of each bar."""
    requests, messages = read_tables(spark, data_dir, "requests", "captures")
    return load_captured_bars(
        requests, messages, new_scratch_path(spark, "captured-bars")
    )


def quote_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial quote updates into the latest quote for each symbol."""
    return frames.merge_quote_updates(read_table(spark, data_dir, "captures"))


def capture_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit responses for completion and duplicate, missing, out-of-order or delayed messages."""
    return feed_health.capture_sequence_audit(read_table(spark, data_dir, "captures"))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, incomplete and unanswered requests per day and exchange, with latencies."""
    return feed_health.request_outcomes(
        *read_tables(spark, data_dir, "requests", "captures")
    )
