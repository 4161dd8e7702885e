"""Data quality and completeness queries for the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import coverage, quality
from marketlake.sources.tables import read_table, read_tables


def bars_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, zero-filled and invalid bars for each symbol."""
    return quality.bars_quality_audit(read_table(spark, data_dir, "bars"))


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps that remain after split adjustment."""
    return quality.unexplained_price_jumps(
        *read_tables(spark, data_dir, "bars", "splits")
    )


def bars_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing from each symbol's history."""
    return coverage.find_bar_gaps(read_table(spark, data_dir, "bars"))


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the smallest daily-bar request needed to backfill each tradable instrument."""
    return coverage.backfill_requests(
        *read_tables(spark, data_dir, "instruments", "bars")
    )


def bars_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each symbol to its exchange's trading calendar and forward-fill missing closes."""
    return coverage.bars_calendar_fill(read_table(spark, data_dir, "bars"))
