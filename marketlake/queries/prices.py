"""Queries that transform stored bars and ticks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.intervals import INTERVALS, MONTH, WEEK
from marketlake.functions.times import time_literal
from marketlake.jobs import restatement, upserts
from marketlake.operators import bars, futures, sessions, splits, ticks
from marketlake.plans.workspace import new_scratch_path
from marketlake.schemas import OHLCV_COLUMNS
from marketlake.sources.tables import read_table, read_tables

# Splits effective before this time are treated as already applied.
LAST_RESTATEMENT = datetime(2024, 8, 15)


def ticks_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks into bars at all thirteen intervals."""
    return ticks.ticks_resample(read_table(spark, data_dir, "ticks"), INTERVALS)


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored daily bars into weekly and monthly bars."""
    return bars.resample_bars(read_table(spark, data_dir, "bars"), (WEEK, MONTH))


def session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ticks in each exchange's extended session, with a regular-hours flag."""
    ticks_df, sessions_df = read_tables(spark, data_dir, "ticks", "sessions")
    return ticks.deduplicate_ticks(
        sessions.filter_by_session(ticks_df, sessions_df, extended=True)
    )


def split_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the full bar history for splits."""
    return splits.adjust_for_splits(*read_tables(spark, data_dir, "bars", "splits"))


def split_restatement(
    spark: SparkSession, data_dir: str, applied_before: datetime = LAST_RESTATEMENT
) -> DataFrame:
    """Build a table adjusted for earlier splits, apply newer ones, and return the restated bars."""
    bars_df, splits_df = read_tables(spark, data_dir, "bars", "splits")
    table = restatement.adjusted_table(spark, new_scratch_path(spark, "adjusted-bars"))
    applied_splits_df = splits_df.filter(
        F.col("effective") < time_literal(applied_before)
    )
    restatement.store_adjusted_bars(bars_df, applied_splits_df, table)
    restatement.restate(splits_df, table)
    factor_cols = F.col("previous_factor").alias("old_factor"), F.col("factor").alias(
        "new_factor"
    )
    restated_df = table.read().filter(F.isnotnull("previous_factor"))
    return restated_df.select("symbol", "datetime", *factor_cols, *OHLCV_COLUMNS)


def daily_bars_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily bars built from regular-hours ticks into the stored daily history."""
    bars_df, ticks_df, sessions_df = read_tables(
        spark, data_dir, "bars", "ticks", "sessions"
    )
    table = upserts.daily_table(spark, new_scratch_path(spark, "daily-bars"))
    upserts.store_daily_bars(bars_df, table)
    upserts.refresh_daily_bars(ticks_df, sessions_df, table)
    return table.read().drop("year", "month")


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first, second and third continuous contract series for each futures root."""
    bars_df, contracts_df = read_tables(spark, data_dir, "bars", "futures_contracts")
    return futures.continuous_futures(bars_df, contracts_df, (1, 2, 3))


def futures_roll_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roll dates of each front-month series and the price gap at each roll."""
    return futures.futures_roll_calendar(
        *read_tables(spark, data_dir, "futures_contracts", "bars")
    )


def last_n_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten bars for each symbol."""
    return bars.last_n_bars(read_table(spark, data_dir, "bars"))


def bars_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count and time range for each symbol."""
    return bars.bars_count(read_table(spark, data_dir, "bars"))


def bars_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five current bars, ordered by timestamp and symbol."""
    return bars.preview_bars(bars.current_bars(read_table(spark, data_dir, "bars")))
