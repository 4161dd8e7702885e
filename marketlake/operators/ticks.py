"""Clean trade ticks and aggregate them into OHLCV bars."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.intervals import (
    CALENDAR,
    INTRADAY,
    INTRADAY_MINUTES,
    MINUTE,
    validate_intervals,
)
from marketlake.functions.numbers import finite_or_zero, is_finite
from marketlake.functions.times import day_of, floor_minutes, minute_of_day
from marketlake.operators.bars import with_buckets
from marketlake.plans.bounds import task_count
from marketlake.schemas import OHLCV_COLUMNS


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Remove duplicate trades. Rows with the same ``tick_id`` are assumed to be identical."""
    # Including symbol in the keys leaves only numeric values to aggregate, which avoids a sort.
    return ticks.dropDuplicates(["tick_id", "symbol"])


def priced_ticks(ticks: DataFrame, has_copies: bool = True) -> DataFrame:
    """Return unique trades with a finite price, replacing null or non-finite sizes with zero."""
    valid_ticks = ticks.filter(is_finite("price"))
    unique_ticks = deduplicate_ticks(valid_ticks) if has_copies else valid_ticks
    return unique_ticks.withColumn("size", finite_or_zero("size"))


def trade() -> Column:
    """Return a struct of timestamp, tick ID and price, whose maximum is the latest trade."""
    return F.struct("datetime", "tick_id", "price")


def tick_bar_aggregates() -> list[Column]:
    """Return the aggregates that compute an OHLCV bar and ``n_ticks`` from :func:`priced_ticks`."""
    return [
        F.min(trade()).price.alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade()).price.alias("close"),
        F.sum("size").alias("volume"),
        F.count("*").alias("n_ticks"),
    ]


def minute_bars(ticks: DataFrame, has_copies: bool = True) -> DataFrame:
    """Aggregate trades into one bar per symbol and minute.

    Pass ``has_copies=False`` for already deduplicated input to avoid a shuffle.
    """
    return (
        priced_ticks(ticks, has_copies)
        .groupBy("symbol", floor_minutes("datetime", 1).alias("minute"))
        .agg(*tick_bar_aggregates())
        .withColumnRenamed("minute", "datetime")
    )


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate trades into one bar per symbol and ``day``."""
    return (
        priced_ticks(ticks)
        .groupBy("symbol", day_of("datetime").alias("day"))
        .agg(*tick_bar_aggregates())
    )


def ticks_resample(ticks: DataFrame, intervals: str | Iterable[str]) -> DataFrame:
    """Resample ticks into bars at each of the given intervals.

    Trades are aggregated once into minute bars. That leaves at most 1,440 rows per symbol and day,
    so all minute and hour intervals can share one additional shuffle by symbol and day.
    """
    codes = validate_intervals(intervals)
    minute_df = minute_bars(ticks)
    n_partitions = task_count(ticks.sparkSession)
    day = day_of("datetime")
    partitioned_df = minute_df.repartition(n_partitions, "symbol", day).withColumn(
        "day", day
    )

    resampled_dfs = []
    if MINUTE in codes:
        resampled_dfs.append(
            partitioned_df.drop("day").withColumn("interval_code", F.lit(MINUTE))
        )
    if intraday_codes := [
        code for code in codes if code in INTRADAY and code != MINUTE
    ]:
        resampled_dfs.append(_resample_intraday(partitioned_df, intraday_codes))
    if calendar_codes := [code for code in codes if code in CALENDAR]:
        resampled_dfs.append(_resample_daily_and_above(partitioned_df, calendar_codes))
    return reduce(DataFrame.unionByName, resampled_dfs).select(
        "symbol", "interval_code", "datetime", *OHLCV_COLUMNS, "n_ticks"
    )


def _rollup_aggregates(order_col: str) -> list[Column]:
    return [
        F.min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order_col).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_ticks").alias("n_ticks"),
    ]


def _resample_intraday(minute_df: DataFrame, codes: list[str]) -> DataFrame:
    """Roll up minute bars on small integer keys, adding interval codes and timestamps afterward."""
    bucket_widths = F.lit([INTRADAY_MINUTES[code] for code in codes])
    bucket_start = F.timestamp_add(
        "MINUTE", "opening", F.col("day").cast("timestamp_ntz")
    )
    return (
        minute_df.withColumn("minute", minute_of_day("datetime"))
        .select("*", F.posexplode(bucket_widths).alias("which", "width"))
        .groupBy(
            "symbol", "day", "which", F.expr("minute - minute % width").alias("opening")
        )
        .agg(*_rollup_aggregates("minute"))
        .withColumns(
            {"interval_code": F.get(F.lit(codes), "which"), "datetime": bucket_start}
        )
        .drop("day", "which", "opening")
    )


def _resample_daily_and_above(minute_df: DataFrame, codes: list[str]) -> DataFrame:
    first_minute = F.min("datetime").alias("datetime")
    daily_df = minute_df.groupBy("symbol", "day").agg(
        first_minute, *_rollup_aggregates("datetime")
    )
    # Each symbol has one row per calendar day here; shuffle these once instead of per interval.
    return (
        with_buckets(daily_df.repartition("symbol"), codes)
        .groupBy("symbol", "interval_code", "bucket")
        .agg(*_rollup_aggregates("datetime"))
        .withColumnRenamed("bucket", "datetime")
    )
