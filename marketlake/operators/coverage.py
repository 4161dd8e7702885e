"""Detect missing trading days in each symbol's stored history and plan backfills.

An exchange's trading days are the dates on which any of its symbols has a bar. Every window
partition here has at most one row per calendar day, regardless of the symbol's or exchange's size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import finite_or_null, is_positive
from marketlake.functions.symbols import extract_exchange
from marketlake.functions.times import day_of
from marketlake.operators.bars import DOWNLOAD_DEPTH, deduplicate_daily_bars


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """List each exchange's trading days with the previous and next one; ``age`` 1 is the latest."""
    recency_window = Window.partitionBy("exchange").orderBy(F.desc("day"))
    days = bars.select(
        extract_exchange("symbol").alias("exchange"), day_of("datetime").alias("day")
    )
    return days.distinct().withColumns(
        {
            "age": F.row_number().over(recency_window),
            "day_before": F.lead("day").over(recency_window),
            "day_after": F.lag("day").over(recency_window),
        }
    )


def find_bar_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each symbol's first and last date."""
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    return (
        _join_calendar(_distinct_symbol_days(bars), build_trading_calendar(bars))
        .select(
            "symbol",
            F.col("day_after").alias("first_missing"),
            F.lead("day_before").over(symbol_window).alias("last_missing"),
            (F.col("age") - F.lead("age").over(symbol_window) - 1)
            .cast("bigint")
            .alias("n_days"),
        )
        .filter("n_days > 0")
    )


def backfill_requests(
    instruments: DataFrame, bars: DataFrame, depth: int = DOWNLOAD_DEPTH
) -> DataFrame:
    """Build minimal daily requests to backfill each tradable instrument's latest ``depth`` days.

    ``reason`` is "new" if the instrument has no bars, "holes" if its history has gaps, and
    "stale" otherwise.
    """
    age = F.col("age")
    coverage = (
        _join_calendar(_distinct_symbol_days(bars), build_trading_calendar(bars))
        .groupBy("symbol")
        .agg(
            F.min(age).alias("newest"),
            F.array_except(
                F.sequence(F.lit(1), F.least(F.max(age), F.lit(depth))),
                F.collect_list(F.when(age <= depth, age)),
            ).alias("missing"),
        )
        .select(
            "symbol",
            "newest",
            F.array_max("missing").alias("oldest_missing"),
            F.size("missing").cast("bigint").alias("n_missing"),
        )
    )
    is_new = F.isnull("newest")
    has_gaps = F.col("oldest_missing") > F.col("newest")
    return (
        instruments.filter("is_tradable")
        .join(coverage, "symbol", "left")
        .filter(is_new | (F.col("n_missing") > 0))
        .select(
            "symbol",
            F.when(is_new, "new")
            .when(has_gaps, "holes")
            .otherwise("stale")
            .alias("reason"),
            F.coalesce("oldest_missing", F.lit(depth)).alias("n_bars"),
            "n_missing",
        )
    )


def bars_calendar_fill(bars: DataFrame) -> DataFrame:
    """Return a row per trading day in each symbol's date range, forward-filling the close."""
    calendar = build_trading_calendar(bars).select("exchange", "day", "age")
    next_age = F.lead("age").over(Window.partitionBy("symbol").orderBy("day"))
    is_filled = F.col("source_day") < F.col("day")
    return (
        _join_calendar(
            deduplicate_daily_bars(bars).filter(is_positive("close")), calendar
        )
        .withColumn("stands_until", F.coalesce(next_age + 1, "age"))
        .withColumn("age", F.explode(F.sequence("stands_until", "age")))
        .withColumnRenamed("day", "source_day")
        .join(calendar, ["exchange", "age"])
        .select(
            "symbol",
            "day",
            "close",
            F.when(is_filled, 0.0).otherwise(finite_or_null("volume")).alias("volume"),
            "source_day",
            is_filled.alias("filled"),
        )
    )


def _distinct_symbol_days(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", day_of("datetime").alias("day")).distinct()


def _join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    return df.withColumn("exchange", extract_exchange("symbol")).join(
        calendar, ["exchange", "day"]
    )
