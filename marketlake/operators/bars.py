"""Deduplicate, resample, limit and count stored price bars."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.intervals import bucket_start, validate_intervals
from marketlake.functions.numbers import finite_or_null
from marketlake.functions.times import day_of, object_key, to_micros, year_and_month
from marketlake.plans.series import Series
from marketlake.schemas import OHLCV_COLUMNS

# Lookback of a single download: about four years of daily bars.
DOWNLOAD_DEPTH = 1500
DEFAULT_PREFIX = "px"


def current_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate by symbol and timestamp, keeping the most recently loaded bar.

    A table without ``bar_id`` is assumed to have no duplicates and is returned unchanged.
    """
    if "bar_id" not in bars.columns:
        return bars
    return bars.groupBy("symbol", "datetime").agg(*last_loaded_aggs())


def deduplicate_daily_bars(bars: DataFrame) -> DataFrame:
    """Keep the latest bar per symbol and ``day``, by ``bar_id`` if present, else by timestamp."""
    if "bar_id" not in bars.columns:
        bars = bars.withColumn("bar_id", to_micros("datetime"))
    return bars.groupBy("symbol", day_of("datetime").alias("day")).agg(
        *last_loaded_aggs()
    )


def last_loaded_aggs() -> list[Column]:
    """Return aggregates that select the OHLCV values of the row with the highest ``bar_id``.

    One ``max_by`` per column keeps the aggregation buffer fixed-size, so Spark uses a hash
    aggregate instead of a sort aggregate.
    """
    # max_by skips rows with a null ordering key, which would leave the bar without prices.
    load_order = F.coalesce("bar_id", F.lit(-(2**63)))
    return [F.max_by(name, load_order).alias(name) for name in OHLCV_COLUMNS]


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices and volumes with null."""
    return bars.withColumns({name: finite_or_null(name) for name in OHLCV_COLUMNS})


def symbol_series(bars: DataFrame) -> Series:
    """Return a time-ordered series per symbol, split into daily blocks if any is too large."""
    return Series(("symbol",), ("datetime",), day_of("datetime")).fitted_to(bars)


def ohlcv_aggs() -> list[Column]:
    """Return aggregates that roll up bars with distinct timestamps into one, ignoring nulls."""

    def time_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("datetime"))

    return [
        F.min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", time_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def with_buckets(bars: DataFrame, interval_codes: list[str]) -> DataFrame:
    """Explode each bar into one row per interval, adding ``interval_code`` and ``bucket`` start."""
    return bars.withColumn(
        "interval_code", F.explode(F.lit(interval_codes))
    ).withColumn("bucket", bucket_start("datetime", F.col("interval_code")))


def resample_bars(bars: DataFrame, intervals: str | Iterable[str]) -> DataFrame:
    """Resample bars to one or more longer intervals; ``n_bars`` counts the bars in each bucket."""
    return (
        with_buckets(
            nullify_non_finite(current_bars(bars)), validate_intervals(intervals)
        )
        .groupBy("symbol", "interval_code", "bucket")
        .agg(*ohlcv_aggs(), F.count("*").alias("n_bars"))
        .withColumnRenamed("bucket", "datetime")
    )


def last_n_bars(bars: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` bars per symbol, ranked by ``recency`` (1 is the latest)."""
    threshold = bars.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        # Up to this threshold, Spark limits each group to n rows before the shuffle.
        recency_window = Window.partitionBy("symbol").orderBy(F.desc("datetime"))
        ranked = current_bars(bars).withColumn(
            "recency", F.row_number().over(recency_window)
        )
    else:
        ranked = symbol_series(bars).reversed().numbered(current_bars(bars), "recency")
    return ranked.filter(F.col("recency") <= n).select(
        "symbol", F.col("recency").cast("int"), "datetime", *OHLCV_COLUMNS
    )


def preview_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` bars by timestamp and symbol, breaking ties on the OHLCV values."""
    return bars.orderBy("datetime", "symbol", *OHLCV_COLUMNS).limit(n)


def bars_count(bars: DataFrame) -> DataFrame:
    """Return each symbol's row count, distinct timestamp and month counts, and time range."""
    timestamp_counts = bars.groupBy("symbol", "datetime").count()
    monthly_counts = timestamp_counts.groupBy(
        "symbol", F.trunc(day_of("datetime"), "month")
    ).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_bars"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )
    return monthly_counts.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bars").alias("n_bars"),
        F.count("*").alias("n_months"),
        F.min("first_datetime").alias("first_datetime"),
        F.max("last_datetime").alias("last_datetime"),
    )


def with_object_key(df: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add the monthly file's ``object_key``, derived from the ``year`` and ``month`` columns."""
    return df.withColumn("object_key", object_key(prefix))


def with_month_key(bars: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add ``year``, ``month`` and the ``object_key`` of the monthly file that a bar belongs to."""
    return with_object_key(bars.withColumns(year_and_month("datetime")), prefix)


def sort_for_monthly_output(bars: DataFrame) -> DataFrame:
    """Sort bars by timestamp and symbol, and add ``year`` and ``month``.

    Bars are range-partitioned by time rather than by month, so a large month spans many tasks.
    """
    sort_keys = ("datetime", "symbol")
    return (
        bars.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(year_and_month("datetime"))
    )


def monthly_manifest(
    bars: DataFrame, prefix: str = DEFAULT_PREFIX, depth: int = DOWNLOAD_DEPTH
) -> DataFrame:
    """Build the manifest of monthly files for publishing each symbol's latest ``depth`` days."""
    # Window partitions are bounded: each symbol has at most one row per calendar day here.
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("day"))
    return (
        bars.select("symbol", day_of("datetime").alias("day"))
        .distinct()
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= depth)
        .withColumns(year_and_month("day"))
        .groupBy("symbol", "year", "month")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .groupBy("year", "month")
        .agg(
            object_key(prefix).alias("object_key"),
            F.sum("days").alias("n_rows"),
            F.count("*").alias("n_symbols"),
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
        )
    )
