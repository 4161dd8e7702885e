"""Rule-based data quality checks for stored bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.operators.bars import (
    current_bars,
    last_loaded_aggs,
    nullify_non_finite,
    symbol_series,
)
from marketlake.operators.splits import usable_splits
from marketlake.plans.series import RunningAggregate
from marketlake.schemas import PRICE_COLUMNS


def bars_quality_audit(bars: DataFrame) -> DataFrame:
    """Count each symbol's incomplete or invalid current bars, and rows superseded by reloads.

    ``zero_volume_tail`` counts zero-volume bars after the last positive volume. This detects
    downloads in which one bad value caused all subsequent volumes to be set to zero.
    """
    latest_bars = bars.groupBy("symbol", "datetime").agg(
        *last_loaded_aggs(), F.count("*").alias("loads")
    )
    volume = F.col("volume")
    reversed_series = symbol_series(bars).reversed()
    flagged_bars = reversed_series.running(
        nullify_non_finite(latest_bars),
        traded_since=RunningAggregate(F.max, (volume > 0).eqNullSafe(True)),
    )
    has_all_prices = F.isnotnull(sum(F.signum(name) for name in PRICE_COLUMNS))
    min_price = F.least(*PRICE_COLUMNS)
    max_price = F.greatest(*PRICE_COLUMNS)
    is_out_of_range = (F.col("high") < max_price) | (F.col("low") > min_price)
    n_trailing_zeros = F.count_if((volume == 0) & ~F.col("traded_since"))
    return flagged_bars.groupBy("symbol").agg(
        F.count("*").alias("n_bars"),
        (F.sum("loads") - F.count("*")).alias("n_superseded"),
        F.count_if(~has_all_prices).alias("n_missing_price"),
        F.count_if(min_price <= 0).alias("n_nonpositive_price"),
        F.count_if(has_all_prices & (min_price > 0) & is_out_of_range).alias(
            "n_bad_range"
        ),
        F.count_if(volume.isNull() | (volume < 0)).alias("n_bad_volume"),
        F.when(F.bool_or("traded_since"), n_trailing_zeros).alias("zero_volume_tail"),
    )


def compute_close_to_close_returns(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute the split-adjusted ratio of each positive close to the previous one.

    Splits and bars are unioned and ordered by time. A bar and the splits leading up to it then
    share the same previous bar, so grouping by it multiplies only the intervening split ratios.
    """
    closes = (
        current_bars(bars)
        .filter(is_positive("close"))
        .select("symbol", "datetime", "close")
    )
    split_events = usable_splits(splits).withColumnRenamed("effective", "datetime")
    bar_time = F.when(F.isnotnull("close"), F.col("datetime"))
    bar = F.when(F.isnotnull("close"), F.struct("datetime", "close"))
    # Splits have a null close, so they sort before a bar with the same timestamp.
    ordered_series = symbol_series(bars).ordered_by("datetime", "close", "ratio")
    return (
        ordered_series.running(
            closes.unionByName(split_events, allowMissingColumns=True),
            previous=RunningAggregate(F.max, bar, before=True),
        )
        .groupBy(
            "symbol",
            F.col("previous.datetime").alias("previous_datetime"),
            F.col("previous.close").alias("previous_close"),
        )
        .agg(
            F.max(bar_time).alias("datetime"),
            F.max("close").alias("close"),
            F.coalesce(F.product("ratio"), F.lit(1.0)).alias("split_ratio"),
        )
        .dropna(subset=["datetime", "previous_datetime"])
        .select(
            "symbol",
            "datetime",
            "previous_datetime",
            "previous_close",
            "close",
            "split_ratio",
        )
        .withColumn(
            "jump", F.col("close") * F.col("split_ratio") / F.col("previous_close")
        )
    )


def unexplained_price_jumps(
    bars: DataFrame, splits: DataFrame, max_ratio: float = 1.4, min_ratio: float = 0.7
) -> DataFrame:
    """Return price moves outside the thresholds, which suggest an unreported split or bad price."""
    return compute_close_to_close_returns(bars, splits).filter(
        (F.col("jump") > max_ratio) | (F.col("jump") < min_ratio)
    )
