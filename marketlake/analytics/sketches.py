"""Approximate aggregates using fixed-size sketches, which merge across tasks regardless of skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.analytics.market import period_labels
from marketlake.functions.symbols import extract_exchange
from marketlake.functions.times import day_of
from marketlake.operators.ticks import priced_ticks

PRICE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2**14 registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION = 14
# Tracking this many symbols keeps each count's error within 0.1% of the daily row count.
TRACKED_SYMBOLS = 4096


def approx_price_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate each symbol's p01, p50 and p99 trade price; every estimate is an observed price."""
    quantiles = F.percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        priced_ticks(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_ticks"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ],
        )
    )


def daily_symbol_sketches(bars: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of symbols per exchange and day."""
    return bars.groupBy(
        extract_exchange("symbol").alias("exchange"), day_of("datetime").alias("day")
    ).agg(
        F.count("*").alias("n_rows"),
        # Hash the symbols first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("symbol"), HLL_PRECISION).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge daily sketches into row and distinct symbol counts per exchange and ``group_cols``."""
    return sketches.groupBy("exchange", *group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_symbols"),
    )


def approx_active_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols per exchange for each day, month and year, and overall."""
    periods = F.array(F.col("day").cast("string"), *period_labels("day"))
    return merge_sketches(sketches.withColumn("period", F.explode(periods)), "period")


def approx_hot_symbols(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: symbols with at least ``min_share`` of a day's rows.

    The result may also include symbols slightly below the threshold.
    """
    cutoff = 0.9 * min_share
    top_symbols = F.call_function(
        "approx_top_k",
        F.col("symbol"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(TRACKED_SYMBOLS),
    )
    return (
        ticks.groupBy(day_of("datetime").alias("day"))
        .agg(top_symbols.alias("frequent"), F.count("*").alias("day_rows"))
        .select("day", F.inline("frequent").alias("symbol", "approx_rows"), "day_rows")
        .filter(F.col("approx_rows") >= F.col("day_rows") * cutoff)
    )
