"""Technical indicators over each symbol's full split-adjusted history."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.operators.bars import symbol_series
from marketlake.operators.splits import adjusted_closes
from marketlake.plans.series import RunningAggregate

# Weights within a chunk of a series can reach e**200, well below the overflow limit of a double.
_MAX_LOG_WEIGHT = 200
# A weight below e**-746 underflows to zero as a double.
_UNDERFLOW_LOG_WEIGHT = 746


def rolling_price_statistics(
    bars: DataFrame,
    splits: DataFrame,
    sma_lengths: Sequence[int] = (20, 50),
    volatility_length: int = 20,
) -> DataFrame:
    """Compute returns, moving averages and log-return volatility; null until a window is full."""

    def rolling_agg(
        length: int, agg_func: Callable, value: Column, window: WindowSpec
    ) -> Column:
        is_full = F.lag(value, length - 1).over(window).isNotNull()
        return F.when(is_full, agg_func(value).over(window.rowsBetween(1 - length, 0)))

    def with_statistics(df: DataFrame, window: WindowSpec) -> DataFrame:
        price = F.col("adj_close")
        log_return = F.col("log_return")
        sma_columns = {
            f"sma_{n}": rolling_agg(n, F.avg, price, window) for n in sma_lengths
        }
        volatility = rolling_agg(volatility_length, F.stddev_samp, log_return, window)
        return (
            df.withColumn(
                "gross_return", F.try_divide(price, F.lag(price).over(window))
            )
            .withColumn("log_return", F.log("gross_return"))
            .withColumns({**sma_columns, f"volatility_{volatility_length}": volatility})
            .drop("log_return")
        )

    lookback = max([*sma_lengths, volatility_length])
    return symbol_series(bars).trailing(
        adjusted_closes(bars, splits), lookback, with_statistics
    )


def exponential_averages(
    bars: DataFrame, splits: DataFrame, spans: Sequence[int] = (12, 26, 200)
) -> DataFrame:
    """Compute exponential moving averages (EMAs), seeded with each symbol's first close.

    With decay ``d``, the EMA after ``k`` steps is ``d**k * (seed + sum((1-d) * x[i] / d**i))``,
    so it can be computed as a running sum. Each series is split into chunks short enough to keep
    the weights finite. A chunk is seeded with the final partial EMAs of the preceding chunks, each
    decayed by its distance, looking back until the decay underflows to zero.
    """
    if not spans or min(spans) < 2:
        raise InvalidInput(f"spans must be at least 2; got {list(spans)}")
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}
    length = int(_MAX_LOG_WEIGHT / -math.log(min(decays.values())))
    lookback = (
        math.ceil(_UNDERFLOW_LOG_WEIGHT / (-math.log(max(decays.values())) * length))
        + 1
    )

    price = F.col("adj_close")
    step = F.col("step")
    chunk_index = F.col("piece")
    numbered = symbol_series(bars).running(
        adjusted_closes(bars, splits),
        position=RunningAggregate(F.sum, F.lit(1)),
        lowest=RunningAggregate(F.min, price),
        highest=RunningAggregate(F.max, price),
    )
    offset = F.col("position") - 1
    terms = numbered.withColumns(
        {"piece": F.floor(offset / length), "step": offset % length + 1}
    ).withColumns(
        {
            name: F.when(offset == 0, 1.0).otherwise(1 - decay)
            * price
            / F.pow(decay, step)
            for name, decay in decays.items()
        }
    )

    lookback_window = (
        Window.partitionBy("symbol").orderBy("piece").rowsBetween(-lookback, -1)
    )

    def seed(name: str, chunk_decay: float) -> Column:
        partial_emas = F.collect_list(name).over(lookback_window)
        return F.aggregate(
            partial_emas, F.lit(0.0), lambda acc, x: acc * chunk_decay + x
        )

    chunk_seeds = (
        terms.groupBy("symbol", "piece")
        .agg(
            *[
                (F.sum(name) * decay**length).alias(name)
                for name, decay in decays.items()
            ]
        )
        .select(
            "symbol",
            "piece",
            *[
                seed(name, decay**length).alias(f"start_{name}")
                for name, decay in decays.items()
            ],
        )
        .filter(chunk_index > 0)
    )

    running_window = Window.partitionBy("symbol", "piece").orderBy("step")

    def ema(name: str, decay: float) -> Column:
        total = F.coalesce(f"start_{name}", F.lit(0.0)) + F.sum(name).over(
            running_window
        )
        # An EMA lies within the price range, so clamping only removes floating-point error.
        return F.least(
            F.greatest(total * F.pow(decay, step), "lowest"), "highest"
        ).alias(name)

    return terms.join(chunk_seeds, ["symbol", "piece"], "left").select(
        "symbol",
        "datetime",
        price,
        *[ema(name, decay) for name, decay in decays.items()],
    )


def max_drawdown(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute each symbol's total return, maximum drawdown and recovery time.

    Bars are grouped into drawdown periods by the latest preceding bar at the running peak. A period
    ends with the first bar that regains that peak, so it includes its recovery bar.
    """
    price = F.col("adj_close")
    time = F.col("datetime")
    with_peaks = symbol_series(bars).running(
        adjusted_closes(bars, splits),
        peak=RunningAggregate(F.max, F.struct(price, time), before=True),
        first_peak=RunningAggregate(
            F.min, F.struct((-price).alias("height"), time), before=True
        ),
    )
    ratio_to_peak = F.try_divide(price, F.greatest(price, "peak.adj_close"))
    drawdown_periods = with_peaks.groupBy(
        "symbol", F.col("peak.datetime").alias("spell")
    ).agg(
        F.min(F.struct(ratio_to_peak.alias("ratio"), time)).alias("trough"),
        F.min("first_peak.datetime").alias("peak_datetime"),
        F.min(F.when(price >= F.col("peak.adj_close"), time)).alias(
            "recovery_datetime"
        ),
        F.min(F.struct(time, price)).alias("opening"),
        F.max(F.struct(time, price)).alias("closing"),
    )
    has_drawdown = F.col("worst.trough.ratio") < 1
    return (
        drawdown_periods.groupBy("symbol")
        .agg(
            F.try_divide(F.max("closing").adj_close, F.min("opening").adj_close).alias(
                "total"
            ),
            F.min(F.struct("trough", "peak_datetime", "recovery_datetime")).alias(
                "worst"
            ),
        )
        .select(
            "symbol",
            F.col("total").alias("gross_return"),
            F.col("worst.trough.ratio").alias("trough_ratio"),
            F.when(has_drawdown, F.col("worst.peak_datetime")).alias("peak_datetime"),
            F.when(has_drawdown, F.col("worst.trough.datetime")).alias(
                "trough_datetime"
            ),
            F.when(has_drawdown, F.col("worst.recovery_datetime")).alias(
                "recovery_datetime"
            ),
        )
    )
