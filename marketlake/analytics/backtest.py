"""Backtest a trading strategy on each symbol's full split-adjusted history."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions.numbers import is_positive
from marketlake.operators.bars import current_bars, symbol_series
from marketlake.operators.splits import adjust_for_splits
from marketlake.plans.series import RunningAggregate

# The fast SMA must exceed the slow SMA by this factor, so rounding error never opens a trade.
TOLERANCE_FACTOR = 1.000000001


def crossover_backtest(
    bars: DataFrame, splits: DataFrame, fast: int = 20, slow: int = 50
) -> DataFrame:
    """Backtest a simple moving average (SMA) crossover strategy and return one row per trade.

    The strategy is long while the ``fast`` SMA of the close is above the ``slow`` SMA. A signal is
    only known at a bar's close, so entries and exits execute at the next bar's open. An open trade
    has no exit and is marked to its last close. Transaction costs are not modeled.
    """
    if not 0 < fast < slow:
        raise InvalidInput(
            f"the fast mean must be shorter than the slow one; got {fast}, {slow}"
        )

    def with_position(df: DataFrame, window: WindowSpec) -> DataFrame:
        def sma(length: int) -> Column:
            return F.avg("close").over(window.rowsBetween(1 - length, 0))

        is_full = F.lag("close", slow - 1).over(window).isNotNull()
        signals = df.withColumn(
            "signal", is_full & (sma(fast) > TOLERANCE_FACTOR * sma(slow))
        )
        is_held, was_held = (
            F.lag("signal", offset, False).over(window) for offset in (1, 2)
        )
        return signals.withColumns({"held": is_held, "was_held": was_held})

    valid_bars = current_bars(bars).filter(is_positive("open") & is_positive("close"))
    prices = adjust_for_splits(valid_bars, splits).select(
        "symbol", "datetime", "open", "close"
    )
    series = symbol_series(bars)
    is_held = F.col("held")
    time = F.col("datetime")
    trade_bars = series.trailing(prices, slow + 1, with_position).filter(
        "held OR was_held"
    )
    entry_time = RunningAggregate(F.max, F.when(~F.col("was_held"), time))
    final_price = F.max_by(
        F.when(is_held, F.col("close")).otherwise(F.col("open")), time
    )
    return (
        series.running(trade_bars, entry_datetime=entry_time)
        .groupBy("symbol", "entry_datetime")
        .agg(
            F.min_by("open", time).alias("entry_price"),
            F.max(F.when(~is_held, time)).alias("exit_datetime"),
            F.max(F.when(~is_held, F.col("open"))).alias("exit_price"),
            F.count_if(is_held).alias("n_bars"),
            F.try_divide(final_price, F.min_by("open", time)).alias("gross_return"),
        )
    )
