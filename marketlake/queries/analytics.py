"""Queries that compute statistics and estimates from stored prices."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import backtest, correlations, indicators, market, sketches
from marketlake.plans.workspace import new_scratch_path
from marketlake.sources.tables import read_table, read_tables, write_table


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility on split-adjusted closes."""
    return indicators.rolling_price_statistics(
        *read_tables(spark, data_dir, "bars", "splits")
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages over each symbol's full split-adjusted history."""
    return indicators.exponential_averages(
        *read_tables(spark, data_dir, "bars", "splits")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's total return, maximum drawdown and recovery timestamp."""
    return indicators.max_drawdown(*read_tables(spark, data_dir, "bars", "splits"))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only 20/50-day moving average crossover, listing trades and their returns."""
    return backtest.crossover_backtest(*read_tables(spark, data_dir, "bars", "splits"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per exchange and day."""
    return market.top_movers(read_table(spark, data_dir, "bars"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bar and symbol counts and turnover per exchange and type by month, year and total."""
    return market.turnover_rollup(*read_tables(spark, data_dir, "bars", "instruments"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's intraday volume distribution in 30-minute buckets."""
    return market.intraday_volume_profile(read_table(spark, data_dir, "ticks"))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns between symbols that share a watchlist."""
    return correlations.watchlist_correlations(
        *read_tables(spark, data_dir, "watchlist", "bars")
    )


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of correlated watchlist symbols."""
    return correlations.find_correlated_groups(
        *read_tables(spark, data_dir, "watchlist", "bars")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper trade price quantiles per symbol to detect outlier ticks."""
    return sketches.approx_price_quantiles(read_table(spark, data_dir, "ticks"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per exchange and day, and estimate distinct symbols for every period."""
    daily_sketches = sketches.daily_symbol_sketches(read_table(spark, data_dir, "bars"))
    return sketches.approx_active_symbols(
        write_table(daily_sketches, new_scratch_path(spark, "symbol-sketches"))
    )


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: symbols that account for at least 1% of a day's ticks."""
    return sketches.approx_hot_symbols(read_table(spark, data_dir, "ticks"))
