"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import isfinite

import pytest
from pyspark.sql import functions as F

from marketlake.analytics import sketches
from marketlake.sources.tables import read_table
from tests.support import connect_duckdb


@pytest.fixture(scope="module")
def ticks(spark, awkward_dir):
    """Return edge-case ticks plus a day with far more symbols and prices than any sketch retains."""
    high_cardinality_df = spark.range(60_000).selectExpr(
        "id + 1000000 AS tick_id",
        "CASE WHEN id % 3 = 0 THEN 'EX:HOT' WHEN id % 300 < 5 THEN 'EX:WARM' "
        "WHEN id % 300 < 8 THEN 'EX:MILD' ELSE concat('EX:', id) END AS symbol",
        "TIMESTAMP_NTZ '2025-01-01 10:00:00' AS datetime",
        "cast(pmod(hash(id), 100000) AS double) AS price",
        "1d AS size",
    )
    return read_table(spark, awkward_dir, "ticks").union(high_cardinality_df)


def compute_rank_error(
    sorted_values: list[float], value: float, quantile: float
) -> float:
    """Return the distance from the quantile's target rank to the nearest rank of ``value``."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, "the estimate is not one of the values"
    return max(
        min_rank - quantile * len(sorted_values),
        quantile * len(sorted_values) - max_rank,
        0,
    )


def test_price_quantiles_are_within_rank_error_bound(ticks):
    prices = defaultdict(list)
    for row in ticks.distinct().collect():
        if row.price is not None and isfinite(row.price):
            prices[row.symbol].append(row.price)
    result = sketches.approx_price_quantiles(ticks).collect()
    assert {row.symbol: row.n_ticks for row in result} == {
        k: len(v) for k, v in prices.items()
    }
    for row in result:
        for name, quantile in sketches.PRICE_QUANTILES.items():
            assert (
                compute_rank_error(sorted(prices[row.symbol]), row[name], quantile)
                <= row.n_ticks / 500 + 1
            )


def test_hot_symbols_include_all_heavy_hitters_within_error_bounds(ticks):
    exact_counts = Counter(
        map(tuple, ticks.select(F.to_date("datetime"), "symbol").collect())
    )
    daily_counts = Counter(day for day, _ in exact_counts.elements())
    estimates = {
        (row.day, row.symbol): row
        for row in sketches.approx_hot_symbols(ticks).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * daily_counts[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.day_rows == daily_counts[row.day]
        assert exact_counts[key] >= 0.008 * row.day_rows
        assert abs(row.approx_rows - exact_counts[key]) <= 0.002 * row.day_rows


def test_active_symbol_counts_are_within_five_percent_for_every_period(ticks):
    bars = ticks.select("symbol", "datetime").replace("NOCOLON", "")
    symbols_by_group = defaultdict(list)
    for symbol, time in bars.collect():
        for period in (f"{time:%Y-%m-%d}", f"{time:%Y-%m}", f"{time:%Y}", "all"):
            symbols_by_group[symbol.partition(":")[0], period].append(symbol)
    result = sketches.approx_active_symbols(
        sketches.daily_symbol_sketches(bars)
    ).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        key: len(symbols) for key, symbols in symbols_by_group.items()
    }
    for row in result:
        exact_count = len(set(symbols_by_group[row[:2]]))
        assert abs(row.approx_symbols - exact_count) <= 0.05 * exact_count
