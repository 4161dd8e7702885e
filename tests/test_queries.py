"""Compare each query with its reference SQL on edge-case data."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from marketlake.analytics import correlations
from marketlake.queries.index import all_queries
from tests.support import assert_rows_equal, connect_duckdb

QUERIES = all_queries()

# These queries have no exact SQL equivalent, so each is tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_symbols",
    "approx_hot_symbols",
    "approx_price_quantiles",
    "bar_anomaly_scores",
    "messages_split",
    "range_forecast",
    "return_factors",
    "search_decode",
    "symbol_clusters",
    "volume_imputation",
}

SERIES_WINDOW_QUERIES = [
    "bars_quality_audit",
    "capture_sequence_audit",
    "continuous_futures",
    "crossover_backtest",
    "exponential_averages",
    "max_drawdown",
    "request_outcomes",
    "rolling_price_statistics",
    "unexplained_price_jumps",
]

LONG_HISTORY_QUERIES = [
    "backfill_requests",
    "crossover_backtest",
    "daily_master_export",
    "exponential_averages",
    "monthly_manifest",
]


def statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement(name))
        assert result.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "the tables give this query nothing to do"
    assert_rows_equal(result, expected_rows)


@pytest.mark.parametrize("name", SERIES_WINDOW_QUERIES)
def test_block_partitioned_window_queries_match_sql(
    spark, awkward_dir, long_series, name
):
    assert_query_matches_sql(spark, name, awkward_dir)


def test_tiled_watchlist_correlations_match_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(correlations, "SYMBOLS_PER_TILE", 3)
    assert_query_matches_sql(spark, "watchlist_correlations", awkward_dir)


@pytest.mark.parametrize("name", LONG_HISTORY_QUERIES)
def test_queries_match_sql_when_history_exceeds_download_limit(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)
