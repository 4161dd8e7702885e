"""Tests for correlations between watchlist symbols with different history lengths."""

from datetime import timedelta
from statistics import correlation

import pytest

from marketlake.analytics.correlations import watchlist_correlations
from marketlake.session import settings
from tests.support import assert_rows_equal, at, sum_plan_metric, table


def move(symbol: str | None, day: int) -> float:
    return (
        1.0
        if symbol == "FLAT"
        else 1.0 + (day + 2) ** 2 * sum(map(ord, symbol or "?")) % 97
    )


def create_daily_bars(spark, days_by_symbol: dict):
    rows = [
        (at("2020-01-01") + timedelta(day), symbol, 1.0, None, None, move(symbol, day))
        for symbol, days in days_by_symbol.items()
        for day in days
    ]
    return table(spark, "bars", [(bar_id, *row) for bar_id, row in enumerate(rows)])


@pytest.mark.parametrize("popular", ["A", "Z"])
def test_long_history_is_not_shuffled_once_per_pair(spark, popular):
    n_days = 2000
    paired_symbols = [f"P{i}" for i in range(100)]
    bars_df = create_daily_bars(
        spark, {popular: range(n_days)} | dict.fromkeys(paired_symbols, range(3))
    )
    watchlist_rows = [
        (subscriber, symbol)
        for subscriber, paired_symbol in enumerate(paired_symbols)
        for symbol in (popular, paired_symbol)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = watchlist_correlations(
            table(spark, "watchlist", watchlist_rows), bars_df, 3
        )
        assert (
            sum_plan_metric(result_df, "Exchange", "dataSize")
            < 8 * n_days * len(paired_symbols) / 4
        )
        assert result_df.count() == len(paired_symbols)


def test_pairs_use_all_overlapping_days_regardless_of_history_length(spark):
    days_by_symbol = {
        "A": range(10),
        "B": [2, 3, 7],
        "C": [2, 3, 7],
        "D": [0, 4, 9, 20, 21, 22],
        "FLAT": [20, 21, 22],
        None: range(10),
    }
    bars_df = create_daily_bars(spark, days_by_symbol)
    watchlist_rows = [
        (subscriber, symbol)
        for subscriber in (1, 1, None)
        for symbol in (*days_by_symbol, "UNKNOWN")
    ]
    watchlist_df = table(spark, "watchlist", [*watchlist_rows, (2, "B"), (2, "A")])

    def build_expected_row(a: str, b: str, n_subscribers: int) -> tuple:
        common_days = set(days_by_symbol[a]) & set(days_by_symbol[b])
        gross_returns = (
            [move(symbol, day) for day in common_days] for symbol in (a, b)
        )
        return (
            a,
            b,
            n_subscribers,
            len(common_days),
            None if b == "FLAT" else correlation(*gross_returns),
        )

    # The null subscriber has the same watchlist as subscriber 1 and also counts as a subscriber.
    pairs = [
        ("A", "B", 3),
        ("A", "C", 2),
        ("A", "D", 2),
        ("B", "C", 2),
        ("D", "FLAT", 2),
    ]
    result_df = watchlist_correlations(watchlist_df, bars_df.union(bars_df), 3)
    assert_rows_equal(result_df, [build_expected_row(*pair) for pair in pairs])
    assert watchlist_correlations(table(spark, "watchlist"), bars_df, 3).isEmpty()
    assert watchlist_correlations(watchlist_df, table(spark, "bars"), 3).isEmpty()
