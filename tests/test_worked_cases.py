"""Small test cases with hand-computed expected results. All feed messages are synthetic."""

from datetime import date, timedelta

import pytest

from marketlake.analytics import correlations
from marketlake.analytics.backtest import crossover_backtest
from marketlake.analytics.indicators import max_drawdown
from marketlake.errors import InvalidInput
from marketlake.jobs.download import EXCHANGE_TIME, download_and_publish
from marketlake.jobs.upserts import load_captured_bars
from marketlake.operators.captures import (
    decode_bars,
    compare_utc_and_exchange_time,
    truncate_at_completion,
)
from marketlake.operators.futures import continuous_futures
from marketlake.operators.quotes import quote_snapshot
from marketlake.operators.requests import resolve_symbols
from marketlake.operators.sessions import filter_by_session
from marketlake.sources.steps import StepTable
from tests.support import (
    SERIES_COMPLETED_MESSAGE,
    assert_rows_equal,
    at,
    build_bar_message,
    snapshot_files,
    collect_sorted_rows,
    table,
)

FIRST_DAY = at("2024-01-01")


@pytest.fixture
def sessions(spark):
    session_hours = [
        ("NY", "America/New_York", 240, 570, 960, 1200),
        ("JP", "Asia/Tokyo", 1260, 1320, 120, 180),
    ]
    return table(spark, "sessions", session_hours)


def day(offset: int):
    return FIRST_DAY + timedelta(offset)


def daily(spark, **closes_by_symbol: list[float]):
    """Build daily bars from each symbol's closing prices, with open = close - 1."""
    rows = [
        (day(offset), symbol, close - 1.0, None, None, float(close))
        for symbol, closes in closes_by_symbol.items()
        for offset, close in enumerate(closes)
    ]
    return table(spark, "bars", [(bar_id, *row) for bar_id, row in enumerate(rows)])


def replies(spark, *requests: tuple[int, str, dict[str, int]]):
    """Build captures with one complete response per (request ID, symbol, closes by UTC time)."""

    def build_body(closes: dict[str, int]) -> str:
        bars = (
            f"{at(time + 'Z').timestamp()},1,1,1,{close},1"
            for time, close in closes.items()
        )
        return build_bar_message(*bars) + SERIES_COMPLETED_MESSAGE

    return table(
        spark,
        "captures",
        [
            (request_id, symbol, 0, FIRST_DAY, build_body(closes))
            for request_id, symbol, closes in requests
        ],
    )


def test_session_bounds_are_half_open_and_may_wrap_past_midnight(spark, sessions):
    times_by_symbol = {
        "NY:A": ["03:59", "04:00", "09:30", "16:00", "20:00"],
        "JP:B": ["21:59", "01:59", "03:00"],
        "ELSEWHERE:C": ["03:00"],
    }
    tick_rows = [
        (symbol, at(f"2024-01-02 {time}"))
        for symbol, times in times_by_symbol.items()
        for time in times
    ]
    ticks_df = table(
        spark, "ticks", [(tick_id, *row) for tick_id, row in enumerate(tick_rows)]
    )
    is_regular_by_tick_id = dict(
        collect_sorted_rows(
            filter_by_session(ticks_df, sessions, extended=True), "tick_id", "regular"
        )
    )
    assert is_regular_by_tick_id == {
        1: False,
        2: True,
        3: False,
        5: False,
        6: True,
        8: True,
    }
    assert collect_sorted_rows(filter_by_session(ticks_df, sessions), "tick_id") == [
        (2,),
        (6,),
        (8,),
    ]


def test_requests_resolve_by_exact_qualified_name(spark, sessions):
    instrument_rows = [
        {"symbol": "NY:A", "exchange": "NY"},
        {"symbol": "NSE:A", "exchange": "NSE"},
    ]
    request_rows = [(1, "A", "NY"), (2, "NY:A", "JP"), (3, "A"), (4, "a", "NY")]
    resolved_df = resolve_symbols(
        table(spark, "requests", request_rows),
        table(spark, "instruments", instrument_rows),
        sessions,
    )
    assert collect_sorted_rows(
        resolved_df, "request_id", "name", "resolved", "zone"
    ) == [
        (1, "NY:A", True, "America/New_York"),
        (2, "NY:A", True, "America/New_York"),
        (3, "NSE:A", True, "UTC"),
        (4, "NY:a", False, None),
    ]


def test_continuous_futures_roll_on_day_after_expiry(spark):
    contract_rows = [
        ("F", "EX:OIL", date(2024, 1, 2)),
        ("G", "EX:OIL", date(2024, 2, 1)),
    ]
    bars_df = daily(spark, F=[10, 11, 12], G=[20, 21, 22])
    continuous_df = continuous_futures(
        bars_df, table(spark, "futures_contracts", contract_rows), (1, 2)
    )
    assert collect_sorted_rows(continuous_df, "symbol", "datetime", "close") == [
        ("EX:OIL1!", day(0), 10),
        ("EX:OIL1!", day(1), 11),
        ("EX:OIL1!", day(2), 22),
        ("EX:OIL2!", day(0), 20),
        ("EX:OIL2!", day(1), 21),
    ]


def test_response_is_truncated_after_first_completion_marker(spark):
    messages = [
        (1, 2, "c"),
        (1, 0, "a"),
        (1, 0, "a"),
        (1, 1, SERIES_COMPLETED_MESSAGE),
        (1, 3, SERIES_COMPLETED_MESSAGE),
        (2, 5, "d"),
    ]
    capture_rows = [
        (request_id, "A", seq, FIRST_DAY, body) for request_id, seq, body in messages
    ]
    truncated_df = truncate_at_completion(table(spark, "captures", capture_rows))
    assert collect_sorted_rows(truncated_df, "request_id", "seq") == [
        (1, 0),
        (1, 1),
        (2, 5),
    ]


def test_exchange_time_across_month_boundary_and_dst_transition(
    spark, sessions, tmp_path
):
    new_york_closes = {
        "2024-11-01 02:00": 1,
        "2024-11-03 05:30": 2,
        "2024-11-03 06:30": 3,
    }
    captures_df = replies(
        spark, (1, "NY:A", new_york_closes), (2, "JP:B", {"2024-10-31 16:00": 4})
    )
    expected_local_times = [
        "2024-10-31 22:00",
        "2024-11-03 01:30",
        "2024-11-03 01:30",
        "2024-11-01 01:00",
    ]

    comparison_df = compare_utc_and_exchange_time(
        decode_bars(captures_df), sessions
    ).orderBy("request_id", "bar_pos")
    assert [row.local_time for row in comparison_df.collect()] == list(
        map(at, expected_local_times)
    )
    assert [row.month_differs for row in comparison_df.collect()] == [
        True,
        False,
        False,
        True,
    ]

    lake = download_and_publish(captures_df, str(tmp_path), EXCHANGE_TIME, sessions)
    expected_rows = [
        (close, at(time), at(time).month)
        for close, time in enumerate(expected_local_times, start=1)
    ]
    assert (
        collect_sorted_rows(lake.read(), "close", "datetime", "month") == expected_rows
    )

    files_before = snapshot_files(tmp_path, "[ml]*/**/*")
    download_and_publish(replies(spark), str(tmp_path), EXCHANGE_TIME, sessions)
    assert snapshot_files(tmp_path, "[ml]*/**/*") == files_before
    with pytest.raises(InvalidInput, match="sessions"):
        download_and_publish(captures_df, str(tmp_path), EXCHANGE_TIME)


def test_max_drawdown_and_recovery_date(spark):
    bars_df = daily(spark, BACK=[10, 8, 20, 10, 15, 20, 18], DOWN=[8, 2, 4], UP=[2, 3])
    assert collect_sorted_rows(max_drawdown(bars_df, table(spark, "splits"))) == [
        ("BACK", 1.8, 0.5, day(2), day(3), day(5)),
        ("DOWN", 0.5, 0.25, day(0), day(1), None),
        ("UP", 1.5, 1.0, None, None, None),
    ]


def test_quote_snapshot_price_fields(spark, sessions):
    tick_rows = [
        (1, "NY:A", at("2024-01-02 15:59"), 80.0, 1.0),
        (2, "NY:A", at("2024-01-02 17:00"), 999.0, 1.0),
        (3, "NY:A", at("2024-01-03 10:00"), 90.0, 5.0),
        (4, "NY:A", at("2024-01-03 10:00"), 100.0, 7.0),
        (5, "NY:A", at("2024-01-03 16:00"), 150.0, 1.0),
    ]
    quote_df = quote_snapshot(
        table(spark, "ticks", tick_rows * 2), table(spark, "instruments"), sessions
    )
    fields = ("lp", "lp_time", "volume", "ch", "chp", "rtc", "rchp", "current_session")
    assert collect_sorted_rows(quote_df, *fields) == [
        (100, at("2024-01-03 10:00"), 12, 20, 25, 150, 50, "post")
    ]


def test_backtest_enters_and_exits_at_next_open_after_signal(spark):
    bars_df = daily(spark, A=[4, 6, 9, 7, 5, 8, 11])
    trades_df = crossover_backtest(bars_df, table(spark, "splits"), fast=1, slow=2)
    assert_rows_equal(
        trades_df,
        [("A", day(2), 8, day(4), 4, 2, 0.5), ("A", day(6), 10, None, None, 1, 1.1)],
    )


def test_identical_watchlists_are_deduplicated_before_correlation(spark):
    watchlist_df = table(
        spark,
        "watchlist",
        [(watchlist_id, symbol) for watchlist_id in range(1000) for symbol in "AB"],
    )
    bars_df = daily(spark, A=[2, 3, 5], B=[2, 3, 5])
    assert correlations._deduplicate_watchlists(watchlist_df).count() == 2
    assert_rows_equal(
        correlations.watchlist_correlations(watchlist_df, bars_df, 3),
        [("A", "B", 1000, 3, 1.0)],
    )


def test_load_rewrites_only_affected_symbols_and_is_idempotent_after_crash(
    spark, tmp_path, monkeypatch
):
    requests_df = table(
        spark,
        "requests",
        [
            {"request_id": request_id, "requested_at": day(request_id)}
            for request_id in range(4)
        ],
    )
    bar_time = "2024-01-01 00:00"
    output_dir = str(tmp_path)
    load_captured_bars(
        requests_df,
        replies(spark, (2, "A", {bar_time: 2}), (3, "B", {bar_time: 3})),
        output_dir,
    )
    files_before = snapshot_files(tmp_path / "bars")
    older_captures_df = replies(spark, (1, "A", {bar_time: 1}))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StepTable, "append", lambda *_: 1 / 0)
        load_captured_bars(requests_df, older_captures_df, output_dir)
    merged_df = load_captured_bars(requests_df, older_captures_df, output_dir)
    assert collect_sorted_rows(merged_df, "symbol", "close", "n_versions") == [
        ("A", 2, 2),
        ("B", 3, 1),
    ]
    assert len(files_before.items() & snapshot_files(tmp_path / "bars").items()) == 1
