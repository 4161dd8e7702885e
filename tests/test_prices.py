"""Tests for resampling, split adjustment, futures, history requests and derived tables."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions.intervals import INTERVALS
from marketlake.jobs import restatement, upserts
from marketlake.jobs.download import export_daily_master
from marketlake.jobs.history import process_history_requests
from marketlake.operators import bars, splits, ticks
from marketlake.operators import history as history_module
from marketlake.operators.history import history
from marketlake.schemas import BAR_COLUMNS
from marketlake.session import settings
from marketlake.sources.tables import read_table, read_tables
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    snapshot_files,
    sum_plan_metric,
    collect_sorted_rows,
    table,
)

MONDAY = at("2024-01-01 09:30")


def daily(spark, closes_by_symbol: dict[str, list[float]]):
    rows = [
        (MONDAY + timedelta(day), symbol, close, close, close, close, 10.0)
        for symbol, closes in closes_by_symbol.items()
        for day, close in enumerate(closes)
    ]
    return table(spark, "bars", [(bar_id, *row) for bar_id, row in enumerate(rows)])


def test_daily_bars_from_hourly_bars_match_daily_bars_from_ticks(spark, awkward_dir):
    trades = read_table(spark, awkward_dir, "ticks")
    from_hourly = bars.resample_bars(ticks.ticks_resample(trades, "1H"), "1D")
    assert_rows_equal(
        from_hourly.drop("n_bars"), ticks.ticks_resample(trades, "1D").drop("n_ticks")
    )
    with pytest.raises(InvalidInput):
        ticks.ticks_resample(trades, "2D")


def test_resample_deduplicates_ticks_and_handles_nulls_at_every_interval(spark):
    later = MONDAY + timedelta(40)
    duplicates = [(1, "A", MONDAY, 5.0, 2.0)] * 3
    redelivered = [(2, "A", MONDAY, 6.0, 3.0), (2, "A", later, 6.0, 3.0)]
    without_id = [(None, "B", MONDAY, 7.0, 4.0), (None, "B", later, 7.0, 4.0)]
    incomplete = [
        (1, None, MONDAY, 8.0, NAN),
        (3, "C", None, 9.0, 1.0),
        (4, "D", MONDAY, NAN, 1.0),
    ]
    trades = table(spark, "ticks", duplicates + redelivered + without_id + incomplete)

    grouped = ticks.ticks_resample(trades, INTERVALS).groupBy("interval_code", "symbol")
    expected = [("A", 2, 5), ("B", 1, 4), ("C", 1, 1), (None, 1, 0)]
    assert_rows_equal(
        grouped.sum("n_ticks", "volume"),
        [(code, *row) for code in INTERVALS for row in expected],
    )
    assert ticks.ticks_resample(table(spark, "ticks"), INTERVALS).isEmpty()


def test_split_factor_fallback_matches_range_join(spark, awkward_dir, monkeypatch):
    bars_df, splits_df = read_tables(spark, awkward_dir, "bars", "splits")
    range_join_df = splits.with_split_factor(bars_df, splits_df)
    monkeypatch.setattr(splits, "MAX_SPLITS_FOR_RANGE_JOIN", 0)
    assert_rows_equal(splits.with_split_factor(bars_df, splits_df), range_join_df)


def test_history_request_requires_only_id_and_symbol(spark):
    requests_df = table(spark, "request_id bigint, symbol string", [(1, "A")])
    result = history(
        requests_df, daily(spark, {"NSE:A": [float(day) for day in range(12)]})
    )
    assert collect_sorted_rows(result, "close") == [(day,) for day in range(2, 12)]


def test_every_request_returns_bars_or_a_failure_reason(spark, tmp_path):
    request_rows = [
        (1, "A", "EX", "1W", 5),
        (2, "OIL", "EX", "1D", 3, "1"),
        (3, "A", "EX", "1d"),
        (4, "OIL", "EX", "1D", 3, "front"),
        (5, "OIL", "EX", "1D", 3, "0"),
        (6, "A", "EX", "1D", 0),
        (7, "UNKNOWN", "EX"),
    ]
    expiries = [
        ("EX:OILF", "EX:OIL", date(2024, 1, 2)),
        ("EX:OILG", "EX:OIL", date(2024, 2, 1)),
    ]
    result = process_history_requests(
        table(spark, "requests", request_rows),
        str(tmp_path),
        bars=daily(
            spark, {"EX:A": [8.0, 5.0], "EX:OILF": [1.0] * 3, "EX:OILG": [2.0] * 3}
        ),
        splits=table(
            spark,
            "splits",
            [(symbol, at("2024-01-02"), 2.0) for symbol in ("EX:A", "EX:OILF")],
        ),
        contracts=table(spark, "futures_contracts", expiries),
    )
    assert collect_sorted_rows(
        result.bars, "request_id", "datetime", "symbol", "open", "close", "volume"
    ) == [
        (1, at("2024-01-01"), "EX:A", 4, 5, 30),
        (2, at("2024-01-01"), "EX:OIL1!", 1, 1, 10),
        (2, at("2024-01-02"), "EX:OIL1!", 1, 1, 10),
        (2, at("2024-01-03"), "EX:OIL1!", 2, 2, 10),
    ]
    assert dict(collect_sorted_rows(result.unanswered, "request_id", "reason")) == {
        3: "interval",
        4: "contract",
        5: "contract",
        6: "bar_count",
        7: "no_bars",
    }


def test_history_from_minute_bars_matches_history_from_ticks(spark, awkward_dir):
    requests_df, trades, sessions = read_tables(
        spark, awkward_dir, "requests", "ticks", "sessions"
    )
    from_trades = collect_sorted_rows(
        history(requests_df, ticks=trades, sessions=sessions)
    )
    assert from_trades
    assert_rows_equal(
        history(requests_df, minutes=ticks.minute_bars(trades), sessions=sessions),
        from_trades,
    )


def test_bar_limit_applies_per_request_for_the_same_series(spark):
    request_rows = [
        (request_id, "EX:A", None, None, request_id % 70 + 1)
        for request_id in range(3000)
    ]
    bars_df = daily(spark, {"EX:A": [float(day) for day in range(66)]})
    result = history(table(spark, "requests", request_rows), bars_df)
    expected = [
        (request_id, min(n_bars, 66), max(66 - n_bars, 0))
        for request_id, *_, n_bars in request_rows
    ]
    assert_rows_equal(
        result.groupBy("request_id").agg(F.count("*"), F.min("close")), expected
    )


def test_futures_symbol_formats_resolve_to_the_same_series(spark):
    request_rows = [
        (1, "N50", "EX", "1D", 2, "1"),
        (2, "N501!", "EX", "1D", 2),
        (3, "EX:N501!", "X", "1D", 2),
    ]
    contracts = table(
        spark, "futures_contracts", [("EX:N50F", "EX:N50", date(2024, 2, 1))]
    )
    bars_df = daily(spark, {"EX:N50F": [1.0, 2.0, 3.0]})
    result = history(
        table(spark, "requests", request_rows), bars_df, contracts=contracts
    )
    expected = [
        (request_id, "EX:N501!", close) for request_id in (1, 2, 3) for close in (2, 3)
    ]
    assert collect_sorted_rows(result, "request_id", "symbol", "close") == expected


def test_short_lookback_filters_old_ticks_at_the_scan(spark, monkeypatch):
    times = [
        MONDAY + timedelta(day, minutes=minute)
        for day in range(30)
        for minute in (0, 1, 2)
    ]
    trades = table(
        spark, "ticks", [(i, "EX:A", time, float(i)) for i, time in enumerate(times)]
    )
    input_counts = []
    original_fn = history_module._traded_pieces
    monkeypatch.setattr(
        history_module,
        "_traded_pieces",
        lambda df, *tables: input_counts.append(df.count()) or original_fn(df, *tables),
    )
    result = history(
        table(spark, "requests", [(1, "EX:A", None, "1", 4)]), ticks=trades
    )
    assert collect_sorted_rows(result, "close") == [(86,), (87,), (88,), (89,)]
    assert input_counts == [6]


def test_export_reports_bars_per_symbol_and_skips_empty_input(spark, tmp_path):
    paths = (f"{tmp_path}/master", f"{tmp_path}/reports")
    no_splits = table(spark, "splits")
    assert export_daily_master(table(spark, "bars"), no_splits, *paths).n_bars == 0
    assert not (tmp_path / "master").exists()

    bars_df = daily(spark, {"A": [1.0, 2.0, 3.0], "B": [4.0]})
    report = export_daily_master(bars_df, no_splits, *paths, depth=2)
    assert collect_sorted_rows(report.details) == [("A", 2), ("B", 1)]
    assert [bar.close for bar in report.preview] == [4, 2, 3]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    daily_table = upserts.daily_table(spark, str(tmp_path))
    upserts.store_daily_bars(daily(spark, {"A": [1.0] * 32}), daily_table)
    january_files = snapshot_files(tmp_path, "*/month=1/*")
    trades = table(
        spark, "ticks", [(day, "A", at(f"2024-02-0{day} 10:00"), 7.0) for day in (1, 2)]
    )

    upserts.refresh_daily_bars(trades, table(spark, "sessions"), daily_table)
    assert collect_sorted_rows(
        daily_table.read().filter("month = 2"), "day", "close", "action"
    ) == [
        (date(2024, 2, 1), 7, "replaced"),
        (date(2024, 2, 2), 7, "inserted"),
    ]
    rows_before = collect_sorted_rows(daily_table.read().drop("action"))
    upserts.refresh_daily_bars(trades, table(spark, "sessions"), daily_table)
    assert collect_sorted_rows(daily_table.read().drop("action")) == rows_before
    assert january_files and snapshot_files(tmp_path, "*/month=1/*") == january_files


def test_restatement_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    bars_df = daily(spark, {"A": [9.0, 9.0, 3.0, 1.0], "B": [5.0]})
    old_split = ("A", at("2024-01-02"), 3.0)
    new_split = ("A", at("2024-01-04"), 0.1)
    splits_df = table(spark, "splits", [old_split, new_split])
    adjusted = restatement.adjusted_table(spark, str(tmp_path))
    restatement.store_adjusted_bars(
        bars_df, table(spark, "splits", [old_split]), adjusted
    )

    assert restatement.restate(splits_df, adjusted) == 3
    recomputed = splits.adjust_for_splits(bars_df, splits_df)
    assert collect_sorted_rows(adjusted.read(), *BAR_COLUMNS) == collect_sorted_rows(
        recomputed, *BAR_COLUMNS
    )

    files_before = snapshot_files(tmp_path)
    assert restatement.restate(splits_df, adjusted) == 0
    assert snapshot_files(tmp_path) == files_before


def test_one_new_split_reads_and_rewrites_one_bucket(spark, tmp_path):
    adjusted = restatement.adjusted_table(spark, str(tmp_path))
    bars_df = daily(spark, {f"S{i}": [4.0, 2.0] for i in range(40)})
    restatement.store_adjusted_bars(bars_df, table(spark, "splits"), adjusted)
    (target_bucket,) = adjusted.read().filter("symbol = 'S0'").select("bucket").first()
    other_files = [
        path
        for path in tmp_path.glob("bucket=*/part-*")
        if path.parent.name != f"bucket={target_bucket}"
    ]
    for path in other_files:
        path.write_text("not Parquet")

    assert (
        restatement.restate(
            table(spark, "splits", [("S0", at("2024-01-02"), 2.0)]), adjusted
        )
        == 1
    )
    assert collect_sorted_rows(
        adjusted.read([(target_bucket,)]).filter("symbol = 'S0'"), "close"
    ) == [(2,), (2,)]
    assert other_files and all(
        path.read_text() == "not Parquet" for path in other_files
    )


def test_restated_bar_scan_skips_most_unchanged_rows(spark, tmp_path):
    adjusted = restatement.adjusted_table(spark, str(tmp_path))
    symbols = [f"S{i:03}" for i in range(200)]
    bars_df = daily(spark, dict.fromkeys(symbols, [4.0] * 10))
    splits_df = table(
        spark, "splits", [(symbol, at("2024-02-01"), 2.0) for symbol in symbols[::10]]
    )
    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        restatement.store_adjusted_bars(
            bars_df, table(spark, "splits"), adjusted, buckets=1
        )
        assert restatement.restate(splits_df, adjusted) == 200

    restated = adjusted.read().filter(F.isnotnull("previous_factor"))
    assert (
        200
        == restated.count()
        <= sum_plan_metric(restated, "Scan", "numOutputRows")
        <= 300
    )


def test_restatement_handles_duplicates_nulls_and_empty_input(spark, tmp_path):
    adjusted = restatement.adjusted_table(spark, str(tmp_path))
    bar_rows = [(1, MONDAY, "A", 8.0)] * 2 + [
        (2, None, "A", 6.0),
        (3, MONDAY, None, 4.0),
    ]
    bar_rows += [(None, MONDAY, "B", NAN), (4, MONDAY, "C", 2.0)]
    split_rows = [
        (symbol, at("2024-02-01"), 2.0) for symbol in ("A", "A", "B", None)
    ] + [("C", None, 2.0)]
    restatement.store_adjusted_bars(
        table(spark, "bars"), table(spark, "splits"), adjusted
    )
    assert restatement.restate(table(spark, "splits", split_rows), adjusted) == 0

    restatement.store_adjusted_bars(
        table(spark, "bars", bar_rows), table(spark, "splits"), adjusted
    )
    assert restatement.restate(table(spark, "splits", split_rows), adjusted) == 2
    restated = [("A", MONDAY, 4, 1), ("B", MONDAY, NAN, 1)]
    unchanged = [("A", None, 6, None), (None, MONDAY, 4, None), ("C", MONDAY, 2, None)]
    actual = collect_sorted_rows(
        adjusted.read(), "symbol", "datetime", "open", "previous_factor"
    )
    assert_rows_equal(actual, restated + unchanged)


def test_month_sort_orders_all_bars_by_time_and_symbol(spark, awkward_dir):
    sorted_rows = bars.sort_for_monthly_output(
        read_table(spark, awkward_dir, "bars")
    ).collect()
    keys = [(row.year, row.month, row.datetime, row.symbol) for row in sorted_rows]
    assert keys == sorted(keys)
