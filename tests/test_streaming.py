"""Compare each stream with its batch reference SQL across micro-batches, restarts and replays."""

import random
import uuid
from datetime import timedelta
from pathlib import Path

import pytest
from marketlake.jobs.publish import published_bars_table
from marketlake.queries import streams_sql
from marketlake.sources import steps
from marketlake.sources.tables import read_table
from marketlake.streaming import lake, trades
from marketlake.streaming.replies import ReplyAssembler
from marketlake.streaming.runner import read_stream
from marketlake.streaming.timeouts import TimeoutMonitor
from tests.support import (
    SERIES_COMPLETED_MESSAGE,
    assert_rows_equal,
    at,
    build_bar_message,
    connect_duckdb,
    snapshot_files,
    collect_sorted_rows,
    write_files,
    write_parquet,
)


class LandingZone:
    """Streaming source directories that receive table rows one batch at a time."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output = str(folder / "output")
        self.checkpoint = f"{self.output}/checkpoint"

    def stream(self, table_name: str):
        return read_stream(self.spark, str(self.folder / table_name), table_name)

    def deliver(self, table_name: str, rows: list) -> None:
        write_parquet(
            self.folder / table_name / f"{uuid.uuid4().hex}.parquet", table_name, rows
        )

    def shuffled(self, table_name: str, n_batches: int = 2) -> list[list]:
        rows = collect_sorted_rows(read_table(self.spark, self.data_dir, table_name))
        random.Random(5).shuffle(rows)
        return [rows[batch_index::n_batches] for batch_index in range(n_batches)]

    def feed(self, start, **batches_by_table: list[list]) -> None:
        """Write each batch and run a new query, simulating a crash before the first run commits."""
        for batch_index, batches in enumerate(
            zip(*batches_by_table.values(), strict=True)
        ):
            for table_name, rows in zip(batches_by_table, batches):
                self.deliver(table_name, rows)
            start().awaitTermination()
            if batch_index == 0:
                self.forget_last_commit()

    def forget_last_commit(self) -> None:
        last_commit = max(
            Path(self.checkpoint).glob("commits/[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def expected(self, statement: str) -> list:
        with connect_duckdb(self.data_dir) as connection:
            return connection.sql(statement).fetchall()


@pytest.fixture
def landing(spark, awkward_dir, tmp_path) -> LandingZone:
    return LandingZone(spark, awkward_dir, tmp_path)


def split_into_overlapping_batches(
    rows: list[tuple], timestamp_index: int
) -> list[list]:
    """Return two batches that overlap by up to three seconds, with many replies spanning both."""
    rng = random.Random(6)
    cutoff = at("2024-03-10 07:00:00.5")
    early_mask = [
        row[timestamp_index] + timedelta(seconds=rng.uniform(0, 3)) < cutoff
        for row in rows
    ]
    return [
        [row for row, is_early in zip(rows, early_mask) if is_early == keep_early]
        for keep_early in (True, False)
    ]


def test_quotes(spark, landing):
    quotes = trades.QuoteTable(spark, f"{landing.output}/quotes")
    watchlist = read_table(spark, landing.data_dir, "watchlist")

    def start_query():
        return trades.start_quotes(
            landing.stream("ticks"), watchlist, quotes, landing.checkpoint
        )

    landing.feed(start_query, ticks=landing.shuffled("ticks"))
    assert_rows_equal(quotes.read(), landing.expected(streams_sql.STREAM_QUOTES))

    files_before, (symbol,) = (
        snapshot_files(quotes.path),
        collect_sorted_rows(quotes.read(), "symbol")[0],
    )
    landing.deliver(
        "ticks",
        [
            (-1, tick_symbol, at("2030-01-01"), 9.0)
            for tick_symbol in (symbol, "UNWATCHED")
        ],
    )
    start_query().awaitTermination()
    new_files = [
        f"{quotes.path}/{name}"
        for name in snapshot_files(quotes.path).keys() - files_before.keys()
    ]
    assert files_before.items() < snapshot_files(quotes.path).items()
    assert collect_sorted_rows(spark.read.parquet(*new_files), "symbol") == [(symbol,)]


def test_tick_archive(spark, landing):
    archive = trades.tick_archive_table(spark, f"{landing.output}/ticks")
    landing.feed(
        lambda: trades.start_tick_archive(
            landing.stream("ticks"), archive, landing.checkpoint
        ),
        ticks=landing.shuffled("ticks"),
    )
    assert_rows_equal(
        archive.read().drop(*trades.HOURLY_PARTITION_COLUMNS),
        landing.expected("SELECT DISTINCT * FROM ticks"),
    )


def test_minute_bars(spark, landing):
    archive = trades.tick_archive_table(spark, f"{landing.output}/ticks")
    bars = trades.minute_bars_table(spark, f"{landing.output}/bars")

    def start_query():
        return trades.start_minute_bars(
            landing.stream("ticks"), archive, bars, landing.checkpoint
        )

    landing.feed(start_query, ticks=landing.shuffled("ticks"))
    assert_rows_equal(
        bars.read().drop(*trades.HOURLY_PARTITION_COLUMNS),
        landing.expected(streams_sql.STREAM_MINUTE_BARS),
    )

    # A late tick needs only its hourly partition. Corrupt the others to verify they are not read.
    late_tick = archive.read().first()
    partition_prefix = f"day={late_tick.day}/hour={late_tick.hour}/"
    files_before = snapshot_files(bars.path)
    for name in snapshot_files(archive.path):
        if not name.startswith(partition_prefix):
            Path(archive.path, name).write_text("not Parquet")
    landing.deliver("ticks", [(-1, "LATE", late_tick.datetime, 1.0, 1.0)])
    start_query().awaitTermination()
    rewritten_files = snapshot_files(bars.path).items() ^ files_before.items()
    assert rewritten_files and all(
        name.startswith(partition_prefix) for name, _ in rewritten_files
    )


def test_lake_merge(spark, landing):
    target_table = published_bars_table(spark, f"{landing.output}/lake")

    def start_query():
        return lake.start_lake_merge(
            landing.stream("master_rows"), target_table, landing.checkpoint
        )

    landing.feed(start_query, master_rows=landing.shuffled("master_rows"))
    expected = landing.expected(streams_sql.STREAM_LAKE_MERGE)
    assert_rows_equal(target_table.read(), [row[:-1] for row in expected])
    assert_rows_equal(
        lake.line_order_table(target_table).read().drop("row_id"),
        [row[:4] + row[-1:] for row in expected],
    )
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{target_table.path}/_quarantine/*"), "row_id"
    )
    assert quarantined and len(quarantined) == len(set(quarantined))

    files_before = snapshot_files(target_table.path)
    landing.deliver("master_rows", [(-1, 1, "1999-01-01", "A")])
    start_query().awaitTermination()
    assert files_before.items() < snapshot_files(target_table.path).items()


def test_assembles_replies_spanning_micro_batches(spark, landing):
    assembler = ReplyAssembler(spark, landing.output, lateness=timedelta(seconds=3))
    messages = collect_sorted_rows(read_table(spark, landing.data_dir, "captures"))
    landing.feed(
        lambda: assembler.start(landing.stream("captures")),
        captures=split_into_overlapping_batches(messages, 3),
    )
    assembler.close()
    assert_rows_equal(assembler.bars(), landing.expected(streams_sql.STREAM_BARS))


def test_assembles_replies_from_out_of_order_messages(spark, landing, monkeypatch):
    monkeypatch.setattr(steps, "FOLDERS_PER_MERGE", 3)
    assembler = ReplyAssembler(spark, landing.output)
    batches = landing.shuffled("captures", 4)
    landing.feed(lambda: assembler.start(landing.stream("captures")), captures=batches)
    assert set(collect_sorted_rows(assembler.bars(), "completed")) == {(True,)}
    assembler.close()
    assembler.close()
    assert_rows_equal(assembler.bars(), landing.expected(streams_sql.STREAM_BARS))


def test_reply_is_emitted_once_on_completion_or_timeout(spark, landing):
    assembler = ReplyAssembler(spark, landing.output, lateness=timedelta(0))
    bar_message = build_bar_message("60,1,1,1,1,1")

    def run_batch(*messages: tuple) -> list[tuple]:
        start = at("2024-01-01")
        rows = [
            (request_id, "A", seq, start + timedelta(seconds=offset), body)
            for request_id, seq, offset, body in messages
        ]
        landing.deliver("captures", rows)
        assembler.start(landing.stream("captures")).awaitTermination()
        return collect_sorted_rows(assembler.bars(), "request_id", "completed")

    # These messages are synthetic.
    assert run_batch(
        (1, 0, 0, bar_message),
        (1, 1, 1, SERIES_COMPLETED_MESSAGE),
        (2, 0, 1, bar_message),
    ) == [(1, True)]
    assert run_batch((1, 0, 0, bar_message), (3, 0, 7, bar_message)) == [
        (1, True),
        (2, False),
    ]
    assert run_batch((2, 1, 900, bar_message + SERIES_COMPLETED_MESSAGE)) == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert collect_sorted_rows(assembler.late_rows(), "request_id", "seq") == [
        (1, 0),
        (2, 1),
    ]


def test_request_timeouts(spark, landing):
    monitor = TimeoutMonitor(spark, landing.output, lateness=timedelta(seconds=3))

    def start_query():
        return monitor.start(landing.stream("requests"), landing.stream("captures"))

    landing.feed(
        start_query,
        requests=split_into_overlapping_batches(
            collect_sorted_rows(read_table(spark, landing.data_dir, "requests")), -1
        ),
        captures=split_into_overlapping_batches(
            collect_sorted_rows(read_table(spark, landing.data_dir, "captures")), 3
        ),
    )
    expected = landing.expected(streams_sql.STREAM_REQUEST_TIMEOUTS)
    assert 0 < monitor.verdicts().count() < len(expected)

    landing.deliver("requests", [{"request_id": -1, "requested_at": at("2000-01-01")}])
    start_query().awaitTermination()
    monitor.close()
    assert_rows_equal(monitor.verdicts(), [*expected, (-1, True, 0, None)])


def test_request_timeouts_with_out_of_order_input(spark, landing):
    monitor = TimeoutMonitor(spark, landing.output)

    def start_query():
        return monitor.start(landing.stream("requests"), landing.stream("captures"))

    landing.feed(
        start_query,
        **{name: landing.shuffled(name, 4) for name in ("requests", "captures")},
    )
    expected = landing.expected(streams_sql.STREAM_REQUEST_TIMEOUTS)
    assert_rows_equal(monitor.pending(), expected)

    state_files = snapshot_files(landing.output, "open/**/*")
    monitor.close()
    assert_rows_equal(monitor.verdicts(), expected)
    assert state_files.items() <= snapshot_files(landing.output, "open/**/*").items()
