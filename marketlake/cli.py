"""Command-line interface: ``python -m marketlake COMMAND``, or ``spark-submit __main__.py``."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketlake.catalog.crawler import crawl
from marketlake.catalog.database import DEFAULT_TABLE_PREFIX, LakeDatabase
from marketlake.errors import MarketLakeError
from marketlake.jobs import daily_feed, download, lake, publish, restatement, upserts
from marketlake.jobs.history import process_history_requests
from marketlake.jobs.instruments import upsert_instruments
from marketlake.jobs.resume import ResumablePublish
from marketlake.operators.bars import DEFAULT_PREFIX, DOWNLOAD_DEPTH
from marketlake.operators.sessions import DEFAULT_ZONE
from marketlake.queries.index import all_queries
from marketlake.session import build_session
from marketlake.sources.lake_files import Lake
from marketlake.sources.master_csv import read_master_csv
from marketlake.sources.tables import read_parquet, write_table
from marketlake.streaming import trades
from marketlake.streaming.lake import (
    start_folder_discovery,
    start_lake_merge,
    watch_master_files,
)
from marketlake.streaming.replies import ReplyAssembler
from marketlake.streaming.runner import read_stream
from marketlake.streaming.timeouts import TimeoutMonitor

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlake").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(f"marketlake {args.command}"), args)
    except MarketLakeError as error:
        print(f"marketlake {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _download(spark: SparkSession, args: Namespace) -> None:
    """Decode captured replies into the master CSV."""
    captures, sessions = _read_tables(spark, args, "captures", "sessions")
    download.download_history(captures, args.output, args.reports, args.zone, sessions)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export each symbol's latest split-adjusted bars as the master CSV."""
    bars, splits = _read_tables(spark, args, "bars", "splits")
    download.export_daily_master(bars, splits, args.output, args.reports, args.n_bars)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """List the faulty fields of a master CSV and quarantine its unpublishable lines."""
    master_rows = _read_master(spark, args, numbered=True)
    errors = publish.validate_master(master_rows, args.reports, args.strict)
    errors.groupBy("field", "problem", "fatal").count().show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a master CSV as monthly files, replacing whole months or merging into them."""
    job = publish.monthly_merge if args.merge else publish.monthly_publish
    df = _read_master(spark, args, numbered=args.merge)
    job(
        df,
        args.root,
        prefix=args.prefix,
        strict=args.strict,
        run=args.run,
        format=args.format,
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Publish only the months whose files do not yet match the master CSV."""
    ResumablePublish(_read_master(spark, args), args.root).attempt(args.max_months)


def _publish_named(spark: SparkSession, args: Namespace) -> None:
    """Publish a master CSV as YYYY/PREFIX_YYYY_MM.csv files."""
    publish.publish_named_files(
        _read_master(spark, args), args.root, prefix=args.prefix
    )


def _publish_years(spark: SparkSession, args: Namespace) -> None:
    """Publish a master CSV to a new root of year folders, with large months in several files."""
    publish.publish_year_folders(
        _read_master(spark, args), args.root, prefix=args.prefix
    )


def _crawl(spark: SparkSession, args: Namespace) -> None:
    """Register or update one catalog table for a root, or for each root in a folder."""
    report = crawl(
        LakeDatabase(spark, args.database, args.store, args.prefix), args.lake
    )
    report.column_changes().show(_MAX_DISPLAY_ROWS, truncate=False)
    for table, column, name in report.renamed().collect():
        print(
            f"SQL knows {table if column is None else f'{column!r} of {table}'} as {name}"
        )
    print(
        f"{report.misfits.count()} files do not fit their table; see {args.store}/misfit_files"
    )


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Download, publish, register and verify the daily requests."""
    requests, captures, sessions = _read_tables(
        spark, args, "requests", "captures", "sessions"
    )
    database = LakeDatabase(spark, args.database, f"{args.folder}/catalog", args.prefix)
    zone_kwargs = {"zone": args.zone, "sessions": sessions}
    daily_feed.DailyFeed(requests, captures, args.folder, database, **zone_kwargs).run(
        args.stage
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of history requests from stored bars and trades."""
    requests, bars, ticks, sessions, splits, contracts = _read_tables(
        spark,
        args,
        "requests",
        "bars",
        "ticks",
        "sessions",
        "splits",
        "futures_contracts",
    )
    source_tables = {
        "bars": bars,
        "ticks": ticks,
        "sessions": sessions,
        "splits": splits,
    }
    result = process_history_requests(
        requests, args.output, contracts=contracts, **source_tables
    )
    result.unanswered.groupBy("reason").count().show()


def _scan(spark: SparkSession, args: Namespace) -> None:
    """Read a lake, or a time range of it, into one Parquet table."""
    write_table(lake.scan_lake(spark, args.lake, args.start, args.end), args.output)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check every object of a lake."""
    write_table(lake.audit_lake(spark, args.lake), args.output).groupBy(
        "status"
    ).count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a lake as one Parquet table by year and month, without repeated bars."""
    lake.compact_lake(Lake(spark, args.lake).pages(), args.output)


def _load_bars(spark: SparkSession, args: Namespace) -> None:
    """Merge the bars of captured replies into a table in which the newest download wins."""
    requests, captures = _read_tables(spark, args, "requests", "captures")
    upserts.load_captured_bars(requests, captures, args.folder, args.buckets)


def _refresh_daily(spark: SparkSession, args: Namespace) -> None:
    """Upsert daily bars built from trades into a daily table."""
    bars, ticks, sessions = _read_tables(spark, args, "bars", "ticks", "sessions")
    table = upserts.daily_table(spark, args.table)
    if bars is not None:
        upserts.store_daily_bars(bars, table)
    upserts.refresh_daily_bars(ticks, sessions, table)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Bring a table of adjusted bars in line with the splits known by now."""
    bars, splits = _read_tables(spark, args, "bars", "splits")
    table = restatement.adjusted_table(spark, args.table)
    if bars is not None:
        restatement.store_adjusted_bars(bars, splits, table)
    else:
        print(f"restated {restatement.restate(splits, table)} bars")


def _update_versions(spark: SparkSession, args: Namespace) -> None:
    """Extend the table of bar versions with further download runs."""
    (master_rows,) = _read_tables(spark, args, "master_rows")
    upserts.extend_versions(master_rows, upserts.version_table(spark, args.table))


def _upsert_instruments(spark: SparkSession, args: Namespace) -> None:
    """Write the instruments with the newest search hits merged in."""
    merged = upsert_instruments(
        *_read_tables(spark, args, "searches", "instruments"), args.output
    )
    merged.groupBy("action").count().show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of the input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _stream_bars(spark: SparkSession, args: Namespace) -> None:
    """Decode each reply's bars as its messages arrive."""
    assembler = ReplyAssembler(spark, args.folder, lateness=args.lateness)
    assembler.start(
        _read_input_stream(spark, args, "captures"), args.every
    ).awaitTermination()
    if args.last:
        assembler.close()


def _stream_timeouts(spark: SparkSession, args: Namespace) -> None:
    """Flag the requests that get no message in time."""
    monitor = TimeoutMonitor(spark, args.folder, lateness=args.lateness)
    streams = [
        _read_input_stream(spark, args, name) for name in ("requests", "captures")
    ]
    monitor.start(*streams, args.every).awaitTermination()
    if args.last:
        monitor.close()


def _stream_quotes(spark: SparkSession, args: Namespace) -> None:
    """Keep the latest price of every watched symbol."""
    ticks, (watchlist,) = _read_input_stream(spark, args, "ticks"), _read_tables(
        spark, args, "watchlist"
    )
    quotes = trades.QuoteTable(spark, f"{args.folder}/quotes")
    trades.start_quotes(
        ticks, watchlist, quotes, *_checkpoint_and_trigger(args)
    ).awaitTermination()


def _stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive each trade once, in daily folders."""
    ticks = _read_input_stream(spark, args, "ticks")
    archive = trades.tick_archive_table(spark, f"{args.folder}/ticks")
    trades.start_tick_archive(
        ticks, archive, *_checkpoint_and_trigger(args)
    ).awaitTermination()


def _stream_minutes(spark: SparkSession, args: Namespace) -> None:
    """Archive the trades and keep one-minute bars of them."""
    ticks = _read_input_stream(spark, args, "ticks")
    archive = trades.tick_archive_table(spark, f"{args.folder}/ticks")
    bars = trades.minute_bars_table(spark, f"{args.folder}/bars")
    trades.start_minute_bars(
        ticks, archive, bars, *_checkpoint_and_trigger(args)
    ).awaitTermination()


def _stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge master lines into a monthly lake as they land."""
    if args.input:
        master_rows = watch_master_files(spark, args.input, args.files_per_batch)
    else:
        master_rows = _read_input_stream(spark, args, "master_rows")
    target_table = publish.published_bars_table(
        spark, args.root or f"{args.folder}/lake"
    )
    start_lake_merge(
        master_rows, target_table, *_checkpoint_and_trigger(args)
    ).awaitTermination()


def _stream_catalog(spark: SparkSession, args: Namespace) -> None:
    """Register tables and partitions as files arrive in a lake."""
    database = LakeDatabase(spark, args.database, args.folder, args.prefix)
    start_folder_discovery(
        Lake(spark, args.lake), database, *_checkpoint_and_trigger(args)
    ).awaitTermination()


def _read_tables(
    spark: SparkSession, args: Namespace, *names: str
) -> list[DataFrame | None]:
    paths = {name: getattr(args, name) for name in names}
    return [
        read_parquet(spark, path, name) if path else None
        for name, path in paths.items()
    ]


def _read_master(
    spark: SparkSession, args: Namespace, numbered: bool = False
) -> DataFrame:
    return read_master_csv(spark, args.input, numbered, args.single_line)


def _read_input_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return read_stream(spark, getattr(args, name), name, args.files_per_batch)


def _checkpoint_and_trigger(args: Namespace) -> tuple[str, str | None]:
    return f"{args.folder}/checkpoint", args.every


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="marketlake", description="Market price data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *required: str) -> ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(handler=handler)
        for option in required:
            cmd.add_argument(f"--{option}", required=True)
        if "input" in required:
            single_line_help = (
                "no field spans lines, so that tasks can share a very large file"
            )
            cmd.add_argument(
                "--single-line", action="store_true", help=single_line_help
            )
        return cmd

    def add_stream_command(
        name: str, handler: Callable, *required: str
    ) -> ArgumentParser:
        cmd = add_command(name, handler, *required, "folder")
        cmd.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )
        if "lake" not in required:
            cmd.add_argument("--files-per-batch", type=int)
        return cmd

    def add_timezone_args(cmd: ArgumentParser) -> None:
        zone_help = f"a time zone, or '{download.EXCHANGE_TIME}' for each symbol's own"
        cmd.add_argument(
            "--zone", default=DEFAULT_ZONE, help=f"{zone_help} (default: %(default)s)"
        )
        cmd.add_argument("--sessions", help="the table that gives each exchange's zone")

    def add_lateness_args(cmd: ArgumentParser) -> None:
        cmd.add_argument("--last", action="store_true", help="no more input will come")
        cmd.add_argument(
            "--lateness",
            type=lambda text: timedelta(seconds=float(text)),
            metavar="SECONDS",
            help="also settle a request once the input is this far past it, not only at --last",
        )

    prefix_opts = {
        "default": DEFAULT_TABLE_PREFIX,
        "help": "of table names (default: %(default)s)",
    }
    strict_opts = {
        "action": "store_true",
        "help": "fail on a line that cannot be published",
    }

    add_timezone_args(
        add_command("download", _download, "captures", "output", "reports")
    )

    cmd = add_command("export", _export, "bars", "splits", "output", "reports")
    cmd.add_argument("--n-bars", type=int, default=DOWNLOAD_DEPTH)

    add_command("validate", _validate, "input", "reports").add_argument(
        "--strict", **strict_opts
    )

    cmd = add_command("publish", _publish, "input", "root")
    cmd.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="of the reported month keys"
    )
    cmd.add_argument("--merge", action="store_true", help="upsert by symbol and time")
    cmd.add_argument("--strict", **strict_opts)
    cmd.add_argument(
        "--run", default=publish.DEFAULT_RUN, help="names the quarantine folder"
    )
    cmd.add_argument("--format", choices=("csv", "parquet"), default="csv")

    add_command("resume", _resume, "input", "root").add_argument(
        "--max-months", type=int
    )

    cmd = add_command("publish-named", _publish_named, "input", "root")
    cmd.add_argument("--prefix", help="one for all files, instead of one per symbol")

    cmd = add_command("publish-years", _publish_years, "input", "root")
    cmd.add_argument("--prefix", default=DEFAULT_PREFIX, help="of the file names")

    add_command("crawl", _crawl, "lake", "database", "store").add_argument(
        "--prefix", **prefix_opts
    )

    cmd = add_command("daily", _daily, "requests", "captures", "folder", "database")
    cmd.add_argument("--stage", choices=daily_feed.STAGES, help="run only this one")
    add_timezone_args(cmd)
    cmd.add_argument("--prefix", **prefix_opts)

    cmd = add_command("history", _history, "requests", "output")
    for option in (
        "--bars",
        "--ticks",
        "--sessions",
        "--splits",
        "--futures-contracts",
    ):
        cmd.add_argument(option)

    cmd = add_command("scan", _scan, "lake", "output")
    cmd.add_argument("--start", type=datetime.fromisoformat, help="included")
    cmd.add_argument("--end", type=datetime.fromisoformat, help="excluded")

    add_command("audit", _audit, "lake", "output")
    add_command("compact", _compact, "lake", "output")

    cmd = add_command("load-bars", _load_bars, "requests", "captures", "folder")
    cmd.add_argument(
        "--buckets", type=int, default=upserts.DEFAULT_BUCKETS, help="if it is new"
    )
    cmd = add_command("refresh-daily", _refresh_daily, "ticks", "sessions", "table")
    cmd.add_argument("--bars", help="fill the table from these stored bars first")
    cmd = add_command("restate", _restate, "splits", "table")
    cmd.add_argument("--bars", help="fill the table afresh from these stored bars")
    add_command("versions", _update_versions, "master-rows", "table")
    add_command("instruments", _upsert_instruments, "searches", "instruments", "output")

    cmd = add_command("query", _query, "data")
    cmd.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    cmd.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )

    add_lateness_args(add_stream_command("stream-bars", _stream_bars, "captures"))
    add_lateness_args(
        add_stream_command("stream-timeouts", _stream_timeouts, "requests", "captures")
    )
    add_stream_command("stream-quotes", _stream_quotes, "ticks", "watchlist")
    add_stream_command("stream-archive", _stream_archive, "ticks")
    add_stream_command("stream-minutes", _stream_minutes, "ticks")
    cmd = add_stream_command("stream-merge", _stream_merge)
    cmd.add_argument("--root", help="the lake to merge into (default: FOLDER/lake)")
    source_group = cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="where master CSV files land")
    source_group.add_argument(
        "--master-rows", help="where Parquet files of master lines land"
    )
    cmd = add_stream_command("stream-catalog", _stream_catalog, "lake", "database")
    cmd.add_argument("--prefix", **prefix_opts)
    return parser
