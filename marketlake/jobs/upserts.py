"""Jobs that incrementally update price tables by rewriting only the affected partitions.

Rerunning any of these jobs with the same input leaves prices and volumes unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.symbols import symbol_bucket
from marketlake.functions.times import year_and_month
from marketlake.jobs.publish import get_run_numbers
from marketlake.operators import master
from marketlake.operators.bars import deduplicate_daily_bars
from marketlake.operators.captures import (
    SERIES_BAR_KEY,
    build_bar_versions,
    get_latest_versions,
)
from marketlake.operators.sessions import filter_by_session
from marketlake.operators.ticks import daily_bars
from marketlake.plans.latest import upsert_rows
from marketlake.schemas import OHLCV_FIELDS, OHLCV_COLUMNS
from marketlake.sources import storage
from marketlake.sources.partitioned import PartitionedTable, monthly_table
from marketlake.sources.steps import StepTable
from marketlake.sources.tables import write_table

DEFAULT_BUCKETS = 64

_CAPTURED_BARS_SCHEMA = (
    "symbol string, interval_code string, extended_session boolean, datetime timestamp_ntz, "
    f"{OHLCV_FIELDS}, requested_at timestamp_ntz, request_id bigint, bar_pos int, "
    "n_versions bigint, load int, bucket int"
)
_DAILY_BARS_SCHEMA = (
    f"year int, month int, symbol string, day date, {OHLCV_FIELDS}, action string"
)
_VERSIONS_SCHEMA = (
    "symbol string, datetime timestamp_ntz, version int, from_run int, to_run int, "
    f"{OHLCV_FIELDS}, year int"
)


def load_captured_bars(
    requests: DataFrame,
    captures: DataFrame,
    folder: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert downloaded bars into ``FOLDER/bars`` by series and timestamp, and return the table.

    The latest download takes precedence and each reply is counted once, even if replies are
    reloaded or arrive out of order. A download covers years of a single symbol, so the table is
    hash-partitioned by symbol, with the number of ``buckets`` fixed at creation. Each load rewrites
    only the buckets that receive new bars.
    """
    spark = captures.sparkSession
    load_log = storage.RecordLog(spark, f"{folder}/_loads")
    loaded_ids = StepTable(spark, f"{folder}/loaded", "request_id bigint", "request_id")
    schema = StructType.fromDDL(_CAPTURED_BARS_SCHEMA)
    bars = PartitionedTable(
        spark, f"{folder}/bars", schema, ("bucket",), master.BAR_KEY
    )

    def commit_load(load: dict) -> None:
        """Merge the staged versions, skipping bars already written by this load."""
        versions = spark.read.parquet(storage.escape_glob(f"{folder}/staged"))
        load_cols = {
            "load": F.lit(load["number"]),
            "bucket": symbol_bucket(load["buckets"]),
        }

        def merge_bars(target: DataFrame, source: DataFrame) -> DataFrame:
            applied = target.filter(F.col("load") == load["number"])
            combined = target.unionByName(
                source.join(applied, list(SERIES_BAR_KEY), "left_anti")
            )
            return get_latest_versions(
                combined, *(F.max(name).alias(name) for name in load_cols)
            )

        bars.merge(versions.withColumns(load_cols), merge_bars)
        loaded_ids.append(load["number"], versions.select("request_id").distinct())
        load_log.append(load | {"done": True})

    last_load = load_log.last() or {"number": 0, "buckets": buckets, "done": True}
    if not last_load["done"]:
        commit_load(last_load)
    new_requests = requests.join(
        loaded_ids.read(last_load["number"]), "request_id", "left_anti"
    )
    if not write_table(
        build_bar_versions(new_requests, captures), f"{folder}/staged"
    ).isEmpty():
        load = last_load | {"number": last_load["number"] + 1, "done": False}
        load_log.append(load)
        commit_load(load)
    return bars.read().select(
        *SERIES_BAR_KEY, *OHLCV_COLUMNS, "request_id", "n_versions"
    )


def daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of bars keyed by symbol and day. ``action`` records the last operation."""
    return monthly_table(spark, path, StructType.fromDDL(_DAILY_BARS_SCHEMA), "parquet")


def store_daily_bars(bars: DataFrame, table: PartitionedTable) -> None:
    """Deduplicate stored bars and write them to the daily table."""
    deduplicated = deduplicate_daily_bars(bars).withColumn("action", F.lit("kept"))
    table.replace(deduplicated.withColumns(year_and_month("day")))


def refresh_daily_bars(
    ticks: DataFrame, sessions: DataFrame, table: PartitionedTable
) -> None:
    """Build daily bars from regular-hours trades and upsert them into the daily table."""
    key_cols = ["symbol", "day"]

    def merge_bars(target: DataFrame, source: DataFrame) -> DataFrame:
        existing = target.select(*key_cols, F.lit("replaced").alias("action"))
        updates = source.join(existing, key_cols, "left").fillna({"action": "inserted"})
        return upsert_rows(target, updates, key_cols)

    new_bars = daily_bars(filter_by_session(ticks, sessions)).drop("n_ticks")
    table.merge(new_bars.withColumns(year_and_month("day")), merge_bars)


def version_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the SCD Type 2 bar history table. Each version is valid for ``[from_run, to_run)``."""
    return PartitionedTable(
        spark, path, StructType.fromDDL(_VERSIONS_SCHEMA), ("year",), master.BAR_KEY
    )


def extend_versions(lines: DataFrame, table: PartitionedTable) -> None:
    """Merge the master's runs into the version table, oldest first."""

    def merge_versions(target: DataFrame, source: DataFrame) -> DataFrame:
        versions = master.build_version_history(
            source.unionByName(target.select(*source.columns))
        )
        return versions.withColumn("year", F.year("datetime"))

    for run in get_run_numbers(lines):
        snapshot = master.get_run_snapshots(lines.filter(F.col("run_no") == run))
        table.merge(snapshot.withColumn("year", F.year("datetime")), merge_versions)


def bars_as_of(versions: DataFrame, run: int) -> DataFrame:
    """Return a point-in-time snapshot of the bars after the given run."""
    is_active = (F.col("from_run") <= run) & (
        F.isnull("to_run") | (F.col("to_run") > run)
    )
    return versions.filter(is_active).select("datetime", "symbol", *OHLCV_COLUMNS)
