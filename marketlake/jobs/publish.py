"""Jobs that publish the master CSV to a lake of monthly files sorted by timestamp.

The input may be text lines or typed bars. Rejected lines are written unchanged to
``ROOT/_quarantine/RUN``, so republishing a run does not duplicate its quarantined lines.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.errors import InvalidInput
from marketlake.functions.symbols import file_prefix
from marketlake.functions.times import object_key
from marketlake.operators import master
from marketlake.operators.bars import DEFAULT_PREFIX
from marketlake.plans.bounds import collect_metadata, task_count
from marketlake.plans.latest import latest_per_key
from marketlake.plans.workspace import cached
from marketlake.schemas import BAR_SCHEMA, BAR_COLUMNS, BAR_TEXT_SCHEMA
from marketlake.sources import csv_format, storage, task_files
from marketlake.sources.partitioned import Format, PartitionedTable, monthly_table
from marketlake.sources.tables import write_table

log = logging.getLogger(__name__)

DEFAULT_RUN = "latest"

Mode = Literal["replace", "merge"]


@dataclass(frozen=True)
class PublishReport:
    """Publish result: the lake table, rows written per monthly object key and quarantined lines."""

    lake: PartitionedTable
    months: dict[str, int]
    quarantined: DataFrame


def published_bars_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the monthly CSV table under ``root``, assuming the master has no extra columns."""
    return monthly_table(
        spark, root, StructType.fromDDL(f"year int, month int, {BAR_SCHEMA}")
    )


def quarantine(
    lines: DataFrame, root: str, run: str, need_symbol: bool = False
) -> DataFrame:
    """Set aside the lines of a run that cannot be published, and return them."""
    return write_table(
        master.get_rejected_lines(lines, need_symbol), f"{root}/_quarantine/{run}"
    )


def get_publishable_rows(lines: DataFrame, need_symbol: bool = False) -> DataFrame:
    """Return valid lines with partition columns added. Fails if the input already has either."""
    if conflicts := {"year", "month"} & {name.lower() for name in lines.columns}:
        raise InvalidInput(
            f"the lake's partition columns clash with the master's: {sorted(conflicts)}"
        )
    return master.get_publishable_lines(lines, need_symbol)


def monthly_publish(
    lines: DataFrame,
    root: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    strict: bool = False,
    run: str = DEFAULT_RUN,
    format: Format = "csv",
) -> PublishReport:
    """Overwrite each monthly partition that has valid input lines, leaving the others unchanged.

    With ``strict``, an invalid timestamp fails the run before anything is written.
    """
    rows = get_publishable_rows(lines)
    lake = monthly_table(lines.sparkSession, root, rows.schema, format)
    with cached(lines):
        if strict:
            master.fail_on_rejected(lines)
        rejected = quarantine(lines, root, run)
        lake.replace(rows)
        return _build_report(lake, lake.count_by_partition(rows), rejected, prefix, run)


def monthly_merge(
    lines: DataFrame,
    root: str,
    *,
    order: Sequence[str] = ("row_id",),
    prefix: str = DEFAULT_PREFIX,
    strict: bool = False,
    run: str = DEFAULT_RUN,
    format: Format = "csv",
) -> PublishReport:
    """Upsert lines by symbol and timestamp, preserving history outside the sliding download window.

    Duplicates are resolved by keeping the line with the highest values in the ``order`` columns.
    Those columns are dropped before publishing.
    """
    rows = latest_per_key(
        get_publishable_rows(lines, need_symbol=True), master.BAR_KEY, order
    ).drop(*order)
    if strict:
        master.fail_on_rejected(lines, need_symbol=True)
    rejected = quarantine(lines, root, run, need_symbol=True)
    lake = monthly_table(lines.sparkSession, root, rows.schema, format)
    return _build_report(lake, lake.upsert(rows, master.BAR_KEY), rejected, prefix, run)


def get_run_numbers(lines: DataFrame) -> list[int]:
    """Return the distinct download run numbers in ascending order."""
    runs = collect_metadata(lines.select("run_no").distinct(), "runs")
    return sorted(row.run_no for row in runs)


def republish_runs(
    lines: DataFrame, root: str, mode: Mode = "replace", prefix: str = DEFAULT_PREFIX
) -> dict[int, PublishReport]:
    """Publish each run in ``run_no`` order and return the reports keyed by run number."""
    if mode not in ("replace", "merge"):
        raise InvalidInput(f"mode must be replace or merge; got {mode!r}")
    reports = {}
    for run in get_run_numbers(lines):
        run_df = lines.filter(F.col("run_no") == run).drop("run_no")
        if mode == "merge":
            reports[run] = monthly_merge(run_df, root, prefix=prefix, run=str(run))
        else:
            reports[run] = monthly_publish(
                run_df.drop("row_id"), root, prefix=prefix, run=str(run)
            )
    return reports


def publish_named_files(
    lines: DataFrame, root: str, *, prefix: str | None = None, run: str = DEFAULT_RUN
) -> DataFrame:
    """Write ``YYYY/PREFIX_YYYY_MM.csv`` files for consumers that fetch them by name.

    By default, the prefix is derived from each line's symbol. Files with the same name are
    overwritten and other files are unchanged. Each file is streamed by a single task, so a shared
    ``prefix`` is only suitable for a small master. Returns the quarantined lines.
    """
    rejected = quarantine(lines, root, run, need_symbol=True)
    rows = master.get_publishable_lines(lines.select(*BAR_COLUMNS), need_symbol=True)
    _write_named_files(rows, prefix or file_prefix("symbol"), root)
    return rejected


def publish_year_folders(
    lines: DataFrame,
    root: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    rows_per_file: int = csv_format.MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Publish lines with a valid timestamp to a new root as ``YYYY/PREFIX-N_YYYY_MM.csv``.

    Each month's rows are hash-distributed evenly across as many files as its row count requires,
    regardless of symbol. Because the file count varies with the data, the root must not already
    contain year folders. Returns the quarantined lines.
    """
    if storage.glob(lines.sparkSession, root, "[0-9][0-9][0-9][0-9]"):
        raise InvalidInput(f"{root} has year folders already; choose a new root")
    with cached(lines):
        rejected = quarantine(lines, root, DEFAULT_RUN)
        rows = master.get_publishable_lines(lines.select(*BAR_COLUMNS))
        n_files = F.ceil(F.count("*") / rows_per_file).alias("n_files")
        # Years have four digits, so there are fewer than 120,000 months to broadcast.
        file_counts = F.broadcast(rows.groupBy("year", "month").agg(n_files))
        shard_id = F.pmod(F.xxhash64(*BAR_COLUMNS), F.col("n_files"))
        shard_prefix = F.format_string("%s-%d", F.lit(prefix), shard_id)
        _write_named_files(
            rows.join(file_counts, ["year", "month"]), shard_prefix, root
        )
    return rejected


def describe_named_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count and first and last row timestamps of each CSV file under ``root``."""
    reader = csv_format.create_reader(spark).schema(BAR_TEXT_SCHEMA)
    return (
        reader.load(
            storage.escape_glob(root), recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        .select(
            F.substring_index("_metadata.file_path", "/", -2).alias("object_key"),
            F.col("datetime").try_cast("timestamp_ntz"),
            F.monotonically_increasing_id().alias("line"),
        )
        # Limit the task count: by default Spark packs only a few dozen files per task, however small.
        .coalesce(2 * task_count(spark))
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.min_by("datetime", "line").alias("first_datetime"),
            F.max_by("datetime", "line").alias("last_datetime"),
        )
    )


def validate_master(
    lines: DataFrame, reports_dir: str, strict: bool = False
) -> DataFrame:
    """Write field errors and quarantined lines under ``reports_dir``, and return the errors.

    With ``strict``, the run fails after writing both reports if any line was rejected.
    """
    field_errors = write_table(master.find_field_errors(lines), f"{reports_dir}/faults")
    rejected = write_table(
        master.get_rejected_lines(lines), f"{reports_dir}/quarantine"
    )
    if strict:
        master.fail_on_rejected(rejected)
    return field_errors


def _write_named_files(df: DataFrame, prefix: Column | str, root: str) -> None:
    sorted_df = (
        df.withColumn("name", object_key(prefix))
        .repartition("name")
        .sortWithinPartitions("name", "datetime", "symbol")
    )
    csv_lines = csv_format.to_text(sorted_df).select(
        "name",
        F.lit(",".join(BAR_COLUMNS) + "\n").alias("header"),
        F.concat(
            F.to_csv(F.struct(*BAR_COLUMNS), csv_format.DIALECT), F.lit("\n")
        ).alias("text"),
    )
    task_files.write_files(csv_lines, root)


def _build_report(
    lake: PartitionedTable, counts: dict, rejected: DataFrame, prefix: str, run: str
) -> PublishReport:
    counts_by_key = {
        f"{year:04d}/{prefix}_{year:04d}_{month:02d}.csv": n_rows
        for (year, month), n_rows in sorted(counts.items())
    }
    for key, n_rows in counts_by_key.items():
        log.info("run %s wrote %s with %d rows", run, key, n_rows)
    return PublishReport(lake, counts_by_key, rejected)
