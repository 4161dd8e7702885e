"""Queries that export, validate and publish the master CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketlake.errors import IncompleteOutput
from marketlake.jobs import publish, upserts
from marketlake.jobs.download import export_daily_master
from marketlake.jobs.resume import ResumablePublish
from marketlake.operators import bars, master
from marketlake.plans.bounds import metadata_frame
from marketlake.plans.workspace import new_scratch_path
from marketlake.schemas import BAR_COLUMNS
from marketlake.sources import master_csv
from marketlake.sources.tables import read_repartitioned, read_table, read_tables

log = logging.getLogger(__name__)


def daily_master_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's latest 1,500 split-adjusted bars to the master CSV and read it back."""
    scratch_dir = new_scratch_path(spark, "export")
    bars_df, splits_df = read_tables(spark, data_dir, "bars", "splits")
    export_daily_master(
        bars_df, splits_df, f"{scratch_dir}/master", f"{scratch_dir}/reports"
    )
    return master_csv.read_exported_bars(spark, f"{scratch_dir}/master")


def bars_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored bars to CSV unchanged and read them back."""
    path = new_scratch_path(spark, "bars-csv")
    master_csv.export_bars_csv(read_table(spark, data_dir, "bars"), path)
    return master_csv.read_exported_bars(spark, path)


def bars_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master CSV from ``master_rows`` and read it back as string columns."""
    path = new_scratch_path(spark, "master")
    master_csv.write_master(
        read_repartitioned(spark, data_dir, "master_rows").select(*BAR_COLUMNS), path
    )
    return master_csv.read_master_csv(spark, path)


def bars_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse master rows into typed columns, dropping rows without a valid timestamp."""
    return master.validate_bars(_lines(spark, data_dir), on_error="drop")


def master_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or unparseable master fields and quarantine unpublishable rows."""
    return publish.validate_master(
        _lines(spark, data_dir), new_scratch_path(spark, "validation")
    )


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month and monthly object key to each stored bar."""
    return bars.with_month_key(read_table(spark, data_dir, "bars"))


def month_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the stored bars by month, timestamp and symbol for publishing."""
    return bars.sort_for_monthly_output(read_table(spark, data_dir, "bars"))


def monthly_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the expected monthly files for each symbol's latest 1,500 daily bars."""
    return bars.monthly_manifest(read_table(spark, data_dir, "bars"))


def monthly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master CSV, publish it as time-ordered monthly files, and read the lake back."""
    report = publish.monthly_publish(
        bars_csv_scan(spark, data_dir), new_scratch_path(spark, "lake")
    )
    return bars.with_object_key(report.lake.read()).select(
        "year", "month", "object_key", *BAR_COLUMNS
    )


def monthly_publish_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one deterministically named file per symbol and month, and summarize the files."""
    root = new_scratch_path(spark, "named-files")
    publish.publish_named_files(_lines(spark, data_dir), root)
    return publish.describe_named_files(spark, root)


def monthly_publish_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the older half of the months, resume to completion, and summarize the files."""
    master_rows = _lines(spark, data_dir).select(*BAR_COLUMNS)
    root = new_scratch_path(spark, "lake")
    job = ResumablePublish(master_rows, root)
    try:
        job.attempt(max_months=len(job.months) // 2)
    except IncompleteOutput as exc:
        log.info("resuming, since %s", exc)
        job.attempt()
    return job.summary()


def monthly_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish runs in order, overwriting whole months, and return row counts per run and file."""
    reports = publish.republish_runs(
        _lines(spark, data_dir), new_scratch_path(spark, "lake")
    )
    row_counts = [
        (run, *entry)
        for run, report in reports.items()
        for entry in report.months.items()
    ]
    return metadata_frame(
        spark, row_counts, "run_no int, object_key string, n_rows bigint"
    )


def monthly_republish_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish runs in order, overwriting the monthly partitions in each, and read the lake back."""
    return _republish_and_read(spark, data_dir, "replace")


def monthly_republish_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish runs in order, upserting on symbol and timestamp, and read the lake back."""
    return _republish_and_read(spark, data_dir, "merge")


def republish_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars lost by overwriting monthly partitions instead of merging."""
    return master.compute_republish_row_loss(_lines(spark, data_dir))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bar's version history (SCD Type 2) across download runs."""
    table = upserts.version_table(spark, new_scratch_path(spark, "versions"))
    upserts.extend_versions(_lines(spark, data_dir), table)
    return table.read().drop("year")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_rows")


def _republish_and_read(
    spark: SparkSession, data_dir: str, mode: publish.Mode
) -> DataFrame:
    root = new_scratch_path(spark, "lake")
    publish.republish_runs(_lines(spark, data_dir), root, mode)
    return publish.published_bars_table(spark, root).read()
