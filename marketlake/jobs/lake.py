"""Jobs that scan, audit and compact an existing CSV lake."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.errors import IncompleteOutput
from marketlake.functions.times import time_literal
from marketlake.operators import master
from marketlake.operators.lake import (
    explode_lines,
    lake_file_audit,
    scanned_bars,
    winning_bars,
)
from marketlake.plans.workspace import cached
from marketlake.sources.lake_files import ALL_MONTHS, Lake, is_data_file
from marketlake.sources.partitioned import PartitionedTable, monthly_table
from marketlake.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    """The compacted table, with counts of written, superseded and quarantined lines."""

    table: PartitionedTable
    n_written: int
    n_superseded: int
    n_quarantined: int


def scan_lake(
    spark: SparkSession,
    lake: Lake | str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read bars from a lake root, or all roots in a folder, regardless of headers and layout.

    If a time range ``[start, end)`` is given, files for months outside it are pruned.
    """
    (first_month, last_month), in_range = ALL_MONTHS, F.lit(True)
    if start is not None:
        first_month = start.timetuple()[:2]
        in_range &= F.col("datetime") >= time_literal(start)
    if end is not None:
        last_month = (end - timedelta(microseconds=1)).timetuple()[:2]
        in_range &= F.col("datetime") < time_literal(end)
    return scanned_bars(Lake.at(spark, lake).pages((first_month, last_month))).filter(
        in_range
    )


def audit_lake(spark: SparkSession, lake: Lake | str) -> DataFrame:
    """Validate the name, header, lines, month and timestamp order of each object under ``lake``."""
    lake = Lake.at(spark, lake)
    objects = lake.objects()
    return lake_file_audit(
        objects.withColumn("is_data", is_data_file()), lake.read(objects)
    )


def compact_lake(pages: DataFrame, output: str) -> CompactionReport:
    """Compact a lake's pages into a deduplicated Parquet table partitioned by year and month.

    Lines with an invalid timestamp or no symbol are written to ``OUTPUT/_quarantine/lines`` with
    their source paths. Raises :class:`IncompleteOutput` if the written, superseded and quarantined
    counts do not add up to the number of lines read.
    """
    with cached(pages):
        lines = explode_lines(pages)
        rejected = master.get_rejected_lines(lines, need_symbol=True).select(
            "path", "header", "line"
        )
        n_quarantined = write_table(rejected, f"{output}/_quarantine/lines").count()
        n_read = pages.agg(F.sum(F.size("lines"))).first()[0] or 0
        with cached(winning_bars(lines)) as deduplicated:
            n_superseded = deduplicated.agg(F.sum(F.col("n_lines") - 1)).first()[0] or 0
            bars = deduplicated.drop("n_lines")
            table = monthly_table(pages.sparkSession, output, bars.schema, "parquet")
            table.replace(bars)
            n_written = table.read(table.count_by_partition(bars)).count()

    summary = (
        f"{n_written} written, {n_superseded} superseded, {n_quarantined} quarantined"
    )
    if n_written + n_superseded + n_quarantined != n_read:
        raise IncompleteOutput(f"read {n_read} lines, but {summary}")
    log.info("read %d lines: %s", n_read, summary)
    return CompactionReport(table, n_written, n_superseded, n_quarantined)
