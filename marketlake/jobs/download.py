"""Jobs that build the master CSV from captured replies or stored prices."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions.symbols import extract_exchange
from marketlake.jobs.publish import monthly_publish, published_bars_table
from marketlake.operators.bars import (
    DOWNLOAD_DEPTH,
    preview_bars,
    last_n_bars,
    nullify_non_finite,
)
from marketlake.operators.captures import (
    assemble_replies,
    select_bar_columns,
    explode_block_bars,
    digest,
    epoch_to_local,
    fill_missing,
    get_reply_status,
)
from marketlake.operators.sessions import DEFAULT_ZONE, with_zone
from marketlake.operators.splits import adjust_for_splits
from marketlake.plans.workspace import cached
from marketlake.sources.master_csv import export_bars_csv, read_exported_bars
from marketlake.sources.partitioned import PartitionedTable
from marketlake.sources.tables import write_table

log = logging.getLogger(__name__)

EXCHANGE_TIME = "exchange"


@dataclass(frozen=True)
class MasterReport:
    """Export result: the number of bars written, a five-row preview and the job's report table."""

    n_bars: int
    preview: list[Row]
    details: DataFrame


def download_history(
    captures: DataFrame,
    master_path: str,
    reports_dir: str,
    zone: str = DEFAULT_ZONE,
    sessions: DataFrame | None = None,
) -> MasterReport:
    """Decode captured replies and write their bars to the master CSV, with timestamps in ``zone``.

    If ``zone`` is :data:`EXCHANGE_TIME`, each bar uses its exchange's time zone from ``sessions``.
    Replies that are incomplete or yield no bars are written to the ``troubled_replies`` report.
    The captures are read and shuffled only once to produce both the bars and the report.
    """
    if zone == EXCHANGE_TIME and sessions is None:
        raise InvalidInput("exchange time needs the table of sessions")
    with cached(assemble_replies(digest(captures))) as replies:
        failed = get_reply_status(replies).filter("reason IS NOT NULL OR NOT completed")
        decoded, tz = fill_missing(explode_block_bars(replies)), zone
        if zone == EXCHANGE_TIME:
            decoded, tz = with_zone(
                decoded, sessions, extract_exchange("symbol")
            ), F.col("zone")
        with cached(select_bar_columns(epoch_to_local(decoded, tz))) as bars:
            return _save_master(
                bars,
                master_path,
                write_table(failed, f"{reports_dir}/troubled_replies"),
            )


def download_and_publish(
    captures: DataFrame,
    folder: str,
    zone: str = DEFAULT_ZONE,
    sessions: DataFrame | None = None,
) -> PartitionedTable:
    """Download to ``FOLDER/master`` and publish to ``FOLDER/lake``, partitioned by month.

    Month boundaries follow ``zone``. If there are no bars, both outputs are left unchanged.
    """
    spark = captures.sparkSession
    master_path = f"{folder}/master"
    lake_path = f"{folder}/lake"
    if download_history(
        captures, master_path, f"{folder}/reports", zone, sessions
    ).n_bars:
        monthly_publish(read_exported_bars(spark, master_path), lake_path)
    return published_bars_table(spark, lake_path)


def export_daily_master(
    bars: DataFrame,
    splits: DataFrame,
    master_path: str,
    reports_dir: str,
    depth: int = DOWNLOAD_DEPTH,
) -> MasterReport:
    """Write each symbol's latest ``depth`` stored bars to the master CSV, adjusted for splits.

    Bar counts per symbol are written to the ``bars_per_symbol`` report.
    """
    adjusted = nullify_non_finite(adjust_for_splits(last_n_bars(bars, depth), splits))
    with cached(select_bar_columns(adjusted)) as export_df:
        counts = (
            export_df.groupBy("symbol").count().withColumnRenamed("count", "n_bars")
        )
        return _save_master(
            export_df,
            master_path,
            write_table(counts, f"{reports_dir}/bars_per_symbol"),
        )


def _save_master(bars: DataFrame, master_path: str, details: DataFrame) -> MasterReport:
    if not export_bars_csv(bars, master_path):
        log.warning("no bars resulted, so %s was left as it is", master_path)
        return MasterReport(0, [], details)
    report = MasterReport(bars.count(), preview_bars(bars).collect(), details)
    log.info("saved %d bars to %s, starting with:", report.n_bars, master_path)
    for bar in report.preview:
        log.info("  %s", ", ".join(map(str, bar)))
    return report
