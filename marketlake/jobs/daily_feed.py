"""Daily pipeline that loads captured replies into a catalog table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.catalog.crawler import register_published
from marketlake.catalog.database import LakeDatabase
from marketlake.errors import IncompleteOutput, InvalidInput
from marketlake.functions.intervals import DAY
from marketlake.functions.numbers import finite_or_zero
from marketlake.jobs.download import download_history
from marketlake.jobs.publish import (
    monthly_publish,
    get_publishable_rows,
    published_bars_table,
)
from marketlake.operators.requests import with_defaults
from marketlake.operators.sessions import DEFAULT_ZONE
from marketlake.plans.joins import filter_by_keys
from marketlake.sources import storage
from marketlake.sources.master_csv import read_exported_bars
from marketlake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

STAGES = ("download", "publish", "register", "verify")


@dataclass(frozen=True)
class DailyFeed:
    """Pipeline that downloads, publishes, registers and verifies daily bars under ``folder``.

    Stages are idempotent and share state only through files, so a run can restart at any stage.
    """

    requests: DataFrame
    captures: DataFrame
    folder: str
    database: LakeDatabase
    root: str = "daily"
    zone: str = DEFAULT_ZONE
    sessions: DataFrame | None = None

    @property
    def master(self) -> str:
        return f"{self.folder}/master"

    @property
    def lake(self) -> PartitionedTable:
        return published_bars_table(
            self.database.spark, f"{self.folder}/lake/{self.root}"
        )

    def run(self, stage: str | None = None) -> None:
        """Run the given stage, or all stages by default."""
        if stage is None:
            self.download()
            if self._has_master():
                self.publish()
            self.register()
            self.verify()
        elif stage in STAGES:
            getattr(self, stage)()
        else:
            raise InvalidInput(
                f"stage must be one of {', '.join(STAGES)}; got {stage!r}"
            )

    def download(self) -> None:
        """Write the bars for daily-interval requests to the master CSV."""
        daily_requests = with_defaults(self.requests).filter(
            F.col("interval_code") == DAY
        )
        replies = filter_by_keys(self.captures, daily_requests, "request_id")
        download_history(
            replies, self.master, f"{self.folder}/reports", self.zone, self.sessions
        )

    def publish(self) -> None:
        """Read the master CSV, validate its timestamps and publish it as monthly partitions."""
        if not self._has_master():
            raise InvalidInput(
                f"there is no master at {self.master}; run the download first"
            )
        monthly_publish(self._master_bars(), self.lake.path, strict=True)

    def register(self) -> None:
        """Create the database if it does not exist and register the lake as a table."""
        register_published(self.database, self.root, self.lake)

    def verify(self) -> None:
        """Check that lake and catalog table row counts match the master for each of its months."""
        self.database.restore()
        lake = self.lake
        expected_counts = lake.count_by_partition(
            get_publishable_rows(self._master_bars())
        )
        registered_df = self.database.read(self.root).filter(
            lake.holds(expected_counts)
        )
        for name, df in (
            ("lake", lake.read(expected_counts)),
            ("table", registered_df),
        ):
            if lake.count_by_partition(df) != expected_counts:
                raise IncompleteOutput(
                    f"the {name} does not hold the same rows as {self.master}"
                )
        log.info(
            "master, lake and table each hold %d rows", sum(expected_counts.values())
        )

    def monthly_summary(self) -> DataFrame:
        """Return the catalog table's bar count, time range and volume per symbol and month."""
        return (
            self.database.read(self.root)
            .groupBy("symbol", "year", "month")
            .agg(
                F.count("*").alias("n_bars"),
                F.min("datetime").alias("first_datetime"),
                F.max("datetime").alias("last_datetime"),
                F.sum(finite_or_zero("volume")).alias("total_volume"),
            )
        )

    def _has_master(self) -> bool:
        return storage.exists(self.database.spark, self.master)

    def _master_bars(self) -> DataFrame:
        return read_exported_bars(self.database.spark, self.master)
