"""Monthly publish job that can be resumed after an interruption at any point."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.errors import IncompleteOutput
from marketlake.functions.text import quoted
from marketlake.functions.times import object_key
from marketlake.jobs.publish import DEFAULT_RUN, get_publishable_rows, quarantine
from marketlake.operators.bars import DEFAULT_PREFIX
from marketlake.plans.bounds import collect_metadata, metadata_frame
from marketlake.sources.partitioned import Partition, monthly_table
from marketlake.sources.storage import RecordLog

log = logging.getLogger(__name__)


class ResumablePublish:
    """Publish lines to a lake root over one or more attempts.

    A monthly partition is complete when its row count and checksum match the input. The job does
    not rely on success markers, so it detects partial writes however the last attempt ended.
    """

    def __init__(self, lines: DataFrame, root: str, run: str = DEFAULT_RUN):
        self._lines, self._run = lines, run
        self._rows = get_publishable_rows(lines)
        self._attempts = RecordLog(lines.sparkSession, f"{root}/_attempts")
        self._expected = _partition_checksums(self._rows)
        self.lake = monthly_table(lines.sparkSession, root, self._rows.schema)

    @property
    def months(self) -> list[Partition]:
        """The input's monthly partitions in chronological order."""
        return sorted(self._expected)

    def attempt(self, max_months: int | None = None) -> None:
        """Write up to ``max_months`` incomplete monthly partitions, oldest first.

        Raises :class:`IncompleteOutput` if any partition is still incomplete afterwards.
        """
        quarantine(self._lines, self.lake.path, self._run)
        pending_months = self._incomplete(self.months)
        batch = pending_months[:max_months]
        self._attempts.append({"months": batch})
        if batch:
            self.lake.replace(self._rows.filter(self.lake.holds(batch)))
        log.info(
            "wrote %d of the %d months that were open", len(batch), len(pending_months)
        )
        if remaining := self._incomplete(batch) + pending_months[len(batch) :]:
            raise IncompleteOutput(
                f"{len(remaining)} months in {self.lake.path} are not complete yet"
            )

    def summary(self, prefix: str = DEFAULT_PREFIX) -> DataFrame:
        """Summarize each monthly partition on disk, with the ``attempt`` that last wrote it."""
        last_attempt = {
            tuple(month): attempt_no
            for attempt_no, record in enumerate(self._attempts.all(), start=1)
            for month in record["months"]
        }
        attempts = metadata_frame(
            self.lake.spark,
            [(*month, attempt_no) for month, attempt_no in last_attempt.items()],
            "year int, month int, attempt int",
        )
        return (
            self.lake.read()
            .groupBy("year", "month")
            .agg(
                object_key(prefix).alias("object_key"),
                F.count("*").alias("n_rows"),
                F.count_distinct("symbol").alias("n_symbols"),
                F.min("datetime").alias("first_datetime"),
                F.max("datetime").alias("last_datetime"),
            )
            .join(attempts, ["year", "month"], "left")
        )

    def _incomplete(self, months: list[Partition]) -> list[Partition]:
        actual = _partition_checksums(self.lake.read(months, tolerant=True))
        return [month for month in months if actual.get(month) != self._expected[month]]


def _partition_checksums(df: DataFrame) -> dict[Partition, tuple]:
    """Return the row count and an order-independent checksum for each monthly partition."""
    row_hash = F.xxhash64(*map(quoted, sorted(df.columns))).cast("decimal(20, 0)")
    totals = df.groupBy("year", "month").agg(F.count("*"), F.sum(row_hash))
    return {
        tuple(row[:2]): tuple(row[2:]) for row in collect_metadata(totals, "months")
    }
