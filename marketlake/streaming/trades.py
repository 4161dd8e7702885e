"""Streaming jobs for trades: latest quotes, the daily archive and minute bars.

These jobs do not use watermarks because late trades must never be dropped. Trades are
deduplicated against their hourly archive partition, since streaming state would grow without
bound.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.functions.numbers import finite_or_zero, is_finite
from marketlake.functions.times import day_of
from marketlake.operators.ticks import minute_bars
from marketlake.plans.joins import filter_by_keys
from marketlake.plans.latest import latest_per_key
from marketlake.schemas import TABLE_SCHEMAS, OHLCV_FIELDS
from marketlake.sources.partitioned import Partition, PartitionedTable
from marketlake.sources.steps import StepLog, StepTable
from marketlake.streaming.runner import start_batches

HOURLY_PARTITION_COLUMNS = ("day", "hour")

_LAST_TRADES_SCHEMA = (
    "symbol string, datetime timestamp_ntz, tick_id bigint, price double"
)
_MINUTE_BARS_SCHEMA = (
    f"symbol string, datetime timestamp_ntz, {OHLCV_FIELDS}, n_ticks bigint"
)


@dataclass(frozen=True)
class QuoteTable:
    """Stores the latest trade per subscribed symbol. Each batch appends only its own symbols."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return each symbol's last price ``lp`` and its time, by event time rather than arrival."""
        trades = _get_last_trades(
            self._trades.read(StepLog(self.spark, self.path).done)
        )
        return trades.select("symbol", "price", "datetime").toDF(
            "symbol", "lp", "lp_time"
        )

    def update(self, trades: DataFrame) -> None:
        """Update the quotes from ``trades``. This operation is idempotent."""
        step_log = StepLog(self.spark, self.path)
        self._trades.append(step_log.done + 1, trades, _get_last_trades)
        step_log.record()

    @property
    def _trades(self) -> StepTable:
        return StepTable(self.spark, self.path, _LAST_TRADES_SCHEMA, "symbol")


def tick_archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of deduplicated trades, partitioned by ``day`` and ``hour``."""
    return _hourly_table(spark, path, TABLE_SCHEMAS["ticks"])


def minute_bars_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of minute bars per symbol, partitioned by ``day`` and ``hour``."""
    return _hourly_table(spark, path, _MINUTE_BARS_SCHEMA)


def start_quotes(
    ticks: DataFrame,
    watchlist: DataFrame,
    quotes: QuoteTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates quotes for ``watchlist`` symbols. Other symbols are not stored."""

    def update_quotes(batch: DataFrame, _batch_id: int) -> None:
        quotes.update(filter_by_keys(_get_last_trades(batch), watchlist, "symbol"))

    return start_batches(
        ticks.filter(is_finite("price")).drop("size"),
        update_quotes,
        checkpoint,
        trigger_interval,
    )


def start_tick_archive(
    ticks: DataFrame,
    archive: PartitionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Archive each trade exactly once, reading only the partitions that its batch affects."""
    return start_batches(
        ticks,
        lambda batch, _: _archive_batch(batch, archive),
        checkpoint,
        trigger_interval,
    )


def start_minute_bars(
    ticks: DataFrame,
    archive: PartitionedTable,
    bars: PartitionedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Archive trades and rebuild the bars of each affected hourly partition from the archive.

    A replayed batch overwrites the same partitions, so bars are written once, without a journal.
    """

    def archive_and_rebuild(batch: DataFrame, _batch_id: int) -> None:
        if partitions := _archive_batch(batch, archive):
            bars.replace(
                _with_hour(minute_bars(archive.read(partitions), has_copies=False))
            )

    return start_batches(ticks, archive_and_rebuild, checkpoint, trigger_interval)


def summarize_archive(archive: PartitionedTable) -> DataFrame:
    """Return the archive's trade count, time range and volume per symbol and day."""
    return (
        archive.read()
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("n_ticks"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
            F.sum(finite_or_zero("size")).alias("volume"),
        )
    )


def _get_last_trades(trades: DataFrame) -> DataFrame:
    return latest_per_key(trades, ["symbol"], ["datetime", "tick_id"])


def _hourly_table(spark: SparkSession, path: str, fields: str) -> PartitionedTable:
    schema = StructType.fromDDL(f"{fields}, day date, hour int")
    return PartitionedTable(
        spark, path, schema, HOURLY_PARTITION_COLUMNS, ("symbol", "datetime")
    )


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumns({"day": day_of("datetime"), "hour": F.hour("datetime")})


def _archive_batch(batch: DataFrame, archive: PartitionedTable) -> dict[Partition, int]:
    """Archive a batch's new trades and return its input row count per hourly partition."""
    return archive.append_new(_with_hour(batch), ["tick_id"])
