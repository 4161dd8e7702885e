"""Streaming jobs that finalize each request once from out-of-order rows."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.plans.bounds import empty_frame
from marketlake.plans.joins import filter_by_keys, lookup_join
from marketlake.plans.workspace import cached
from marketlake.sources import storage
from marketlake.sources.steps import StepLog, StepTable
from marketlake.sources.tables import write_table
from marketlake.streaming.runner import start_batches

# How long the feed can be idle before a request times out.
FEED_TIMEOUT = timedelta(seconds=5)
MICROSECOND = timedelta(microseconds=1)

_MAX_WATERMARK = 2**63 - 1


@dataclass(frozen=True)
class RequestStateStore(ABC):
    """Buffers the rows of open requests in tables under ``folder`` until they can be finalized.

    By default there is no watermark, so no request expires before :meth:`close`. If ``lateness``
    is set, a request is also finalized once event time has advanced that far past it. Rows that
    arrive for a finalized request do not affect the results and are available in :meth:`late_rows`.

    Unlike Spark's per-key state, the tables are not limited by memory, and no single task has to
    process all the rows of a request.
    """

    spark: SparkSession
    folder: str
    timeout: timedelta = FEED_TIMEOUT
    lateness: timedelta | None = None

    # The row schema must include ``request_id`` and the event time ``at`` in microseconds.
    _ROWS: ClassVar[str]
    _RESULTS: ClassVar[str]
    _RESULTS_FOLDER: ClassVar[str]

    def close(self) -> None:
        """Finalize all open requests. Call this after the stream has stopped."""
        step_log = StepLog(self.spark, self.folder)
        with cached(self._settle(self._open_rows(), _MAX_WATERMARK)) as finalized:
            self._emit(step_log.done + 1, finalized)
        self._open.append(step_log.done + 1, self._open.read(0))
        step_log.record()

    def late_rows(self) -> DataFrame:
        """Return the rows that arrived after their request was finalized."""
        return self._read("late", self._ROWS)

    @abstractmethod
    def _settle(self, df: DataFrame, watermark: int | None) -> DataFrame:
        """Return one row per finalized request, assuming input is complete before ``watermark``."""

    def _results_of(self, finalized: DataFrame) -> DataFrame:
        return finalized

    def _clocks(self) -> list[Column]:
        """Return one event-time column per input. The slowest input determines the watermark."""
        return [F.col("at")]

    def _start(self, df: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        return start_batches(
            df, self._on_batch, f"{self.folder}/checkpoint", trigger_interval
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        step_log = StepLog(self.spark, self.folder)
        if step_log.is_replay(batch_id):
            return
        with cached(batch):
            id_bounds = F.min("request_id"), F.max("request_id")
            min_id, max_id, *batch_times = batch.agg(
                *id_bounds, *map(F.max, self._clocks())
            ).first()
            max_times = list(
                map(_max_time, batch_times, step_log.last.get("clocks", batch_times))
            )
            watermark = None
            if self.lateness is not None and None not in max_times:
                watermark = min(max_times) - self.lateness // MICROSECOND
            self._advance(
                step_log.done,
                batch,
                F.col("request_id").between(min_id, max_id),
                watermark,
            )
        step_log.record(batch_id=batch_id, clocks=max_times)

    def _advance(
        self, last_step: int, batch: DataFrame, id_filter: Column, watermark: int | None
    ) -> None:
        """Apply a batch. The tables are sorted by request ID, so ``id_filter`` skips most files."""
        finalized_ids = self._ended.read(last_step)
        self._write(
            "late",
            last_step + 1,
            filter_by_keys(batch, finalized_ids.filter(id_filter), "request_id"),
        )
        new_rows = _exclude_requests(batch, finalized_ids.filter(id_filter))
        if watermark is None:
            buffered_rows = filter_by_keys(
                self._open.read(last_step).filter(id_filter), new_rows, "request_id"
            )
        else:
            buffered_rows = self._open_rows()
        with cached(
            self._settle(new_rows.unionByName(buffered_rows), watermark)
        ) as finalized:
            self._emit(last_step + 1, finalized)
            self._open.append(
                last_step + 1,
                _exclude_requests(new_rows, finalized),
                lambda df: _exclude_requests(df, finalized_ids),
            )

    def _emit(self, step: int, finalized: DataFrame) -> None:
        results = self._results_of(finalized).select(
            StructType.fromDDL(self._RESULTS).names
        )
        self._write(self._RESULTS_FOLDER, step, results)
        self._ended.append(step, finalized)

    def _open_rows(self) -> DataFrame:
        last_step = StepLog(self.spark, self.folder).done
        df = self._open.read(last_step)
        (min_id,) = df.agg(F.min("request_id")).first()
        return _exclude_requests(
            df, self._ended.read(last_step).filter(F.col("request_id") >= min_id)
        )

    def _results(self) -> DataFrame:
        return self._read(self._RESULTS_FOLDER, self._RESULTS)

    @property
    def _open(self) -> StepTable:
        return StepTable(self.spark, f"{self.folder}/open", self._ROWS, "request_id")

    @property
    def _ended(self) -> StepTable:
        return StepTable(
            self.spark, f"{self.folder}/ended", "request_id bigint", "request_id"
        )

    def _write(self, name: str, step: int, df: DataFrame) -> None:
        path = f"{self.folder}/{name}/step={step}"
        if storage.exists(self.spark, path) or not df.isEmpty():
            write_table(df, path)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not storage.exists(self.spark, path):
            return empty_frame(self.spark, StructType.fromDDL(schema))
        df = self.spark.read.schema(f"{schema}, step bigint").parquet(
            storage.escape_glob(path)
        )
        return df.filter(F.col("step") <= StepLog(self.spark, self.folder).done).drop(
            "step"
        )


def _exclude_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    return lookup_join(df, requests.select("request_id"), "request_id", "left_anti")


def _max_time(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)
