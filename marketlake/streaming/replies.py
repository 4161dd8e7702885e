"""Assemble feed replies from a stream of captured messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.times import to_micros
from marketlake.operators.captures import (
    assemble_replies,
    explode_block_bars,
    digest,
    epoch_to_local,
    fill_missing,
)
from marketlake.plans.joins import lookup_join
from marketlake.schemas import BAR_SCHEMA
from marketlake.streaming.ledger import MICROSECOND, RequestStateStore


class ReplyAssembler(RequestStateStore):
    """Emits each request's bars once, when its reply completes or times out.

    A reply is complete once its end marker and all preceding messages have arrived with no gap
    longer than ``timeout``. Incomplete replies stay open until :meth:`close` or, if ``lateness`` is
    set, until event time has advanced that far past their first timeout.
    """

    _ROWS = "request_id long, symbol string, seq long, is_marker boolean, block string, at long"
    _RESULTS = f"request_id bigint, bar_pos int, {BAR_SCHEMA}, completed boolean"
    _RESULTS_FOLDER = "bars"

    def start(
        self, captures: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream of captured messages."""
        messages = digest(captures).withColumn("at", to_micros("received_at"))
        return self._start(messages.drop("received_at"), trigger_interval)

    def bars(self) -> DataFrame:
        """Return the bars emitted so far. ``completed`` is false if the reply timed out."""
        return self._results()

    def _settle(self, df: DataFrame, watermark: int | None) -> DataFrame:
        timeout_us = self.timeout // MICROSECOND
        replies = self._replies(df)
        if watermark is None:
            return replies.filter("completed")
        # An out-of-order message could still introduce a timeout gap before a complete reply.
        is_final = F.col("completed") & (F.col("first_at") - timeout_us <= watermark)
        return replies.filter(is_final | (F.col("last_at") + timeout_us < watermark))

    def _results_of(self, finalized: DataFrame) -> DataFrame:
        return epoch_to_local(fill_missing(explode_block_bars(finalized, "completed")))

    def _replies(self, messages: DataFrame) -> DataFrame:
        """Assemble each reply up to its first timeout, assuming no more messages arrive."""
        timeout_us = self.timeout // MICROSECOND
        # A timeout-sized bucket cannot contain a timeout gap, so only bucket bounds need sorting.
        next_bucket_start = F.lead("first").over(
            Window.partitionBy("request_id").orderBy("first")
        )
        first_gaps = (
            messages.groupBy(
                "request_id", F.col("at") - F.pmod("at", F.lit(timeout_us))
            )
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .withColumn("pause", next_bucket_start - F.col("last"))
            .filter(F.isnull("pause") | (F.col("pause") > timeout_us))
            .groupBy("request_id")
            .agg(F.min("last").alias("silent_from"))
        )
        on_time = lookup_join(
            messages, first_gaps, "request_id", where=F.expr("at <= silent_from")
        )
        markers = (
            on_time.filter("is_marker")
            .groupBy("request_id")
            .agg(F.min("seq").alias("marker"))
        )
        completion_flags = (
            lookup_join(
                on_time, markers, "request_id", where=F.expr("seq BETWEEN 0 AND marker")
            )
            .groupBy("request_id")
            .agg((F.count_distinct("seq") - 1 == F.min("marker")).alias("completed"))
        )
        return (
            assemble_replies(
                on_time, F.min("at").alias("first_at"), F.max("at").alias("last_at")
            )
            .join(completion_flags, "request_id", "left")
            .fillna({"completed": False})
        )
