"""Detect feed requests that time out without a response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.times import to_micros
from marketlake.plans.joins import lookup_join
from marketlake.streaming.ledger import MICROSECOND, RequestStateStore


class TimeoutMonitor(RequestStateStore):
    """Records under ``folder`` whether each request received a message within ``timeout``.

    A message received on time can reach the stream arbitrarily late, so by default :meth:`close`
    writes the results and :meth:`pending` gives provisional ones until then. If ``lateness`` is set,
    a result is written once both streams have advanced that far past the request's deadline.
    Late-arriving requests still get a result.
    """

    _ROWS = "request_id bigint, is_request boolean, seq bigint, at bigint"
    _RESULTS = (
        "request_id bigint, timed_out boolean, n_messages bigint, first_reply_us bigint"
    )
    _RESULTS_FOLDER = "verdicts"

    def start(
        self,
        requests: DataFrame,
        captures: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume both streams."""
        sent = requests.select(
            "request_id", F.lit(True), F.lit(None), to_micros("requested_at")
        )
        received = captures.select(
            "request_id", F.lit(False), "seq", to_micros("received_at")
        )
        return self._start(
            sent.union(received).toDF("request_id", "is_request", "seq", "at"),
            trigger_interval,
        )

    def verdicts(self) -> DataFrame:
        """Return the timeout results written so far."""
        return self._results()

    def pending(self) -> DataFrame:
        """Return provisional results for open requests, as if the input ended now."""
        return self._verdicts(self._open_rows(), F.lit(True))

    def _clocks(self) -> list[Column]:
        return [
            F.when(F.col("is_request") == flag, F.col("at")) for flag in (True, False)
        ]

    def _settle(self, df: DataFrame, watermark: int | None) -> DataFrame:
        return self._verdicts(
            df, F.col("at") + self.timeout // MICROSECOND < F.lit(watermark)
        )

    def _verdicts(self, df: DataFrame, is_due: Column) -> DataFrame:
        requests = df.filter(F.col("is_request") & is_due)
        request_times = requests.groupBy("request_id").agg(
            F.max("at").alias("asked_at")
        )
        latency = F.col("at") - F.col("asked_at")
        is_on_time = latency.between(0, self.timeout // MICROSECOND)
        reply_stats = (
            lookup_join(
                df.filter("NOT is_request"),
                request_times,
                "request_id",
                where=is_on_time,
            )
            .groupBy("request_id")
            .agg(
                F.count_distinct("seq").alias("n"),
                F.min(latency).alias("first_reply_us"),
            )
        )
        return request_times.join(reply_stats, "request_id", "left").select(
            "request_id",
            F.isnull("n").alias("timed_out"),
            F.coalesce("n", F.lit(0)).alias("n_messages"),
            "first_reply_us",
        )
