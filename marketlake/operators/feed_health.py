"""Feed health metrics: message sequence errors within replies, and request outcomes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.symbols import extract_exchange, is_qualified
from marketlake.functions.times import MICROS_PER_MINUTE, day_of, to_micros
from marketlake.operators.captures import is_marker
from marketlake.operators.requests import with_defaults
from marketlake.plans.series import RunningAggregate, Series

_MESSAGES_PER_BLOCK = 4096
_DURATION_MICROS_PER_BLOCK = 10_000


def capture_sequence_audit(captures: DataFrame) -> DataFrame:
    """Audit the message sequence of each reply.

    Reports the completion marker's sequence number, counts of duplicate, missing and out-of-order
    messages, and the longest gap between arrivals.
    """
    messages = captures.groupBy("request_id", "seq").agg(
        F.count("*").alias("copies"),
        F.min(to_micros("received_at")).alias("at"),
        F.bool_or(is_marker()).alias("is_marker"),
    )
    by_seq = Series(
        ("request_id",), ("seq",), F.floor(F.col("seq") / _MESSAGES_PER_BLOCK)
    ).fitted_to(captures)
    by_arrival = by_seq.ordered_by(
        "at", "seq", block=F.floor(F.col("at") / MICROS_PER_MINUTE)
    )
    max_prior_arrival = RunningAggregate(F.max, F.col("at"), before=True)
    annotated = by_seq.running(
        by_arrival.running(messages, previous_at=max_prior_arrival),
        predecessors_at=max_prior_arrival,
        after_marker=RunningAggregate(F.max, F.col("is_marker"), before=True),
    )

    is_in_reply = ~F.col("after_marker").eqNullSafe(True)
    valid_seq = F.when(is_in_reply & (F.col("seq") >= 0), F.col("seq"))
    return annotated.groupBy("request_id").agg(
        F.count("*").alias("n_messages"),
        (F.sum("copies") - F.count("*")).alias("n_repeats"),
        F.min(F.when(F.col("is_marker"), F.col("seq"))).alias("marker_seq"),
        F.count_if(is_in_reply).alias("n_kept"),
        F.coalesce(F.max(valid_seq) - F.count(valid_seq) + 1, F.lit(0)).alias(
            "n_missing"
        ),
        F.count_if(F.col("at") < F.col("predecessors_at")).alias("n_overtaken"),
        F.coalesce(F.max(F.col("at") - F.col("previous_at")), F.lit(0)).alias(
            "longest_silence_us"
        ),
    )


def request_outcomes(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Report completed, incomplete and unanswered requests and latency per day and exchange.

    The median and 95th percentile are exact. They are computed from cumulative counts over a
    duration histogram, so a high-volume day and exchange is never sorted in a single task.
    """
    symbol = F.col("symbol")
    exchange = F.when(is_qualified(symbol), extract_exchange(symbol)).otherwise(
        F.col("exchange")
    )
    request_metadata = with_defaults(requests).select(
        "request_id",
        "requested_at",
        day_of("requested_at").alias("day"),
        exchange.alias("exchange"),
    )
    replies = captures.groupBy("request_id").agg(
        F.min(F.when(is_marker(), F.col("received_at"))).alias("completed_at"),
        F.lit(True).alias("answered"),
    )
    duration = to_micros("completed_at") - to_micros("requested_at")
    histogram = (
        request_metadata.join(replies, "request_id", "left")
        .groupBy("day", "exchange", duration.alias("duration"))
        .agg(
            F.count("*").alias("asked"),
            F.count("answered").alias("answered"),
            F.count("completed_at").alias("completed"),
        )
    )

    # Rows with a null duration contribute no completed requests, so they can go in any block.
    block = F.floor(F.coalesce("duration", F.lit(0)) / _DURATION_MICROS_PER_BLOCK)
    by_duration = Series(("day", "exchange"), ("duration",), block).fitted_to(
        request_metadata
    )
    cumulative_counts = by_duration.reversed().running(
        by_duration.running(
            histogram, up_to_here=RunningAggregate(F.sum, F.col("completed"))
        ),
        slower=RunningAggregate(F.sum, F.col("completed"), before=True),
    )

    def quantile(q: Fraction) -> Column:
        total = F.col("up_to_here") + F.coalesce("slower", F.lit(0))
        reaches_quantile = F.col("up_to_here") * q.denominator >= total * q.numerator
        return F.min(F.when(reaches_quantile, F.col("duration")))

    return cumulative_counts.groupBy("day", "exchange").agg(
        F.sum("asked").alias("n_requests"),
        F.sum("completed").alias("n_completed"),
        F.sum(F.col("answered") - F.col("completed")).alias("n_broken"),
        F.sum(F.col("asked") - F.col("answered")).alias("n_unanswered"),
        quantile(Fraction(1, 2)).alias("median_us"),
        quantile(Fraction(19, 20)).alias("p95_us"),
    )
