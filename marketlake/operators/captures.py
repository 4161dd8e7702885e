"""Decode price bars from captured feed replies.

A reply consists of its messages in sequence order, up to and including the first completion marker.
Its bars come from the first block in those messages. Both the marker and the block are found with
``min``, so decoding takes a single aggregation: duplicate and out-of-order messages do not affect
the result, and a reply's messages never have to be collected.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import parse_feed_number
from marketlake.functions.symbols import extract_exchange
from marketlake.functions.times import day_of, from_epoch, utc_to_local
from marketlake.operators.requests import with_defaults
from marketlake.operators.sessions import DEFAULT_ZONE, with_zone
from marketlake.plans.joins import lookup_join
from marketlake.schemas import OHLCV_COLUMNS

# Feed wire format: the end-of-reply marker and the delimiters of a block of bars.
COMPLETION_MARKER = "series_completed"
BLOCK_START = '"s":['
BLOCK_END = "}]"

MAX_EPOCH = 1e10
SERIES_BAR_KEY = ("symbol", "interval_code", "extended_session", "datetime")

_INNERMOST_LIST = r"\[([^\[\]]*+)\]"


def is_marker() -> Column:
    """Return whether the message body contains the completion marker."""
    return F.col("body").contains(COMPLETION_MARKER)


def truncate_at_completion(captures: DataFrame) -> DataFrame:
    """Deduplicate messages and drop those after each reply's first completion marker, if any."""
    markers = (
        captures.filter(is_marker())
        .groupBy("request_id")
        .agg(F.min("seq").alias("marker_seq"))
    )
    return (
        lookup_join(captures.distinct(), markers, "request_id", "left")
        .filter("marker_seq IS NULL OR seq <= marker_seq")
        .drop("marker_seq")
    )


def digest(captures: DataFrame) -> DataFrame:
    """Replace ``body`` with the fields used in decoding: ``is_marker`` and its first ``block``."""
    start = F.instr("body", BLOCK_START)
    end = F.position(F.lit(BLOCK_END), "body", start)
    block = F.when(
        (start > 0) & (end > 0), F.substr("body", start, end - start + len(BLOCK_END))
    )
    return captures.withColumns({"is_marker": is_marker(), "block": block}).drop("body")


def assemble_replies(messages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the output of :func:`digest` to one row per request, with any ``extra_aggs``.

    ``marker_seq`` is null for an incomplete reply. ``symbol`` and ``block`` are null if the reply
    has no block or its first block comes after the marker.
    """
    first_block = F.when(F.col("block").isNotNull(), F.struct("seq", "symbol", "block"))
    is_in_reply = F.expr("marker_seq IS NULL OR first_block.seq <= marker_seq")
    return (
        messages.groupBy("request_id")
        .agg(
            F.min(F.when(F.col("is_marker"), F.col("seq"))).alias("marker_seq"),
            F.min(first_block).alias("first_block"),
            *extra_aggs,
        )
        .withColumns(
            {
                name: F.when(is_in_reply, F.col("first_block")[name])
                for name in ("symbol", "block")
            }
        )
        .drop("first_block")
    )


def explode_block_bars(replies: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each reply's block into one row per bar; non-numeric values become null.

    Bars are matched as innermost lists, so the surrounding keys and nesting do not matter.
    ``bar_pos`` is assigned before bars with an invalid epoch are dropped.
    """
    bar_lists = F.regexp_extract_all("block", F.lit(_INNERMOST_LIST))
    passthrough_columns = ["request_id", "symbol", *extra_columns]
    parsed_values = [
        parse_feed_number(F.get("tokens", position)).alias(name)
        for position, name in enumerate(("epoch", *OHLCV_COLUMNS))
    ]
    return (
        replies.select(
            *passthrough_columns, F.posexplode(bar_lists).alias("bar_pos", "list")
        )
        .select(*passthrough_columns, "bar_pos", F.split("list", ",").alias("tokens"))
        .select(
            *passthrough_columns, "bar_pos", F.inline(F.array(F.struct(*parsed_values)))
        )
        .filter(F.abs("epoch") <= MAX_EPOCH)
    )


def decode_bars(captures: DataFrame) -> DataFrame:
    """Decode each reply into raw bars, preserving request ID, position, epoch and nulls."""
    return explode_block_bars(assemble_replies(digest(captures)))


def fill_missing_cells(decoded: DataFrame) -> DataFrame:
    """Fill null OHLCV values with 0 and count them in ``n_filled``.

    ``sticky_volume`` applies a stricter rule: it is 0 for every bar from a reply's first missing
    value onward, since those volumes are considered unreliable.
    """
    # Window partitions are bounded: a reply's bars all come from a single message.
    running_window = Window.partitionBy("request_id").orderBy("bar_pos")
    n_filled = reduce(add, (F.isnull(name).cast("int") for name in OHLCV_COLUMNS))
    zero_filled = {name: F.coalesce(name, F.lit(0.0)) for name in OHLCV_COLUMNS}
    sticky_volume = F.when(F.max("n_filled").over(running_window) > 0, 0.0).otherwise(
        F.col("volume")
    )
    return decoded.withColumns({"n_filled": n_filled, **zero_filled}).withColumn(
        "sticky_volume", sticky_volume
    )


def fill_missing(decoded: DataFrame, sticky: bool = True) -> DataFrame:
    """Fill nulls with 0; if ``sticky``, also zero a reply's volumes from its first null onward."""
    volume = F.col("sticky_volume" if sticky else "volume")
    filled = fill_missing_cells(decoded).withColumn("volume", volume)
    return filled.drop("n_filled", "sticky_volume")


def epoch_to_local(decoded: DataFrame, zone: Column | str = DEFAULT_ZONE) -> DataFrame:
    """Convert ``epoch`` to a local ``datetime`` in ``zone``, a time zone name or column."""
    timestamp = from_epoch(F.col("epoch"))
    if isinstance(zone, Column) or zone != DEFAULT_ZONE:
        timestamp = utc_to_local(timestamp, F.lit(zone))
    return decoded.withColumn("datetime", timestamp)


def select_bar_columns(df: DataFrame, symbol: str | None = None) -> DataFrame:
    """Select and cast the seven bar columns; ``symbol``, if given, overrides the symbol column."""
    return df.select(
        F.col("datetime").cast("timestamp_ntz"),
        F.col("symbol") if symbol is None else F.lit(symbol).alias("symbol"),
        *[F.col(name).cast("double") for name in OHLCV_COLUMNS],
    )


def build_downloaded_bars(captures: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Decode bars, fill missing values and add timestamps, keeping request ID and position."""
    return epoch_to_local(fill_missing(decode_bars(captures)), zone)


def compare_utc_and_exchange_time(decoded: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each bar's UTC and exchange time, and whether they fall in different months."""
    utc_month, local_month = (
        F.trunc(day_of(name), "month") for name in ("utc_time", "local_time")
    )
    return (
        with_zone(decoded, sessions, extract_exchange("symbol"))
        .select("request_id", "symbol", "bar_pos", "zone", "epoch")
        .withColumn("utc_time", from_epoch(F.col("epoch")))
        .withColumn("local_time", utc_to_local("utc_time", F.col("zone")))
        .withColumn("month_differs", utc_month != local_month)
        .drop("epoch")
    )


def get_reply_status(replies: DataFrame) -> DataFrame:
    """Return whether each reply ``completed`` and, if it has no bars, the ``reason``."""

    def has_valid_epoch(values: Column) -> Column:
        return F.abs(parse_feed_number(F.substring_index(values, ",", 1))) <= MAX_EPOCH

    has_bars = F.exists(
        F.regexp_extract_all("block", F.lit(_INNERMOST_LIST)), has_valid_epoch
    )
    reason = (
        F.when(F.isnull("block"), "no_block")
        .when(has_bars, None)
        .otherwise("empty_block")
    )
    return replies.select(
        "request_id",
        F.isnotnull("marker_seq").alias("completed"),
        reason.alias("reason"),
    )


def find_empty_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Find requests that returned no bars; ``reason`` is no_messages, no_block or empty_block."""
    reason = F.when(F.isnull("completed"), "no_messages").otherwise(F.col("reason"))
    return (
        requests.join(
            get_reply_status(assemble_replies(digest(captures))), "request_id", "left"
        )
        .select("request_id", "symbol", "exchange", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def build_bar_versions(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Inner-join downloaded bars to their requests to add the series key and request time."""
    request_metadata = with_defaults(requests).select(
        "request_id", "interval_code", "extended_session", "requested_at"
    )
    return (
        build_downloaded_bars(captures)
        .join(request_metadata, "request_id")
        .select(
            *SERIES_BAR_KEY, *OHLCV_COLUMNS, "requested_at", "request_id", "bar_pos"
        )
        .withColumn("n_versions", F.lit(1).cast("bigint"))
    )


def get_latest_versions(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the most recently downloaded bar per series and timestamp, with any ``extra_aggs``.

    The result is itself a versions table, so later downloads can be merged in incrementally.
    """
    fields = ("requested_at", "request_id", "bar_pos", *OHLCV_COLUMNS)
    latest_version = F.max(F.struct(*fields))
    return versions.groupBy(*SERIES_BAR_KEY).agg(
        *[latest_version[name].alias(name) for name in fields],
        F.sum("n_versions").alias("n_versions"),
        *extra_aggs,
    )
