"""Split captured messages into frames and parse their quote updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.strict_json import (
    nan_placeholder,
    number_value,
    parse_strict,
    replace_bare_nan,
    string_value,
)

# Feed wire format: the header before each payload, and the method and fields of a quote.
FRAME_HEADER = "~m~([0-9]+)~m~"
QUOTE_METHOD = "quote_update"
QUOTE_FIELDS = ("lp", "lp_time", "ch", "chp", "volume")


def split_frames(captures: DataFrame) -> DataFrame:
    """Explode each message into frames with ``frame_pos``, ``payload`` and ``length_ok``."""
    lengths = F.regexp_extract_all("body", F.lit(FRAME_HEADER))
    payloads = F.slice(F.split("body", FRAME_HEADER), 2, F.size(lengths))
    frames = F.arrays_zip(lengths.alias("length"), payloads.alias("payload"))
    declared_length = F.col("frame.length").try_cast("bigint")
    return (
        captures.select("*", F.posexplode(frames).alias("frame_pos", "frame"))
        .withColumn("payload", F.col("frame.payload"))
        .withColumn("length_ok", declared_length.eqNullSafe(F.length("payload")))
        .drop("body", "frame")
    )


def messages_split(captures: DataFrame) -> DataFrame:
    """Split deduplicated messages into frames and parse each frame's ``method`` and ``params``.

    String parameters are decoded; all others remain JSON text. Heartbeats, handshakes and
    truncated frames have a null method.
    """
    payload = F.col("payload")
    placeholder = F.col("stand_in")
    valid_json = F.when(placeholder.isNull(), payload).otherwise(
        replace_bare_nan(payload, placeholder)
    )
    call = parse_strict(valid_json, "struct<m: variant, p: array<string>>")
    params = F.transform(
        "call.p",
        lambda x: F.coalesce(F.replace(x, placeholder, F.lit("NaN")), x, F.lit("null")),
    )
    method = F.when(F.isnotnull("call.p"), string_value(F.col("call.m")))
    is_call = F.isnotnull("method")
    return (
        split_frames(captures.select("request_id", "seq", "body").distinct())
        .withColumn(
            "stand_in", F.when(payload.contains("NaN"), nan_placeholder(payload))
        )
        .withColumn("call", F.explode_outer(call))
        .withColumn("method", method)
        .withColumn("n_params", F.when(is_call, F.size("call.p")))
        .withColumn("params", F.when(is_call, params))
        .drop("stand_in", "call")
    )


def parse_quote_updates(captures: DataFrame) -> DataFrame:
    """Return one row per successful quote update; missing or non-numeric fields are null."""

    def may_contain_quotes(name: str) -> Column:
        # The method name may be Unicode-escaped in JSON, so text with escapes must pass the filter.
        return F.col(name).contains(QUOTE_METHOD) | F.col(name).contains("\\u")

    def get_field(path: str) -> Column:
        return F.try_variant_get("update", path, "variant")

    call = parse_strict(F.col("payload"), "struct<m: string, p: array<variant>>")
    order_columns = ("received_at", "request_id", "seq", "frame_pos")
    return (
        split_frames(
            captures.filter(may_contain_quotes("body")).drop("symbol").distinct()
        )
        .filter(may_contain_quotes("payload"))
        .select(*order_columns, F.explode(call).alias("call"))
        .filter(F.col("call.m") == QUOTE_METHOD)
        .select(*order_columns, F.get("call.p", 1).alias("update"))
        .filter(string_value(get_field("$.s")) == "ok")
        .filter(get_field("$.v").try_cast("map<string, variant>").isNotNull())
        .select(
            string_value(get_field("$.n")).alias("symbol"),
            *order_columns,
            *[
                number_value(get_field(f"$.v.{name}")).alias(name)
                for name in QUOTE_FIELDS
            ],
        )
        .filter(F.isnotnull("symbol"))
    )


def merge_quote_updates(captures: DataFrame) -> DataFrame:
    """Return each symbol's latest quote, using the last non-null value of each field."""
    order_key = F.struct("received_at", "request_id", "seq", "frame_pos")
    latest_aggs = [
        F.max_by(name, F.when(F.isnotnull(name), order_key)).alias(name)
        for name in QUOTE_FIELDS
    ]
    return (
        parse_quote_updates(captures)
        .groupBy("symbol")
        .agg(F.count("*").alias("n_updates"), *latest_aggs)
    )
