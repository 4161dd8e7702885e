"""Upsert search hits into the instrument table and resolve symbol aliases."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.strict_json import string_value
from marketlake.functions.symbols import qualify_symbol
from marketlake.functions.text import null_if_empty
from marketlake.operators.search import HIT_FIELDS, explode_hits
from marketlake.plans.graphs import follow_chains

UPDATED_FIELDS = ("description", "type", "currency_code")


def extract_instrument_hits(replies: DataFrame) -> DataFrame:
    """Convert the hits in decoded search replies to instrument rows.

    ``symbol`` is null if the hit has no exchange or no symbol.
    """
    fields = {name: string_value(F.col("fields")[name]) for name in HIT_FIELDS}
    return explode_hits(replies, "variant").select(
        qualify_symbol(
            null_if_empty(fields["exchange"]), null_if_empty(fields["symbol"])
        ).alias("symbol"),
        "searched_at",
        "search_id",
        "hit_pos",
        fields["exchange"].alias("exchange"),
        fields["symbol"].alias("short_name"),
        *[fields[name].alias(name) for name in UPDATED_FIELDS],
    )


def merge_instruments(instruments: DataFrame, hits: DataFrame) -> DataFrame:
    """Upsert the latest hit for each symbol into ``instruments`` and record the ``action`` taken.

    Fields missing from the hit keep their stored values. No rows are deleted.
    """
    identity_fields = ("exchange", "short_name")
    hit = F.struct(
        "searched_at", "search_id", "hit_pos", *identity_fields, *UPDATED_FIELDS
    )
    latest_hits = (
        hits.filter(F.isnotnull("symbol"))
        .groupBy("symbol")
        .agg(F.max(hit).alias("hit"))
    )

    is_new = F.isnull("stored")
    updated_cols = {name: F.coalesce(f"hit.{name}", name) for name in UPDATED_FIELDS}
    identity_cols = {
        name: F.when(is_new, F.col("hit")[name]).otherwise(F.col(name))
        for name in identity_fields
    }
    has_changed = reduce(
        or_, (~value.eqNullSafe(F.col(name)) for name, value in updated_cols.items())
    )
    action = (
        F.when(is_new, "inserted").when(has_changed, "updated").otherwise("unchanged")
    )
    return (
        instruments.withColumn("stored", F.lit(True))
        .join(latest_hits, "symbol", "full")
        .withColumns({**updated_cols, **identity_cols, "action": action})
        .drop("stored", "hit")
    )


def resolve_symbol_aliases(instruments: DataFrame) -> DataFrame:
    """Resolve each instrument's ``original_name`` chain to the symbol its prices are stored under.

    ``status`` is ``resolved``, ``dangling`` (the last name is not a known instrument) or ``loop``.
    """
    alias_target = F.nullif("original_name", "symbol")
    aliases = instruments.select(
        F.col("symbol").alias("node"), alias_target.alias("target")
    ).dropna()
    edges = aliases.join(instruments, F.col("target") == F.col("symbol"), "left_semi")
    paths = follow_chains(edges)

    has_path = F.isnotnull("node")
    endpoints = instruments.join(
        paths, F.col("symbol") == F.col("node"), "left"
    ).select(
        "symbol",
        F.when(has_path, F.col("target"))
        .otherwise(F.col("symbol"))
        .alias("final_symbol"),
        F.when(has_path, F.col("hops")).otherwise(0).cast("int").alias("hops"),
    )
    outgoing_aliases = aliases.select(F.col("node").alias("final_symbol"), "target")
    status = (
        F.when(F.isnull("final_symbol"), "loop")
        .when(F.isnotnull("target"), "dangling")
        .otherwise("resolved")
    )
    return endpoints.join(outgoing_aliases, "final_symbol", "left").select(
        "symbol", status.alias("status"), "final_symbol", "hops"
    )
