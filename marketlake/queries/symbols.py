"""Queries for symbol resolution, instrument metadata, search and quotes."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.instruments import decode_searches, upsert_instruments
from marketlake.operators import instruments, quotes, requests, search
from marketlake.plans.workspace import new_scratch_path
from marketlake.sources.tables import read_repartitioned, read_table, read_tables


def symbol_qualify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualify each request's symbol, apply defaults, and flag invalid requests."""
    return requests.qualify_symbols(read_table(spark, data_dir, "requests"))


def symbol_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's instrument and exchange time zone, keeping unmatched symbols."""
    tables = read_tables(spark, data_dir, "requests", "instruments", "sessions")
    return requests.resolve_symbols(*tables)


def symbol_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instruments matching each text search, optionally filtered by exchange."""
    return search.symbol_search(
        *read_tables(spark, data_dir, "searches", "instruments")
    )


def search_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored remote search responses into one row per hit and report malformed responses."""
    return decode_searches(
        read_repartitioned(spark, data_dir, "searches"),
        new_scratch_path(spark, "searches"),
    )


def instruments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest search hit for each symbol into the instruments table."""
    searches_df = read_repartitioned(spark, data_dir, "searches")
    existing_df = read_table(spark, data_dir, "instruments")
    merged_df = upsert_instruments(
        searches_df, existing_df, new_scratch_path(spark, "instruments")
    )
    return merged_df.select("symbol", *instruments.UPDATED_FIELDS, "action")


def symbol_alias_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each instrument's ``original_name`` alias chain to its final symbol."""
    return instruments.resolve_symbol_aliases(
        read_table(spark, data_dir, "instruments")
    )


def quote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full quote snapshot for each symbol on the watchlist."""
    tables = read_tables(
        spark, data_dir, "ticks", "instruments", "sessions", "watchlist"
    )
    return quotes.quote_snapshot(*tables)
