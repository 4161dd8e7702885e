"""Queries that serve history requests from stored prices."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.history import process_history_requests
from marketlake.operators import history as operators
from marketlake.operators import quotes
from marketlake.operators.history import is_futures_request, is_intraday_request
from marketlake.operators.requests import BAD_CONTRACT, normalize
from marketlake.plans.workspace import new_scratch_path
from marketlake.sources.tables import read_table, read_tables

_ALL_STORED = ("bars", "ticks", "sessions", "splits", "contracts")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for all valid requests as a composable plan, without saving or reporting."""
    requests = read_table(spark, data_dir, "requests")
    return operators.history(
        requests, **_read_stored_tables(spark, data_dir, *_ALL_STORED)
    )


def history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests of any symbol format, contract, session and interval; reject invalid ones."""
    requests = read_table(spark, data_dir, "requests")
    return _get_requested_bars(
        requests, _read_stored_tables(spark, data_dir, *_ALL_STORED)
    )


def history_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted bars for daily, weekly and monthly non-futures requests."""
    requests = normalize(read_table(spark, data_dir, "requests")).filter(
        ~is_intraday_request()
    )
    # Keep requests with an invalid contract so that the job reports them.
    daily_requests = requests.filter(
        ~is_futures_request() | requests["error"].eqNullSafe(BAD_CONTRACT)
    )
    return _get_requested_bars(
        daily_requests, _read_stored_tables(spark, data_dir, "bars", "splits")
    )


def history_intraday_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build split-adjusted bars from ticks for minute and hourly non-futures requests."""
    requests = read_table(spark, data_dir, "requests")
    intraday_requests = requests.filter(is_intraday_request() & ~is_futures_request())
    return _get_requested_bars(
        intraday_requests,
        _read_stored_tables(spark, data_dir, "ticks", "sessions", "splits"),
    )


def history_futures_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars for daily, weekly and monthly requests for a numbered futures contract."""
    requests = read_table(spark, data_dir, "requests")
    futures_requests = requests.filter(is_futures_request() & ~is_intraday_request())
    return _get_requested_bars(
        futures_requests, _read_stored_tables(spark, data_dir, "bars", "contracts")
    )


def price_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last traded price as of each request's timestamp."""
    return quotes.price_at_request(
        *read_tables(spark, data_dir, "requests", "ticks", "sessions")
    )


def _read_stored_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    table_aliases = {"contracts": "futures_contracts"}
    return {
        name: read_table(spark, data_dir, table_aliases.get(name, name))
        for name in names
    }


def _get_requested_bars(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    return process_history_requests(
        requests, new_scratch_path(requests.sparkSession, "history"), **tables
    ).bars
