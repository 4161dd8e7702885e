"""Exchange trading hours and time zones.

The sessions table has one row per exchange and does not grow with the data, so it is broadcast.
Exchanges missing from the table default to 24-hour trading in UTC.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.symbols import extract_exchange
from marketlake.functions.times import minute_of_day

REGULAR = "regular"
PRE = "pre"
POST = "post"
CLOSED = "closed"
DEFAULT_ZONE = "UTC"

_SESSION_BOUND_COLUMNS = (
    "extended_open",
    "regular_open",
    "regular_close",
    "extended_close",
)


def with_zone(df: DataFrame, sessions: DataFrame, exchange: Column) -> DataFrame:
    """Add the time ``zone`` of each row's ``exchange``."""
    joined = _join_sessions(df, sessions, exchange, "zone")
    return joined.withColumn("zone", F.coalesce("zone", F.lit(DEFAULT_ZONE)))


def with_session(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Classify each row's local ``datetime`` by its exchange's trading sessions.

    Adds boolean ``regular`` and ``extended`` flags and a ``session`` label (regular, pre, post or
    closed). Extended hours include regular hours.
    """
    joined = _join_sessions(
        df, sessions, extract_exchange("symbol"), *_SESSION_BOUND_COLUMNS
    )
    is_regular = F.coalesce(
        _in_minute_range("regular_open", "regular_close"), F.lit(True)
    )
    session = (
        F.when(is_regular, REGULAR)
        .when(_in_minute_range("extended_open", "regular_open"), PRE)
        .when(_in_minute_range("regular_close", "extended_close"), POST)
        .otherwise(CLOSED)
    )
    is_extended = is_regular | _in_minute_range("extended_open", "extended_close")
    return (
        joined.withColumn("_minute", minute_of_day("datetime"))
        .withColumns(
            {"regular": is_regular, "extended": is_extended, "session": session}
        )
        .drop("_minute", *_SESSION_BOUND_COLUMNS)
    )


def filter_by_session(
    df: DataFrame, sessions: DataFrame, extended: bool = False
) -> DataFrame:
    """Filter rows to regular or extended trading hours and add the ``regular`` flag."""
    flag_col = "extended" if extended else "regular"
    return (
        with_session(df, sessions).filter(F.col(flag_col)).drop("extended", "session")
    )


def _in_minute_range(start_col: str, end_col: str) -> Column:
    """Check whether ``_minute`` is in a half-open range, which may wrap past midnight."""
    has_started = F.col("_minute") >= F.col(start_col)
    is_before_end = F.col("_minute") < F.col(end_col)
    wraps_midnight = F.col(start_col) > F.col(end_col)
    return F.when(wraps_midnight, has_started | is_before_end).otherwise(
        has_started & is_before_end
    )


def _join_sessions(
    df: DataFrame, sessions: DataFrame, exchange: Column, *columns: str
) -> DataFrame:
    session_lookup = F.broadcast(
        sessions.select(F.col("exchange").alias("_exchange"), *columns)
    )
    return df.join(session_lookup, exchange == F.col("_exchange"), "left").drop(
        "_exchange"
    )
