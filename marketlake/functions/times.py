"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

These helpers never convert to timezone-aware timestamps, so daylight saving time (DST) transitions
in the session time zone cannot shift a bar's timestamp.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import full_match

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

DATETIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?"
)


def _unix_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def time_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would assume the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_datetime(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd[ HH:mm:ss[.fraction]]``, returning null for invalid input."""
    return F.when(full_match(text, DATETIME), text.try_cast("timestamp_ntz"))


def to_micros(time_col: str) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    # Use subtraction because timestamp_diff first converts both values to the session time zone.
    return F.call_function(
        "div", F.col(time_col) - _unix_epoch(), F.expr("INTERVAL 1 MICROSECOND")
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. This is the inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _unix_epoch())


def from_epoch(seconds: Column) -> Column:
    """Convert fractional epoch seconds to a UTC timestamp, rounded to the nearest microsecond."""
    whole_seconds = F.floor(seconds)
    fraction_micros = F.rint((seconds - whole_seconds) * MICROS_PER_SECOND).cast(
        "bigint"
    )
    return from_micros(whole_seconds * MICROS_PER_SECOND + fraction_micros)


def utc_to_local(time_col: Column | str, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for DST."""
    return F.convert_timezone(F.lit("UTC"), zone, time_col)


def minute_of_day(time_col: str) -> Column:
    """Return the number of whole minutes since midnight (0 to 1439)."""
    return F.hour(time_col) * 60 + F.minute(time_col)


def floor_minutes(time_col: str, bucket_minutes: Column | int) -> Column:
    """Floor a timestamp to the start of its bucket. ``bucket_minutes`` must divide a day evenly."""
    offset = F.pmod(
        to_micros(time_col), F.lit(bucket_minutes).cast("bigint") * MICROS_PER_MINUTE
    )
    return F.timestamp_add("MICROSECOND", -offset, time_col)


def day_of(time_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(time_col).cast("date")


def year_and_month(time_col: str) -> dict[str, Column]:
    """Derive the ``year`` and ``month`` partition columns from a timestamp or date column."""
    return {"year": F.year(time_col), "month": F.month(time_col)}


def object_key(prefix: Column | str) -> Column:
    """Build the key ``YYYY/PREFIX_YYYY_MM.csv`` from the ``year`` and ``month`` columns."""
    return F.format_string(
        "%1$04d/%2$s_%1$04d_%3$02d.csv", "year", F.lit(prefix), "month"
    )
