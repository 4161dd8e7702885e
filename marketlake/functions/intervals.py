"""The thirteen supported bar intervals and their time bucketing expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.errors import InvalidInput
from marketlake.functions.times import day_of, floor_minutes

# Feed interval codes: intraday codes mapped to their length in minutes, then day, week and month.
INTRADAY_MINUTES = {
    "1": 1,
    "3": 3,
    "5": 5,
    "15": 15,
    "30": 30,
    "45": 45,
    "1H": 60,
    "2H": 120,
    "3H": 180,
    "4H": 240,
}
MINUTE, DAY, WEEK, MONTH = "1", "1D", "1W", "1M"

INTRADAY = tuple(INTRADAY_MINUTES)
CALENDAR = (DAY, WEEK, MONTH)
INTERVALS = INTRADAY + CALENDAR


def validate_intervals(codes: str | Iterable[str]) -> list[str]:
    """Return the distinct codes in input order; raise InvalidInput if empty or any is unknown."""
    unique_codes = [codes] if isinstance(codes, str) else list(dict.fromkeys(codes))
    if not unique_codes or not set(unique_codes) <= set(INTERVALS):
        raise InvalidInput(
            f"intervals must be among {', '.join(INTERVALS)}; got {unique_codes}"
        )
    return unique_codes


def interval_minutes(code: Column) -> Column:
    """Return the length of an intraday interval in minutes, or null for any other code."""
    map_entries = ", ".join(
        f"'{name}', {minutes}" for name, minutes in INTRADAY_MINUTES.items()
    )
    return F.expr(f"map({map_entries})")[code]


def bucket_start(time: str, code: Column) -> Column:
    """Truncate ``time`` to the start of its bucket, using each row's interval ``code``.

    Intraday buckets are aligned to midnight and weeks start on Monday.
    """
    day = day_of(time)
    first_day = (
        F.when(code == DAY, day)
        .when(code == WEEK, F.trunc(day, "week"))
        .when(code == MONTH, F.trunc(day, "month"))
    )
    return F.coalesce(
        first_day.cast("timestamp_ntz"), floor_minutes(time, interval_minutes(code))
    )
