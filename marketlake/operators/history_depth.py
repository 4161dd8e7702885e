"""Compute the lookback needed for the minute and hour series of a set of requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.intervals import interval_minutes
from marketlake.functions.times import day_of
from marketlake.operators.futures import within_leg
from marketlake.plans.joins import lookup_join


def trim_legs_to_depth(
    legs: DataFrame, timestamps: DataFrame, series_keys: list[str]
) -> DataFrame:
    """Trim each leg to start on the first day needed for its series' latest ``depth`` bars.

    ``timestamps`` holds the ``symbol``, ``datetime`` and ``regular`` flag of each eligible row.
    These are aggregated into bitmaps, one bit per minute, before the shuffle. The bitmaps give a
    lower bound on each day's bar count, so the retained days always contain enough bars. Legs with
    no required days are dropped.
    """
    minute_bit = F.expr("shiftleft(1L, minute(datetime))")
    hourly_bitmaps = timestamps.groupBy(
        "symbol", day_of("datetime").alias("day"), F.hour("datetime")
    ).agg(
        F.bit_or(minute_bit).alias("extended"),
        F.bit_or(F.when(F.col("regular"), minute_bit)).alias("regular"),
    )

    def count_active_periods(session: str) -> Column:
        n_minutes = F.sum(F.bit_count(session)).alias("minutes")
        return F.struct(n_minutes, F.count(session).alias("hours")).alias(session)

    daily_counts = hourly_bitmaps.groupBy("symbol", F.col("day").alias("datetime")).agg(
        count_active_periods("extended"), count_active_periods("regular")
    )
    session_counts = F.when(F.col("extended_session"), F.col("extended")).otherwise(
        F.col("regular")
    )
    bar_minutes = interval_minutes(F.col("interval_code"))
    hours_per_bar = (
        F.when(60 % bar_minutes == 0, 1)
        .when(bar_minutes % 60 == 0, bar_minutes / 60)
        .otherwise(2)
    )
    min_bars = F.ceil(
        F.greatest(
            session_counts["minutes"] / bar_minutes,
            session_counts["hours"] / hours_per_bar,
        )
    )

    # Each series has one row per day here, which bounds the window partition size.
    lookback_window = Window.partitionBy(*series_keys).orderBy(F.desc("datetime"))
    return (
        lookup_join(daily_counts, legs, "symbol", where=within_leg())
        .withColumn("n_later", F.sum(min_bars).over(lookback_window) - min_bars)
        .filter("n_later < depth")
        .groupBy(*[name for name in legs.columns if name != "after"])
        .agg(F.date_sub(F.min("datetime"), 1).alias("after"))
    )


def prune_rows_by_legs(df: DataFrame, legs: DataFrame) -> DataFrame:
    """Drop rows whose symbol has no leg, and rows that predate all of their symbol's legs."""
    lower_bound = F.coalesce("after", F.date_from_unix_date(F.lit(-(2**31)))).alias(
        "_after"
    )
    cutoffs = (
        legs.select("symbol", lower_bound)
        .groupBy("symbol")
        .agg(F.min("_after").alias("_after"))
    )
    return lookup_join(
        df, cutoffs, "symbol", "left_semi", day_of("datetime") > F.col("_after")
    )
