"""Quotes and point-in-time prices from stored trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.functions.symbols import extract_exchange
from marketlake.functions.times import day_of, utc_to_local
from marketlake.operators.requests import normalize
from marketlake.operators.sessions import POST, PRE, with_session, with_zone
from marketlake.operators.ticks import priced_ticks, trade
from marketlake.plans.joins import asof_join, filter_by_keys

# Quote fields that come from instrument reference data rather than trades.
DESCRIPTIVE_FIELDS = (
    "description",
    "local_description",
    "language",
    "exchange",
    "fractional",
    "is_tradable",
    "minmov",
    "minmove2",
    "original_name",
    "pricescale",
    "pro_name",
    "short_name",
    "type",
    "update_mode",
    "currency_code",
)


def quote_snapshot(
    ticks: DataFrame,
    instruments: DataFrame,
    sessions: DataFrame,
    watchlist: DataFrame | None = None,
) -> DataFrame:
    """Return a full quote for each traded symbol, optionally filtered to a ``watchlist``.

    ``lp`` and ``lp_time`` are the price and time of the last regular-hours trade, and ``volume`` is
    that day's volume. ``ch`` and ``chp`` are the absolute and percent change from the previous
    day's close. ``rtc`` and ``rchp`` are the price and percent change of the latest subsequent
    extended-hours trade, if any.
    """
    if watchlist is not None:
        ticks = filter_by_keys(ticks, watchlist, "symbol")
    is_regular = F.col("regular")
    daily_stats = (
        with_session(priced_ticks(ticks), sessions)
        .groupBy("symbol", day_of("datetime").alias("day"))
        .agg(
            F.max(F.when(is_regular, trade())).alias("closing"),
            F.sum(F.when(is_regular, F.col("size"))).alias("volume"),
            F.max(F.when(F.col("session").isin(PRE, POST), trade())).alias("off_hours"),
            F.max(F.struct("datetime", "tick_id", "session")).alias("latest"),
        )
    )

    # Each symbol has one row per day here, which bounds the window partition size.
    prior_days_window = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    close_time = F.col("closing.datetime")
    quotes = (
        daily_stats.withColumn(
            "previous", F.max("closing").over(prior_days_window).price
        )
        .groupBy("symbol")
        .agg(
            F.max_by("closing.price", close_time).alias("lp"),
            F.max(close_time).alias("lp_time"),
            F.max_by("volume", close_time).alias("volume"),
            F.max_by("previous", close_time).alias("previous"),
            F.max("off_hours").alias("off_hours"),
            F.max("latest").session.alias("current_session"),
        )
    )
    extended_price = F.when(
        F.col("off_hours.datetime") > F.col("lp_time"), F.col("off_hours.price")
    )
    return quotes.select(
        "symbol",
        "lp",
        "lp_time",
        "volume",
        (F.col("lp") - F.col("previous")).alias("ch"),
        _percent_change(F.col("previous"), F.col("lp")).alias("chp"),
        extended_price.alias("rtc"),
        _percent_change(F.col("lp"), extended_price).alias("rchp"),
        "current_session",
    ).join(instruments.select("symbol", *DESCRIPTIVE_FIELDS), "symbol", "left")


def price_at_request(
    requests: DataFrame, ticks: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the latest trade as of each request, in the exchange's local time."""
    request_times = with_zone(
        normalize(requests), sessions, extract_exchange("name")
    ).select(
        "request_id",
        "name",
        utc_to_local("requested_at", F.col("zone")).alias("local_time"),
    )
    trades = ticks.filter(is_finite("price")).select(
        F.col("symbol").alias("name"),
        F.col("datetime").alias("local_time"),
        trade().alias("trade"),
    )
    return asof_join(request_times, trades, "name", "local_time", "trade").select(
        "request_id",
        "name",
        "local_time",
        "trade.tick_id",
        F.col("trade.datetime").alias("tick_time"),
        "trade.price",
    )


def _percent_change(old_value: Column, new_value: Column) -> Column:
    return F.try_divide(new_value - old_value, old_value) * 100
