"""Market-wide reports across symbols."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.functions.symbols import extract_exchange
from marketlake.functions.times import day_of, minute_of_day
from marketlake.operators.bars import current_bars, deduplicate_daily_bars
from marketlake.operators.ticks import deduplicate_ticks

ALL_TIME = "all"


def period_labels(date_col: str) -> list[Column]:
    """Return the month, year and all-time period labels for a date column."""
    text = F.col(date_col).cast("string")
    return [
        F.substring_index(text, "-", 2),
        F.substring_index(text, "-", 1),
        F.lit(ALL_TIME),
    ]


def daily_moves(bars: DataFrame) -> DataFrame:
    """Compute each symbol's daily ``move``: the close/open gross return, unaffected by splits."""
    return (
        deduplicate_daily_bars(bars)
        .filter(is_positive("open") & is_positive("close"))
        .select("symbol", "day", F.try_divide("close", "open").alias("move"))
    )


def top_movers(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers per exchange and day."""
    move = F.col("move")
    # Spark limits each group to its top N rows before the shuffle, however large the exchange.
    rank_window = Window.partitionBy("exchange", "day", "side").orderBy(
        F.when(move > 1, -move).otherwise(move), "symbol"
    )
    return (
        daily_moves(bars)
        .filter(move != 1)
        .withColumn("exchange", extract_exchange("symbol"))
        .withColumn("side", F.when(move > 1, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "exchange", "day", "side", "place", "symbol", move.alias("gross_return")
        )
    )


def turnover_rollup(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up bar count, symbol count and turnover per exchange and type by month, year and all."""
    value = F.when(
        is_positive("close") & is_positive("volume"), F.col("close") * F.col("volume")
    )
    n_bars = F.sum("n_bars").alias("n_bars")
    turnover = F.sum("turnover").alias("turnover")
    return (
        current_bars(bars)
        .groupBy("symbol", F.trunc(day_of("datetime"), "month").alias("month"))
        .agg(
            F.count("*").alias("n_bars"), F.sum(value.otherwise(0.0)).alias("turnover")
        )
        .withColumn("period", F.explode(F.array(*period_labels("month"))))
        .groupBy("symbol", "period")
        .agg(n_bars, turnover)
        .join(instruments.select("symbol", "type"), "symbol", "left")
        .groupBy(
            extract_exchange("symbol").alias("exchange"),
            F.coalesce("type", F.lit("unknown")).alias("type"),
            "period",
        )
        .agg(n_bars, F.count("*").alias("n_symbols"), turnover)
    )


def intraday_volume_profile(ticks: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each symbol's tick count, volume, VWAP and volume share per time-of-day slot."""
    minute = minute_of_day("datetime")
    symbol_window = Window.partitionBy("symbol")
    return (
        deduplicate_ticks(ticks.filter(is_positive("price") & is_positive("size")))
        .groupBy("symbol", (minute - minute % slot_minutes).alias("slot"))
        .agg(
            F.count("*").alias("n_ticks"),
            F.sum("size").alias("volume"),
            (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
        )
        .withColumn(
            "volume_share", F.col("volume") / F.sum("volume").over(symbol_window)
        )
    )
