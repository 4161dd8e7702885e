"""Build continuous futures series that roll to the next contract at expiry.

On any date, contract ``n`` of a root is its n-th unexpired contract, ordered by expiry and then
symbol. Prices are not back-adjusted at a roll.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite
from marketlake.functions.symbols import futures_name
from marketlake.functions.times import day_of
from marketlake.operators.bars import current_bars, deduplicate_daily_bars
from marketlake.plans.joins import filter_by_keys
from marketlake.plans.series import RunningAggregate, Series
from marketlake.schemas import OHLCV_COLUMNS


def build_contract_legs(contracts: DataFrame, requested_series: DataFrame) -> DataFrame:
    """Return the contract legs for each ``root`` and ``n`` in ``requested_series``.

    Adds the contract's ``symbol``, ``expiry`` and effective date range, from ``after`` (exclusive,
    null for the first leg) to ``through`` (inclusive). When the front contract has rank ``r``, the
    n-th contract has rank ``r + n - 1``, so one equi-join resolves any ``n``.
    """
    dated_contracts = contracts.filter(F.col("expiry").isNotNull()).select(
        "root", "symbol", "expiry"
    )
    by_expiry = Series(("root",), ("expiry", "symbol"), F.col("expiry")).fitted_to(
        dated_contracts
    )
    ranked = by_expiry.running(
        dated_contracts,
        rank=RunningAggregate(F.sum, F.lit(1)),
        after=RunningAggregate(F.max, F.col("expiry"), before=True),
    )
    front_contracts = ranked.filter("after IS NULL OR after < expiry").select(
        "root", "rank", "after", F.col("expiry").alias("through")
    )
    return (
        front_contracts.join(requested_series.filter("n >= 1"), "root")
        .withColumn("rank", F.col("rank") + F.col("n") - 1)
        .join(ranked.drop("after"), ["root", "rank"])
        .drop("rank")
    )


def within_leg() -> Column:
    """Return whether ``datetime`` is within the leg's date range; a null bound means unbounded."""
    day = day_of("datetime")
    return F.coalesce(day > F.col("after"), F.lit(True)) & F.coalesce(
        day <= F.col("through"), F.lit(True)
    )


def continuous_futures(
    bars: DataFrame, contracts: DataFrame, n: int | Iterable[int] = 1
) -> DataFrame:
    """Build each root's continuous series ``ROOT<n>!`` for one or more contract numbers ``n``."""
    contract_numbers = sorted({n} if isinstance(n, int) else set(n))
    requested_series = (
        contracts.select("root")
        .distinct()
        .withColumn("n", F.explode(F.lit(contract_numbers)))
    )
    return (
        current_bars(filter_by_keys(bars, contracts, "symbol"))
        .join(build_contract_legs(contracts, requested_series), "symbol")
        .filter(within_leg())
        .select(
            futures_name("root", F.col("n")).alias("symbol"),
            "datetime",
            "n",
            F.col("symbol").alias("contract"),
            "expiry",
            *OHLCV_COLUMNS,
        )
    )


def futures_roll_calendar(contracts: DataFrame, bars: DataFrame) -> DataFrame:
    """List front-contract rolls, with the price gap on the last day both contracts had a close."""
    # Window partitions are bounded: each root has at most one row per expiry date here.
    expiry_window = Window.partitionBy("root").orderBy("expiry")
    roll_keys = ["root", "roll_date", "from_contract", "to_contract"]
    rolls = (
        contracts.filter(F.col("expiry").isNotNull())
        .groupBy("root", "expiry")
        .agg(F.min("symbol").alias("from_contract"))
        .withColumn("to_contract", F.lead("from_contract").over(expiry_window))
        .withColumn("roll_date", F.date_add("expiry", 1))
        .filter(F.col("to_contract").isNotNull())
        .select(
            *roll_keys, F.explode(F.array("from_contract", "to_contract")).alias("side")
        )
    )
    closes = deduplicate_daily_bars(filter_by_keys(bars, contracts, "symbol")).filter(
        is_finite("close")
    )

    def close_agg(side: str) -> Column:
        matches_side = F.col("side") == F.col(f"{side}_contract")
        return F.max(F.when(matches_side, F.col("close"))).alias(f"{side}_close")

    has_both_closes = F.col("from_close").isNotNull() & F.col("to_close").isNotNull()
    close_pair = F.struct(F.col("day").alias("gap_date"), "from_close", "to_close")
    return (
        rolls.join(closes, F.expr("side = symbol AND day < roll_date"), "left")
        .groupBy(*roll_keys, "day")
        .agg(close_agg("from"), close_agg("to"))
        .groupBy(*roll_keys)
        .agg(F.max(F.when(has_both_closes, close_pair)).alias("last"))
        .select(*roll_keys, "last.*")
        .withColumn("gap", F.col("to_close") - F.col("from_close"))
    )
