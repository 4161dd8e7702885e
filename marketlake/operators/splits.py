"""Adjust prices for stock splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.functions.times import floor_minutes
from marketlake.operators.bars import current_bars
from marketlake.plans.bounds import in_large_group
from marketlake.plans.joins import lookup_join
from marketlake.plans.series import RunningAggregate, Series
from marketlake.schemas import PRICE_COLUMNS

# A range join compares a row with every split of its symbol; above this limit, sorting is cheaper.
MAX_SPLITS_FOR_RANGE_JOIN = 64


def usable_splits(splits: DataFrame) -> DataFrame:
    """Return the distinct splits that have an effective time and a finite, positive ratio."""
    is_valid = F.col("effective").isNotNull() & is_positive("ratio")
    return splits.filter(is_valid).select("symbol", "effective", "ratio").distinct()


def with_split_factor(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the cumulative ``factor`` and count (``n_splits``) of splits strictly after each row.

    The factor is the product of the split ratios, or 1 if there are none. ``df`` must have
    ``symbol`` and ``datetime`` columns.
    """
    has_many_splits = in_large_group(splits, ["symbol"], MAX_SPLITS_FOR_RANGE_JOIN)
    if has_many_splits is None:
        joined = _factors_by_range_join(df, splits)
    else:
        joined = _factors_by_range_join(
            df.filter(~has_many_splits), splits.filter(~has_many_splits)
        ).unionByName(
            _factors_by_running_product(
                df.filter(has_many_splits), splits.filter(has_many_splits)
            )
        )
    return joined.withColumns(
        {
            "factor": F.coalesce("factor", F.lit(1.0)),
            "n_splits": F.coalesce("n_splits", F.lit(0)),
        }
    )


def adjusted_values(factor: Column) -> dict[str, Column]:
    """Return column expressions that divide prices and multiply volume by ``factor``."""
    prices = {name: F.try_divide(name, factor) for name in PRICE_COLUMNS}
    return {**prices, "volume": F.col("volume") * factor}


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust every row of ``bars`` for splits and include the ``factor`` applied."""
    bars_with_factor = with_split_factor(bars, splits).drop("n_splits")
    return bars_with_factor.withColumns(adjusted_values(F.col("factor")))


def adjusted_closes(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Return ``symbol``, ``datetime`` and ``adj_close`` for current bars with a positive close."""
    closes = (
        current_bars(bars)
        .filter(is_positive("close"))
        .select("symbol", "datetime", "close")
    )
    return with_split_factor(closes, splits).select(
        "symbol", "datetime", F.try_divide("close", "factor").alias("adj_close")
    )


def _factors_by_range_join(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add split factors by joining each row to its time range between consecutive splits."""
    latest_first = Window.partitionBy("symbol").orderBy(
        F.desc("effective"), F.desc("ratio")
    )
    factor_ranges = usable_splits(splits.repartition("symbol")).select(
        "symbol",
        F.lead("effective").over(latest_first).alias("_from"),
        F.col("effective").alias("_until"),
        F.product("ratio").over(latest_first).alias("factor"),
        F.count("*").over(latest_first).alias("n_splits"),
    )
    is_in_range = F.expr("datetime < _until AND (_from IS NULL OR datetime >= _from)")
    return lookup_join(df, factor_ranges, "symbol", "left", is_in_range).drop(
        "_from", "_until"
    )


def _factors_by_running_product(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add split factors using a running product over row and split times in descending order."""
    timestamps = (
        df.select("symbol", "datetime").distinct().withColumn("is_row", F.lit(True))
    )
    split_events = usable_splits(splits).select(
        "symbol",
        F.col("effective").alias("datetime"),
        "ratio",
        F.lit(False).alias("is_row"),
    )
    ordered_series = Series(
        ("symbol",), ("datetime", "is_row", "ratio"), floor_minutes("datetime", 60)
    )
    factors = ordered_series.reversed().running(
        timestamps.unionByName(split_events, allowMissingColumns=True),
        factor=RunningAggregate(F.product, F.col("ratio")),
        n_splits=RunningAggregate(F.sum, (~F.col("is_row")).cast("int")),
    )
    row_factors = factors.filter("is_row").drop("is_row", "ratio")
    return df.join(row_factors, ["symbol", "datetime"], "left")
