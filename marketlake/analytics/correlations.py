"""Pairwise correlations of daily returns between watchlist symbols.

Identical watchlists are deduplicated across subscribers. Symbol pairs from short watchlists are
then deduplicated so that each correlation is computed once, in the JVM. Long watchlists are split
into tiles of bounded size instead: a task loads the histories of two tiles, computes all their
correlations with a few matrix multiplications, and emits only the pairs that pass the filters.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.analytics.market import daily_moves
from marketlake.plans.bounds import task_count
from marketlake.plans.graphs import connected_components
from marketlake.plans.joins import filter_by_keys, lookup_join
from marketlake.plans.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COMMON_DAYS = 20
LINK_CORRELATION = 0.6
MAX_SHORT_LIST = 24
SYMBOLS_PER_TILE = 256

_PAIR = ("symbol_a", "symbol_b")
_TILE_PAIR = ("subscriber_id", "first_tile", "second_tile")
_CORRELATIONS = "symbol_a string, symbol_b string, n_subscribers bigint, n_days bigint, correlation double"


def watchlist_correlations(
    watchlist: DataFrame, bars: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist.

    The correlation is null if either symbol's return is constant over their common days.
    """
    return (
        _correlate_watchlists(watchlist, bars, min_days)
        .groupBy(*_PAIR)
        .agg(
            F.sum("n_subscribers").alias("n_subscribers"),
            F.min("n_days").alias("n_days"),
            F.min("correlation").alias("correlation"),
        )
    )


def find_correlated_groups(
    watchlist: DataFrame,
    bars: DataFrame,
    threshold: float = LINK_CORRELATION,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Group watchlist symbols into the connected components of their correlation graph."""
    edges = _correlate_watchlists(watchlist, bars, min_days, threshold).select(*_PAIR)
    members = connected_components(edges).toDF("symbol", "group_symbol")
    with_group_size = lookup_join(
        members, members.groupBy("group_symbol").count(), "group_symbol"
    )
    return (
        watchlist.select("symbol")
        .distinct()
        .join(with_group_size, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("group_symbol", "symbol").alias("group_symbol"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
        )
    )


def _correlate_watchlists(
    watchlist: DataFrame, bars: DataFrame, min_days: int, threshold: float | None = None
) -> DataFrame:
    """Return pairs with enough common days and a correlation above ``threshold``, if given."""
    # A history has at most one return per calendar day, which bounds the array size.
    history = F.collect_list(F.struct(F.unix_date("day").alias("day"), "move"))
    histories = materialize(
        daily_moves(filter_by_keys(bars, watchlist, "symbol"))
        .groupBy("symbol")
        .agg(history.day.alias("days"), history.move.alias("moves"))
        .where(F.size("days") >= min_days)
    )
    lists = materialize(
        _deduplicate_watchlists(filter_by_keys(watchlist, histories, "symbol"))
    )
    is_short = F.col("size") <= min(MAX_SHORT_LIST, SYMBOLS_PER_TILE)
    pairs = _correlate_pairs(lists.where(is_short), histories).where(
        F.col("n_days") >= min_days
    )
    if threshold is not None:
        pairs = pairs.where(F.col("correlation") > threshold)
    return pairs.union(
        _correlate_tiles(lists.where(~is_short), histories, min_days, threshold)
    )


def _deduplicate_watchlists(watchlist: DataFrame) -> DataFrame:
    """Keep one subscriber's rows per distinct watchlist, adding ``size`` and ``n_subscribers``."""
    entries = watchlist.select("subscriber_id", "symbol").distinct()
    # Summing hashes is order-independent, and two salted sums give a 128-bit digest.
    digest = F.struct(
        *(
            F.sum(F.xxhash64(F.lit(salt), "symbol").cast("decimal(20)"))
            for salt in (1, 2)
        )
    )
    distinct_lists = (
        entries.groupBy("subscriber_id")
        .agg(F.count("*").alias("size"), digest.alias("digest"))
        .groupBy("size", "digest")
        .agg(
            F.min("subscriber_id").alias("subscriber_id"),
            F.count("*").alias("n_subscribers"),
        )
    )
    return lookup_join(entries, distinct_lists.drop("digest"), "subscriber_id")


def _correlate_pairs(watchlists: DataFrame, histories: DataFrame) -> DataFrame:
    """Compute one correlation per distinct symbol pair across all short watchlists."""
    lengths = histories.select("symbol", F.size("days").alias("length"))
    pairs = (
        lookup_join(watchlists, lengths, "symbol")
        .groupBy("subscriber_id", "n_subscribers")
        .agg(F.collect_list(F.struct("length", "symbol")).alias("members"))
        .withColumn("shorter", F.explode("members"))
        .withColumn("longer", F.explode("members"))
        .where("shorter < longer")
        .groupBy(
            F.col("shorter.symbol").alias("shorter"),
            F.col("longer.symbol").alias("longer"),
        )
        .agg(F.sum("n_subscribers").alias("n_subscribers"))
    )

    def zip_returns(_day: Column, a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    clipped = F.when(
        has_variance, F.least(F.greatest(pearson, F.lit(-1.0)), F.lit(1.0))
    )
    paired_returns = F.inline_outer(
        F.map_values(F.map_zip_with("moves_a", "moves_b", zip_returns))
    )
    return (
        _join_pair_histories(pairs, histories)
        .select(*_PAIR, "n_subscribers", paired_returns)
        .dropna()
        .groupBy(*_PAIR, "n_subscribers")
        .agg(F.count("*").alias("n_days"), clipped.alias("correlation"))
    )


def _join_pair_histories(pairs: DataFrame, histories: DataFrame) -> DataFrame:
    """Join both symbols' daily returns onto each pair, ordering the two symbols by name.

    The history joined first is shuffled once per pair, so the ``shorter`` one is joined first.
    All common days fall within its date range, so the ``longer`` history is filtered to that range.
    This keeps a hot symbol's task from matching its full history against every paired symbol.
    """
    # Both lookups name the column ``moves``, so they hash identically and reuse one shuffle.
    returns_by_day = histories.select("symbol", F.map_from_arrays("days", "moves"))
    days = F.map_keys("moves")
    with_shorter = (
        lookup_join(pairs, returns_by_day.toDF("shorter", "moves"), "shorter")
        .withColumns({"first_day": F.array_min(days), "last_day": F.array_max(days)})
        .withColumnRenamed("moves", "shorter_moves")
    )
    with_both = lookup_join(
        with_shorter, returns_by_day.toDF("longer", "moves"), "longer"
    )

    shorter_returns = F.col("shorter_moves")
    day_range = (F.col("first_day"), F.col("last_day"))
    longer_returns = F.map_filter("moves", lambda day, _value: day.between(*day_range))
    is_ordered = F.col("shorter") < F.col("longer")
    return with_both.select(
        F.least("shorter", "longer").alias("symbol_a"),
        F.greatest("shorter", "longer").alias("symbol_b"),
        "n_subscribers",
        F.when(is_ordered, shorter_returns).otherwise(longer_returns).alias("moves_a"),
        F.when(is_ordered, longer_returns).otherwise(shorter_returns).alias("moves_b"),
    )


def _correlate_tiles(
    watchlists: DataFrame, histories: DataFrame, min_days: int, threshold: float | None
) -> DataFrame:
    """Compute correlations for long watchlists by tile pair, keeping only qualifying pairs."""

    def correlate(members: pa.Table) -> pa.Table:
        members = members.sort_by("symbol")
        tiles, tile_a, tile_b = (
            members[name].to_numpy() for name in ("tile", *_TILE_PAIR[1:])
        )
        left = np.flatnonzero(tiles == tile_a)
        right = np.flatnonzero(tiles == tile_b)
        n_days, pearson = _pearson(members, left, right)

        mask = n_days >= min_days
        if tile_a[0] == tile_b[0]:
            mask &= left[:, None] < right
        if threshold is not None:
            mask &= pearson > threshold
        rows, columns = np.nonzero(mask)
        indices_a, indices_b = np.sort([left[rows], right[columns]], axis=0)
        return pa.table(
            {
                "symbol_a": members["symbol"].take(indices_a),
                "symbol_b": members["symbol"].take(indices_b),
                "n_subscribers": members["n_subscribers"].take(indices_a),
                "n_days": n_days[mask],
                "correlation": pa.array(pearson[mask], from_pandas=True),
            }
        )

    return (
        _replicate_to_tiles(watchlists, histories)
        .repartition(task_count(watchlists.sparkSession), *_TILE_PAIR)
        .groupBy(*_TILE_PAIR)
        .applyInArrow(correlate, _CORRELATIONS)
    )


def _replicate_to_tiles(watchlists: DataFrame, histories: DataFrame) -> DataFrame:
    """Replicate each symbol's history to every tile pair of its watchlist that has its tile."""
    return (
        lookup_join(watchlists, histories, "symbol")
        .withColumn("n_tiles", F.ceil(F.col("size") / SYMBOLS_PER_TILE))
        .withColumn("tile", F.pmod(F.xxhash64("symbol"), "n_tiles"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .withColumn("first_tile", F.least("tile", "partner"))
        .withColumn("second_tile", F.greatest("tile", "partner"))
        .drop("n_tiles", "partner")
    )


def _pearson(
    members: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and Pearson correlation for each (left, right) history pair.

    The correlation is NaN if either history is constant over the common days.
    """
    days = members["days"].to_numpy()
    returns = members["moves"].to_numpy()
    calendar = np.unique(np.concatenate(days))
    observed, centred, ranks = np.zeros((3, len(days), len(calendar)))
    for row, (symbol_days, symbol_returns) in enumerate(
        zip(days, returns, strict=True)
    ):
        columns = np.searchsorted(calendar, symbol_days)
        sorted_returns = np.sort(symbol_returns)
        observed[row, columns] = 1
        centred[row, columns] = (
            symbol_returns - sorted_returns[len(sorted_returns) // 2]
        )
        ranks[row, columns] = np.searchsorted(sorted_returns, symbol_returns)

    def pair_sums(values: np.ndarray) -> np.ndarray:
        """Sum the left and right values separately over each pair's common days."""
        return np.stack(
            [values[left] @ observed[right].T, observed[left] @ values[right].T]
        )

    n_days = (observed[left] @ observed[right].T).astype(np.int64)
    # Ranks are integers, so their variance detects constant returns without rounding error.
    rank_sum = pair_sums(ranks).astype(np.int64)
    rank_sum_sq = pair_sums(ranks**2).astype(np.int64)
    has_variance = (n_days * rank_sum_sq != rank_sum**2).all(axis=0)

    total = pair_sums(centred)
    covariance = n_days * (centred[left] @ centred[right].T) - total.prod(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        pearson = covariance / np.sqrt(
            n_days * pair_sums(centred**2) - total**2
        ).prod(axis=0)
    return n_days, np.where(has_variance, pearson.clip(-1, 1), np.nan)
