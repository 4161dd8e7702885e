"""Latent factor model of daily returns across all symbols."""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import day_of
from marketlake.operators.splits import adjusted_closes
from marketlake.plans.bounds import collect_metadata, metadata_frame
from marketlake.plans.workspace import materialize

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Returns are soft-clipped at this multiple of a symbol's median absolute return, so that a bad
# price or an unreported split counts as a large move without dominating the fit.
DAMPING = 10.0

_RIDGE_PENALTY = 2.0
_CELLS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class FactorModel:
    """A fitted model with per-symbol ``exposures`` and daily ``factors``.

    Factors are uncorrelated, have a mean square of 1 and are ordered by importance. An exposure is
    the log return per unit of a factor, and ``r_squared`` is the fraction of the symbol's variance
    explained by all factors.
    """

    exposures: DataFrame
    factors: DataFrame


def return_factors(
    bars: DataFrame,
    splits: DataFrame,
    k: int = 3,
    n_iterations: int = 10,
    seed: int = 0,
    damping: float = DAMPING,
) -> FactorModel:
    """Fit standardized returns by alternating least squares, using each symbol's observed days.

    Symbols far outnumber days. In each iteration, tasks solve for their own symbols' exposures and
    aggregate sufficient statistics by day; only those sums, of fixed size per day, are collected.

    No returns are dropped: those spanning a gap are scaled to one day, and outliers are damped.
    Every symbol gets a row. Its exposures shrink towards 0 the fewer returns it has, and are 0 if
    its returns are missing or constant.
    """
    histories = materialize(_build_return_histories(bars, splits, damping))
    market_returns = (
        histories.select(F.inline(F.arrays_zip("days", "returns")))
        .groupBy("days")
        .agg(F.avg("returns"))
    )
    daily_means = dict(sorted(collect_metadata(market_returns, "days")))
    days = np.array(list(daily_means), dtype=int)

    # Initialize from the mean market return to align periods that have few symbols in common.
    factors = np.random.default_rng(seed).normal(scale=0.1, size=(len(days), k))
    factors[:, 0] = list(daily_means.values())
    for _ in range(n_iterations if len(days) else 0):
        factors = _run_als_iteration(histories, days, factors)

    exposure_cols = [f"exposure_{i}" for i in range(1, k + 1)]

    def compute_exposures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, observed, returns in _iter_return_matrices(batches, days):
            loadings = _solve_ridge(
                observed @ _row_outer_products(factors), returns @ factors
            )
            rss = ((returns - observed * (loadings @ factors.T)) ** 2).sum(axis=1)
            exposures = loadings * batch["volatility"].to_numpy()[:, None]
            result = batch.select(["symbol", "n_days", "volatility"])
            for name, values in zip(exposure_cols, exposures.T, strict=True):
                result = result.append_column(name, pa.array(values))
            yield result.append_column(
                "r_squared", pa.array(1 - rss / observed.sum(axis=1))
            )

    metrics_ddl = ", ".join(
        f"{name} double" for name in ("volatility", *exposure_cols, "r_squared")
    )
    daily_factors = metadata_frame(
        bars.sparkSession,
        [
            (day, *values)
            for day, values in zip(days.tolist(), factors.tolist(), strict=True)
        ],
        ", ".join(["day int", *(f"factor_{i} double" for i in range(1, k + 1))]),
    )
    exposures = histories.mapInArrow(
        compute_exposures, f"symbol string, n_days bigint, {metrics_ddl}"
    )
    return FactorModel(
        bars.select("symbol").distinct().join(exposures, "symbol", "left").fillna(0),
        daily_factors.withColumn("day", F.date_from_unix_date("day")),
    )


def _build_return_histories(
    bars: DataFrame, splits: DataFrame, damping: float
) -> DataFrame:
    """Return one row per symbol with arrays of its ``days`` and standardized daily ``returns``."""
    window = Window.partitionBy("symbol").orderBy("day")
    history = F.collect_list(F.struct("day", "change"))
    scale = F.when(F.col("volatility") > 1e-12, F.col("volatility")).otherwise(math.inf)
    standardized = F.transform("returns", lambda x: (x - F.col("drift")) / scale)
    # Variance grows with the number of trading days in a gap, about five per week.
    gap = F.col("day") - F.lag("day").over(window)
    n_trading_days = F.when(gap > 3, F.ceil(gap * 5 / 7) - 1).otherwise(1)
    abs_return = F.nullif(F.abs("change"), F.lit(0.0))
    bound = damping * F.coalesce(
        F.median(abs_return).over(Window.partitionBy("symbol")), F.lit(1.0)
    )
    return (
        adjusted_closes(bars, splits)
        .groupBy("symbol", F.unix_date(day_of("datetime")).alias("day"))
        .agg(F.log(F.max_by("adj_close", "datetime")).alias("level"))
        .withColumn(
            "change",
            (F.col("level") - F.lag("level").over(window)) / F.sqrt(n_trading_days),
        )
        .filter(F.isnotnull("change"))
        .withColumn("change", bound * F.tanh(F.col("change") / bound))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("change").alias("drift"),
            F.stddev_pop("change").alias("volatility"),
            history.day.alias("days"),
            history.change.alias("returns"),
        )
        .withColumn("returns", standardized)
    )


def _run_als_iteration(
    histories: DataFrame, days: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Solve for exposures given the factors, then return the factors refit to those exposures."""
    n_days, k = factors.shape
    n_stats = k * k + k + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_days, n_stats))
        for _, observed, returns in _iter_return_matrices(batches, days):
            loadings = _solve_ridge(
                observed @ _row_outer_products(factors), returns @ factors
            )
            sums = (
                observed.T @ _row_outer_products(loadings),
                returns.T @ loadings,
                returns.sum(axis=0),
            )
            totals += np.column_stack(sums)
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partials = histories.mapInArrow(aggregate_partition, "cell bigint, total double")
    summed = (
        partials.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    totals = summed["total"].to_numpy().reshape(n_days, n_stats)
    grams, targets, market_returns = np.hsplit(totals, [k * k, k * k + k])

    # Factors are only identified up to a linear transform. Choose the orthogonal basis, strongest
    # factor first, with signs set so that each factor rises with the market.
    gram_root = np.linalg.cholesky(
        grams.sum(axis=0).reshape(k, k) + _RIDGE_PENALTY * np.eye(k)
    )
    basis = np.linalg.svd(
        _solve_ridge(grams, targets) @ gram_root, full_matrices=False
    ).U
    basis = np.pad(basis, [(0, 0), (0, k - basis.shape[1])])
    return basis * np.copysign(np.sqrt(n_days), market_returns.T @ basis)


def _iter_return_matrices(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield bounded batches with their symbol-by-day observation mask and return matrix."""
    batch_size = max(1, _CELLS_PER_BATCH // max(len(days), 1))
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, batch_size):
            batch = input_batch.slice(start, batch_size)
            rows = np.repeat(np.arange(batch.num_rows), batch["n_days"].to_numpy())
            columns = np.searchsorted(days, batch["days"].flatten().to_numpy())
            observed, returns = np.zeros((2, batch.num_rows, len(days)))
            observed[rows, columns] = 1
            returns[rows, columns] = batch["returns"].flatten().to_numpy()
            yield batch, observed, returns


def _row_outer_products(vectors: np.ndarray) -> np.ndarray:
    """Return the flattened outer product of each row with itself."""
    return np.einsum("ri,rj->rij", vectors, vectors).reshape(len(vectors), -1)


def _solve_ridge(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve one small ridge regression per row from its flattened normal equations."""
    k = targets.shape[1]
    return np.linalg.solve(
        grams.reshape(-1, k, k) + _RIDGE_PENALTY * np.eye(k), targets[..., None]
    )[..., 0]
