"""Impute zeroed or missing bar volumes from price features."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.functions.times import day_of
from marketlake.models.features import activity, log_of, log_range
from marketlake.models.linear import Evaluation, clip, evaluate, fit_linear
from marketlake.operators.bars import current_bars, symbol_series
from marketlake.plans.joins import lookup_join
from marketlake.plans.series import RunningAggregate
from marketlake.plans.workspace import materialize

log = logging.getLogger(__name__)

MIN_KNOWN_VOLUMES = 20
# An absolute log price change between two bars above this threshold is treated as a stock split.
SPLIT_GAP = 0.18


def impute_volumes(
    bars: DataFrame, cutoff: date, min_known: int = MIN_KNOWN_VOLUMES
) -> tuple[DataFrame, Evaluation]:
    """Train on bars before ``cutoff`` and predict the volume of bars on or after it.

    Log volume is modeled as the symbol's training mean plus linear terms for the bar's range
    (relative to the symbol's average) and for splits inferred from prices. The evaluation
    baseline is the mean alone.
    """
    features = materialize(_compute_features(bars))
    is_train = day_of("datetime") < F.lit(cutoff)
    has_volume = F.isnotnull("log_volume")
    mean_columns = ("log_volume", "activity", "shares")
    symbol_means = (
        features.filter(is_train & has_volume)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n"),
            *[F.avg(name).alias(f"usual_{name}") for name in mean_columns],
        )
        .filter(F.col("n") >= min_known)
    )
    dataset = lookup_join(features, symbol_means, "symbol").withColumns(
        {
            "excess_activity": clip(F.col("activity") - F.col("usual_activity"), 3),
            "extra_shares": clip(F.col("shares") - F.col("usual_shares"), 10),
        }
    )

    # Volume is expected to scale with the share count; the model fits the residual.
    expected = F.col("usual_log_volume") + F.col("extra_shares")
    model = fit_linear(
        dataset.filter(is_train & has_volume),
        ["excess_activity", "extra_shares"],
        F.col("log_volume") - expected,
    )
    estimate = clip(expected + model.predict(), 700)
    holdout = dataset.filter(~is_train)
    evaluation = evaluate(
        holdout, F.col("log_volume"), estimate, F.col("usual_log_volume")
    )
    log.info("volume model %s: %s", model, evaluation)
    estimates = holdout.select(
        "symbol", "datetime", "known_volume", F.exp(estimate).alias("estimated_volume")
    )
    return estimates, evaluation


def _compute_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's log volume, activity and price-implied log share growth (``shares``)."""

    def valid_log_price(name: str) -> Column:
        is_valid = log_range().isNotNull() & F.col(name).between(
            F.col("low"), F.col("high")
        )
        return F.when(is_valid, F.log(name))

    features = current_bars(bars).select(
        "symbol",
        "datetime",
        F.when(is_positive("volume"), F.col("volume")).alias("known_volume"),
        log_of("volume").alias("log_volume"),
        activity(log_range()).alias("activity"),
        valid_log_price("open").alias("opening"),
        valid_log_price("close").alias("closing"),
    )
    has_prices = F.isnotnull("opening") & F.isnotnull("closing")
    gap = F.when(has_prices, F.col("previous.closing") - F.col("opening"))
    series = symbol_series(bars)
    prev_close = RunningAggregate(
        F.max, F.when(has_prices, F.struct("datetime", "closing")), before=True
    )
    return series.running(
        series.running(features, previous=prev_close),
        shares=RunningAggregate(
            F.sum, F.when(F.abs(gap) > SPLIT_GAP, gap).otherwise(0.0)
        ),
    ).drop("opening", "closing", "previous")
