"""Forecast each symbol's next high-low range from its historical ranges."""

import logging
from datetime import date

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.times import day_of
from marketlake.models.features import RANGE_FLOOR, activity, log_range
from marketlake.models.linear import Evaluation, evaluate, fit_linear
from marketlake.operators.bars import current_bars, symbol_series
from marketlake.plans.workspace import materialize

log = logging.getLogger(__name__)

WEEK_BARS, MONTH_BARS = 5, 20


def forecast_ranges(bars: DataFrame, cutoff: date) -> tuple[DataFrame, Evaluation]:
    """Train on bars before ``cutoff`` and forecast the log range of bars on or after it.

    The HAR model combines daily, weekly and monthly terms (Corsi, "A Simple Approximate Long-Memory
    Model of Realized Volatility", 2009). It is fit in log space, so it forecasts the median range,
    which minimizes absolute error. The baseline repeats the previous range.
    """

    def add_trailing_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        week, month = (
            window.rowsBetween(-length, -1) for length in (WEEK_BARS, MONTH_BARS)
        )
        return df.withColumns(
            {
                "previous": F.lag("log_range").over(window),
                "week": F.avg("activity").over(week),
                "month": F.avg("activity").over(month),
                "has_month": F.lag("log_range", MONTH_BARS).over(window).isNotNull(),
            }
        )

    ranges = (
        current_bars(bars)
        .select("symbol", "datetime", log_range().alias("log_range"))
        .filter(F.isnotnull("log_range"))
        .withColumn("activity", activity(F.col("log_range")))
    )
    weekly_avg = F.col("week")
    features = {
        "day_excess": activity(F.col("previous")) - weekly_avg,
        "month_excess": F.col("month") - weekly_avg,
    }
    with_history = (
        symbol_series(bars)
        .trailing(ranges, MONTH_BARS, add_trailing_features)
        .filter("has_month")
    )
    dataset = materialize(with_history).withColumns(features)

    is_train = day_of("datetime") < F.lit(cutoff)
    model = fit_linear(
        dataset.filter(is_train), list(features), F.col("activity") - weekly_avg
    )
    forecast = F.greatest(F.exp(weekly_avg + model.predict()) - RANGE_FLOOR, F.lit(0.0))
    holdout = dataset.filter(~is_train)
    evaluation = evaluate(holdout, F.col("log_range"), forecast, F.col("previous"))
    log.info("range model %s: %s", model, evaluation)
    return (
        holdout.select("symbol", "datetime", "log_range", forecast.alias("forecast")),
        evaluation,
    )
