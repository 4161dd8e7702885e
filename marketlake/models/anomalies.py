"""Anomaly scoring for stored bars."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketlake.models.features import RANGE_FLOOR, activity, log_of, log_range
from marketlake.models.linear import fit_linear
from marketlake.operators.bars import current_bars, symbol_series
from marketlake.operators.splits import adjust_for_splits
from marketlake.plans.workspace import materialize
from marketlake.schemas import PRICE_COLUMNS

CONTEXT_BARS = 9
REVIEW_THRESHOLD = 6.0
METRICS = ("price_gap", "range", "volume")
# Score for each rule violation, on the same scale as a z-score.
RULE_SCORES = {
    "missing_price": 20.0,
    "impossible_range": 20.0,
    "bad_volume": 12.0,
    "lost_volume": 8.0,
}

_TAIL_FRACTION = 0.05
_MIN_SPREAD = 0.05


def bar_anomaly_scores(
    bars: DataFrame, splits: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return a ``score``, main ``reason`` and ``needs_review`` flag for each row of ``bars``.

    Each split-adjusted bar is compared with its symbol's preceding bars on three metrics: the gap
    from recent closes, the range, and the volume given that range. Each metric's center and scale
    are estimated from quantiles over all bars, which are robust to outliers. The score is the
    Euclidean norm of the z-scores and rule violation scores.
    """
    metrics = materialize(_compute_metrics(bars, splits))
    inliers = metrics.filter((F.abs("volume") < 3) & (F.abs("range") < 3))
    expected_volume = F.coalesce(
        fit_linear(inliers, ["range"], F.col("volume")).predict(), F.lit(0)
    )
    metrics = metrics.withColumn("volume", F.col("volume") - expected_volume)

    probs = [_TAIL_FRACTION, 0.5, 1 - _TAIL_FRACTION]
    quantiles = metrics.agg(
        *[F.percentile_approx(name, probs, 1000) for name in METRICS]
    ).first()
    raw_scores = {
        name: F.when(F.col(name), score) for name, score in RULE_SCORES.items()
    }
    for name, metric_quantiles in zip(METRICS, quantiles, strict=True):
        low, median, high = metric_quantiles or (0.0, 0.0, 0.0)
        scale = max(
            (high - low) / (2 * NormalDist().inv_cdf(1 - _TAIL_FRACTION)), _MIN_SPREAD
        )
        raw_scores[name] = F.abs(F.col(name) - median) / scale

    components = {name: F.coalesce(col, F.lit(0.0)) for name, col in raw_scores.items()}
    score = F.sqrt(sum(col * col for col in components.values()))
    top_component = F.greatest(
        *[
            F.struct(col.alias("size"), F.lit(name).alias("cause"))
            for name, col in components.items()
        ]
    )
    return metrics.select(
        "bar_id",
        "symbol",
        "datetime",
        score.alias("score"),
        top_component.cause.alias("reason"),
    ).withColumn("needs_review", F.col("score") >= review_threshold)


def _compute_metrics(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute metrics and rule checks for every bar version against the preceding current bars."""

    def add_trailing_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        def build_lag_array(name: str, n_lags: int) -> Column:
            lagged = [
                F.lag(name, offset).over(window) for offset in range(1, n_lags + 1)
            ]
            return F.array_compact(F.array(*lagged))

        lags = {"closes": build_lag_array("log_close", 2)}
        lags |= {
            f"{metric}s": build_lag_array(f"log_{metric}", CONTEXT_BARS)
            for metric in ("range", "volume")
        }
        medians = {"usual_range": _median("ranges"), "usual_volume": _median("volumes")}
        return df.withColumns(lags).withColumns(medians).drop("ranges", "volumes")

    log_cols = {
        "log_close": log_of("close"),
        "log_range": log_range(),
        "log_volume": log_of("volume"),
    }
    adjusted = adjust_for_splits(bars, splits)
    current = (
        current_bars(adjusted)
        .withColumns(log_cols)
        .select("symbol", "datetime", *log_cols)
    )
    context = (
        symbol_series(bars)
        .trailing(current, CONTEXT_BARS, add_trailing_features)
        .drop(*log_cols)
    )

    # Use the nearer of the last two closes, so the bar after a spike is not flagged as well.
    gaps = F.transform("closes", lambda close: F.abs(F.col("log_close") - close))
    has_prices = F.isnotnull(sum(map(log_of, PRICE_COLUMNS)))
    invalid_range = (F.col("high") < F.greatest(*PRICE_COLUMNS)) | (
        F.col("low") > F.least(*PRICE_COLUMNS)
    )
    zero_volume = F.col("volume").eqNullSafe(0)
    return (
        adjusted.withColumns(log_cols)
        .join(context, ["symbol", "datetime"])
        .select(
            "bar_id",
            "symbol",
            "datetime",
            F.log1p(F.array_min(gaps) / (F.col("usual_range") + RANGE_FLOOR)).alias(
                "price_gap"
            ),
            (activity(F.col("log_range")) - activity(F.col("usual_range"))).alias(
                "range"
            ),
            (F.col("log_volume") - F.col("usual_volume")).alias("volume"),
            (~has_prices).alias("missing_price"),
            (has_prices & invalid_range).alias("impossible_range"),
            (F.isnull("log_volume") & ~zero_volume).alias("bad_volume"),
            (zero_volume & F.isnotnull("usual_volume")).alias("lost_volume"),
        )
    )


def _median(array_col: str) -> Column:
    return F.get(F.sort_array(array_col), (F.size(array_col) / 2).cast("int"))
