"""Cluster symbols by trading behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_positive
from marketlake.models.features import log_of, log_range
from marketlake.operators.bars import current_bars
from marketlake.plans.workspace import materialize

MIN_BARS = 20
FEATURES = ("mean_range", "mean_move", "mean_volume")


def compute_symbol_features(bars: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Return each symbol's mean log range, absolute log return and log volume over valid bars."""
    volume = F.when(is_positive("volume"), F.col("volume")).otherwise(0.0)
    exprs = (log_range(), F.abs(log_of("close") - log_of("open")), F.log1p(volume))
    return (
        current_bars(bars)
        .select(
            "symbol",
            *[expr.alias(name) for expr, name in zip(exprs, FEATURES, strict=True)]
        )
        .dropna()
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            *[F.avg(name).alias(name) for name in FEATURES]
        )
        .filter(F.col("n_bars") >= min_bars)
        .drop("n_bars")
    )


def symbol_clusters(bars: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each symbol's features and ``cluster``, using k-means on standardized features."""
    features = materialize(compute_symbol_features(bars))
    moments = features.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    )
    scaled = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURES, *moments.first(), strict=True)
        if stddev and stddev > 1e-12 * abs(mean)
    ]
    if not scaled:
        return features.withColumn("cluster", F.lit(0))

    assembled = features.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster").fit(
        assembled
    )
    return model.transform(assembled).drop("features")
