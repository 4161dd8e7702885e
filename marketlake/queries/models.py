"""Queries that train and apply ML models on the stored bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import anomalies, clusters, factors, ranges, volume
from marketlake.sources.tables import read_table, read_tables

# Train/test split: models are trained on bars before this date and evaluated on the rest.
LEARNING_CUTOFF = date(2024, 8, 1)


def volume_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recent bar's volume from prices and log the model error."""
    estimates, _ = volume.impute_volumes(
        read_table(spark, data_dir, "bars"), LEARNING_CUTOFF
    )
    return estimates


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each recent bar's range from earlier bars and log the model error."""
    forecasts, _ = ranges.forecast_ranges(
        read_table(spark, data_dir, "bars"), LEARNING_CUTOFF
    )
    return forecasts


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by daily range, price move and volume."""
    return clusters.symbol_clusters(read_table(spark, data_dir, "bars"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's anomaly score and main reason; high scores suggest feed errors."""
    return anomalies.bar_anomaly_scores(*read_tables(spark, data_dir, "bars", "splits"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's exposure to three common factors of daily returns."""
    return factors.return_factors(
        *read_tables(spark, data_dir, "bars", "splits")
    ).exposures
