"""Tests for the models on held-out data and on synthetic data with known structure."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.models.anomalies import bar_anomaly_scores
from marketlake.models.clusters import FEATURES, symbol_clusters
from marketlake.models.factors import return_factors
from marketlake.models.ranges import forecast_ranges
from marketlake.models.volume import impute_volumes
from marketlake.queries.common_sql import CURRENT_BARS, is_positive
from marketlake.queries.models import LEARNING_CUTOFF
from marketlake.sources.tables import read_table, read_tables
from tests.support import assert_rows_equal, at, connect_duckdb, table

EDGE_CASE_CUTOFF = date(2024, 2, 10)


def run_reference_query(data_dir: str, statement: str) -> list:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {CURRENT_BARS} {statement}").fetchall()


def build_bars_from_returns(
    returns: np.ndarray, rng: np.random.Generator
) -> list[list]:
    """Build OHLCV rows from a symbol-by-day matrix of log returns."""
    rows = []
    for symbol_index, closes in enumerate(50 * np.exp(returns.cumsum(axis=1))):
        for day, (open_price, close) in enumerate(zip([50.0, *closes], closes)):
            wick_factor = math.exp(rng.uniform(0.002, 0.01))
            high = max(open_price, close) * wick_factor
            low = min(open_price, close) / wick_factor
            time = at("2024-01-01") + timedelta(day)
            volume = rng.lognormal(9, 0.3)
            rows.append(
                [
                    len(rows),
                    time,
                    f"EX:{symbol_index:03d}",
                    open_price,
                    high,
                    low,
                    close,
                    volume,
                ]
            )
    return rows


def test_volume_imputation_outperforms_symbol_mean_baseline(spark, sample_dir):
    estimates_df, evaluation = impute_volumes(
        read_table(spark, sample_dir, "bars"), LEARNING_CUTOFF
    )
    errors = [
        abs(math.log(row[3] / row[2]))
        for row in estimates_df.collect()
        if row.known_volume
    ]
    assert len(errors) == evaluation.n_rows > 500
    assert np.mean(errors) == pytest.approx(evaluation.model_error)
    assert evaluation.model_error <= 0.6 * evaluation.baseline_error


def test_volume_imputation_handles_edge_cases_without_target_leakage(
    spark, awkward_dir, long_series
):
    bars_df = read_table(spark, awkward_dir, "bars")
    estimates_df, _ = impute_volumes(bars_df, EDGE_CASE_CUTOFF)
    reference_sql = f"""SELECT symbol, datetime, CASE WHEN {is_positive("volume")} THEN volume END AS known
        FROM current_bars QUALIFY datetime >= '{EDGE_CASE_CUTOFF}'
        AND count(known) FILTER (datetime < '{EDGE_CASE_CUTOFF}') OVER (PARTITION BY symbol) >= 20"""
    assert_rows_equal(
        estimates_df.drop("estimated_volume"),
        run_reference_query(awkward_dir, reference_sql),
    )
    assert all(0 < row.estimated_volume < math.inf for row in estimates_df.collect())

    masked_volume = F.when(F.to_date("datetime") < EDGE_CASE_CUTOFF, F.col("volume"))
    masked_estimates_df, _ = impute_volumes(
        bars_df.withColumn("volume", masked_volume), EDGE_CASE_CUTOFF
    )
    assert_rows_equal(
        masked_estimates_df.drop("known_volume"), estimates_df.drop("known_volume")
    )


def test_range_forecasts_outperform_previous_range_baseline(spark, sample_dir):
    forecasts_df, evaluation = forecast_ranges(
        read_table(spark, sample_dir, "bars"), LEARNING_CUTOFF
    )
    errors = [abs(row.forecast - row.log_range) for row in forecasts_df.collect()]
    assert len(errors) == evaluation.n_rows > 500
    assert np.mean(errors) == pytest.approx(evaluation.model_error)
    assert evaluation.model_error <= 0.85 * evaluation.baseline_error


def test_range_forecasts_handle_edge_cases_without_lookahead_bias(
    spark, awkward_dir, long_series
):
    bars_df = read_table(spark, awkward_dir, "bars")
    forecasts_df, _ = forecast_ranges(bars_df, EDGE_CASE_CUTOFF)
    reference_sql = f"""SELECT symbol, datetime, ln(high / low) FROM current_bars
        WHERE {is_positive("high")} AND {is_positive("low")} AND high >= low
        QUALIFY datetime >= '{EDGE_CASE_CUTOFF}'
        AND row_number() OVER (PARTITION BY symbol ORDER BY datetime) > 20"""
    assert_rows_equal(
        forecasts_df.drop("forecast"), run_reference_query(awkward_dir, reference_sql)
    )
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())

    perturbation_start = "TIMESTAMP_NTZ '2024-02-20 09:30:00'"
    perturbed_high = F.expr(
        f"if(datetime >= {perturbation_start} AND high >= low, 2, 1) * high"
    )
    perturbed_forecasts_df, _ = forecast_ranges(
        bars_df.withColumn("high", perturbed_high), EDGE_CASE_CUTOFF
    )
    unaffected_filter = f"datetime <= {perturbation_start}"
    assert_rows_equal(
        *(
            df.where(unaffected_filter).drop("log_range")
            for df in (perturbed_forecasts_df, forecasts_df)
        )
    )


def test_clusters_have_low_within_cluster_variance(spark, sample_dir):
    clusters_pdf = symbol_clusters(read_table(spark, sample_dir, "bars")).toPandas()
    features = clusters_pdf[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clusters_pdf.cluster).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == clusters_pdf.cluster) >= 0.95
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster].sum()
        <= 0.4 * scaled.size
    )


def test_clustering_handles_edge_cases_and_fewer_symbols_than_clusters(
    spark, awkward_dir
):
    bars_df = read_table(spark, awkward_dir, "bars")
    valid_price_filter = " AND ".join(
        is_positive(name) for name in ("open", "high", "low", "close")
    )
    reference_sql = f"""SELECT symbol, avg(ln(high / low)), avg(abs(ln(close / open))),
        avg(CASE WHEN {is_positive("volume")} THEN ln(1 + volume) ELSE 0 END)
        FROM current_bars WHERE {valid_price_filter} AND high >= low GROUP BY symbol HAVING count(*) >= 20"""
    assert_rows_equal(
        symbol_clusters(bars_df).drop("cluster"),
        run_reference_query(awkward_dir, reference_sql),
    )
    single_symbol_df = symbol_clusters(bars_df.where("symbol = 'DAY:FLAT'"))
    assert [row.cluster for row in single_symbol_df.collect()] == [0]


def test_anomaly_scores_flag_injected_errors_but_not_reported_split(spark):
    rng = np.random.default_rng(8)
    rows = build_bars_from_returns(rng.normal(0, 0.015, (12, 100)), rng)
    rows[40][3:7] = [price * 10 for price in rows[40][3:7]]
    rows[150][7] *= 1000
    rows[260][4], rows[260][5] = rows[260][5], rows[260][4]
    rows[370][6] = None
    rows[480][7] = -5.0
    rows[590][7] = 0.0
    rows[650][4] *= 10
    for row in rows[750:800]:
        row[3:] = [*(price / 4 for price in row[3:7]), row[7] * 4]
    splits_df = table(spark, "splits", [(rows[750][2], rows[750][1], 4.0)])

    scores = bar_anomaly_scores(table(spark, "bars", rows), splits_df).collect()
    assert len(scores) == len(rows)
    assert {row.bar_id: row.reason for row in scores if row.needs_review} == {
        40: "price_gap",
        150: "volume",
        260: "impossible_range",
        370: "missing_price",
        480: "bad_volume",
        590: "lost_volume",
        650: "range",
    }


def test_anomaly_scores_are_finite_for_all_edge_case_bars(
    spark, awkward_dir, long_series
):
    bars_df, splits_df = read_tables(spark, awkward_dir, "bars", "splits")
    scores_df = bar_anomaly_scores(bars_df, splits_df)
    assert_rows_equal(scores_df.select("bar_id"), bars_df.select("bar_id"))
    assert all(0 <= row.score < math.inf for row in scores_df.collect())


def test_factors_explain_variance_of_held_out_symbols(spark):
    rng = np.random.default_rng(9)
    true_factors = rng.normal(size=(2, 150))
    true_exposures = rng.normal([0.012, 0], [0.003, 0.008], (70, 2))
    returns = true_exposures @ true_factors + rng.normal(0, 0.004, (70, 150))
    rows = [
        row
        for row in build_bars_from_returns(returns[:60], rng)
        if row[0] % 150 >= row[0] // 150 % 4 * 20
    ]

    model = return_factors(table(spark, "bars", rows), table(spark, "splits"), k=2)
    fitted_factors = np.array([row[1:] for row in sorted(model.factors.collect())])
    held_out = returns[60:, 1:].T - returns[60:, 1:].mean(axis=1)
    unexplained_variance_ratio = (
        np.linalg.lstsq(fitted_factors, held_out)[1].sum() / (held_out**2).sum()
    )
    assert unexplained_variance_ratio < 0.12

    fitted_exposures = model.exposures.toPandas().sort_values("symbol")
    reconstructed_returns = (
        fitted_exposures[["exposure_1", "exposure_2"]].to_numpy() @ fitted_factors.T
    )
    assert (
        np.corrcoef(
            reconstructed_returns.ravel(),
            (true_exposures[:60] @ true_factors[:, 1:]).ravel(),
        )[0, 1]
        > 0.98
    )
    assert fitted_exposures.r_squared.mean() > 0.85
    assert fitted_exposures.exposure_1.mean() > 0


def test_factors_handle_edge_case_bars(spark, awkward_dir):
    bars_df, splits_df = read_tables(spark, awkward_dir, "bars", "splits")
    exposures = return_factors(bars_df, splits_df).exposures.collect()
    assert {row.symbol for row in exposures} == {
        row.symbol for row in bars_df.collect()
    }
    assert all(math.isfinite(value) for row in exposures for value in row[1:])
    assert all(0 <= row.r_squared <= 1 for row in exposures)


def test_factors_include_outlier_and_gap_returns_and_remain_robust(spark):
    rng = np.random.default_rng(10)
    returns = rng.normal(0, 0.01, 100) + rng.normal(0, 0.002, (8, 100))
    returns[0, 50] += 5
    rows = [
        row for row in build_bars_from_returns(returns, rng) if not 120 <= row[0] < 150
    ]
    model = return_factors(table(spark, "bars", rows), table(spark, "splits"), k=1)
    outlier_row, gap_row, *_ = model.exposures.orderBy("symbol").collect()
    assert (outlier_row.n_days, gap_row.n_days) == (99, 69)
    assert outlier_row.volatility < 0.02 and outlier_row.exposure_1 == pytest.approx(
        0.01, rel=0.3
    )
