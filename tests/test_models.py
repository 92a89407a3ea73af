"""Test models against NumPy reference solutions, synthetic ground truth and holdout data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from sensorlake.config import POLLUTANTS
from sensorlake.models import (
    apportionment,
    fixed_effects,
    forecast,
    imputation,
    mixtures,
    profiles,
    warning,
)
from sensorlake.queries import models
from tests.builders import NOW, START, at_hour, bronze, readings, row
from tests.compare import approx_rows, assert_same_frame, rows


def as_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(rows(df), columns=df.columns)


def make_bronze_from_matrix(values, slug="alpha"):
    """Build bronze rows from a matrix of shape (hours, pollutants)."""
    return [
        row(hour, slug=slug, **dict(zip(POLLUTANTS, levels)))
        for hour, levels in enumerate(values)
    ]


def test_naive_forecasts_require_reading_at_exact_lag(spark):
    scores_df = forecast.backtest(
        readings(alpha={0: 10, 1: 13, 3: 50, 24: 14, 168: 20, 400: 1})
    )
    assert rows(scores_df, "method", "n_forecasts", "mae", "rmse") == approx_rows(
        [
            ("last_hour", 1, 3.0, 3.0),
            ("week_mean", 2, 6.0, 40**0.5),
            ("yesterday", 1, 4.0, 4.0),
        ]
    )


def test_autoregression_matches_least_squares_and_skips_cities_without_unique_fit(
    spark,
):
    rng = np.random.default_rng(1)
    values = {hour: rng.uniform(10, 90) for hour in range(200) if hour % 17}
    hours = [hour for hour in values if hour - 1 in values and hour - 24 in values]
    design_matrix = [[1, values[hour - 1], values[hour - 24]] for hour in hours]
    coefficients, (rss,), *_ = np.linalg.lstsq(
        design_matrix, [values[hour] for hour in hours]
    )
    readings_df = readings(
        alpha=values,
        constant=[3.3] * 100,
        ramp=np.arange(100) / 10,
        short=rng.uniform(10, 90, 71),
    )
    assert rows(forecast.autoregression(readings_df)) == approx_rows(
        [("alpha", len(hours), *coefficients, (rss / len(hours)) ** 0.5)]
    )


def test_day_ahead_forecast_beats_baseline_on_holdout(spark, larger_data_dir, tmp_path):
    test_pdf = as_pandas(
        models.pm25_day_ahead_forecast(spark, larger_data_dir, out_dir=str(tmp_path))
    )
    model_mae = (test_pdf.predicted - test_pdf.actual).abs().mean()
    assert len(test_pdf) > 2000 and test_pdf.ts_utc.min() >= models.FIRST_TEST_HOUR
    assert test_pdf.predicted.between(0, 1000).all()
    assert model_mae < (test_pdf.baseline - test_pdf.actual).abs().mean()
    metrics = pd.read_parquet(tmp_path / "day_ahead" / "measures")
    assert metrics.model_mae.item() == pytest.approx(model_mae)
    assert (tmp_path / "day_ahead" / "model").is_dir()


def test_forecast_has_no_leakage_from_23_hours_before_target(spark, tmp_path):
    values = np.random.default_rng(2).uniform(10, 90, 240)
    perturbed = np.concatenate([values[:200], values[200:] + 500])

    def predict(series):
        result = forecast.day_ahead(readings(alpha=series), at_hour(150), str(tmp_path))
        return dict(rows(result.predictions, "ts_utc", "predicted"))

    before = predict(values)
    after = predict(perturbed)
    assert min(ts for ts in before if before[ts] != after[ts]) == at_hour(224)


def test_forecast_falls_back_to_baseline_without_training_rows(spark, tmp_path):
    result = forecast.day_ahead(readings(alpha={0: 5, 24: 9}), START, str(tmp_path))
    assert rows(result.predictions) == [("alpha", at_hour(24), 9, 5, 5)]


def test_outlook_extrapolates_daily_cycle(spark, tmp_path):
    cycle = 70 + 50 * np.sin(np.arange(264) * np.pi / 12)
    readings_df = readings(alpha=cycle[:240], silent=cycle[:100])
    outlook_pdf = as_pandas(forecast.outlook(readings_df, at_hour(239), str(tmp_path)))
    assert list(outlook_pdf.ts_utc) == [at_hour(hour) for hour in range(240, 264)]
    assert outlook_pdf.predicted.to_numpy() == pytest.approx(cycle[240:], rel=0.01)
    assert outlook_pdf.category[0] == "Moderate"


def test_warning_meets_roc_auc_threshold_on_holdout(spark, larger_data_dir, tmp_path):
    test_pdf = as_pandas(
        models.next_day_warning(spark, larger_data_dir, out_dir=str(tmp_path))
    )
    pos_probs, neg_probs = (
        test_pdf.probability[test_pdf.exceeded == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (pos_probs[:, None] > neg_probs).mean()
    assert (
        len(test_pdf) > 200
        and roc_auc >= 0.8
        and test_pdf.probability.between(0, 1).all()
    )
    metrics = pd.read_parquet(tmp_path / "next_day_warning" / "measures").iloc[0]
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.001)
    assert metrics.model_mse == pytest.approx(
        ((test_pdf.probability - test_pdf.exceeded) ** 2).mean()
    )
    assert metrics.model_mse < metrics.baseline_mse


def test_warning_features_have_no_leakage_from_target_day(spark):
    readings_df = readings(
        calm=[40] * 48, sudden=[40] * 24 + [900] * 24, gap={0: 1, 24: 1}
    )
    stable_row, spike_row = rows(warning.build_day_pairs(readings_df, limit=60))
    assert (stable_row[2], spike_row[2]) == (False, True)
    assert stable_row[3:] == spike_row[3:]


def test_warning_returns_probability_for_single_class_training_data(spark, tmp_path):
    test_start = START.date() + timedelta(days=3)
    result = warning.next_day(readings(alpha=[10] * 96), test_start, str(tmp_path))
    assert rows(result.predictions) == [("alpha", test_start, False, 0.25)]


def test_imputation_beats_fixed_pm10_ratio_baseline(spark, larger_data_dir, tmp_path):
    result_pdf = as_pandas(
        models.pm25_imputation(spark, larger_data_dir, out_dir=str(tmp_path))
    )
    test_pdf = result_pdf[result_pdf.kind == "test"]
    assert len(test_pdf) > 2000 and result_pdf.estimate.between(0, 1000).all()
    assert (result_pdf.actual.isna() == (result_pdf.kind == "missing")).all()
    metrics = pd.read_parquet(tmp_path / "imputation" / "measures").iloc[0]
    assert metrics.model_mae == pytest.approx(
        (test_pdf.estimate - test_pdf.actual).abs().mean()
    )
    assert metrics.model_mae < metrics.baseline_mae


def test_imputation_ignores_target_value_and_requires_valid_predictors(spark, tmp_path):
    gases = {"co": 300, "no2": 20}
    train_rows = [
        row(hour, 0.4 * (50 + hour), pm10=50 + hour, **gases) for hour in range(100)
    ]
    target_rows = [
        row(hour, value, pm10=100, **gases) for hour, value in [(-1, None), (101, 99)]
    ]
    invalid_rows = [
        row(102, None, pm10=-1, **gases),
        row(103, 7, pm10=5, **gases),
        row(104, None),
    ]
    null_refetch = row(0, None, fetched=210, pm10=50, **gases)
    bronze_df = bronze(*train_rows, *target_rows, *invalid_rows, null_refetch)
    result_pdf = as_pandas(
        imputation.impute(bronze_df, NOW, at_hour(100), str(tmp_path)).predictions
    )
    assert list(zip(result_pdf.ts_utc, result_pdf.kind)) == [
        (at_hour(-1), "missing"),
        (at_hour(101), "test"),
    ]
    assert (
        result_pdf.estimate[0] == result_pdf.estimate[1] == pytest.approx(40, rel=0.01)
    )


def test_clustering_recovers_synthetic_daily_cycles(spark):
    rng = np.random.default_rng(3)
    shapes = 1 + np.eye(4).repeat(6, axis=1)
    curves = shapes[np.arange(60) % 4] * rng.uniform(0.95, 1.05, (60, 24))
    series = {f"c{i:02d}": (i + 1) * curve for i, curve in enumerate(curves)}
    profiles_df = profiles.build_daily_profiles(
        readings(**series, partial=[5] * 23, zero=[0] * 24)
    )
    clustering = profiles.cluster(profiles_df)

    normalised = curves / curves.mean(axis=1, keepdims=True)
    centroids = [normalised[cluster_id::4].mean(axis=0) for cluster_id in range(4)]
    assert rows(clustering.cities) == approx_rows(
        (slug, i % 4, np.linalg.norm(normalised[i] - centroids[i % 4]))
        for i, slug in enumerate(series)
    )
    assert np.allclose(
        [profile for *_, profile in rows(clustering.clusters)], centroids
    )
    assert_same_frame(
        profiles.cluster(profiles_df.repartition(5)).cities, clustering.cities
    )


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    readings_df = readings(a=range(1, 25), b=[0.7] * 24, c=[3] * 24)
    clustering = profiles.cluster(profiles.build_daily_profiles(readings_df))
    assert rows(clustering.cities) == approx_rows(
        [("a", 0, 0.0), ("b", 1, 0.0), ("c", 1, 0.0)]
    )


def test_adjusted_levels_match_least_squares_per_connected_component(spark):
    rng = np.random.default_rng(4)
    components = [{"a": [0, 1, 2], "b": [1, 2, 3], "c": [3], "c2": [3]}, {"d": [9, 10]}]
    series, expected = {}, []
    for days_by_city in components:
        city_days = [(slug, day) for slug, days in days_by_city.items() for day in days]
        means = rng.uniform(10, 200, len(city_days))
        for (slug, day), mean in zip(city_days, means):
            series.setdefault(slug, {}).update(
                {24 * day + hour: mean for hour in range(16)}
            )
        city_dummies, day_dummies = (
            pd.get_dummies(list(factor)).to_numpy(float) for factor in zip(*city_days)
        )
        effects, *_ = np.linalg.lstsq(
            np.hstack([city_dummies, day_dummies]), np.log1p(means)
        )
        mean_day_effect = (day_dummies @ effects[len(days_by_city) :]).mean()
        expected += zip(days_by_city, np.exp(effects + mean_day_effect))
    levels_df = fixed_effects.estimate_adjusted_levels(readings(**series, few=[1]))
    assert rows(levels_df, "city_slug", "adjusted_level") == approx_rows(expected)


def test_pca_matches_numpy_on_complete_readings(spark):
    rng = np.random.default_rng(5)
    values = np.exp(3 + rng.normal(size=(80, 6)) @ rng.normal(0, 0.3, (6, 6)))
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(np.log1p(values).T))
    invalid_rows = [[1, 1, 1, 1, 1, None], [1, 1, -1, 1, 1, 1]]
    result_pdf = as_pandas(
        mixtures.compute_principal_components(
            bronze(*make_bronze_from_matrix([*values.tolist(), *invalid_rows]))
        )
    )
    loadings = result_pdf.pivot(
        index="component", columns="pollutant", values="loading"
    )
    loadings = loadings[list(POLLUTANTS)].to_numpy()
    assert np.abs(loadings @ eigenvectors[:, ::-1]) == pytest.approx(
        np.eye(6), abs=1e-8
    )
    assert (loadings.max(axis=1) > -loadings.min(axis=1)).all()
    assert result_pdf.variance_share[::6].to_numpy() == pytest.approx(
        eigenvalues[::-1] / 6
    )
    assert set(result_pdf.n_used) == {80}


def test_pca_returns_no_components_when_a_pollutant_is_constant(spark):
    readings_df = bronze(
        *make_bronze_from_matrix(
            [[1, 2, 3, 4, 5, 0.1], [2, 3, 4, 5, 6, 0.1], [4, 3, 9, 5, 1, 0.1]]
        )
    )
    assert rows(mixtures.compute_principal_components(readings_df)) == []


def test_mix_anomalies_are_scored_by_mahalanobis_distance(spark):
    values = np.exp(np.random.default_rng(6).normal(3, 0.2, (150, 6)))
    values[[7, 70], [2, 5]] = 900
    deviations = np.log1p(values) - np.log1p(values).mean(axis=0)
    scores = (deviations @ np.linalg.inv(np.cov(deviations.T)) * deviations).sum(axis=1)
    collinear = np.column_stack([values[:, :5], values[:, 0]])
    readings_df = bronze(
        *make_bronze_from_matrix(values),
        *make_bronze_from_matrix(values[:99], "few"),
        *make_bronze_from_matrix(collinear, "singular"),
    )
    anomalous_hours = np.flatnonzero(scores > mixtures.ANOMALY_THRESHOLD).tolist()
    assert {7, 70} <= set(anomalous_hours)
    assert rows(mixtures.detect_mix_anomalies(readings_df)) == approx_rows(
        ("alpha", at_hour(hour), values[hour, 0], scores[hour], 150)
        for hour in anomalous_hours
    )


def test_apportionment_recovers_synthetic_sources_and_preserves_mass_balance(spark):
    emissions = pd.DataFrame(
        {
            "traffic": [5, 6, 400, 30, 0, 0],
            "dust": [8, 90, 0, 0, 0, 0],
            "burning": [40, 42, 60, 0, 12, 0],
            "photochemical": [3, 3, 0, 0, 0, 60],
        }
    )
    strengths = np.random.default_rng(7).gamma(0.5, size=(1500, 4))
    values = (strengths @ emissions.T.to_numpy()).tolist()
    edge_cases = [
        [20, *[None] * 5],
        [20, 30, -5, 1, 1, 1],
        [0] * 6,
        [1, 900, 1, 1, 1, 1],
    ]
    result_pdf = as_pandas(
        apportionment.apportion(
            bronze(*make_bronze_from_matrix(values + edge_cases))
        ).contributions
    )

    contributions = result_pdf[emissions.columns]
    assert (
        len(result_pdf) == 1504
        and (contributions >= 0).all(axis=None)
        and result_pdf.unexplained.min() >= 0
    )
    assert np.allclose(
        contributions.sum(axis=1) + result_pdf.unexplained, result_pdf.pm2_5
    )
    assert result_pdf.unexplained.abs().mean() < 0.03 * result_pdf.pm2_5.mean()
    true_strengths = pd.DataFrame(strengths, columns=emissions.columns)
    assert (contributions[:1500].corrwith(true_strengths) > 0.95).all()
