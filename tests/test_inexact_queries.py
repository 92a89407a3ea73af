"""Check accuracy and invariants of built-in queries with no exact SQL equivalent on generated data."""

import numpy as np
import pandas as pd
import pytest

from sensorlake.config import POLLUTANTS
from sensorlake.models.mixtures import ANOMALY_THRESHOLD
from sensorlake.queries import estimates, models
from sensorlake.queries.common import AS_OF, LAYERS_SQL
from tests.compare import approx_rows, rows, run_sql

HOUR = pd.Timedelta(hours=1)


@pytest.fixture(scope="module")
def good(data_dir) -> pd.DataFrame:
    """Return the valid readings, computed with DuckDB as a reference."""
    sql = f"WITH {LAYERS_SQL} FROM readings ORDER BY city_slug, ts_utc"
    return run_sql(sql, data_dir).to_pandas()


@pytest.fixture(scope="module")
def fetched(data_dir) -> pd.DataFrame:
    return run_sql("FROM measurements WHERE ts_utc IS NOT NULL", data_dir).to_pandas()


def filter_complete_readings(readings_pdf):
    return readings_pdf[(readings_pdf[list(POLLUTANTS)] >= 0).all(axis=1)]


def test_approx_state_percentiles(spark, data_dir, good):
    actual = rows(
        estimates.approx_state_percentiles(spark, data_dir), "state", "pollutant", "p90"
    )
    assert {state for state, *_ in actual} == {"ALL", *good.state}
    for state, pollutant, p90 in actual:
        values = good[(good.state == state) | (state == "ALL")][pollutant].dropna()
        tolerance = 0.005 + 1 / len(values)
        assert (
            (values < p90).mean() - tolerance
            <= 0.9
            <= (values <= p90).mean() + tolerance
        )


def test_approx_distinct_readings(spark, data_dir, fetched):
    exact = (
        len(fetched.drop_duplicates(["city_slug", "ts_utc"])),
        fetched.city_slug.nunique(),
    )
    month, n_rows, *estimated = rows(
        estimates.approx_distinct_readings(spark, data_dir)
    )[-1]
    assert (month, n_rows) == ("ALL", len(fetched))
    assert estimated == pytest.approx(exact, rel=0.03)


def test_approx_similar_days(spark, data_dir, good):
    profiles = good.pivot_table(
        "pm2_5", ["city_slug", "day"], good.ts_utc.dt.hour
    ).dropna()
    within_tolerance = []
    for slug, day, _, *match_key, distance in rows(
        estimates.approx_similar_days(spark, data_dir)
    ):
        earlier_profiles = profiles[profiles.index.get_level_values("day") < day]
        exact_distances = ((earlier_profiles - profiles.loc[slug, day]) ** 2).sum(
            axis=1
        ) ** 0.5
        assert distance == pytest.approx(exact_distances[tuple(match_key)])
        within_tolerance.append(distance <= 1.1 * exact_distances.nsmallest(5).max())
    assert np.mean(within_tolerance) >= 0.9


def test_coverage_adjusted_levels(spark, data_dir, good):
    daily_stats = good.groupby(["city_slug", "day"], as_index=False).pm2_5.agg(
        ["mean", "size"]
    )
    daily_stats = daily_stats[daily_stats["size"] >= 16]
    city_dummies, day_dummies = (
        pd.get_dummies(daily_stats[name], dtype=float) for name in ("city_slug", "day")
    )
    effects, *_ = np.linalg.lstsq(
        np.hstack([city_dummies, day_dummies]), np.log1p(daily_stats["mean"])
    )
    levels = np.exp(effects + (day_dummies @ effects[city_dummies.shape[1] :]).mean())
    actual_df = models.coverage_adjusted_levels(spark, data_dir)
    assert rows(actual_df, "city_slug", "adjusted_level") == approx_rows(
        zip(city_dummies.columns, levels)
    )


def test_city_autoregression(spark, data_dir, good):
    fits = rows(models.city_autoregression(spark, data_dir))
    assert fits
    for slug, n_hours, *coefficients, _ in fits:
        city_series = good[good.city_slug == slug].set_index("ts_utc").pm2_5
        lagged = pd.concat(
            [city_series.shift(lag, HOUR) for lag in (0, 1, 24)], axis=1, join="inner"
        )
        design_matrix = np.column_stack([np.ones(n_hours), lagged.iloc[:, 1:]])
        assert coefficients == pytest.approx(
            np.linalg.lstsq(design_matrix, lagged.iloc[:, 0])[0]
        )


def test_city_profile_clusters(spark, data_dir, good):
    medians = good.pivot_table(
        "pm2_5", "city_slug", good.ts_utc.dt.hour, "median"
    ).dropna()
    profiles = medians.div(medians.mean(axis=1), axis=0).dropna()
    actual = rows(models.city_profile_clusters(spark, data_dir))
    slugs, clusters, distances = map(list, zip(*actual))
    assert slugs == list(profiles.index) and list(dict.fromkeys(clusters)) == [
        0,
        1,
        2,
        3,
    ]
    centroid_offsets = profiles - profiles.groupby(np.array(clusters)).transform("mean")
    assert distances == pytest.approx(
        np.linalg.norm(centroid_offsets, axis=1), abs=1e-9
    )


def test_pollutant_components(spark, data_dir, good):
    eigenvalues = np.linalg.eigvalsh(
        np.log1p(filter_complete_readings(good)[list(POLLUTANTS)]).corr()
    )[::-1]
    actual_df = models.pollutant_components(spark, data_dir).where("pollutant = 'o3'")
    assert rows(actual_df, "component", "variance_share") == approx_rows(
        enumerate(eigenvalues / 6, start=1)
    )


def test_pollutant_mix_anomalies(spark, data_dir, good):
    expected = []
    for slug, city_readings in filter_complete_readings(good).groupby("city_slug"):
        deviations = np.log1p(city_readings[list(POLLUTANTS)].to_numpy())
        deviations -= deviations.mean(axis=0)
        if (
            len(city_readings) >= 100
            and np.linalg.matrix_rank(deviations, tol=1e-6) == 6
        ):
            scores = (
                deviations @ np.linalg.inv(np.cov(deviations.T)) * deviations
            ).sum(axis=1)
            expected += [
                (slug, hour)
                for hour in city_readings.ts_utc[scores > ANOMALY_THRESHOLD]
            ]
    actual_df = models.pollutant_mix_anomalies(spark, data_dir)
    assert expected and rows(actual_df, "city_slug", "ts_utc") == expected


def test_source_apportionment(spark, data_dir, good):
    actual = np.array(
        [row[2:] for row in rows(models.source_apportionment(spark, data_dir))]
    )
    assert (actual >= 0).all() and actual[:, -1].mean() < 0.15 * good.pm2_5.mean()
    assert np.allclose(actual[:, 1:].sum(axis=1), good.pm2_5)


def test_pm25_outlook(spark, data_dir, good):
    targets = good.assign(ts_utc=good.ts_utc + 24 * HOUR)
    targets = targets[targets.ts_utc > AS_OF]
    actual = rows(
        models.pm25_outlook(spark, data_dir), "city_slug", "ts_utc", "predicted"
    )
    assert actual and [row[:2] for row in actual] == list(
        zip(targets.city_slug, targets.ts_utc)
    )
    assert all(0 <= predicted <= 1000 for *_, predicted in actual)
