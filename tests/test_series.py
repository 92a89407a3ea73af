"""Test time series operators against Python reference implementations across block boundaries."""

from statistics import fmean, median

import numpy as np
import pytest

from sensorlake import schemas
from sensorlake.operators import bands, coverage, series
from sensorlake.operators.timeline import BLOCK_HOURS
from tests.builders import NOW, at_hour, bronze, cities, city, make_df, readings, row
from tests.compare import approx_rows, rows


@pytest.fixture(scope="module")
def values():
    """Return PM2.5 by hour, longer than one block, with gaps, spikes and one reading years later."""
    rng = np.random.default_rng(1)
    hours = np.flatnonzero(rng.random(BLOCK_HOURS + 100) < 0.7).tolist()
    levels = rng.normal(50, 3, len(hours)) + 300 * (rng.random(len(hours)) < 0.02)
    return {**dict(zip(hours, levels.round(1).tolist())), 40_000: 7.0}


def between(values, start_hour, end_hour):
    return [values[hour] for hour in range(start_hour, end_hour + 1) if hour in values]


def test_rolling_mean_uses_time_based_window(spark, values):
    windows = {hour: between(values, hour - 23, hour) for hour in values}
    result_df = series.compute_rolling_index(readings(alpha=values))
    assert rows(result_df, "ts_utc", "n_hours", "pm2_5_24h") == approx_rows(
        (at_hour(hour), len(window), fmean(window) if len(window) >= 16 else None)
        for hour, window in windows.items()
    )


def test_spike_detection_uses_rolling_median_absolute_deviation(spark, values):
    expected = []
    for hour, value in values.items():
        window = between(values, hour - 12, hour + 12)
        window_median = median(window)
        mad = median(abs(x - window_median) for x in window)
        if len(window) >= 12 and abs(value - window_median) > 6 * max(mad, 1) + 1e-9:
            expected.append(
                ("alpha", at_hour(hour), value, window_median, mad, len(window))
            )
    assert expected and rows(
        series.detect_spikes(readings(alpha=values))
    ) == approx_rows(expected)


def test_only_short_gaps_are_interpolated(spark, values):
    hours = list(values)
    filled_hours = [
        h for a, b in zip(hours, hours[1:]) if b - a <= 3 for h in range(a + 1, b)
    ]
    result_df = series.fill_gaps(readings(alpha=values), max_missing=2)
    assert rows(result_df, "ts_utc", "filled", "pm2_5") == approx_rows(
        (
            at_hour(hour),
            hour not in values,
            float(np.interp(hour, hours, list(values.values()))),
        )
        for hour in sorted(hours + filled_hours)
    )


def test_ewma_is_accurate_over_long_history(spark, values):
    hours = np.array(list(values))
    levels = np.array(list(values.values()))
    assert rows(
        series.compute_ewma(readings(alpha=values)), "ts_utc", "smoothed"
    ) == approx_rows(
        (
            at_hour(hour),
            float(np.average(levels[:n], weights=0.5 ** ((hour - hours[:n]) / 12))),
        )
        for n, hour in enumerate(values, start=1)
    )


def test_downsampling_keeps_endpoints_and_earliest_extrema(spark):
    downsampled_df = series.downsample(
        readings(alpha=[5, 1, 9, 1, 9, 5, 2, 2, 2, 2, 2, 2]), buckets=2
    )
    bucket_by_hour = {0: 0, 1: 0, 2: 0, 5: 0, 6: 1, 11: 1}
    assert rows(downsampled_df, "ts_utc", "bucket") == [
        (at_hour(hour), n) for hour, n in bucket_by_hour.items()
    ]


def test_stuck_run_spans_midnight_but_ends_at_gap(spark):
    hours = [*range(21, 27), *range(28, 33)]
    runs_df = series.detect_stuck_runs(readings(alpha=dict.fromkeys(hours, 8)))
    assert rows(runs_df) == [("alpha", at_hour(21), at_hour(26), 6, 8)]


def test_exceedances_three_hours_apart_form_one_episode(spark):
    episodes_df = series.detect_episodes(
        readings(alpha={0: 100, 1: 90, 3: 130, 6: 130, 10: 200, 11: 200})
    )
    assert rows(episodes_df) == [
        ("alpha", at_hour(0), at_hour(6), 3, 130, at_hour(3), 120)
    ]


def test_gaps_include_period_boundaries_and_cities_without_readings(spark):
    readings_df = readings(alpha={170: 1, 171: 1, 214: 1, 220: 1}, stranger={200: 1})
    gaps_df = coverage.find_gaps(
        readings_df, cities(city("alpha"), city("beta")), NOW, days=2
    )
    assert rows(gaps_df) == [
        ("alpha", at_hour(168), at_hour(169), 2),
        ("alpha", at_hour(172), at_hour(213), 42),
        ("alpha", at_hour(215), at_hour(215), 1),
        ("beta", at_hour(168), at_hour(215), 48),
    ]


def test_backfill_merges_gaps_separated_by_one_full_day(spark):
    readings_df = readings(
        alpha={hour: 1 for hour in range(216) if hour not in (0, 5, 6, 71, 120)}
    )
    requests_df = coverage.build_backfill_requests(
        coverage.find_gaps(readings_df, cities(city()), NOW, days=9)
    )
    assert rows(requests_df) == [
        ("alpha", at_hour(0).date(), at_hour(71).date(), 3, 4),
        ("alpha", at_hour(120).date(), at_hour(120).date(), 1, 1),
    ]


def test_state_coverage_includes_full_outage_days(spark):
    readings_df = readings(alpha=dict.fromkeys([*range(24), 48], 1), stranger={200: 1})
    report_df = coverage.compute_state_coverage(
        readings_df, cities(city("alpha"), city("beta"))
    )
    assert rows(report_df, "day", "n_reporting", "n_complete", "coverage") == [
        (at_hour(0).date(), 1, 1, 0.5),
        (at_hour(24).date(), 0, 0, 0),
        (at_hour(48).date(), 1, 0, 1 / 48),
    ]


def test_missed_fetch_report_counts_hours_recovered_by_any_fetch(spark):
    later_values = {0: 1, 5: None, 47: -1, 48: 1}
    bronze_df = bronze(
        row(0, 1, 30), *(row(hour, value, 80) for hour, value in later_values.items())
    )
    assert rows(coverage.find_missed_fetches(bronze_df)) == [
        ("alpha", at_hour(48).date(), 2, 46)
    ]


@pytest.fixture
def ozone_bands(spark):
    columns = schemas.INDEX_BANDS.names
    band_rows = [("o3", 0.0, 30.0, 0, 50, "Low"), ("o3", 30.1, 60.0, 51, 200, "High")]
    return make_df(
        schemas.INDEX_BANDS, (dict(zip(columns, band)) for band in band_rows)
    )


def test_sub_index_handles_values_between_and_above_bands(ozone_bands):
    readings_df = bronze(
        *(row(h, 1, o3=value) for h, value in enumerate([-1, None, 0, 30, 30.06, 99]))
    )
    indices_df = bands.compute_hourly_sub_indices(readings_df, ozone_bands)
    assert rows(indices_df, "ts_utc", "sub_index", "category") == approx_rows(
        [
            (at_hour(2), 0.0, "Low"),
            (at_hour(3), 50.0, "Low"),
            (at_hour(4), 50.3, "High"),
            (at_hour(5), 200.0, "High"),
        ]
    )


def test_peak_index_requires_six_valid_hours_out_of_eight(ozone_bands):
    ozone_by_hour = dict(zip(range(20, 29), [90, 60, 30, -1, 30, 30, 30, None, 0]))
    readings_df = bronze(
        *(row(hour, 1, o3=value) for hour, value in ozone_by_hour.items())
    )
    assert rows(bands.compute_daily_peak_indices(readings_df, ozone_bands)) == [
        ("alpha", at_hour(24).date(), "o3", 45, 125, "High")
    ]


def test_extreme_value_does_not_corrupt_later_rolling_means(spark, ozone_bands):
    readings_df = bronze(*(row(hour, 1, o3=50 if hour else 1e20) for hour in range(96)))
    peaks = rows(
        bands.compute_daily_peak_indices(readings_df, ozone_bands),
        "day",
        "concentration",
    )
    assert peaks[1:] == [(at_hour(24 * day).date(), 50) for day in (1, 2, 3)]


def test_overall_index_is_max_sub_index_of_daily_means(spark):
    band_defaults = {
        "conc_low": 0,
        "index_low": 0,
        "index_high": 100,
        "category": "Fair",
    }
    limits = [
        {"pollutant": "pm2_5", "conc_high": 50},
        {"pollutant": "o3", "conc_high": 200},
    ]
    bands_df = make_df(schemas.INDEX_BANDS, [band_defaults | limit for limit in limits])
    readings_df = bronze(
        row(0, 10, o3=100), row(1, 30, o3=140), row(2, 20, o3=-5), row(24, 35)
    )
    assert rows(bands.compute_daily_overall_index(readings_df, bands_df)) == [
        ("alpha", at_hour(0).date(), 2, 60, "o3"),
        ("alpha", at_hour(24).date(), 1, 70, "pm2_5"),
    ]
