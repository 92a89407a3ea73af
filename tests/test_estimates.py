"""Tests that approximate results stay within their error bounds of the exact values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from sensorlake.functions.clock import from_epoch_hour
from sensorlake.operators import similarity, sketches
from sensorlake.sources.parquet import write_table
from tests.builders import START, at_hour, bronze, readings, row
from tests.compare import rows


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    rng = np.random.default_rng(1)
    ozone = {
        "North": (rng.lognormal(3, 1, 8000) - 5).tolist(),
        "South": [4.0],
        "West": [],
    }
    valid_df = bronze(
        *(
            row(0, 1, state=state, o3=value)
            for state in ozone
            for value in [*ozone[state], None]
        )
    )
    ozone["ALL"] = ozone["North"] + ozone["South"]
    estimates = rows(
        sketches.estimate_state_percentiles(valid_df, ["o3"]).drop("level", "pollutant")
    )
    assert [state for state, *_ in estimates] == ["ALL", "North", "South"]
    for state, n_values, *percentiles in estimates:
        assert n_values == len(ozone[state])
        for quantile, value in zip((0.5, 0.9, 0.98), percentiles):
            rank = sorted(ozone[state]).index(value) + 1
            assert abs(rank - quantile * n_values) <= 0.005 * n_values + 1


def test_stored_sketches_count_refetched_hours_once(spark, tmp_path):
    row_id = col("id")
    fetches_df = spark.range(150_000).select(
        (row_id % 500).cast("string").alias("city_slug"),
        when(row_id > 0, from_epoch_hour(floor(row_id / 500) % 100)).alias("ts_utc"),
        from_epoch_hour(floor(row_id / 50_000) * 24 * 20).alias("fetched_at_utc"),
    )
    sketches_df = write_table(sketches.build_daily_sketches(fetches_df), str(tmp_path))
    n_city_hours = pytest.approx(50_000, rel=0.03)
    n_cities = pytest.approx(500, rel=0.03)
    assert rows(sketches.estimate_distinct_by_month(sketches_df)) == [
        ("1970-01", 99_999, n_city_hours, n_cities),
        ("1970-02", 50_000, n_city_hours, n_cities),
        ("ALL", 149_999, n_city_hours, n_cities),
    ]


def test_heavy_hitters_count_duplicate_and_invalid_rows(spark):
    fetches_df = bronze(
        *[row(None, None)] * 5, *(row(0, 1, slug=f"c{i}") for i in range(995))
    )
    assert rows(sketches.find_heavy_hitters(fetches_df)) == [("alpha", 5, 1000)]


def test_similar_days_approximate_exact_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    cycle = 1.5 + np.sin((np.arange(24) + rng.integers(0, 24, (60, 1, 1))) * np.pi / 12)
    curves = (
        rng.lognormal(3, 0.6, (60, 20, 1)) * cycle * rng.lognormal(0, 0.1, (60, 20, 24))
    )
    valid_df = readings(
        **{str(i): city_curves.ravel() for i, city_curves in enumerate(curves)}
    )
    matches = rows(similarity.find_similar_days(valid_df))
    assert (
        len({(slug, *match) for slug, _, _, *match, _ in matches})
        == len(matches)
        == 60 * 5
    )

    within_tolerance = []
    for slug, day, _, match_city, match_day, distance in matches:
        exact_distances = np.linalg.norm(curves[:, :-1] - curves[int(slug), -1], axis=2)
        assert day == at_hour(19 * 24).date()
        assert distance == pytest.approx(
            exact_distances[int(match_city), (match_day - START.date()).days]
        )
        within_tolerance.append(
            distance <= 1.1 * np.sort(exact_distances, axis=None)[4]
        )
    assert np.mean(within_tolerance) >= 0.97


def test_similar_days_handles_few_and_identical_candidates(spark):
    valid_df = readings(
        early=[5] * 24, incomplete=[5] * 23, late=[5] * 24 * 9, second=[9] * 48
    )
    assert rows(
        similarity.find_similar_days(valid_df),
        "city_slug",
        "place",
        "match_city",
        "match_day",
    ) == [
        ("late", 1, "early", START.date()),
        *(("late", day + 2, "late", at_hour(24 * day).date()) for day in range(4)),
        ("second", 1, "second", START.date()),
        ("second", 2, "early", START.date()),
        ("second", 3, "late", START.date()),
    ]
