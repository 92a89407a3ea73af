"""Tests for per-city statistics, including constant values, short series and ties."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha1

from sensorlake.operators import analysis, silver, trends
from sensorlake.operators.ranking import with_global_rank
from tests.builders import NOW, START, at_hour, bronze, cities, city, readings, row
from tests.compare import approx_rows, rows


def hourly_from_daily_means(daily_means):
    """Build hourly PM2.5 readings with the given daily means, skipping days that are None."""
    mean_by_day = {
        day: mean for day, mean in enumerate(daily_means) if mean is not None
    }
    return {
        24 * day + hour: mean for day, mean in mean_by_day.items() for hour in range(16)
    }


def test_ranking_groups_by_city_name_and_breaks_ties_by_name(spark):
    records = [
        ("a", "Twin", 10),
        ("b", "Twin", 30),
        ("c", "twin", 20),
        ("d", "Other", 20),
    ]
    silver_df = bronze(
        *(row(0, value, slug=slug, city_name=name) for slug, name, value in records)
    )
    ranked_df = analysis.rank_city_names_by_mean(silver_df, START)
    assert rows(ranked_df, "place", "city_name") == [
        (1, "Other"),
        (2, "Twin"),
        (3, "twin"),
    ]


def test_global_rank_is_consecutive_across_partitions(spark):
    numbers_df = spark.range(200_000, numPartitions=5).withColumn(
        "text", sha1(F.hex("id"))
    )
    ranked_df = with_global_rank(numbers_df, [desc("id")])
    assert len(ranked_df.inputFiles()) > 1
    assert ranked_df.filter(col("place") == 200_000 - col("id")).count() == 200_000


def test_ratio_is_null_when_baseline_is_missing_or_zero(spark):
    valid_df = readings(
        both={-337: 99, -336: 10, 0: 30, 167: 20, 168: 99}, new=[5], zero={-1: 0, 0: 4}
    )
    assert rows(analysis.compare_to_baseline(valid_df, START.date())) == [
        ("both", 1, 2, 10, 25, 15, 2.5),
        ("new", 0, 1, None, 5, None, None),
        ("zero", 1, 1, 0, 4, 4, None),
    ]


def test_stability_ranks_constant_city_first_and_excludes_single_readings(spark):
    valid_df = readings(varied=[1, 2, 3], constant=[0.1] * 7, single=[5], zero=[0, 0])
    ranked_df = analysis.rank_by_stability(valid_df, START)
    assert rows(ranked_df, "place", "city_slug", "cv") == [
        (1, "constant", 0),
        (2, "varied", 0.5),
    ]


def test_correlations_use_common_hours_and_are_null_when_undefined(spark):
    valid_df = bronze(
        row(0, 1, o3=-2, co=0.1), row(1, 2, o3=-4, co=0.1), row(2, 50, co=0.1)
    )
    pairs_df = analysis.correlations(valid_df, ["pm2_5", "o3", "co", "so2"]).filter(
        "pollutant_a = 'pm2_5'"
    )
    assert rows(pairs_df, "pollutant_b", "n_pairs", "correlation") == approx_rows(
        [("co", 3, None), ("o3", 2, -1.0), ("so2", 0, None)]
    )


def test_weekend_ends_at_local_midnight(spark):
    profile_df = analysis.compute_local_hour_profile(readings(alpha={42: 10, 43: 30}))
    assert rows(profile_df, "weekend", "local_hour", "relative_level") == [
        (False, 0, 1.5),
        (True, 23, 0.5),
    ]


def test_rollup_counts_distinct_cities_across_months(spark):
    valid_df = readings(alpha={-1: 10, 0: 20}, stranger=[60])
    rollup_df = analysis.aggregate_by_state_and_month(valid_df, cities(city())).filter(
        "month = 'ALL'"
    )
    assert rows(
        rollup_df, "level", "state", "n_cities", "n_readings", "pm2_5_mean"
    ) == [
        ("state", "North", 1, 2, 15),
        ("state", "Unlisted", 1, 1, 60),
        ("total", "ALL", 2, 3, 30),
    ]


def test_previous_rank_is_reported_even_outside_top_n(spark):
    valid_df = readings(
        a=hourly_from_daily_means([10, 90, None, 5]),
        b=hourly_from_daily_means([50, 20]),
        c=hourly_from_daily_means([50, None, 1]),
    )
    top_cities_df = analysis.rank_most_polluted_cities(valid_df, places=1)
    assert [
        record[1:]
        for record in rows(top_cities_df, "day", "city_slug", "previous_place")
    ] == [
        ("b", None),
        ("a", 3),
        ("c", None),
        ("a", None),
    ]


def test_missing_day_breaks_streak_and_ties_use_earliest_streak(spark):
    valid_df = readings(
        dirty=hourly_from_daily_means([60, 61, 61, None, 61, 61]),
        clean=hourly_from_daily_means([60]),
        few=[99],
    )
    assert rows(analysis.count_exceedance_days(valid_df)) == [
        ("clean", 1, 0, 0, None),
        ("dirty", 5, 4, 2, at_hour(24).date()),
    ]


def test_percentiles_interpolate_between_repeated_values(spark):
    values = [9, 1, 1, 4, 20, 4]
    assert rows(
        analysis.compute_city_percentiles(readings(alpha=values))
    ) == approx_rows([("alpha", 6, *np.percentile(values, [50, 90, 98]), 4 / 6)])


def test_trend_slope_is_robust_to_single_outlier(spark):
    valid_df = readings(
        alpha=hourly_from_daily_means([10, 12, None, 16, 900, 20, 22]),
        short=hourly_from_daily_means([1, 2]),
    )
    assert rows(trends.compute_trend_slopes(valid_df)) == [("alpha", 6, 2, 13, 2)]


def test_median_slope_matches_all_pairs_reference_across_series_lengths(spark):
    rng = np.random.default_rng(1)
    series = {}
    expected = []
    for n_days in (3, 4, 60, 2500):
        days = np.sort(rng.choice(3000, n_days, replace=False))
        values = rng.integers(0, 12, n_days) + days // 300
        series[f"c{n_days:04d}"] = {
            24 * d + h: v for d, v in zip(days, values) for h in range(16)
        }
        earlier, later = np.triu_indices(n_days, 1)
        slopes = (values[later] - values[earlier]) / (days[later] - days[earlier])
        expected.append(
            (n_days, np.median(slopes), np.sum(slopes > 0), np.sum(slopes < 0))
        )
    assert rows(
        trends.compute_trend_slopes(readings(**series)).drop("city_slug")
    ) == approx_rows(expected)


def test_hours_are_counted_by_category_and_month(spark):
    valid_df = readings(alpha={-1: 30, 0: 30.1, 1: 60, 2: 90, 3: 120, 4: 250, 5: 250.1})
    assert rows(analysis.count_hours_by_category(valid_df)) == [
        ("alpha", at_hour(-31 * 24).date(), 1, 0, 0, 0, 0, 0, 1),
        ("alpha", START.date(), 0, 2, 1, 1, 1, 1, 6),
    ]


def test_archive_report_returns_null_for_undefined_metrics(spark):
    varied_rows = [
        row(-1, 10, o3=-1),
        row(0, 30, o3=3),
        row(1, 20),
        row(2, 100, pm10=1, o3=-9),
    ]
    constant_rows = [row(hour, 0, slug="zero", o3=hour) for hour in (-1, 0)]
    silver_df = silver.build(
        bronze(*varied_rows, *constant_rows, row(-5000, 1, slug="once")), NOW
    )
    assert rows(
        analysis.build_archive_report(silver_df, NOW, START.date())
    ) == approx_rows(
        [
            ("alpha", 40.0, 2.5, 0.5, 1.0),
            ("once", *[None] * 4),
            ("zero", 0.0, None, None, None),
        ]
    )


def test_level_shift_selects_best_split_and_earliest_on_ties(spark):
    valid_df = readings(
        flat=hourly_from_daily_means([5] * 8),
        step=hourly_from_daily_means([9, 11, 9, 11, None, 40, 41, 42]),
    )
    assert rows(trends.detect_level_shifts(valid_df)) == [
        ("flat", 8, at_hour(3 * 24).date(), 5, 5),
        ("step", 7, at_hour(5 * 24).date(), 10, 41),
    ]
