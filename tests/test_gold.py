"""Tests for the gold tables and dashboard datasets."""

from sensorlake import schemas
from sensorlake.operators import dashboard, gold
from tests.builders import NOW, at_hour, bronze, make_df, readings, row
from tests.compare import rows

# Hour offset at which the trend window starts.
TREND_START = 60


def make_colours_df(**colours):
    palette = (
        {"category": category, "colour": colour} for category, colour in colours.items()
    )
    return make_df(schemas.CATEGORY_COLOURS, palette)


def test_latest_returns_most_recent_reading_regardless_of_age(spark):
    latest_df = gold.latest(readings(old={-9000: 10, -8000: 0.3}, new={5: 1, 6: 75.25}))
    assert rows(latest_df, "city_slug", "ts_utc", "pm2_5", "pm10", "naqi_pm25") == [
        ("new", at_hour(6), 75.3, None, 151),
        ("old", at_hour(-8000), 0.3, None, 1),
    ]


def test_category_uses_unrounded_value(spark):
    latest_df = gold.latest(readings(alpha=[30.04]))
    assert rows(latest_df, "pm2_5", "naqi_pm25", "category") == [
        (30, 50, "Satisfactory")
    ]


def test_trend_window_starts_exactly_seven_days_ago(spark):
    trend_df = gold.hourly_trend(
        readings(alpha={TREND_START - 1: 1, TREND_START: 2}), NOW
    )
    assert rows(trend_df, "pm2_5") == [(2,)]


def test_daily_summary_averages_hourly_indices_by_utc_day(spark):
    summary_df = gold.daily_summary(readings(alpha={0: 0, 23: 120, 24: 60}))
    assert rows(summary_df.drop("city_slug", "city_name")) == [
        (at_hour(0).date(), 0, 150, 300, 60, 2),
        (at_hour(24).date(), 100, 100, 100, 60, 1),
    ]


def test_daily_summary_emits_separate_rows_when_city_name_changes(spark):
    summary_df = gold.daily_summary(
        bronze(row(0, 1), row(1, 1), row(2, 1, city_name="alpha"))
    )
    assert rows(summary_df, "city_name", "n_readings") == [("Alpha", 2), ("alpha", 1)]


def test_reading_falls_in_four_end_exclusive_sliding_windows(spark):
    windows_df = gold.compute_sliding_means(readings(alpha={5: 10, 24: 30}))
    expected = {-18: 10, -12: 10, -6: 10, 0: 10, 6: 30, 12: 30, 18: 30, 24: 30}
    assert rows(windows_df, "window_start", "pm2_5_mean") == [
        (at_hour(h), m) for h, m in expected.items()
    ]


def test_headline_breaks_rounded_index_ties_by_lowest_slug(spark):
    latest_df = gold.latest(readings(beta={1: 59.99}, alpha={0: 59.9}, gamma={19: 3}))
    headline_df = dashboard.build_headline(
        latest_df, make_colours_df(SATISFACTORY="#111111", Unknown="#999999")
    )
    assert rows(headline_df) == [
        (
            "alpha",
            "Alpha",
            100,
            "Satisfactory",
            "#999999",
            3,
            at_hour(19),
            "2025-11-02 00:30",
        )
    ]


def test_headline_is_empty_without_readings(spark):
    assert (
        rows(dashboard.build_headline(gold.latest(readings()), make_colours_df())) == []
    )


def test_city_without_recent_readings_keeps_card_with_empty_series(spark):
    readings_df = readings(
        silent=[3], live={TREND_START + 1: 6, TREND_START: 30, 0: 12}
    )
    cards_df = dashboard.build_city_cards(
        readings_df, make_colours_df(Good="#00FF00"), NOW
    )
    assert rows(cards_df, "city_slug", "naqi_pm25", "colour", "series") == [
        ("live", 10, "#00FF00", [50, 10]),
        ("silent", 5, "#00FF00", []),
    ]


def test_sparklines_handle_single_points_constant_values_and_gaps(spark):
    readings_df = readings(
        flat={100: 6, 101: 6}, gappy={100: 0, 101: 30, 150: 60}, single={100: 6}
    )
    points_df = dashboard.build_sparklines(gold.hourly_trend(readings_df, NOW))
    assert rows(points_df, "city_slug", "x", "y") == [
        ("flat", 0, 30),
        ("flat", 100, 30),
        ("gappy", 0, 30),
        ("gappy", 50, 15),
        ("gappy", 100, 0),
        ("single", None, 30),
    ]


def test_trend_series_wraps_palette_slots_and_uses_earliest_name_as_label(spark):
    initial_rows = [row(100, 6, slug=slug) for slug in "abcdefg"]
    readings_df = bronze(*initial_rows, row(101, 30, slug="g", city_name="Later"))
    series = rows(dashboard.build_trend_series(gold.hourly_trend(readings_df, NOW)))
    assert [slot for _, _, slot, _ in series] == [0, 1, 2, 3, 4, 5, 0]
    assert series[-1] == (
        "g",
        "G",
        0,
        [{"x": str(at_hour(100)), "y": 10}, {"x": str(at_hour(101)), "y": 50}],
    )


def test_freshness_uses_elapsed_time_across_dst_transition(spark):
    freshness_df = dashboard.compute_freshness(
        readings(alpha={0: 1, 24: 1}), at_hour(40.5)
    )
    assert rows(freshness_df) == [("alpha", at_hour(24), 990, "17 hr ago")]


def test_latest_matches_reference_index_values(spark):
    expected = [(6.1, 10), (10.2, 17), (11.1, 19), (21.2, 35), (39.5, 66), (53.8, 90)]
    latest_df = gold.latest(
        readings(**{str(index): [pm2_5] for pm2_5, index in expected})
    )
    assert rows(latest_df, "pm2_5", "naqi_pm25") == expected
