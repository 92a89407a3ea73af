"""Test silver deduplication, quality flags and audit reports."""

from sensorlake.config import PARTICULATES
from sensorlake.operators import audit, gold, silver
from tests.builders import NOW, at_hour, bronze, cities, city, filename, row
from tests.compare import assert_same_frame, rows

# NOW as an offset in hours from START.
NOW_HOUR = 228


def values(*bronze_rows):
    return rows(
        silver.build(bronze(*bronze_rows), NOW), "ts_utc", "pm2_5", "quality_flag"
    )


def test_deduplication_keeps_latest_fetch(spark):
    assert values(
        row(0, 50, fetched=1), row(0, 20, fetched=2), row(0, 20, fetched=2)
    ) == [(at_hour(0), 20, "OK")]


def test_newer_null_falls_back_to_older_value(spark):
    assert values(row(0, 50, fetched=1), row(0, None, fetched=2)) == [
        (at_hour(0), 50, "OK")
    ]


def test_hour_is_dropped_when_latest_value_is_out_of_range(spark):
    older_rows = row(0, 50, fetched=1), row(1, 50, fetched=1)
    assert values(*older_rows, row(0, -1, fetched=2), row(1, 1001, fetched=2)) == []


def test_suspect_rows_are_kept_with_quality_flag(spark):
    assert values(row(0, 50, pm10=49), row(1, 50, pm10=None)) == [
        (at_hour(0), 50, "PM25_EXCEEDS_PM10"),
        (at_hour(1), 50, "OK"),
    ]


def test_rows_with_future_or_null_timestamps_are_dropped(spark):
    assert values(row(NOW_HOUR, 1), row(NOW_HOUR + 1, 2), row(None, 3)) == [
        (NOW, 1, "OK")
    ]


def test_ties_are_broken_by_filename_then_value_with_nulls_lowest(spark):
    tied_df = bronze(
        row(0, 9, filename="B", o3=1),
        row(0, 1, filename="a", o3=2),
        row(1, 5, pm10=None, o3=9),
        row(1, 5, pm10=6, o3=3),
        row(1, 5, pm10=6, o3=None),
    )
    full_df = silver.build(tied_df, NOW)
    assert rows(full_df, "ts_utc", "o3") == [(at_hour(0), 2), (at_hour(1), 3)]
    particulates_df = silver.build(tied_df, NOW, PARTICULATES)
    assert_same_frame(particulates_df, full_df.select(*particulates_df.columns))


def test_latest_falls_back_to_older_reading_without_recent_valid_data(spark):
    old_rows = [row(0, 5, slug=slug) for slug in ("live", "silent", "spoiled")]
    recent_rows = [
        row(220, 5, slug="live"),
        row(220, 5, 1, "spoiled"),
        row(220, -1, 2, "spoiled"),
    ]
    latest_df = gold.newest(silver.readings(bronze(*old_rows, *recent_rows), NOW))
    expected = [("live", at_hour(220)), ("silent", at_hour(0)), ("spoiled", at_hour(0))]
    assert rows(latest_df, "city_slug", "ts_utc") == expected


def test_audit_trail_includes_rejected_latest_rows_but_not_superseded_rows(spark):
    bronze_df = bronze(
        row(0, -1, 1), row(0, 5, 2), row(1, 2000, 2), row(2, 5, 3, pm10=1)
    )
    assert rows(
        silver.build_audit_trail(bronze_df, NOW), "ts_utc", "quality_flag", "in_silver"
    ) == [
        (at_hour(0), "OK", True),
        (at_hour(1), "IMPLAUSIBLE_HIGH", False),
        (at_hour(2), "PM25_EXCEEDS_PM10", True),
    ]


def test_every_bronze_row_gets_exactly_one_outcome(spark):
    bronze_df = bronze(
        row(None, None),
        row(None, 1),
        row(500, 1),
        row(0, 5, fetched=1),
        row(0, -1),
        row(0, -1),
    )
    assert rows(
        audit.count_row_outcomes(bronze_df, NOW), "fetch_day", "outcome", "n_rows"
    ) == [
        (at_hour(1).date(), "SUPERSEDED", 1),
        (at_hour(200).date(), "FUTURE", 1),
        (at_hour(200).date(), "NEGATIVE_VALUE", 1),
        (at_hour(200).date(), "NULL_PM25", 1),
        (at_hour(200).date(), "NULL_TIME", 1),
        (at_hour(200).date(), "SUPERSEDED", 1),
    ]


def test_forecasts_for_elapsed_hours_leak_into_silver_unless_superseded(spark):
    forecast_rows = [row(hour, 5, fetched=100) for hour in (100, 101, 102, 102, 300)]
    bronze_df = bronze(
        *forecast_rows, row(103, None, fetched=100), row(101, 6, fetched=110)
    )
    assert rows(audit.find_forecast_leaks(bronze_df, NOW)) == [
        ("alpha", filename("alpha", 100), 4, 1, 1, at_hour(300))
    ]


def test_city_reconciliation_uses_exact_matching(spark):
    bronze_rows = [row(0, 1, slug=slug) for slug in ("same", "renamed", "stranger")]
    bronze_rows.append(row(0, None, slug="renamed", city_name="Renamed "))
    report_df = audit.reconcile_cities(
        bronze(*bronze_rows), cities(*map(city, ["same", "renamed", "new"]))
    )
    assert rows(report_df, "city_slug", "status", "n_rows", "n_differing") == [
        ("new", "never_fetched", 0, 0),
        ("renamed", "changed", 2, 1),
        ("same", "ok", 1, 0),
        ("stranger", "unlisted", 1, 0),
    ]


def test_profile_includes_all_null_pollutant(spark):
    bronze_df = bronze(row(0, 4), row(0, 4), row(1, -2), row(2, None))
    assert rows(
        audit.profile_pollutants(bronze_df, PARTICULATES).drop("fetch_day")
    ) == [
        ("pm10", 4, 4, 0, 0, None, None, None),
        ("pm2_5", 4, 1, 1, 2, -2, 2, 4),
    ]
