"""Boundary-value tests for column expressions."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, unix_seconds

from sensorlake.functions import air_index, clock, display
from sensorlake.functions.numeric import round_half_away
from sensorlake.functions.quality import quality_flag, classify_timeliness
from tests.builders import bronze, row
from tests.compare import rows

# This wall-clock time falls in a DST gap, so it doesn't exist in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 5, 120)


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``x`` and maps inputs to results."""

    def evaluate_expression(expression, values, data_type="double"):
        input_df = spark.createDataFrame(
            pa.table({"x": list(values)}), f"x {data_type}"
        )
        return dict(rows(input_df.select("x", expression.alias("result"))))

    return evaluate_expression


def test_pm25_index_at_breakpoints_and_out_of_range(evaluate):
    expected = {0: 0, 30: 50, 60: 100, 90: 200, 120: 300, 250: 400, 380: 500}
    expected |= {-3: -5, 75: 150, 500: 7700 / 13, 1000: 7700 / 13, None: None}
    assert evaluate(air_index.pm25_index("x"), expected) == pytest.approx(expected)


def test_category_upper_bounds_are_inclusive(evaluate):
    expected = {
        -1: "Good",
        30: "Good",
        30.0001: "Satisfactory",
        90: "Moderate",
        120: "Poor",
        250: "Very Poor",
        250.1: "Severe",
        None: "Unknown",
    }
    assert evaluate(air_index.pm25_category("x"), expected) == expected


def test_sql_functions_match_column_expressions_and_index_is_monotonic(spark):
    air_index.register_sql_functions(spark)
    results_df = spark.range(-50, 6000).select((col("id") / 10).alias("x"))
    results_df = results_df.select(
        "x",
        air_index.pm25_index("x").alias("index"),
        (expr("naqi_pm25(x)") == air_index.pm25_index("x")).alias("same_index"),
        (expr("naqi_category(naqi_pm25(x))") == air_index.pm25_category("x")).alias(
            "same_name"
        ),
    )
    _, indices, index_matches, category_matches = zip(*rows(results_df))
    assert all(index_matches) and all(category_matches)
    assert list(indices) == sorted(indices)


@pytest.mark.parametrize(
    ("decimals", "expected"),
    [
        (0, {18.5: 19, 18.4999999999: 19, 18.49999: 18, -2.5: -3, 0.0: 0, None: None}),
        (1, {0.25: 0.3, 1.15: 1.2, -1.15: -1.2, 1.149: 1.1, 1e300: 1e300}),
    ],
)
def test_rounds_half_away_from_zero(evaluate, decimals, expected):
    assert evaluate(round_half_away("x", decimals), expected) == expected


def test_time_functions_ignore_session_time_zone(spark):
    timestamp_col = clock.time_literal(DST_GAP_TIME)
    results_df = spark.range(1).select(
        clock.time_text(timestamp_col),
        clock.format_iso_timestamp(timestamp_col),
        clock.format_file_timestamp(timestamp_col),
        display.format_local_time(timestamp_col),
        clock.from_epoch_hour(clock.epoch_hour(timestamp_col)),
        unix_seconds(clock.event_time(timestamp_col)),
    )
    assert rows(results_df.toDF(*"abcdef")) == [
        (
            "2025-03-09 02:30:05",
            "2025-03-09T02:30:05.000120+00:00",
            "20250309T023005Z",
            "2025-03-09 08:00",
            datetime(2025, 3, 9, 2),
            int(DST_GAP_TIME.replace(tzinfo=timezone.utc).timestamp()),
        )
    ]


def test_timezone_aware_datetime_is_converted_to_utc():
    local_time = datetime(2025, 11, 10, 17, 30, tzinfo=timezone(timedelta(hours=5.5)))
    assert clock.as_utc(local_time) == datetime(2025, 11, 10, 12)


def test_hours_are_parsed_strictly(evaluate):
    invalid = [
        "2025-02-30T01:00",
        "2025-11-01T24:00",
        "2025-11-01 01:00",
        "2025-11-01",
        "",
        None,
    ]
    invalid += [
        "2025-11-01T01:00:00",
        " 2025-11-01T01:00",
        "2025-11-01T01:00\n",
        "2025-1-1T01:00",
    ]
    expected = {"2025-03-09T02:00": datetime(2025, 3, 9, 2), **dict.fromkeys(invalid)}
    assert evaluate(clock.parse_hour(col("x")), expected, "string") == expected


def test_fetch_times_are_parsed_strictly(evaluate):
    expected = {
        "2025-03-09T02:30:05.000120+00:00": DST_GAP_TIME,
        "2025-03-09T02:30:05+00:00": DST_GAP_TIME.replace(microsecond=0),
        **dict.fromkeys(
            ["2025-03-09T02:30:05", "2025-13-09T02:30:05+00:00", "yesterday", None]
        ),
    }
    assert evaluate(clock.parse_fetch_time(col("x")), expected, "string") == expected


def test_age_label_derives_days_from_rounded_hours(evaluate):
    expected = {
        0: "just now",
        59: "59 min ago",
        89: "1 hr ago",
        90: "2 hr ago",
        1409: "23 hr ago",
        1410: "1 d ago",
        2129: "1 d ago",
        2130: "2 d ago",
    }
    assert evaluate(display.age_label(col("x")), expected, "long") == expected


def test_quality_flag_uses_first_matching_rule(spark):
    expected = {
        (-0.1, -5.0): "NEGATIVE_VALUE",
        (0.0, 0.0): "OK",
        (10.0, 9.9): "PM25_EXCEEDS_PM10",
        (1000.0, None): "OK",
        (1000.1, 5.0): "IMPLAUSIBLE_HIGH",
    }
    bronze_df = bronze(*(row(0, pm2_5, pm10=pm10) for pm2_5, pm10 in expected))
    flagged_rows = rows(
        bronze_df.withColumn("flag", quality_flag()), "pm2_5", "pm10", "flag"
    )
    assert {(pm2_5, pm10): flag for pm2_5, pm10, flag in flagged_rows} == expected


def test_row_is_on_time_when_fetched_within_72_hours_after_event_time(spark):
    cases = [
        (None, "no_time"),
        (101, "early"),
        (100, "on_time"),
        (28, "on_time"),
        (27, "late"),
    ]
    bronze_df = bronze(
        *(row(hour, 1, fetched=100, source=expected) for hour, expected in cases)
    )
    assert rows(bronze_df.filter(classify_timeliness() != col("source"))) == []
