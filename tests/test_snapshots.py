"""Test parsing, validating and flattening raw files into bronze. Malformed files are synthetic."""

import json

from sensorlake.config import POLLUTANTS
from sensorlake.operators import bronze, snapshots
from tests.builders import (
    at_hour,
    filename,
    hourly,
    make_raw_file,
    raw_files,
    text_file,
)
from tests.compare import rows

TWO_HOURS = {0: 10.0, 1: 12.0}
VALID_BODY = make_raw_file(hourly(TWO_HOURS))["body"]


def parse_and_flatten(*files, pollutants=POLLUTANTS):
    return bronze.flatten(snapshots.parse(raw_files(*files), pollutants), pollutants)


def test_arrays_are_null_padded_to_max_length(spark):
    arrays = {
        "time": ["2025-11-01T00:00", "noon"],
        "pm2_5": [1],
        "pm10": None,
        "ozone": [7, 8, 9],
    }
    assert rows(
        parse_and_flatten(make_raw_file(arrays)), "ts_utc", "pm2_5", "pm10", "co", "o3"
    ) == [
        (at_hour(0), 1, None, None, 7),
        (None, None, None, None, 8),
        (None, None, None, None, 9),
    ]


def test_empty_and_invalid_snapshots_produce_no_rows(spark):
    files = [
        make_raw_file(hourly({})),
        make_raw_file(None),
        make_raw_file({"ammonia": [1.0]}),
    ]
    files += [
        make_raw_file(hourly(TWO_HOURS), city_slug=None),
        text_file(VALID_BODY[:-1]),
    ]
    assert rows(parse_and_flatten(*files)) == []


def test_flatten_preserves_attributes_and_lineage(spark):
    name = ' "Nāgpur", नागपुर\n'
    file = make_raw_file(hourly({5: -3.0}), fetched=30.5, city_name=name, state=None)
    columns = ("city_name", "state", "pm2_5", "fetched_at_utc", "source", "filename")
    assert rows(parse_and_flatten(file), *columns) == [
        (name, None, -3, at_hour(30.5), "testfeed", file["filename"])
    ]


def test_new_pollutant_is_null_when_missing_from_file(spark):
    files = make_raw_file(hourly({0: 1.0})), make_raw_file(
        hourly({1: 2.0}, ammonia=[4.5])
    )
    result_df = parse_and_flatten(*files, pollutants={**POLLUTANTS, "nh3": "ammonia"})
    assert rows(result_df, "pm2_5", "nh3") == [(1, None), (2, 4.5)]


def test_unpivot_returns_one_row_per_non_null_value(spark):
    wide_df = parse_and_flatten(make_raw_file({"pm2_5": [1, None], "ozone": [-2, -2]}))
    values = rows(bronze.unpivot_pollutants(wide_df), "pollutant", "concentration")
    assert values == [("o3", -2), ("o3", -2), ("pm2_5", 1)]


def test_validation_reports_first_failed_check(spark):
    def make_body(arrays, **fields):
        return make_raw_file(arrays, **fields)["body"]

    expected = {
        VALID_BODY: ("OK", 2),
        f"\n {VALID_BODY}\n": ("OK", 2),
        make_body(hourly({0: None, 1: -4.0})): ("OK", 2),
        **dict.fromkeys(
            ["", "null", "12", VALID_BODY[:-1], VALID_BODY[:200]], ("NOT_JSON", None)
        ),
        **dict.fromkeys(
            [f"[{VALID_BODY}]", VALID_BODY * 2, f"{VALID_BODY},{VALID_BODY}"],
            ("NOT_JSON", None),
        ),
        **dict.fromkeys(
            [f"{VALID_BODY} junk", VALID_BODY.replace('"', "'")], ("NOT_JSON", None)
        ),
        "{}": ("NO_SLUG", None),
        make_body(hourly(TWO_HOURS), city_slug=None, fetched_at_utc=None): (
            "NO_SLUG",
            2,
        ),
        make_body(hourly(TWO_HOURS), fetched_at_utc="soon"): ("BAD_FETCH_TIME", 2),
        make_body(None, payload={"error": True}): ("NO_HOURLY", None),
        make_body({}): ("MISSING_LIST", None),
        make_body(hourly(TWO_HOURS, ozone=None, pm10=[1.0])): ("MISSING_LIST", 2),
        make_body(hourly(TWO_HOURS, pm10=[1.0])): ("UNEQUAL_LISTS", 2),
        make_body(hourly({})): ("EMPTY_LISTS", 0),
        make_body(hourly(TWO_HOURS, time=[None, None])): ("BAD_TIME", 2),
        make_body(hourly(TWO_HOURS, time=["2026-01-01T00:00"] * 2)): (
            "REPEATED_TIME",
            2,
        ),
        make_body(hourly({201: 1.0})): ("FUTURE_TIME", 1),
    }
    validated_df = snapshots.validate(raw_files(*map(text_file, expected)))
    verdicts = rows(validated_df, "body", "verdict", "n_hours")
    assert {body: (verdict, n_hours) for body, verdict, n_hours in verdicts} == expected


def test_schema_drift_reports_unknown_arrays_and_changed_units(spark):
    def make_file(fetched, arrays, units):
        return make_raw_file(
            None, fetched, payload={"hourly": arrays, "hourly_units": units}
        )

    files_df = raw_files(
        make_file(1, {"ozone": [1], "note": "[1]", "pm10": None}, {"ozone": "μg/m³"}),
        make_file(2, {"ozone": [], "dust": [{"a": 1}]}, {"ozone": "ppb"}),
        make_file(3, {"ozone": [None]}, {"ozone": "ppb"}),
    )
    assert rows(snapshots.detect_schema_drift(files_df)) == [
        ("dust", "unknown", 1, 1, at_hour(2), at_hour(2), False),
        ("ozone", "ppb", 2, 1, at_hour(2), at_hour(3), True),
        ("ozone", "μg/m³", 1, 1, at_hour(1), at_hour(1), True),
    ]


def test_duplicate_detection_compares_parsed_values_and_ignores_formatting(spark):
    reformatted_file = make_raw_file(
        hourly({0: 12, 1: -0.0}, ozone=[], ammonia=[1, 2]), fetched=3
    )
    reformatted_file["body"] = json.dumps(json.loads(reformatted_file["body"]))
    files_df = raw_files(
        make_raw_file(hourly({0: 12.0, 1: 0.0}, ozone=None), fetched=2),
        reformatted_file,
        make_raw_file(hourly({0: 12.0, 1: None}, ozone=None), fetched=4),
        make_raw_file(hourly({0: 12.0, 1: 0.0}, ozone=None), fetched=1, slug="beta"),
    )
    assert rows(
        snapshots.find_duplicate_files(snapshots.compute_fingerprints(files_df))
    ) == [(reformatted_file["filename"], "alpha", filename("alpha", 2), 2)]


def test_validation_rejects_trailing_content_after_json_object(spark):
    suffixes = ['],"closed":true} junk', '],"seal":0} junk', ",{}", "]"]
    files_df = raw_files(*(text_file(VALID_BODY + suffix) for suffix in suffixes))
    assert rows(snapshots.validate(files_df), "verdict") == [("NOT_JSON",)] * len(
        suffixes
    )
