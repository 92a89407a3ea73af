"""Tests for fetching provider responses and landing them. No test opens a network connection."""

import json
from io import BytesIO
from unittest.mock import patch
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

from sensorlake.config import POLLUTANTS
from sensorlake.operators import attempts as attempt_rules
from sensorlake.operators import snapshots
from sensorlake.plans import fetch
from sensorlake.sources.provider import (
    Response,
    Provider,
    fetch_cities,
    http_get,
    build_request_url,
)
from sensorlake.sources.raw_folder import RawFolder
from tests.builders import (
    NOW,
    at_hour,
    make_attempt,
    make_attempts_df,
    bronze,
    cities,
    city,
    read_folder_contents,
    filename,
    hourly,
    land,
    make_raw_file,
    row,
)
from tests.compare import rows

# Dummy endpoint whose hostname cannot be resolved.
ENDPOINT = "https://provider.invalid/air"
ONE_HOUR = hourly({0: 1.0})


def read_landed_snapshots(spark, raw_dir):
    parsed_df = snapshots.parse(RawFolder(spark, raw_dir).snapshots())
    return rows(parsed_df.select("filename", snapshots.hourly_array("pm2_5")))


def test_request_url_covers_two_past_days_of_all_pollutants_in_utc(spark):
    ((url,),) = rows(
        cities(city("a", -0.00001, 80.25)).select(
            build_request_url(ENDPOINT).alias("url")
        )
    )
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "latitude": "-0.000010",
        "longitude": "80.250000",
        "hourly": ",".join(POLLUTANTS.values()),
        "past_days": "2",
        "forecast_days": "0",
        "timezone": "UTC",
    }


def test_http_get_returns_error_response_and_forwards_timeout():
    http_error = HTTPError(
        ENDPOINT, 429, "Too Many Requests", {}, BytesIO(b"slow down")
    )
    with patch(
        "sensorlake.sources.provider.urlopen", side_effect=http_error
    ) as urlopen:
        assert http_get({"url": ENDPOINT}, 30.0) == Response(429, "slow down")
    urlopen.assert_called_once_with(ENDPOINT, timeout=30.0)


def test_fetch_requests_each_city_once_and_records_failures(spark, tmp_path):
    payload = json.dumps({"hourly": ONE_HOUR})
    responses = {
        "busy": (503, "try later"),
        "cut": (200, payload[:-1]),
        "fine": (200, payload),
    }

    def fake_transport(request, timeout):
        (tmp_path / request["city_slug"]).touch(exist_ok=False)
        if request["city_slug"] not in responses:
            raise TimeoutError(f"{timeout} s")
        return Response(*responses[request["city_slug"]])

    cities_df = cities(*map(city, [*responses, "slow"]))
    attempts_df = fetch_cities(
        cities_df, Provider(ENDPOINT, transport=fake_transport), NOW
    )
    for _ in range(2):
        assert rows(
            attempts_df,
            "city_slug",
            "http_status",
            "error_text",
            "payload.hourly.pm2_5",
        ) == [
            ("busy", 503, "HTTP 503: try later", None),
            ("cut", 200, f"unreadable: {payload[:-1]}", None),
            ("fine", 200, None, [1.0]),
            ("slow", None, "TimeoutError: 30.0 s", None),
        ]


def test_responses_and_failures_are_preserved_in_full_across_runs(spark, tmp_path):
    drifted_body = json.dumps(
        {"model": "v2", "hourly": {**ONE_HOUR, "dust": [1.50, None]}}, indent=1
    )
    html_body = "<html>" + "x" * 9000 + "</html>"
    error_body = '{"error": true, "reason": "quota"}'
    bodies = {"fine": drifted_body, "page": html_body, "refused": error_body}
    provider = Provider(
        ENDPOINT,
        transport=lambda request, _: Response(200, bodies[request["city_slug"]]),
    )
    cities_df = cities(*map(city, bodies))
    raw_folder = RawFolder(spark, str(tmp_path / "raw"))
    for run in (1, 2):
        attempts_df = fetch_cities(cities_df, provider, at_hour(run))
        report = fetch.land_responses(
            attempts_df, cities_df, raw_folder.path, str(tmp_path), "testfeed"
        )

    assert rows(report.not_landed, "error_text", "answer") == [
        *[("error: quota", error_body)] * 2,
        *[(f"unreadable: {html_body}", html_body)] * 2,
    ]
    assert all(
        drifted_body.replace("\n", " ") in body
        for (body,) in rows(raw_folder.snapshots(), "body")
    )
    drift_df = snapshots.detect_schema_drift(raw_folder.snapshots()).filter(
        "NOT expected"
    )
    assert rows(drift_df, "variable", "n_files") == [("dust", 2)]


def test_store_responses_is_idempotent_and_summarizes_text_bodies(spark, tmp_path):
    body_with_arrays = (
        '{"hourly":{"b":[1,null,"x"],"a":[],"c":3,"d":null},"error":"true"}'
    )
    bodies = [body_with_arrays, '{"hourly":1}', '{"error": true}', "", "{} {}"]
    requests_df = bronze(
        *(row(0, 1, slug=f"c{i}", city_name=body) for i, body in enumerate(bodies))
    )
    requests_df = requests_df.withColumn("answer", requests_df.city_name)
    for _ in range(2):
        stored_df = fetch.store_responses(
            requests_df, str(tmp_path / "raw"), str(tmp_path)
        )
        assert [record[1:] for record in rows(stored_df)] == [
            ("ok", None, body_with_arrays, ["a", "b"], 2),
            ("ok", None, bodies[1], [], 0),
            ("error", None, bodies[2], [], 0),
            ("unreadable", "", None, None, None),
            ("unreadable", "{} {}", None, None, None),
        ]


def test_landing_reports_skipped_attempts_and_is_idempotent(spark, tmp_path):
    raw_dir = land(tmp_path, make_raw_file(hourly({0: 99.0}), fetched=10))
    attempts_df = make_attempts_df(
        make_attempt(1, 10, "alpha", ONE_HOUR),
        make_attempt(2, 10, "beta", ONE_HOUR),
        *[make_attempt(3, 10, "beta", hourly({0: None, 1: 3.0}))] * 2,
        make_attempt(4, 30, "alpha", ONE_HOUR),
        make_attempt(5, 30, "beta"),
        make_attempt(6, 30, "stranger", ONE_HOUR),
    )
    cities_df = cities(city("alpha"), city("beta"))
    report = fetch.land_responses(
        attempts_df, cities_df, raw_dir, str(tmp_path / "out"), "testfeed"
    )
    assert report.exit_code == 0
    assert rows(report.not_landed, "attempt_id", "reason") == [
        (5, "failed"),
        (6, "unlisted"),
    ]
    assert read_landed_snapshots(spark, raw_dir) == [
        (filename("alpha", 10), [99.0]),
        (filename("beta", 10), [None, 3.0]),
        (filename("alpha", 30), [1.0]),
    ]

    contents_before = read_folder_contents(raw_dir)
    fetch.land_responses(
        attempts_df, cities_df, raw_dir, str(tmp_path / "out"), "testfeed"
    )
    assert read_folder_contents(raw_dir) == contents_before


def test_run_fails_only_when_all_cities_fail(spark):
    attempts_df = make_attempts_df(
        make_attempt(1, 1, "alpha"),
        make_attempt(2, 1, "alpha", ONE_HOUR),
        make_attempt(3, 1, "beta"),
        make_attempt(4, 2, "alpha", ONE_HOUR, error_text="quota"),
        make_attempt(5, 2, "beta", error_text=None),
    )
    status_df = attempt_rules.summarize_run_status(
        attempt_rules.summarize_city_outcomes(attempts_df)
    )
    assert rows(status_df) == [(at_hour(1), 2, 1, 0), (at_hour(2), 2, 2, 1)]


def test_outages_neither_extend_nor_reset_failure_streaks(spark):
    successes = [
        make_attempt(run, run, "steady", ONE_HOUR) for run in (1, 3, 4, 5, 6, 7)
    ]
    failures = [make_attempt(10 + run, run, "flaky") for run in (1, 2, 3, 5, 7)]
    attempts_df = make_attempts_df(
        *successes, *failures, make_attempt(14, 4, "flaky", ONE_HOUR)
    )
    assert rows(
        attempt_rules.find_failure_streaks(
            attempt_rules.summarize_city_outcomes(attempts_df)
        )
    ) == [
        ("flaky", at_hour(1), at_hour(3), 2, "timeout 13", False),
        ("flaky", at_hour(5), at_hour(7), 2, "timeout 17", True),
    ]
