"""End-to-end tests for the CLI commands. A stub provider replaces network calls."""

import json
from functools import partial

import pandas as pd
import pytest

from sensorlake import cli
from sensorlake.functions.clock import utc_now
from sensorlake.sources.provider import Response, Provider
from tests.builders import (
    NOW,
    at_hour,
    read_folder_contents,
    hourly,
    land,
    make_raw_file,
)

NOW_ARGS = ("--now", NOW.isoformat())


def run_cli(*args):
    return cli.main([str(arg) for arg in args])


@pytest.fixture
def select(tmp_path_factory):
    """Provide a helper that runs the sql command on an output folder and returns the saved rows."""

    def run_sql(out_dir, query, *options):
        save_path = tmp_path_factory.mktemp("saved") / "rows"
        assert (
            run_cli(
                "sql", query, "--out", out_dir, "--save", save_path, *NOW_ARGS, *options
            )
            == 0
        )
        return pd.read_parquet(save_path).values.tolist()

    return run_sql


@pytest.fixture
def provider_for(tmp_path, monkeypatch):
    """Provide a helper that writes a cities CSV and returns the CLI options to fetch them.

    The stub provider responds with 404 for every city except ``known``.
    """
    body = json.dumps({"hourly": hourly({200: 45.0}, ammonia=[2.5])})

    def stub_transport(request, timeout):
        return (
            Response(200, body)
            if request["city_slug"] == "known"
            else Response(404, "")
        )

    monkeypatch.setattr(cli, "Provider", partial(Provider, transport=stub_transport))

    def build_fetch_args(*slugs):
        lines = ["city_slug,city_name,state,latitude,longitude"]
        lines += [f'{slug},"Port ""A"", East",North,20,80' for slug in slugs]
        (tmp_path / "cities.csv").write_text("\n".join(lines))
        provider_args = (
            "--endpoint",
            "https://provider.invalid",
            "--source",
            "testfeed",
        )
        return (
            "--cities",
            tmp_path / "cities.csv",
            *provider_args,
            "--raw",
            tmp_path / "raw",
        )

    return build_fetch_args


def test_run_propagates_new_pollutant_from_provider_to_gold(
    spark, tmp_path, provider_for, select
):
    out_dir = tmp_path / "out"
    pollutant_args = ("--pollutant", "nh3=ammonia")
    assert (
        run_cli(
            "run",
            *provider_for("known", "other"),
            "--out",
            out_dir,
            *pollutant_args,
            *NOW_ARGS,
        )
        == 0
    )
    assert run_cli("rebuild", "--out", out_dir, *pollutant_args, *NOW_ARGS) == 0
    assert select(
        out_dir, "SELECT city_name, nh3, naqi_pm25 FROM gold_latest", *pollutant_args
    ) == [['Port "A", East', 2.5, 75]]


def test_fetch_exits_with_1_when_every_city_fails(spark, tmp_path, provider_for):
    assert run_cli("fetch", *provider_for("other"), "--out", tmp_path / "out") == 1


def test_rebuild_includes_archived_days(spark, tmp_path, capsys, select):
    raw_dir = land(
        tmp_path,
        make_raw_file(hourly({-5000: 6.0}), fetched=-4990),
        make_raw_file(hourly({0: 9.0})),
    )
    archive_dir = tmp_path / "archive"
    out_dir = tmp_path / "out"
    assert run_cli("archive", "--raw", raw_dir, "--to", archive_dir, *NOW_ARGS) == 0
    assert capsys.readouterr().out.split() == [f"{raw_dir}/2025-04-07"]

    pruned_dir = land(tmp_path / "thinned", make_raw_file(hourly({0: 9.0})))
    assert (
        run_cli(
            "transform",
            "--raw",
            pruned_dir,
            "--with-archive",
            archive_dir,
            "--out",
            out_dir,
        )
        == 0
    )
    assert select(out_dir, "SELECT count(*), sum(pm2_5) FROM bronze") == [[2, 15]]


@pytest.mark.parametrize("job", ["transform", "update", "stream"])
def test_job_output_can_be_queried_and_corrected(spark, tmp_path, select, job):
    def run_and_read(*args):
        save_path = tmp_path / args[0]
        assert run_cli(*args, "--save", save_path) == 0
        return pd.read_parquet(save_path)

    valid_file = make_raw_file(hourly({0: 5.0, 200: 95.0}))
    faulty_file = make_raw_file(hourly({200: 500.0}), 210)
    raw_dir = land(tmp_path, valid_file, faulty_file)
    out_dir = tmp_path / "out"
    (tmp_path / "faulty.txt").write_text(faulty_file["filename"])
    assert run_cli(job, "--raw", raw_dir, "--out", out_dir, *NOW_ARGS) == 0
    assert (
        run_cli(
            "withdraw", "--files", tmp_path / "faulty.txt", "--out", out_dir, *NOW_ARGS
        )
        == 0
    )
    assert run_cli("compact", "--out", out_dir) == 0

    contents_before = read_folder_contents(out_dir)
    query = "SELECT naqi_category(naqi_pm25(pm2_5)) FROM silver WHERE ts_utc > :now - INTERVAL 2 DAY"
    assert select(out_dir, query) == [["Poor"]]
    assert (
        run_and_read(
            "report", "--out", out_dir, "--festival", "2025-11-05"
        ).festival_ratio.item()
        == 19
    )
    assert sorted(run_and_read("lineage", "--out", out_dir).n_conflicting) == [0, 1]
    age = run_and_read("query", "city_freshness", "--data", out_dir).age_minutes.item()
    assert age == pytest.approx(
        (utc_now() - at_hour(200)).total_seconds() / 60 + 30, abs=5
    )
    assert read_folder_contents(out_dir) == contents_before


def test_named_query_prints_results_as_of_given_time(spark, data_dir, capsys):
    assert (
        run_cli(
            "query", "city_freshness", "--data", data_dir, "--now", "2025-10-28T05:00"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "age_label" in stdout
        and "2025-10-28 05:00" in stdout
        and "2025-11" not in stdout
    )


def test_malformed_pollutant_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        run_cli("rebuild", "--out", "unused", "--pollutant", "ammonia")
    assert "COLUMN=LIST" in capsys.readouterr().err
