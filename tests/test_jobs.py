"""End-to-end batch job tests covering reruns and interrupted runs. The malformed files are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from sensorlake.config import POLLUTANTS
from sensorlake.operators import gold, silver
from sensorlake.plans import refresh, retention, transform, update, views
from sensorlake.plans.incremental import BronzeLoader, SilverStore
from sensorlake.plans.lake import GOLD_TABLES, Lake
from sensorlake.sources import packed
from sensorlake.sources.parquet import IncompleteTableError
from sensorlake.sources.raw_folder import RawFolder
from sensorlake.sources.storage import get_shared_folder, new_work_folder
from sensorlake.sources.versioned import VersionedTable
from tests.builders import (
    NOW,
    at_hour,
    bronze,
    read_folder_contents,
    hourly,
    land,
    make_raw_file,
    raw_files,
    row,
    text_file,
)
from tests.compare import assert_same_frame, rows

FILES = (
    make_raw_file(
        hourly({-30: 5.0, 50: 6.0, 100: 10.0, 101: 20.0, 150: 30.0}), fetched=110
    ),
    make_raw_file(hourly({100: 45.0, 101: 950.0}), fetched=110, slug="beta"),
    text_file("", fetched=110),
    make_raw_file(hourly({100: None, 101: -1.0, 102: 75.0}), fetched=130),
    text_file('{"city_slug": "al', fetched=130),
)

# Hour offsets from the test start time, just outside and just inside the raw retention window.
EXPIRED, KEPT = -81 * 24 - 1, -81 * 24


def test_rebuild_writes_all_layers_and_is_idempotent(spark, tmp_path):
    raw_dir = land(tmp_path, *FILES)
    lake = Lake(spark, str(tmp_path / "out"))
    raw_before = read_folder_contents(raw_dir)
    for _ in range(2):
        layers = transform.transform(spark, raw_dir, lake.root, NOW)
        assert layers.silver_rows == 7
        assert rows(transform.counts_by_city(layers)) == [
            ("alpha", 8, 5, 3, 4, at_hour(150), 50),
            ("beta", 2, 2, 1, 1, at_hour(100), 75),
        ]
    assert rows(lake.quarantine(), "filename") == [
        (FILES[2]["filename"],),
        (FILES[4]["filename"],),
    ]
    ranking = rows(lake.payload("latest", like=layers.latest), "seq", "city_slug")
    assert ranking == [(1, "beta"), (2, "alpha")]
    assert read_folder_contents(raw_dir) == raw_before
    footers = map(pq.read_metadata, Path(lake.root).rglob("part-*.parquet"))
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_empty_raw_folder_produces_empty_tables(spark, tmp_path):
    layers = transform.transform(
        spark, str(tmp_path / "raw"), str(tmp_path / "out"), NOW
    )
    assert layers.silver_rows == 0
    assert rows(transform.counts_by_city(layers)) == []


def test_accepts_snapshot_with_32_mib_of_arrays(spark, tmp_path):
    raw_file = make_raw_file(hourly(dict.fromkeys(range(300_000), 1.0)))
    assert len(raw_file["body"]) >= 2**25
    raw_folder = RawFolder(spark, land(tmp_path, raw_file))
    bronze_df = Lake(spark, str(tmp_path / "out")).write_bronze(raw_folder.snapshots())
    assert bronze_df.dropna().count() == 300_000


def test_accepts_snapshot_with_32_mib_string(spark, tmp_path):
    raw_file = make_raw_file(hourly({0: 1.0}), city_name="x" * (2**25 - 1000))
    lake = Lake(spark, str(tmp_path / "out"))
    bronze_df = lake.write_bronze(
        RawFolder(spark, land(tmp_path, raw_file)).snapshots()
    )
    assert rows(bronze_df.selectExpr("length(city_name)")) == [(2**25 - 1000,)]


def test_partial_output_of_interrupted_run_is_never_read_and_adds_no_rows(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    lake.write_silver(bronze(row(-5000, 1), row(0, 1)), NOW)
    Path(lake.path("silver", "_SUCCESS")).unlink()
    with pytest.raises(IncompleteTableError):
        lake.silver()
    assert views.read_published_tables(spark, lake.root, NOW) == {}

    layers = transform.rebuild(lake, bronze(row(0, 5), row(1, 7, pm10=1)), NOW)
    assert rows(transform.counts_by_day(layers)) == [(at_hour(0).date(), 2, 1, 12, 1)]


def test_load_interrupted_before_ledger_commit_is_retried_without_duplicates(
    spark, tmp_path
):
    loader = BronzeLoader(spark, str(tmp_path))
    loader.load(raw_files(*FILES[:3]))
    first_load_contents = read_folder_contents(tmp_path)
    loader.load(raw_files(*FILES[:4]))
    (tmp_path / "ledger" / "load_no=2" / "_SUCCESS").unlink()
    assert loader.bronze().count() == 7

    assert loader.load(raw_files(*FILES)) == 2
    assert [record[1:] for record in rows(loader.report())] == [
        (1, "loaded", 5, 5),
        (1, "loaded", 2, 2),
        (1, "rejected", 0, 0),
        (2, "loaded", 3, 2),
        (2, "rejected", 0, 0),
    ]
    assert rows(loader.quarantine(), "body") == [
        (FILES[2]["body"],),
        (FILES[4]["body"],),
    ]
    assert first_load_contents.items() <= read_folder_contents(tmp_path).items()


BRONZE_ROWS = st.builds(
    row,
    hour=st.sampled_from([None, 0, 23, 24, 200, 300]),
    pm2_5=st.sampled_from([5.0, 70.0, None, -1.0, 1001.0]),
    fetched=st.integers(1, 3),
    slug=st.sampled_from(["alpha", "beta"]),
    pm10=st.sampled_from([None, 50.0]),
)


@given(
    loads=st.lists(
        st.lists(BRONZE_ROWS, min_size=8, max_size=20), min_size=2, max_size=3
    )
)
@example(
    loads=[
        [row(0, 5, 2), row(1, 5, 2)],
        [row(0, -1, 3)],
        [row(0, 9, 1), row(1, 9, 1)],
        [],
    ]
)
def test_merging_in_any_order_matches_full_rebuild(spark, loads):
    store = SilverStore(spark, new_work_folder(spark, "merged"))
    for load in [*loads, loads[0]]:
        store.merge(bronze(*load))
    expected_df = silver.build(bronze(*sum(loads, [])), NOW)
    assert_same_frame(store.read(NOW).select(*expected_df.columns), expected_df)


def test_refresh_rewrites_only_changed_partitions_and_drops_empty_ones(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    daily_table = VersionedTable(spark, str(tmp_path / "daily"))
    initial_df = bronze(row(0, 6, 1), row(24, 6, 1), row(48, 6, 1))
    store.merge(initial_df)
    refresh.refresh_daily(store, daily_table, NOW)
    unchanged_files = daily_table.read([at_hour(0).date()]).inputFiles()
    for changed_days in ([at_hour(24).date(), at_hour(48).date()], []):
        assert (
            sorted(store.merge(bronze(row(24, -1, 2), row(49, 12, 2)))) == changed_days
        )
        refresh.refresh_daily(store, daily_table, NOW)
        assert rows(daily_table.read(), "day", "pm2_5_mean") == [
            (at_hour(0).date(), 6),
            (at_hour(48).date(), 9),
        ]
    assert daily_table.read([at_hour(0).date()]).inputFiles() == unchanged_files


def test_backfill_rewrites_only_affected_bucket_and_replay_is_noop(spark, tmp_path):
    def merge_and_count_written(load):
        files_before = set(tmp_path.rglob("*.parquet"))
        store.merge(bronze(*load))
        new_files = set(tmp_path.rglob("*.parquet")) - files_before
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    store = SilverStore(spark, str(tmp_path))
    hours = range(0, -92 * 24, -24)
    initial_rows = [row(hour, 5, 1, f"c{i}") for i in range(160) for hour in hours]
    backfill_rows = [row(hour, 9, 2, "c7") for hour in hours]
    assert merge_and_count_written(initial_rows) == 160 * 92
    assert 92 <= merge_and_count_written(backfill_rows) <= 10 * 92
    assert (
        merge_and_count_written(backfill_rows)
        == merge_and_count_written(initial_rows[:500])
        == 0
    )
    assert rows(store.read(NOW).groupBy("pm2_5").count()) == [(9, 92), (5, 159 * 92)]


def test_invalidated_latest_reading_falls_back_to_previous_regardless_of_age(
    spark, tmp_path
):
    store = SilverStore(spark, str(tmp_path / "silver"))
    newest_table = VersionedTable(spark, str(tmp_path / "newest"))
    earlier_hours = {
        "far": [-5000],
        "near": [-5000, 150],
        "same": [199],
        "steady": range(-99, 199, 24),
    }
    first_load = [
        row(hour, 5, 1, slug) for slug, hours in earlier_hours.items() for hour in hours
    ]
    invalidated_slugs = ["far", "gone", "near", "same"]
    first_load += [row(200, 5, 1, slug) for slug in invalidated_slugs]
    second_load = [
        row(-6000, 5, 2, "far"),
        *(row(200, -1, 2, slug) for slug in invalidated_slugs),
    ]
    for load in (first_load, second_load):
        store.merge(bronze(*load))
        refresh.refresh_newest(store, newest_table, NOW)
    expected_df = gold.newest(silver.readings(bronze(*first_load, *second_load), NOW))
    assert rows(newest_table.read(), "city_slug", "ts_utc") == rows(
        expected_df, "city_slug", "ts_utc"
    )


def test_incremental_updates_match_rebuild_despite_failure_advancing_time_and_new_pollutant(
    spark, tmp_path
):
    def list_step_dirs():
        return set(Path(get_shared_folder(spark)).glob("sensorlake/step-*"))

    raw_dir = land(tmp_path, *FILES[:3])
    out_dir = str(tmp_path / "live")
    step_dirs_before = list_step_dirs()
    update.update(spark, raw_dir, out_dir, at_hour(120))

    extended_pollutants = {**POLLUTANTS, "nh3": "ammonia"}
    land(
        tmp_path,
        *FILES[3:],
        make_raw_file(hourly({103: 8.0}, ammonia=[2.0]), 130, "gamma"),
    )
    with patch.object(Lake, "export", side_effect=OSError), pytest.raises(OSError):
        update.update(spark, raw_dir, out_dir, at_hour(140), extended_pollutants)
    incremental_layers = update.update(
        spark, raw_dir, out_dir, NOW, extended_pollutants
    )

    lake = Lake(spark, str(tmp_path / "rebuilt"), extended_pollutants)
    transform.transform(spark, raw_dir, lake.root, NOW, extended_pollutants)
    for name in GOLD_TABLES:
        assert_same_frame(
            incremental_layers.payload(name), lake.payload(name, like=lake.gold(name))
        )
    assert incremental_layers.compact()
    published_tables = views.read_published_tables(
        spark, out_dir, NOW, extended_pollutants
    )
    rebuilt_tables = lake.tables(NOW)
    assert len(rebuilt_tables) == 5
    for name, expected_df in rebuilt_tables.items():
        assert_same_frame(published_tables[name], expected_df)
    assert list_step_dirs() == step_dirs_before


def test_withdrawn_files_stay_excluded_after_retry_and_replay(spark, tmp_path):
    valid_rows = [row(200, 5, fetched=1), row(100, 6, fetched=1), row(0, 7, fetched=1)]
    faulty_rows = [
        row(200, 80, fetched=2),
        row(201, 90, fetched=2),
        row(100, -1, fetched=2),
    ]
    layers = update.IncrementalLayers(spark, str(tmp_path))
    layers.loader.load_rows(bronze(*valid_rows, *faulty_rows))
    layers.apply_new_loads(NOW)
    with patch.object(
        VersionedTable, "replace_all", side_effect=OSError
    ), pytest.raises(OSError):
        layers.withdraw(bronze(*faulty_rows), NOW)
    layers.withdraw(bronze(*faulty_rows), NOW)
    layers.apply(bronze(*faulty_rows), NOW)

    assert sorted(layers.store.table.changed_since(1)) == [
        at_hour(100).date(),
        at_hour(200).date(),
    ]
    assert_same_frame(layers.silver(None, NOW), silver.build(bronze(*valid_rows), NOW))
    assert rows(layers.payload("latest"), "pm2_5") == [(5,)]
    assert rows(layers.payload("daily_summary"), "pm2_5_mean") == [(5,), (6,), (7,)]
    assert layers.bronze().count() == 6


def test_compaction_preserves_rows_across_failures_and_skips_compacted_files(
    spark, tmp_path
):
    loads = [
        [row(None, 1, fetch_hour)] * 2 + [row(0, None, fetch_hour + 24)]
        for fetch_hour in (0, 50, 99)
    ]
    BronzeLoader(spark, str(tmp_path)).load_rows(bronze(*loads[0]))
    loader = BronzeLoader(spark, str(tmp_path))
    loader.load_rows(bronze(*loads[1]))
    with patch.object(packed, "_checksum", side_effect=[1, 2]), pytest.raises(
        RuntimeError
    ):
        loader.compact()
    assert_same_frame(loader.bronze(), bronze(*loads[0], *loads[1]))

    n_files_before, n_files_after = loader.compact()
    assert (
        n_files_before >= 4 and n_files_after == len(loader.bronze().inputFiles()) == 1
    )
    assert f"{tmp_path}/bronze/load_no=1" in loader.unused_folders()
    assert not (tmp_path / "bronze" / "load_no=2").exists()

    (compacted_file,) = loader.bronze().inputFiles()
    assert loader.load_rows(bronze(*sum(loads, []))) == 3
    loader.compact(target_bytes=2 * Path(urlsplit(compacted_file).path).stat().st_size)
    assert compacted_file in loader.bronze().inputFiles()
    assert_same_frame(loader.bronze(), bronze(*sum(loads, [])))
    assert_same_frame(loader.loaded_after(1), bronze(*loads[1], *loads[2]))


def test_rotation_after_interruption_neither_loses_nor_duplicates_files(
    spark, tmp_path
):
    files_df = raw_files(
        text_file("é", EXPIRED), text_file("", EXPIRED - 900), text_file("{}", KEPT)
    )
    raw_copy = retention.RawCopy(files_df, str(tmp_path))
    archive = retention.Archive(spark, str(tmp_path / "archive"))
    assert len(archive.take_in(raw_copy.raw, NOW)) == 2
    assert_same_frame(
        archive.together_with(raw_copy.raw), files_df.select("filename", "body")
    )

    for _ in range(2):
        raw_copy.rotate(archive, NOW)
        assert rows(
            retention.build_inventory(raw_copy.raw, archive),
            "day",
            "location",
            "n_bytes",
        ) == [
            (at_hour(EXPIRED - 900).date(), "archive", 0),
            (at_hour(EXPIRED).date(), "archive", 2),
            (at_hour(KEPT).date(), "raw", 2),
        ]


def test_rotation_deletes_nothing_on_archive_content_mismatch(spark, tmp_path):
    archive = retention.Archive(spark, str(tmp_path / "archive"))
    archive.take_in(RawFolder(spark, land(tmp_path, text_file("other", EXPIRED))), NOW)
    raw_copy = retention.RawCopy(raw_files(text_file("mine", EXPIRED)), str(tmp_path))
    with pytest.raises(retention.ArchiveMismatchError):
        raw_copy.rotate(archive, NOW)
    assert list(read_folder_contents(raw_copy.raw.path).values()) == [b"mine"]


def test_monthly_growth_reports_total_bytes_and_bytes_older_than_90_days(
    spark, tmp_path
):
    # August 12 is 90 days before NOW, so it is the oldest day within the retention window.
    bodies = {
        "07-31/a": "é",
        "08-11/a": "abc",
        "08-11/b": "",
        "08-12/a": "abcde",
        "11-10/a": "a",
    }
    files = (
        {"filename": f"raw/2025-{name}.json", "body": body}
        for name, body in bodies.items()
    )
    listing_df = RawFolder(spark, land(tmp_path, *files)).listing()
    assert set(rows(retention.summarise_monthly_growth(listing_df, NOW))) == {
        (date(2025, 7, 1), 1, 2, 2, 2),
        (date(2025, 8, 1), 3, 8, 5, 3),
        (date(2025, 11, 1), 1, 1, 1, 0),
    }
