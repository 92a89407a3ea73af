"""Tests for change feeds, point-in-time queries and version history derived from bronze."""

from sensorlake.operators import history
from tests.builders import at_hour, bronze, row
from tests.compare import rows


def test_change_feed_classifies_inserts_updates_and_deletes(spark):
    before = [row(hour, 10, fetched=20) for hour in (0, 1, 2, 3, 35, 41)]
    after = [
        row(0, 10, 40),
        row(1, 10, 40, o3=1),
        row(2, -1, 40),
        row(3, None, 40),
        row(-9, 7, 40),
    ]
    changes_df = history.build_change_feed(
        bronze(*before, *after, row(0, 99, 41)), at_hour(30), at_hour(40)
    )
    assert rows(changes_df, "ts_utc", "change", "old_pm2_5", "pm2_5", "city_name") == [
        (at_hour(-9), "insert", None, 7, "Alpha"),
        (at_hour(1), "update", 10, 10, "Alpha"),
        (at_hour(2), "delete", 10, None, None),
        (at_hour(35), "insert", None, 10, "Alpha"),
    ]


def test_change_feed_is_empty_when_nothing_changed(spark):
    assert (
        rows(
            history.build_change_feed(
                bronze(row(0, 10, fetched=20)), at_hour(30), at_hour(40)
            )
        )
        == []
    )


def test_as_of_results_ignore_later_fetches(spark):
    bronze_df = bronze(
        row(0, 1, 10), row(1, 2, 10), row(1, -1, 15), row(1, 3, 25), row(35, 4, 25)
    )
    as_of_df = history.get_latest_as_of(
        bronze_df, [at_hour(hour) for hour in (5, 10, 20, 30, 40)]
    )
    assert rows(as_of_df, "as_of", "pm2_5") == [
        (at_hour(10), 2),
        (at_hour(20), 1),
        (at_hour(30), 3),
        (at_hour(40), 4),
    ]


def test_reverting_to_earlier_value_starts_new_version(spark):
    values_by_fetch_hour = {1: 5, 2: 5, 3: None, 4: -7, 5: 5}
    duplicated_rows = [
        row(0, value, fetch_hour) for fetch_hour, value in values_by_fetch_hour.items()
    ] * 2
    assert rows(
        history.build_reading_versions(bronze(*duplicated_rows)).drop(
            "city_slug", "ts_utc"
        )
    ) == [
        (1, 5, at_hour(1), at_hour(4), 2),
        (2, -7, at_hour(4), at_hour(5), 1),
        (3, 5, at_hour(5), None, 1),
    ]


def test_city_versions_are_contiguous_across_days(spark):
    name_history = [
        (1, "Old"),
        (30, "Old"),
        (31, "New"),
        (31, "Lesser"),
        (32, "Old"),
        (90, "Old"),
    ]
    bronze_df = bronze(
        *(
            row(None, None, fetch_hour, city_name=name)
            for fetch_hour, name in name_history
        )
    )
    versions_df = history.build_city_versions(bronze_df)
    assert rows(versions_df, "version", "city_name", "valid_from", "valid_to") == [
        (1, "Old", at_hour(1), at_hour(31)),
        (2, "New", at_hour(31), at_hour(32)),
        (3, "Old", at_hour(32), None),
    ]


def test_reverted_change_is_not_counted_as_revision(spark):
    bronze_df = bronze(
        row(0, 5, 1.5),
        row(0, 9, 2),
        row(0, 5, 3),
        row(1, 5, 1.5),
        row(1, 8, 3),
        row(9, 1, 3),
    )
    assert rows(history.summarise_refetch_revisions(bronze_df)) == [
        ("alpha", 2, 5, 3, 1, 3, 1)
    ]
