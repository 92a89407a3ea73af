"""Tests for streaming jobs, restarting each job from its checkpoint after every batch."""

from functools import partial
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorlake import schemas
from sensorlake.operators.attempts import to_snapshots
from sensorlake.streaming import feeds, monitors, upserts
from tests.builders import (
    NOW,
    at_hour,
    make_attempt,
    bronze,
    cities,
    city,
    hourly,
    land,
    row,
    table,
)
from tests.compare import rows

MICROSECOND_IN_HOURS = 1 / 3.6e9


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs one batch through a new job instance and returns the job.

    All instances share a job directory, so each resumes from the previous checkpoint.
    """
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_batch(job_factory, *batch, schema=schemas.bronze()):
        if batch:
            pq.write_table(
                table(schema, batch), input_dir / f"{next(file_ids)}.parquet"
            )
        job = job_factory(spark, str(tmp_path / "job"))
        job.drain(spark.readStream.schema(schema).parquet(str(input_dir)))
        return job

    return run_batch


@pytest.fixture
def feed_twice(feed):
    """Like ``feed``, but fail just before the batch is committed, then restart to replay it."""

    def run_with_replay(job_factory, *batch, **kwargs):
        job_cls = getattr(job_factory, "func", job_factory)
        original_process = job_cls.process

        def process_and_fail(*args):
            original_process(*args)
            raise OSError("stopped")

        with patch.object(job_cls, "process", process_and_fail):
            with pytest.raises(StreamingQueryException, match="stopped"):
                feed(job_factory, *batch, **kwargs)
        return feed(job_factory, **kwargs)

    return run_with_replay


def with_fixed_clock(job_cls):
    return partial(job_cls, clock=lambda: NOW)


def count_state_rows(job):
    return job.spark.read.format("statestore").load(job.checkpoint.path).count()


def test_pre_epoch_timestamps_are_not_dropped_as_late(feed):
    job = feed(feeds.FirstSeenDeduplicator, row(-600_000, 1, -599_999))
    assert rows(job.result(), "ts_utc") == [(at_hour(-600_000),)]


def test_stale_fetch_does_not_restore_deleted_record(feed, feed_twice):
    job_factory = with_fixed_clock(upserts.SilverUpsert)
    feed(job_factory, row(0, 5, fetched=2), row(1, 5, fetched=2))
    feed_twice(job_factory, row(0, 2000, fetched=3), row(1, None, fetched=3))
    result_df = feed(
        job_factory, row(0, 9, fetched=1), row(1, 9, fetched=1), row(-9000, 9, 1)
    ).result()
    assert rows(result_df, "ts_utc", "pm2_5") == [(at_hour(-9000), 9), (at_hour(1), 5)]


def test_revisions_update_or_delete_daily_summary_rows(feed, feed_twice):
    job_factory = with_fixed_clock(upserts.DailySummary)
    feed(
        job_factory, row(0, 10, fetched=1), row(1, 20, fetched=1), row(24, 5, fetched=1)
    )
    result_df = feed_twice(
        job_factory, row(1, 40, fetched=2), row(24, -1, fetched=2)
    ).result()
    assert rows(result_df, "day", "pm2_5_mean", "n_readings") == [
        (at_hour(0).date(), 25, 2)
    ]


def test_sliding_windows_combine_updated_day_with_adjacent_days(feed):
    job_factory = with_fixed_clock(upserts.SlidingMeans)
    feed(
        job_factory,
        row(23, 10, fetched=1),
        row(36, 99, fetched=1),
        row(48, 50, fetched=1),
    )
    result_df = feed(job_factory, row(36, 20, fetched=2)).result()
    means = {0: 10, 6: 10, 12: 10, 18: 15, 24: 20, 30: 35, 36: 35, 42: 50, 48: 50}
    assert rows(result_df, "window_start", "pm2_5_mean") == [
        (at_hour(h), m) for h, m in means.items()
    ]


def test_first_seen_deduplicates_across_batches_and_evicts_expired_state(feed):
    feed(
        feeds.FirstSeenDeduplicator,
        row(0, 1, 72),
        row(1, None, 72),
        row(72, -2, 72),
        row(99, 3, 72),
    )
    feed(
        feeds.FirstSeenDeduplicator,
        row(0, 4, 72),
        row(1, 5, 73),
        row(1, 5, 73),
        row(-1, 6, 73),
    )
    job = feed(feeds.FirstSeenDeduplicator, row(72, 7, 144), row(200, 8, 200))
    assert rows(job.result(), "ts_utc", "pm2_5", "fetched_at_utc") == [
        (at_hour(0), 1, at_hour(72)),
        (at_hour(1), 5, at_hour(73)),
        (at_hour(72), -2, at_hour(72)),
        (at_hour(200), 8, at_hour(200)),
    ]
    assert count_state_rows(job) == 1


def test_day_is_emitted_after_watermark_passes_its_cutoff(feed):
    feed(
        feeds.ClosedDayAggregator,
        row(0, 10, 30),
        row(1, 99, 30),
        row(2, 5, 30),
        row(500, 1, 30),
    )
    job = feed(
        feeds.ClosedDayAggregator,
        row(1, 30, 96 - MICROSECOND_IN_HOURS),
        row(2, -1, 95),
        row(3, 77, 96),
    )
    assert rows(job.result()) == []

    job = feed(
        feeds.ClosedDayAggregator,
        row(None, None, 96 + MICROSECOND_IN_HOURS, slug="other"),
    )
    assert rows(job.result()) == [("alpha", at_hour(0).date(), 2, 20, 30)]
    job = feed(feeds.ClosedDayAggregator, row(0, 88, 120))
    assert rows(job.result()) == [("alpha", at_hour(0).date(), 2, 20, 30)]
    assert count_state_rows(job) == 1


def test_open_day_uses_one_state_row_and_replayed_close_loses_no_data(feed):
    slugs = ["alpha", "beta"]
    job = feed(
        feeds.ClosedDayAggregator,
        *(row(hour, 5, 50, slug) for slug in slugs for hour in range(48)),
    )
    assert count_state_rows(job) == 2

    class FailAfterCloseAggregator(feeds.ClosedDayAggregator):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            if not self.result().isEmpty():
                raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        feed(FailAfterCloseAggregator, row(24, 7, 100))
    job = feed(feeds.ClosedDayAggregator)
    assert rows(job.result()) == [(slug, at_hour(0).date(), 24, 5, 5) for slug in slugs]
    assert rows(job.open_hours.read().groupBy("day").count()) == [
        (at_hour(24).date(), 48)
    ]
    assert count_state_rows(job) == 1


def test_timeliness_router_routes_every_row(feed):
    feed(feeds.TimelinessRouter, row(None, 1), row(199, None), row(199, None))
    result_df = feed(feeds.TimelinessRouter, row(0, 1), row(201, 1)).result()
    route_counts_df = result_df.groupBy("route").count()
    assert rows(route_counts_df) == [
        ("early", 1),
        ("late", 1),
        ("no_time", 1),
        ("on_time", 2),
    ]


def test_alerts_alternate_between_raised_and_cleared_and_ignore_revisions(
    feed, feed_twice
):
    feed(
        monitors.AirQualityMonitor,
        row(0, 120, 10),
        row(1, 121, 10),
        row(1, 5, 10),
        row(3, 61, 10),
    )
    feed_twice(
        monitors.AirQualityMonitor,
        row(2, 5, 20),
        row(3, 5, 20),
        row(4, 500, 20),
        row(30, 5, 20),
    )
    result_df = feed(
        monitors.AirQualityMonitor, row(90, 60, 99), row(91, 1001, 99), row(92, 130, 99)
    ).result()
    assert rows(result_df, "ts_utc", "event") == [
        (at_hour(1), "raised"),
        (at_hour(90), "cleared"),
        (at_hour(92), "raised"),
    ]


def test_fetch_gap_is_reported_before_fetches_resume(feed, feed_twice):
    def make_heartbeat(slug, fetched):
        return row(None, None, fetched, slug)

    job = feed(
        monitors.FetchGapMonitor,
        make_heartbeat("quiet", 0),
        make_heartbeat("busy", 0),
        make_heartbeat("busy", 48),
    )
    assert rows(job.result()) == []
    job = feed(
        monitors.FetchGapMonitor, make_heartbeat("busy", 48 + MICROSECOND_IN_HOURS)
    )
    assert rows(job.result()) == [("quiet", at_hour(0), None)]
    job = feed_twice(monitors.FetchGapMonitor, make_heartbeat("quiet", 60))
    assert rows(job.result()) == [("quiet", at_hour(0), at_hour(60))]


def test_fetch_health_deduplicates_attempts_across_batches(spark, feed, feed_twice):
    job_factory = partial(upserts.FetchHealth, cities=cities(city()))
    timeout = make_attempt(1, 0, "alpha")
    empty = make_attempt(2, 0, "stranger", hourly({}))
    rate_limited = make_attempt(3, 0, "alpha", http_status=429)
    feed(job_factory, timeout, empty, schema=schemas.FETCH_ATTEMPTS)
    result_df = feed_twice(
        job_factory, timeout, rate_limited, schema=schemas.FETCH_ATTEMPTS
    ).result()
    assert rows(result_df) == [
        (at_hour(0), "North", 2, 2, 1, 0),
        (at_hour(0), "Unlisted", 1, 0, 0, 1),
    ]
