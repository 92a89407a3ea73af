"""Tests for the shuffles, sorts, broadcasts and partition sizes of Spark jobs."""

import re
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, expr, lit, sequence, spark_partition_id

from sensorlake import sizing
from sensorlake.models import imputation
from sensorlake.operators import analysis, gold, regional, silver, timeline
from sensorlake.plans import refresh
from sensorlake.plans.incremental import BronzeLoader, SilverStore
from sensorlake.plans.lake import Lake, payload_order
from sensorlake.queries.catalog import all_queries
from sensorlake.queries.common import measurements
from sensorlake.sources import file_tree, payloads
from sensorlake.sources.packed import CompactableTable
from sensorlake.sources.versioned import VersionedTable
from tests.builders import (
    NOW,
    at_hour,
    bronze,
    cities,
    city,
    hourly,
    readings,
    row,
)
from tests.compare import physical_plan, rows


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan, including shuffles, of every DataFrame the test writes."""
    captured_plans = []
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan(df):
        captured_plans.append(physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return captured_plans


@pytest.fixture
def archive(spark, monkeypatch):
    """Yield bronze rows in three partitions per core, each at the target task size."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 5000)
    n_partitions = 3 * spark.sparkContext.defaultParallelism
    values = {name: lit(value) for name, value in row(0, 5.0).items()}
    values["city_slug"] = col("id")
    columns = (values.get(f.name, lit(None)).cast(f.dataType) for f in bronze().schema)
    yield spark.range(100 * n_partitions, numPartitions=n_partitions).select(
        *columns
    ).toDF(*bronze().columns)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


@pytest.fixture
def rebuilt(spark, tmp_path, archive):
    """Return a full-rebuild lake with one bronze and one silver file per ``archive`` partition."""
    lake = Lake(spark, str(tmp_path))
    month = lit(at_hour(0).date())
    silver_df = archive.withColumn("quality_flag", lit("OK")).select(*silver.columns())
    lake.write(
        archive.withColumn("fetch_month", month), "bronze", partition_by=["fetch_month"]
    )
    lake.write(silver_df.withColumn("month", month), "silver", partition_by=["month"])
    return lake


@pytest.fixture
def one_row_group(tmp_path, archive, monkeypatch):
    """Write ``archive`` as a single Parquet row group and return the data directory."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 2000)
    monkeypatch.setattr(sizing, "TASK_ROWS", archive.count() // 3, raising=False)
    archive.coalesce(1).write.parquet(str(tmp_path / "measurements.parquet"))
    return str(tmp_path)


@pytest.fixture
def refetched(archive, monkeypatch):
    """Replicate ``archive`` across 40 fetch times.

    Each partition reaches the per-task row target while staying well below the byte target.
    """
    monkeypatch.setattr(sizing, "TASK_BYTES", 3000 * archive.rdd.getNumPartitions())
    monkeypatch.setattr(sizing, "USUAL_ROWS", 4000, raising=False)
    fetches_df = archive.withColumn("n", explode(sequence(lit(1), lit(40))))
    fetched_at = expr("timestampadd(MINUTE, n, fetched_at_utc)")
    return fetches_df.withColumn("fetched_at_utc", fetched_at).drop("n")


def count_row_group_splits(spark, plans, query_name, data_dir):
    """Count the splits of a row group in the physical plan of the query's first write."""
    with patch.object(DataFrameWriter, "parquet", side_effect=OSError), pytest.raises(
        OSError
    ):
        all_queries()[query_name](spark, data_dir)
    return len(set(re.findall(r"Filter .*row_index.* % \d+\) = (\d+)", "".join(plans))))


def max_tasks_per_stage(lake, query_name):
    sc = lake.spark.sparkContext
    tracker = lake.spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", lake.root)
    try:
        all_queries()[query_name](lake.spark, lake.root).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(lake.root))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def max_rows_per_partition(df):
    return max(rows(df.groupBy(spark_partition_id()).count(), "count"))[0]


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def test_retraction_recomputes_only_affected_city_days(spark, tmp_path, plans):
    unaffected_rows = [row(0, 5, 1, f"c{i}") for i in range(160)]
    store = SilverStore(spark, str(tmp_path))
    store.merge(bronze(*unaffected_rows, row(0, 7, 1), row(0, 9, 2)))
    assert find_shuffles(plans[-1]) == ["rangepartitioning"]
    assert list(store.retract(bronze(row(0, 9, 2)), bronze(row(0, 7, 1)))) == [
        at_hour(0).date()
    ]
    assert rows(store.read(NOW).groupBy("pm2_5").count()) == [(7, 1), (5, 160)]


@pytest.mark.parametrize("packed", [False, True])
def test_retry_replaces_packed_load_that_failed_before_ledger_write(
    spark, tmp_path, packed
):
    loader = BronzeLoader(spark, str(tmp_path))
    with patch.object(CompactableTable, "write", side_effect=OSError), pytest.raises(
        OSError
    ):
        loader.load_rows(bronze(row(0, 1)), packed=True)
    assert loader.load_rows(bronze(row(0, 1), row(1, 2)), packed) == 1
    assert rows(loader.bronze(), "pm2_5") == [(1,), (2,)]


def test_smog_event_detection_uses_no_broadcast(spark, plans):
    polluted_df = readings(alpha=[99] * 24, beta=[99] * 48)
    events_df = regional.detect_smog_events(
        polluted_df, cities(city("alpha"), city("beta", 20.1))
    )
    assert "Broadcast" not in "".join([*plans, physical_plan(events_df)])
    assert rows(events_df, "event_city", "event_size") == [("alpha", 3)] * 3


def test_stored_bronze_and_silver_are_read_in_small_partitions(
    spark, tmp_path, archive
):
    loader = BronzeLoader(spark, str(tmp_path))
    store = SilverStore(spark, str(tmp_path / "silver"))
    loader.load_rows(archive)
    store.merge(loader.bronze())
    assert max_rows_per_partition(loader.bronze()) == 100
    assert max_rows_per_partition(store.read(NOW)) < 200
    assert store.read(NOW).sparkSession is spark
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_silver_is_built_with_one_shuffle_and_one_sort(spark, tmp_path, plans):
    silver_df = Lake(spark, str(tmp_path)).write_silver(
        bronze(row(0, 1, 1), row(0, 2, 2)), NOW
    )
    assert rows(silver_df, "pm2_5") == [(2,)]
    assert (
        find_shuffles(plans[-1]) == ["rangepartitioning"]
        and plans[-1].count("Sort [") == 1
    )


def test_file_writes_use_small_arrow_batches(spark, tmp_path, monkeypatch):
    def count_small_batch_rows(uri, batches):
        yield pa.record_batch(
            {"added": [sum(len(b) for b in batches if b.nbytes < 30_000)]}
        )

    monkeypatch.setattr(file_tree, "_BATCH_BYTES", 10_000)
    monkeypatch.setattr(file_tree, "_add_files", count_small_batch_rows)
    n_files = 100 * spark.sparkContext.defaultParallelism
    files_df = spark.range(n_files).selectExpr(
        "string(id) path", "binary(repeat('x', 1000)) content"
    )
    assert file_tree.FileTree(spark, str(tmp_path)).add(files_df) == n_files


def test_pollutants_are_paired_after_the_last_shuffle(spark):
    plan = physical_plan(analysis.correlations(readings(alpha=[1, 2, 3])))
    after_pairing, before_pairing = plan.split("Generate stack")
    assert find_shuffles(after_pairing) == [] and find_shuffles(before_pairing) == [
        "hashpartitioning"
    ]


def test_upsert_shuffles_only_for_range_partitioning(spark, tmp_path, plans):
    store = SilverStore(spark, str(tmp_path))
    store.merge(bronze(row(0, 1, 1), row(1, 1, 1)))
    store.merge(bronze(row(0, 2, 2)))
    assert set(find_shuffles(plans[-1])) == {"rangepartitioning"}
    assert rows(store.read(NOW), "ts_utc", "pm2_5") == [
        (at_hour(0), 2),
        (at_hour(1), 1),
    ]


def test_compaction_sorts_in_small_partitions(spark, tmp_path, archive, plans):
    table = CompactableTable(spark, str(tmp_path), "load_no", archive.schema)
    table.write(archive, 1)
    files_before, files_after = table.compact(1, "city_slug")
    (n_partitions,) = re.findall(r"rangepartitioning\(.*, (\d+)\)", plans[-1])
    assert files_after == 1 and int(n_partitions) > files_before / 2
    assert table.read().count() == archive.count()


def test_measurement_scan_and_block_split_use_small_partitions(
    spark, tmp_path, archive
):
    archive.write.parquet(str(tmp_path / "measurements.parquet"))
    measurements_df = measurements(spark, str(tmp_path))
    assert max_rows_per_partition(measurements_df) == 100
    assert max_rows_per_partition(timeline.split_into_blocks(measurements_df)) < 200


@pytest.mark.parametrize(
    "name",
    [
        "pm25_day_ahead_forecast",
        "pm25_outlook",
        "archive_mean_30d",
        "dashboard_json_export",
        "silver_build",
        "silver_flag_summary",
        "silver_quarantine",
        "pm25_imputation",
        "silver_change_feed",
    ],
)
def test_scan_task_count_scales_with_input_size(spark, tmp_path, archive, name):
    archive.write.parquet(str(tmp_path / "measurements.parquet"))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        all_queries()[name](spark, str(tmp_path)).toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(name))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 3 * sc.defaultParallelism


def test_refresh_broadcasts_only_day_and_city_filters(spark, tmp_path, plans):
    store = SilverStore(spark, str(tmp_path / "silver"))
    latest_table = VersionedTable(spark, str(tmp_path / "newest"))
    for batch_df in (bronze(row(0, 5, 1), row(30, 6, 31)), bronze(row(30, -1, 32))):
        store.merge(batch_df)
        refresh.refresh_newest(store, latest_table, NOW)
    assert rows(latest_table.read(), "pm2_5") == [(5,)]
    joins = re.findall(r"BroadcastHashJoin \[(.*?)\], \[.*?\], (\w+)", "".join(plans))
    assert {
        (re.sub(r"#\d+", "", join_keys), join_type) for join_keys, join_type in joins
    } == {
        ("unix_date(day)", "LeftSemi"),
        ("unix_date(day)", "LeftAnti"),
        ("city_slug", "LeftSemi"),
    }


@pytest.mark.parametrize(
    "name",
    [
        "pm25_day_ahead_forecast",
        "pm25_outlook",
        "archive_mean_30d",
        "dashboard_json_export",
        "silver_build",
        "silver_flag_summary",
        "silver_quarantine",
        "pm25_imputation",
        "silver_change_feed",
    ],
)
def test_hour_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, archive, plans, name
):
    archive.write.parquet(str(tmp_path / "measurements.parquet"))
    with patch.object(DataFrameWriter, "parquet", side_effect=OSError), pytest.raises(
        OSError
    ):
        all_queries()[name](spark, str(tmp_path))
    partition_counts = re.findall(
        r"Exchange \w+\([^()]*ts_utc[^()]*, (\d+)\)", plans[-1]
    )
    assert (
        partition_counts
        and min(map(int, partition_counts)) >= 2 * spark.sparkContext.defaultParallelism
    )


def test_silver_build_splits_skewed_city_day_across_tasks(spark, tmp_path, archive):
    one_day_columns = {
        "ts_utc": expr("timestampadd(HOUR, int(city_slug) % 24, ts_utc)")
    }
    skewed_df = archive.withColumns(one_day_columns | {"city_slug": lit("alpha")})
    skewed_df.write.parquet(str(tmp_path / "measurements.parquet"))
    lake = Lake(spark, str(tmp_path / "lake"))
    silver_df = lake.write_silver(measurements(spark, str(tmp_path)), NOW)
    assert silver_df.count() == 24 and len(silver_df.inputFiles()) > 2


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_json_export",
        "silver_quarantine",
        "pm25_imputation",
        "silver_change_feed",
    ],
)
def test_query_reads_rebuilt_lake_in_small_partitions(spark, rebuilt, name):
    assert (
        max_tasks_per_stage(rebuilt, name) >= 3 * spark.sparkContext.defaultParallelism
    )


def test_silver_build_returns_small_partitions(spark, tmp_path, archive):
    archive.write.parquet(str(tmp_path / "measurements.parquet"))
    silver_df = all_queries()["silver_build"](spark, str(tmp_path))
    assert (
        silver_df.columns == silver.columns() and silver_df.count() == archive.count()
    )
    assert max_rows_per_partition(silver_df) < 200


def test_large_row_group_is_split_across_tasks_without_data_loss(
    spark, archive, one_row_group
):
    archive.limit(50).write.parquet(
        f"{one_row_group}/measurements.parquet", mode="append"
    )
    actual_df = measurements(spark, one_row_group)
    assert max_rows_per_partition(actual_df) <= sizing.TASK_ROWS
    expected_df = spark.read.parquet(f"{one_row_group}/measurements.parquet")
    assert actual_df.schema == expected_df.schema and rows(actual_df) == rows(
        expected_df
    )


def test_large_file_with_small_row_groups_is_scanned_once(
    spark, archive, one_row_group
):
    writer = archive.coalesce(1).write.option("parquet.block.size", 1000)
    writer.parquet(f"{one_row_group}/measurements.parquet", mode="overwrite")
    assert physical_plan(measurements(spark, one_row_group)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "pm25_outlook",
        "dashboard_json_export",
        "silver_build",
        "silver_flag_summary",
        "silver_quarantine",
        "pm25_imputation",
        "silver_change_feed",
    ],
)
def test_query_splits_large_row_group_across_tasks(spark, one_row_group, plans, name):
    assert count_row_group_splits(spark, plans, name, one_row_group) == 3


def test_compacted_bronze_is_still_read_in_small_partitions(spark, tmp_path, archive):
    table = CompactableTable(spark, str(tmp_path), "load_no", archive.schema)
    table.write(archive, 1)
    assert table.compact(1, "city_slug").files_after == 1
    assert max_rows_per_partition(table.read()) < archive.count() / 3


def test_stored_examples_are_scored_in_small_partitions(
    spark, tmp_path, archive, monkeypatch
):
    value_columns = (lit(5.0).alias(name) for name in ("actual", "pm10", "co", "no2"))
    hourly_df = archive.select("city_slug", "ts_utc", *value_columns)
    monkeypatch.setattr(imputation, "usable_hours", lambda *_: hourly_df)
    monkeypatch.setattr(sizing, "TASK_BYTES", 2500)
    predictions_df = imputation.impute(
        archive, NOW, at_hour(-24), str(tmp_path)
    ).predictions
    assert predictions_df.count() == archive.count()
    assert max_rows_per_partition(predictions_df) == 100


def test_export_sorts_records_before_json_serialization(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    trend_df = gold.hourly_trend(readings(alpha={99: 2, 98: 1}), NOW)
    df_class = type(trend_df)
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as spy:
        lake.export("hourly_trend", lake.write_gold("hourly_trend", trend_df))
    after_sort, before_sort = physical_plan(spy.call_args.args[0]).split("Sort [")
    assert "json" in after_sort.lower() and "json" not in before_sort.lower()
    assert rows(lake.payload("hourly_trend", like=trend_df), "seq", "pm2_5") == [
        (1, 1),
        (2, 2),
    ]


def test_payload_with_computed_sort_key_is_reordered_on_rewrite(spark, tmp_path):
    for pm2_5 in (5, 99):
        latest_df = gold.latest(readings(a=[10], b=[20], c=[pm2_5], d=[0], e=[0]))
        payloads.write_payload(
            latest_df, payload_order("latest"), str(tmp_path), records_per_piece=1
        )
    payload_df = payloads.read_payload(
        spark, str(tmp_path), payloads.as_records(latest_df).schema
    )
    assert rows(payload_df, "seq", "city_slug") == list(enumerate("cbade", start=1))


def test_write_gold_returns_small_partitions(spark, tmp_path, archive):
    gold_df = Lake(spark, str(tmp_path)).write_gold(
        "latest", gold.build_latest_table(archive)
    )
    assert gold_df.count() == archive.count()
    assert max_rows_per_partition(gold_df) == 100


def test_silver_sort_partitions_scale_with_row_count(spark, tmp_path, refetched, plans):
    refetched.write.parquet(str(tmp_path / "measurements.parquet"))
    silver_df = all_queries()["silver_build"](spark, str(tmp_path))
    (n_partitions,) = re.findall(r"rangepartitioning\(.*, (\d+)\)", plans[-1])
    assert int(n_partitions) == refetched.count() / sizing.USUAL_ROWS
    assert silver_df.count() == refetched.count() / 40


def test_published_bronze_scan_is_split_by_row_count_not_bytes(
    spark, rebuilt, refetched
):
    bronze_df = refetched.withColumn("fetch_month", lit(at_hour(0).date()))
    rebuilt.write(bronze_df, "bronze", partition_by=["fetch_month"])
    assert (
        max_rows_per_partition(measurements(spark, rebuilt.root)) == sizing.USUAL_ROWS
    )
    summary_df = all_queries()["silver_flag_summary"](spark, rebuilt.root)
    assert rows(summary_df, "quality_flag", "n_rows") == [
        ("OK", refetched.count() / 40)
    ]


def test_measurement_scan_is_split_by_row_count_not_bytes(spark, tmp_path, refetched):
    refetched.write.parquet(str(tmp_path / "measurements.parquet"))
    measurements_df = measurements(spark, str(tmp_path))
    assert (
        measurements_df.count() == refetched.count()
        and max_rows_per_partition(measurements_df) == sizing.USUAL_ROWS
    )
    change_feed_df = all_queries()["silver_change_feed"](spark, str(tmp_path))
    assert rows(change_feed_df.groupBy("change").count()) == [
        ("insert", refetched.count() / 40)
    ]
