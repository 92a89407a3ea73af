"""Test the physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import timedelta

from pyspark.sql.functions import spark_partition_id

from sensorlake.operators import bronze, gold, series, snapshots
from sensorlake.plans.lake import Lake
from sensorlake.queries.common import measurements, raw_files, readings
from sensorlake.sources.raw_folder import RawFolder
from tests.builders import NOW, land, text_file
from tests.compare import physical_plan, rows


def get_scan_detail(df, field_name):
    return re.search(f"{field_name}: (.*)", physical_plan(df, "formatted")).group(1)


def test_bronze_parses_json_once_without_shuffle_or_python_udf(spark, data_dir):
    plan = physical_plan(bronze.flatten(snapshots.parse(raw_files(spark, data_dir))))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json(") == 1


def test_partial_deduplication_runs_before_single_shuffle(spark, data_dir):
    _, before_shuffle = physical_plan(readings(spark, data_dir, NOW)).split("Exchange")
    assert re.search(r"WindowGroupLimit .*, 1, Partial", before_shuffle)


def test_files_for_same_city_and_day_share_a_partition(spark, tmp_path):
    files = [text_file("{}", hour, f"c{i}") for i in range(50) for hour in range(24)]
    files_df = RawFolder(spark, land(tmp_path, *files)).files()
    city_partitions_df = files_df.selectExpr(
        "split(filename, '_')[0]", "spark_partition_id()"
    ).distinct()
    assert city_partitions_df.count() < 50 + spark.sparkContext.defaultParallelism


def test_large_files_are_balanced_across_partitions(spark, tmp_path):
    n_tasks = spark.sparkContext.defaultParallelism
    small_files = [text_file("{}", slug=f"a{i}") for i in range(50 * n_tasks)]
    large_files = [text_file(" " * 50_000, slug=f"b{i}") for i in range(2 * n_tasks)]
    files_df = RawFolder(spark, land(tmp_path, *small_files, *large_files)).files()
    partition_counts_df = (
        files_df.filter("length(body) > 2").groupBy(spark_partition_id()).count()
    )
    assert max(rows(partition_counts_df, "count")) <= (4,)


def test_hourly_trend_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    trend_df = gold.hourly_trend(readings(spark, data_dir, NOW), NOW)
    assert "GreaterThanOrEqual(ts_utc,2025-11-03T12:00)" in get_scan_detail(
        trend_df, "PushedFilters"
    )
    assert not re.search("latitude|source|no2", get_scan_detail(trend_df, "ReadSchema"))


def test_recent_silver_read_prunes_older_month_partitions(spark, data_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.write_silver(measurements(spark, data_dir), NOW)
    recent_df = lake.silver(NOW - timedelta(days=30))
    assert re.search(
        r"month#\d+ >= 2025-10-01", get_scan_detail(recent_df, "PartitionFilters")
    )


def test_ewma_scans_input_once(spark, data_dir):
    ewma_df = series.compute_ewma(readings(spark, data_dir, NOW))
    ewma_df.collect()
    final_plan, _ = physical_plan(ewma_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1
