"""Test file and table I/O: round trips, idempotency and interrupted writes."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from sensorlake.sources import file_tree, payloads, storage
from sensorlake.sources.parquet import (
    MultipartTable,
    IncompleteTableError,
    read_committed,
    write_table,
)
from sensorlake.sources.raw_folder import RawFolder
from sensorlake.sources.versioned import VersionedTable
from tests.builders import (
    at_hour,
    bronze,
    read_folder_contents,
    land,
    raw_files,
    row,
    text_file,
)
from tests.compare import assert_same_frame, rows

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 11, day) for day in (3, 4, 5))


@pytest.fixture
def dated(spark):
    """Return a factory for DataFrames with ``day`` and ``value`` columns."""

    def build_df(value_by_day):
        values_sql = ", ".join(
            f"(DATE '{day}', {value})" for day, value in value_by_day.items()
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(day, value)")

    return build_df


def test_raw_files_round_trip_byte_for_byte(spark, tmp_path):
    # Synthetic edge cases that file readers tend to skip or alter.
    bodies = {
        "empty": "",
        "_hidden": "{}",
        "lines": "a\r\nb\n\n",
        "wide": "\ufeffदिल्ली\x00",
    }
    files_df = raw_files(*(text_file(body, slug=slug) for slug, body in bodies.items()))
    raw_folder = RawFolder(spark, str(tmp_path / "raw folder"))
    assert raw_folder.restore(files_df) == 4
    assert_same_frame(raw_folder.files(), files_df.select("filename", "body"))


def test_restore_does_not_overwrite_existing_file(spark, tmp_path):
    raw_folder = RawFolder(spark, land(tmp_path, text_file("first")))
    assert raw_folder.restore(raw_files(text_file("second"))) == 0
    assert list(read_folder_contents(tmp_path).values()) == [b"first"]


def test_restore_rejects_path_traversal(spark, tmp_path):
    traversal_df = raw_files({**text_file("{}"), "filename": "raw/../outside.json"})
    with pytest.raises(Exception, match="leads out of the folder"):
        RawFolder(spark, str(tmp_path / "raw")).restore(traversal_df)
    assert read_folder_contents(tmp_path) == {}


def test_payload_is_chunked_into_json_arrays_in_index_order(spark, tmp_path):
    df = bronze(*(row(hour, hour or None) for hour in reversed(range(25))))
    df = df.select("ts_utc", "pm2_5")
    payloads.write_payload(df.union(df), ["ts_utc"], str(tmp_path), records_per_piece=7)
    payloads.write_payload(df, ["ts_utc"], str(tmp_path), records_per_piece=10)

    index = json.loads((tmp_path / "index.json").read_text())
    chunks = [json.loads((tmp_path / entry["path"]).read_text()) for entry in index]
    expected = [
        {"ts_utc": str(at_hour(hour)), "pm2_5": hour or None} for hour in range(25)
    ]
    assert [record for chunk in chunks for record in chunk] == expected
    assert max(map(len, chunks)) <= 10
    reloaded_df = payloads.read_payload(
        spark, str(tmp_path), payloads.as_records(df).schema
    )
    assert rows(reloaded_df) == [
        (seq, *record.values()) for seq, record in enumerate(expected, start=1)
    ]


def test_export_writes_only_changed_chunks_and_is_atomic(spark, tmp_path):
    def export(df):
        before = read_folder_contents(tmp_path)
        payloads.write_payload(df, ["id"], str(tmp_path), records_per_piece=10)
        reloaded_df = payloads.read_payload(spark, str(tmp_path), df.schema)
        assert_same_frame(reloaded_df.drop("seq"), df)
        return sorted(
            path.name
            for path, _ in read_folder_contents(tmp_path).items() - before.items()
        )

    initial_df = spark.range(0, 200, 2).withColumn("value", lit(1))
    assert len(export(initial_df)) == 11
    assert export(initial_df) == []
    updated_df = initial_df.filter("id NOT BETWEEN 40 AND 58").replace(
        {0: -7, 150: 151}, subset="id"
    )
    assert len(export(updated_df)) == 3

    failing_df = updated_df.withColumn("value", lit(2))
    with patch.object(payloads, "_write_index", side_effect=OSError), pytest.raises(
        OSError
    ):
        export(failing_df)
    committed_rows = rows(
        payloads.read_payload(spark, str(tmp_path), initial_df.schema)
    )
    assert committed_rows == [
        (seq, *record) for seq, record in enumerate(rows(updated_df), start=1)
    ]


def test_file_count_per_task_is_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_tree, "TASK_FILES", 5)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    raw_dir = land(
        tmp_path, *(text_file("{}", slug=f"c{i}") for i in range(5 * n_tasks))
    )
    partition_counts_df = (
        RawFolder(spark, raw_dir).files().groupBy(spark_partition_id()).count()
    )
    assert max(rows(partition_counts_df, "count")) <= (7,)


def test_empty_dataframe_produces_empty_payload(spark, tmp_path):
    empty_df = bronze().select("city_slug")
    payloads.write_payload(empty_df, ["city_slug"], str(tmp_path))
    assert json.loads((tmp_path / "index.json").read_text()) == []
    assert rows(payloads.read_payload(spark, str(tmp_path), empty_df.schema)) == []


def test_read_committed_requires_success_marker(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    assert read_committed(spark, str(tmp_path)).count() == 3
    (tmp_path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTableError):
        read_committed(spark, str(tmp_path))


def test_part_writes_are_idempotent_and_uncommitted_parts_are_skipped(spark, tmp_path):
    table = MultipartTable(spark, str(tmp_path))
    for part_number in (0, 0, 1):
        table.write(spark.range(1), part_number)
    Path(table.part_path(1), "_SUCCESS").unlink()
    assert rows(table.read()) == [(0, 0)]


def test_replace_days_preserves_other_partitions(spark, tmp_path, dated):
    VersionedTable(spark, str(tmp_path)).replace_days(
        dated({MONDAY: 1, TUESDAY: 1, WEDNESDAY: 1}), [MONDAY, TUESDAY, WEDNESDAY]
    )
    before = read_folder_contents(tmp_path)
    VersionedTable(spark, str(tmp_path)).replace_days(
        dated({TUESDAY: 2}), [TUESDAY, WEDNESDAY]
    )

    table = VersionedTable(spark, str(tmp_path))
    assert rows(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]
    assert rows(table.read([TUESDAY, date.max])) == [(TUESDAY, 2)]
    assert before.items() <= read_folder_contents(tmp_path).items()


def test_failed_update_preserves_committed_data(spark, tmp_path, dated):
    table = VersionedTable(spark, str(tmp_path))
    table.replace_days(dated({MONDAY: 1}), [MONDAY])
    failing_df = table.read().withColumn(
        "value", raise_error(lit("stopped")).cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace_days(failing_df, [MONDAY])

    reopened = VersionedTable(spark, str(tmp_path))
    assert rows(reopened.read()) == [(MONDAY, 1)]
    assert len(reopened.unused_folders()) == 1


def test_concurrent_writer_cannot_overwrite_committed_version(spark, tmp_path, dated):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.replace_all(dated({MONDAY: 1}))
    with pytest.raises(FileExistsError):
        second_writer.replace_all(dated({MONDAY: 2}))
    assert rows(VersionedTable(spark, str(tmp_path)).read()) == [(MONDAY, 1)]


def test_compaction_merges_files_by_month_and_preserves_rows_and_metadata(
    spark, tmp_path, dated
):
    table = VersionedTable(spark, str(tmp_path))
    table.replace_days(dated({MONDAY: 1, TUESDAY: 1}), [MONDAY, TUESDAY])
    table.replace_days(dated({TUESDAY: 2}), [TUESDAY], batch_id=7)
    table.compact()
    assert rows(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert table.notes == {"batch_id": 7}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
