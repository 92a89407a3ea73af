"""Ordered JSON payloads for a static dashboard.

A payload is a folder of chunks, each a JSON array of objects, plus an ``index.json`` that lists
the chunks in order. Chunking keeps every file small enough for a browser and lets the cluster
write a single payload in parallel.

The index also stores each chunk's first key and checksum, so the next export can detect changed
chunks without a shuffle. Only those are rewritten, to a subfolder the index doesn't reference, and
the index is replaced last, so the payload is readable at all times.
"""

import json
from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate, count, groupby, islice
from operator import itemgetter, xor
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, StructType, TimestampNTZType

from sensorlake.functions.clock import time_text
from sensorlake.sources.file_tree import Batches, iter_rows, write_file
from sensorlake.sources.storage import Location

RECORDS_PER_CHUNK = 2**15

Chunk = dict[str, Any]


def as_records(df: DataFrame) -> DataFrame:
    """Format timestamp and date columns as strings."""
    temporal_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, (TimestampNTZType, DateType))
    ]
    return df.withColumns({name: time_text(col(name)) for name in temporal_cols})


def write_payload(
    df: DataFrame,
    sort_cols: Sequence[Column | str],
    path: str,
    records_per_piece: int = RECORDS_PER_CHUNK,
) -> None:
    """Write ``df`` as the payload at ``path``. ``sort_cols`` must define an ascending total order.

    Records are serialized only after the sort, because JSON takes about twice the memory.
    """
    uri = Location(df.sparkSession, path).uri
    old_chunks = _read_index(df.sparkSession, path)
    records = as_records(df)
    key = struct(*sort_cols)
    record_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("text")
    chunk_id = _find_existing_chunk(records, key, old_chunks)
    unchanged_ids = (
        _find_unchanged_chunks(
            records.select(chunk_id.alias("piece"), record_json), old_chunks
        )
        if old_chunks
        else []
    )
    if old_chunks and len(unchanged_ids) == len(old_chunks):
        return

    # Group consecutive changed chunks into runs, each of which is re-chunked as a whole.
    run_ids = [None] * max(len(old_chunks), 1)
    for prev_id, next_id in zip([-1, *unchanged_ids], [*unchanged_ids, len(run_ids)]):
        run_ids[prev_id + 1 : next_id] = [prev_id + 1] * (next_id - prev_id - 1)
    used_subfolders = {chunk["path"].partition("/")[0] for chunk in old_chunks}
    subfolder = next(name for name in map(str, count()) if name not in used_subfolders)
    write_partition = partial(_write_chunks, uri, subfolder, records_per_piece)
    run_id = get(from_json(lit(json.dumps(run_ids)), "array<int>"), chunk_id)
    new_chunks = (
        records.filter(run_id.isNotNull())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(run_id.alias("run"), to_json(key).alias("key"), record_json)
        .withColumn("hash", xxhash64("text"))
        .mapInArrow(write_partition, "run long, piece string")
        .collect()
    )
    all_chunks = [(i, old_chunks[i]) for i in unchanged_ids] + [
        (run, json.loads(chunk)) for run, chunk in new_chunks
    ]
    _write_index(uri, [chunk for _, chunk in sorted(all_chunks, key=itemgetter(0))])


def read_payload(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a payload's records, adding ``seq``, their 1-based position across all chunks."""
    index_df = spark.read.json(
        f"{path}/index.json", "path string, first_seq long", multiLine=True
    )
    chunks_df = spark.read.text(
        [f"{path}/{chunk['path']}" for chunk in _read_index(spark, path)]
    )
    records = posexplode(from_json("value", ArrayType(schema))).alias(
        "position", "record"
    )
    return (
        chunks_df.withColumn("path", substring_index("_metadata.file_path", "/", -2))
        .join(index_df, "path")
        .select("first_seq", records)
        .select((col("first_seq") + col("position")).alias("seq"), "record.*")
    )


def _read_index(spark: SparkSession, path: str) -> list[Chunk]:
    index_file = Location(spark, f"{path}/index.json")
    return json.loads(index_file.read_text()) if index_file.exists() else []


def _write_index(uri: str, chunks: list[Chunk]) -> None:
    first_seqs = accumulate((chunk["records"] for chunk in chunks), initial=1)
    index = [
        chunk | {"first_seq": first_seq} for chunk, first_seq in zip(chunks, first_seqs)
    ]
    write_file(uri, "index.json", json.dumps(index, indent=1).encode())


def _find_existing_chunk(records: DataFrame, key: Column, old: list[Chunk]) -> Column:
    """Binary search for the index of the existing chunk whose key range contains each record."""
    if len(old) < 2:
        return lit(0)
    keys_json = json.dumps([chunk["first_key"] for chunk in old])
    first_keys = from_json(
        lit(keys_json), ArrayType(records.select(key).schema[0].dataType)
    )
    return aggregate(
        lit([2**power for power in reversed(range(len(old).bit_length()))]),
        lit(0),
        lambda idx, step: when(
            get(first_keys, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _find_unchanged_chunks(records: DataFrame, old: list[Chunk]) -> list[int]:
    checksum = bit_xor(xxhash64("text")).cast("string")
    stats = set(records.groupBy("piece").agg(F.count("*"), checksum).collect())
    return [
        i
        for i, chunk in enumerate(old)
        if (i, chunk["records"], chunk["checksum"]) in stats
    ]


def _write_chunks(uri: str, subfolder: str, size: int, records: Batches) -> Batches:
    """Write a sorted partition as chunks. Task retries produce the same file names and content."""
    paths = (f"{subfolder}/{TaskContext.get().partitionId()}-{i}.json" for i in count())
    for run_id, rows in groupby(iter_rows(records), itemgetter(0)):
        while chunk_rows := list(islice(rows, size)):
            _, keys, json_records, hashes = zip(*chunk_rows)
            chunk = {
                "path": next(paths),
                "records": len(json_records),
                "first_key": json.loads(keys[0]),
                "checksum": str(reduce(xor, hashes)),
            }
            write_file(uri, chunk["path"], f"[{','.join(json_records)}]".encode())
            yield pa.record_batch({"run": [run_id], "piece": [json.dumps(chunk)]})
