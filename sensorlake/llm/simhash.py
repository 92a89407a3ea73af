"""Detect near-duplicate documents using SimHash and pigeonhole blocking.

When split into blocks, fingerprints that differ in at most k bits differ in at most k blocks
(Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Joining on every combination of
all but k blocks therefore finds every near-duplicate pair, and a Hamming distance check removes
the false positives.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sensorlake.llm.arrays import (
    chunk_by_size,
    map_texts,
    counts_to_offsets,
    concat_ranges,
)
from sensorlake.llm.corpus import document_key
from sensorlake.llm.groups import with_connected_components
from sensorlake.operators.graph import find_component_roots
from sensorlake.operators.skew import join_group_totals, with_chunks
from sensorlake.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_BITS = 64
_SHINGLES_PER_BATCH = 65_535
_COMPARISONS_PER_BATCH = 1 << 20
_COLLISIONS_PER_BUCKET = 64


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. Text with too few words forms a
    single shingle. Null text and text without words hash to zero.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
        bit_votes = np.zeros(_BITS, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
            )
            bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
        return np.packbits(bit_votes > 0).tobytes()

    def hash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(hash_texts, text, "long", slice_bytes=1 << 22)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, with no
    false negatives. Texts without words are treated like any others. ``component_id`` is the
    smallest non-null ID in the connected component. Rows with null IDs are still matched, and a
    component containing only such rows has a null ``component_id``.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance
    )
    labelled_df = join_group_totals(fingerprints, groups, ["fingerprint"])
    return labelled_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`near_duplicates` component, unchanged.

    Null IDs sort last. Ties on ID are broken by a hash of the row's columns.
    """
    fingerprints, groups = _compute_fingerprints_and_groups(
        docs, shingle_words, max_distance
    )
    rank = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    min_ranks = fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    canonical_df = (
        min_ranks.join(groups, "fingerprint")
        .groupBy("group")
        .agg(F.min("rank").alias("rank"))
    )
    # A string key lets the inner join reuse the window's partitioning, so rows shuffle only once.
    keyed_df = docs.select(
        document_key().cast("string").alias("key"), struct("*").alias("row")
    )
    # The window group limit also runs before the shuffle, so duplicate rows don't cause a hot key.
    dedup_window = Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    return (
        keyed_df.withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .join(canonical_df.select(col("rank.key").cast("string").alias("key")), "key")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, chunk_rows: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the near-duplicate components of distinct fingerprints.

    Fingerprints with matching blocks share a bucket. Buckets are split into chunks of about
    ``chunk_rows`` rows and joined chunk by chunk, so a skewed bucket is spread across many tasks.
    Each task emits a spanning forest of its matches rather than every matching pair.
    """
    masks = build_block_masks(max_distance, fingerprints.count())
    blocks = array(*(col("fingerprint").bitwiseAND(lit(m).cast("long")) for m in masks))
    bucket_keys = ["choice", "blocks"]
    bucketed_df = fingerprints.select(
        "fingerprint", posexplode(blocks).alias(*bucket_keys)
    )
    chunks = (
        with_chunks(bucketed_df, bucket_keys, "fingerprint", chunk_rows)
        .groupBy(*bucket_keys, "n_chunks", "chunk")
        .agg(collect_list("fingerprint").alias("members"))
    )
    high_chunk = explode(sequence("chunk", col("n_chunks") - 1))
    low_chunk = explode(sequence(lit(0), "chunk"))
    join_keys = [*bucket_keys, "low", "high"]
    left = chunks.select(*bucket_keys, "chunk", high_chunk, "members").toDF(
        *join_keys, "left"
    )
    right = chunks.select(*bucket_keys, low_chunk, "chunk", "members").toDF(
        *join_keys, "right"
    )
    chunk_pairs = left.join(right.hint("merge"), join_keys).select("left", "right")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch["left"], batch["right"], max_distance)
            for batch in batches
        )

    return chunk_pairs.mapInArrow(verify_candidates, "a long, b long")


def build_block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Build signed bit masks such that every near-duplicate pair matches under at least one.

    Larger inputs use more, smaller blocks and require more of them to match. This limits bucket
    collisions and keeps the work close to linear without changing which pairs are found.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be from 0 to 16")

    def estimate_cost(n_blocks: int) -> float:
        expected_collisions = n_fingerprints / 2 ** (
            _BITS * (1 - max_distance / n_blocks)
        )
        return comb(n_blocks, max_distance) * (
            _COLLISIONS_PER_BUCKET + expected_collisions
        )

    n_blocks = min(range(max_distance + 1, _BITS + 1), key=estimate_cost)
    boundaries = [1 << (_BITS * block // n_blocks) for block in range(n_blocks + 1)]
    blocks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints_and_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Compute row fingerprints and each distinct fingerprint's group, without shuffling text."""
    simhash = fingerprint("text", shingle_words)
    fingerprints = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    return fingerprints, with_connected_components(
        distinct_df, "fingerprint", find_near_duplicate_edges(distinct_df, max_distance)
    )


def _find_spanning_edges(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Compare paired chunks and link each fingerprint to the smallest one in its component."""
    a, b = (side.flatten().to_numpy() for side in (left, right))
    n_left, n_right = (side.value_lengths().to_numpy() for side in (left, right))
    candidate_offsets = np.repeat(counts_to_offsets(n_right)[:-1], n_left)
    n_candidates = np.repeat(n_right, n_left)
    distinct, node_ids = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(distinct))
    for batch in chunk_by_size(n_candidates, _COMPARISONS_PER_BATCH):
        i = np.repeat(np.arange(batch.start, batch.stop), n_candidates[batch])
        j = concat_ranges(candidate_offsets[batch], n_candidates[batch])
        is_match = np.bitwise_count((a[i] ^ b[j]).view(np.uint64)) <= max_distance
        endpoints = roots[node_ids[i[is_match]]], roots[node_ids[len(a) + j[is_match]]]
        roots = find_component_roots(len(distinct), *endpoints)[roots]
    is_non_root = distinct != distinct[roots]
    return pa.record_batch(
        {"a": distinct[is_non_root], "b": distinct[roots][is_non_root]}
    )
