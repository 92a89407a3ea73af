"""Detect benchmark contamination in documents, including edited or reformatted passages.

By the q-gram lemma, a passage of n characters and a copy with k edits share at least
n - q + 1 - k * q of their q-grams, all on k + 1 adjacent diagonals. Shared q-grams are therefore
counted in overlapping diagonal bands, and only regions that reach this threshold are verified by
banded alignment (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All
Epsilon-Matches over a Given Length", 2006). The filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, size, sort_array, struct

from sensorlake.llm.arrays import (
    END_OF_TEXT,
    NormalizedTexts,
    chunk_by_size,
    normalize_texts,
    map_texts,
    counts_to_offsets,
    concat_ranges,
)
from sensorlake.sources.storage import discard, materialize

LEAKS_TYPE = "array<struct<start: int, stop: int, item_id: long, edits: int>>"

_LEAK_ARROW_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("stop", pa.int32()),
        ("item_id", pa.int64()),
        ("edits", pa.int32()),
    ]
)
_SLICE_BYTES = 1 << 20
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching parameters for leak detection.

    Texts are normalized by lowercasing and collapsing each run of characters other than letters,
    marks and digits to one space. Items are split into passages of ``passage_length`` characters,
    one starting every ``stride`` characters plus one aligned to the item's end. A shorter item is a
    single passage, but items under ``min_length`` characters would match by chance and are ignored.
    A passage has leaked if it occurs with at most ``edit_rate`` edits per character, capped so that
    at least one q-gram stays intact.
    """

    passage_length: int = 100
    stride: int = 25
    min_length: int = 24
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not 0 < self.q <= self.min_length <= self.passage_length or self.stride < 1:
            raise ValueError(
                "need 0 < q <= min_length <= passage_length, and a positive stride"
            )

    def edit_budget(self, length: np.ndarray) -> np.ndarray:
        edits_by_rate = np.floor(length * self.edit_rate + 1e-9).astype(np.int64)
        return np.minimum(edits_by_rate, length // self.q - 1)

    def least_shared(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, per the q-gram lemma."""
        return length - self.q + 1 - self.edit_budget(length) * self.q

    @property
    def overlap(self) -> int:
        """The number of diagonals shared by adjacent bands, equal to a match's maximum drift."""
        return int(self.edit_budget(np.array(self.passage_length)))

    @property
    def step_bits(self) -> int:
        """Log2 of the band spacing: a new band starts every ``2 ** step_bits`` diagonals."""
        return self.overlap.bit_length() + 1


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_characters: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column: spans of ``text`` that match passages of the benchmark's ``text``.

    Each leak has the span's ``start`` and ``stop`` as zero-based code point offsets, the
    ``item_id``, and the minimum ``edits`` of any passage in the span. The array is sorted, and is
    empty for clean or null text. Null and duplicate benchmark items are ignored.

    The benchmark is indexed and broadcast in chunks of about ``part_characters`` characters, and
    each chunk takes one pass over the documents. The documents are never shuffled.
    """
    docs = docs.withColumn("leaks", array().cast(LEAKS_TYPE))
    checkpoints = []
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, part_characters)
    ):
        if chunk_idx:
            docs = materialize(docs)
            for checkpoint in checkpoints:
                discard(checkpoint)
            checkpoints = [docs]
        chunk_leaks = _build_leaks_column(docs.sparkSession, items, config)
        docs = docs.withColumn("leaks", sort_array(concat("leaks", chunk_leaks)))
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which :func:`with_leaks` finds a leak, leaving the rest unchanged."""
    annotated = with_leaks(
        docs.select(struct("*").alias("row"), "text"), benchmark, config
    )
    return annotated.filter(size("leaks") == 0).select("row.*")


class _QGramIndex(NamedTuple):
    """Normalized items and a q-gram hash table whose slots are ranges of the ``gram_*`` arrays."""

    item_ids: list[int | None]
    symbols: np.ndarray
    item_start: np.ndarray
    item_length: np.ndarray
    slot_used: np.ndarray
    slot_start: np.ndarray
    gram_hash: np.ndarray
    gram_item: np.ndarray
    gram_offset: np.ndarray


def _iter_benchmark_chunks(
    benchmark: DataFrame, part_characters: int
) -> Iterator[list[Row]]:
    """Stream deduplicated items to the driver one partition at a time and yield them in chunks."""
    items, chunk_chars = [], 0
    distinct_items = (
        benchmark.select("item_id", "text").filter(col("text") != "").distinct()
    )
    total_chars = distinct_items.agg(F.sum(F.length("text"))).first()[0] or 0
    for item in distinct_items.repartition(
        1 + total_chars // part_characters
    ).toLocalIterator():
        if items and chunk_chars + len(item.text) > part_characters:
            yield items
            items, chunk_chars = [], 0
        items.append(item)
        chunk_chars += len(item.text)
    if items:
        yield items


def _build_leaks_column(
    spark: SparkSession, items: list[Row], config: MatchConfig
) -> Column:
    index_bc = spark.sparkContext.broadcast(tuple(_build_index(items, config)))

    def search(texts: pa.Array) -> pa.Array:
        leaks = _find_leaks(texts.to_pylist(), _QGramIndex(*index_bc.value), config)
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    return map_texts(search, "text", LEAKS_TYPE, _SLICE_BYTES)


def _build_index(items: list[Row], config: MatchConfig) -> _QGramIndex:
    normalized = normalize_texts([item.text for item in items], "LMN")
    # Exclude each item's leading and trailing space and its end-of-text marker.
    starts = normalized.bounds[:-1] + 1
    lengths = np.diff(normalized.bounds) - 3
    n_grams = np.where(lengths >= config.min_length, lengths - config.q + 1, 0)
    item_idx = np.arange(len(items), dtype=np.int32).repeat(n_grams)
    offset = concat_ranges(np.zeros_like(n_grams), n_grams).astype(np.int32)
    hashes = _hash_qgrams(normalized.symbols, config.q)[starts[item_idx] + offset]
    order = np.argsort(hashes, kind="stable")
    n_slots = 1 << min(len(hashes).bit_length() + 4, 23)
    slot_sizes = np.bincount(_hashes_to_slots(hashes, n_slots), minlength=n_slots)
    return _QGramIndex(
        item_ids=[item.item_id for item in items],
        symbols=normalized.symbols,
        item_start=starts,
        item_length=lengths,
        slot_used=slot_sizes > 0,
        slot_start=counts_to_offsets(slot_sizes).astype(np.int32),
        gram_hash=hashes[order],
        gram_item=item_idx[order],
        gram_offset=offset[order],
    )


def _hash_qgrams(symbols: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions are harmless, as they only add extra hits."""
    hashes = np.zeros(max(len(symbols) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += symbols[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> (33 - n_slots.bit_length())).astype(np.intp)


def _find_leaks(
    texts: list[str], index: _QGramIndex, config: MatchConfig
) -> list[list[dict]]:
    """Return the leaks in each text, merging overlapping matches of the same item."""
    normalized = normalize_texts(texts, "LMN")
    matches = [np.empty((0, 5), np.int64)]
    for positions, grams in _iter_qgram_hits(normalized.symbols, index, config):
        regions = _find_candidate_regions(positions, grams, index, config)
        for batch_start in range(0, len(regions), _ALIGNMENTS_PER_BATCH):
            batch = regions[batch_start : batch_start + _ALIGNMENTS_PER_BATCH]
            matches.append(_verify(batch, normalized, index, config))

    leaks, prev_key = [[] for _ in texts], None
    for text_idx, item_idx, start, stop, edits in np.unique(
        np.concatenate(matches), axis=0
    ).tolist():
        start = max(start, 0)
        stop = min(stop, len(texts[text_idx]))
        if (
            prev_key == (text_idx, item_idx)
            and start <= (leak := leaks[text_idx][-1])["stop"]
        ):
            leak.update(stop=max(leak["stop"], stop), edits=min(leak["edits"], edits))
        else:
            item_id = index.item_ids[item_idx]
            leaks[text_idx].append(
                {"start": start, "stop": stop, "item_id": item_id, "edits": edits}
            )
        prev_key = (text_idx, item_idx)
    return leaks


def _iter_qgram_hits(
    symbols: np.ndarray, index: _QGramIndex, config: MatchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text positions and matching index q-grams, in batches that overlap by one passage."""
    hashes = _hash_qgrams(symbols, config.q)
    slots = _hashes_to_slots(hashes, len(index.slot_used))
    candidates = np.flatnonzero(index.slot_used.take(slots))
    slots = slots[candidates]
    slot_starts = index.slot_start[slots]
    counts = index.slot_start[slots + 1] - slot_starts
    for batch in chunk_by_size(counts, _HITS_PER_BATCH):
        overlap_end = (
            candidates[batch.stop - 1] + config.passage_length + config.overlap
        )
        batch = slice(batch.start, np.searchsorted(candidates, overlap_end))
        positions = candidates[batch].repeat(counts[batch])
        grams = concat_ranges(slot_starts[batch], counts[batch])
        hits = np.flatnonzero(hashes[positions] == index.gram_hash[grams])
        if len(hits):
            yield positions[hits], grams[hits]


def _find_candidate_regions(
    positions: np.ndarray, grams: np.ndarray, index: _QGramIndex, config: MatchConfig
) -> np.ndarray:
    """Return (item, passage offset, length, first diagonal) rows that pass the q-gram filter."""
    step = 1 << config.step_bits
    max_item_length = int(index.item_length.max())
    origin = positions[0] - max_item_length - step
    offsets = index.gram_offset[grams]
    diagonals = positions - offsets - origin
    # Pack item, band and offset into one sort key per hit, so a passage's hits are contiguous.
    offset_bits = max_item_length.bit_length()
    n_bands = diagonals.max() // step + 1
    bands = index.gram_item[grams] * n_bands + (diagonals >> config.step_bits)
    keys = (bands << offset_bits) + offsets
    in_band_overlap = (diagonals & (step - 1)) < config.overlap
    keys = np.sort(np.concatenate([keys, keys[in_band_overlap] - (1 << offset_bits)]))

    lengths = np.minimum(index.item_length, config.passage_length)
    min_hits = config.least_shared(lengths)
    bands = keys >> offset_bits
    band_starts = np.flatnonzero(np.diff(bands, prepend=-1))
    bands = bands[band_starts]
    n_hits = np.diff(band_starts, append=len(keys))
    bands = bands[n_hits >= min_hits[bands // n_bands]]

    last_offset = index.item_length - lengths
    n_passages = (
        1 + (last_offset[bands // n_bands] + config.stride - 1) // config.stride
    )
    bands = bands.repeat(n_passages)
    item_idx, band = np.divmod(bands, n_bands)
    offset = concat_ranges(np.zeros_like(n_passages), n_passages) * config.stride
    offset = np.minimum(offset, last_offset[item_idx])
    start_key = (bands << offset_bits) + offset
    end_key = start_key + lengths[item_idx] - config.q + 1
    is_candidate = (
        np.searchsorted(keys, end_key) - np.searchsorted(keys, start_key)
        >= min_hits[item_idx]
    )
    return np.column_stack([item_idx, offset, lengths[item_idx], origin + band * step])[
        is_candidate
    ]


def _verify(
    regions: np.ndarray,
    normalized: NormalizedTexts,
    index: _QGramIndex,
    config: MatchConfig,
) -> np.ndarray:
    """Align candidate regions; return (text, item, start, stop, edits) for those that match."""
    width = (1 << config.step_bits) + config.overlap
    max_length = config.passage_length
    # A region may span several texts. Align it against each one separately, masking the others.
    region_start = regions[:, 1] + regions[:, 3]
    first_text, last_text = np.searchsorted(
        normalized.bounds[1:-1],
        [region_start, region_start + max_length + width],
        "right",
    )
    text_idx = concat_ranges(first_text, last_text - first_text + 1)
    item_idx, offset, length, diagonal = regions.repeat(
        last_text - first_text + 1, axis=0
    ).T
    text_start = normalized.bounds[text_idx]
    text_end = normalized.bounds[text_idx + 1] - 1
    region_start = diagonal + offset
    positions = region_start + np.arange(max_length + width)[:, None]
    in_bounds = (text_start <= positions) & (positions < text_end)
    windows = np.where(
        in_bounds, normalized.symbols.take(positions, mode="clip"), END_OF_TEXT
    )
    positions = index.item_start[item_idx] + offset + np.arange(max_length)[:, None]

    edits, start, stop = _align_banded(
        index.symbols.take(positions, mode="clip"), length, windows, width
    )
    start = normalized.position(
        text_idx, np.clip(region_start + start, text_start, text_end)
    )
    stop = (
        normalized.position(
            text_idx, np.clip(region_start + stop - 1, text_start, text_end)
        )
        + 1
    )
    return np.column_stack([text_idx, item_idx, start, stop, edits])[
        edits <= config.edit_budget(length)
    ]


def _align_banded(
    passages: np.ndarray, lengths: np.ndarray, windows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the edit distance, start and stop of each passage's best match within its band.

    A band has ``width`` diagonals, and each array column is one alignment. Each dynamic programming
    cell holds ``edits * width + start``, so taking the minimum also propagates the match's start.
    """
    diagonals = np.arange(width, dtype=np.int32)[:, None]
    row = np.repeat(diagonals, len(lengths), axis=1)
    final_row = row.copy()
    insertion_cost = diagonals * width
    for i, symbol in enumerate(passages):
        deletion_cost = row[1:] + width
        row += (windows[i : i + width] != symbol) * np.int32(width)
        np.minimum(row[:-1], deletion_cost, out=row[:-1])
        row = np.minimum.accumulate(row - insertion_cost) + insertion_cost
        np.copyto(final_row, row, where=lengths == i + 1)
    edits, start = np.divmod(final_row.min(axis=0), width)
    return edits, start, lengths + final_row.argmin(axis=0)
