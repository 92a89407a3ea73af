"""NumPy and Arrow helpers for processing text batches in Spark tasks with bounded memory."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SPACE = ord(" ")
END_OF_TEXT = 0
BATCH_BYTES = 3 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless a limit is already configured.

    By default a batch of documents takes dozens of MB, and the JVM and the Python worker each hold
    several off-heap copies. The setting is left on the session because evaluation is lazy.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable, content: str | bytes
) -> Callable[[], Any]:
    """Broadcast file content and return a getter that caches ``factory(content)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_create() -> Any:
        if "made" not in broadcast.value:
            broadcast.value["made"] = factory(broadcast.value["content"])
        return broadcast.value["made"]

    return get_or_create


def release_memory() -> None:
    """Return unused memory to the OS, which this worker's allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, passing it up to ``slice_bytes`` of text at a time.

    Nulls are passed as empty strings. An oversized text is passed unsplit in its own slice.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_slices(texts, slice_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(text)


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a batch. Each text counts as at least 1 KiB to cap row counts."""
    texts = texts.fill_null("")
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), 1024)
    return (texts[chunk] for chunk in chunk_by_size(sizes, slice_bytes))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = int(
            np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        )
        stop = max(stop, start + 1)
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(keys: np.ndarray, num_words: int) -> np.ndarray:
    """Generate ``num_words`` 64-bit words per key with SplitMix64, reproducibly across machines."""
    increments = np.arange(1, num_words + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    words = keys.astype(np.uint64)[:, None] + increments
    words = (words ^ (words >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return words ^ (words >> np.uint64(31))


def translate(text: str, encode_char: Callable[[str], int]) -> np.ndarray:
    """Map each character to an integer, calling ``encode_char`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        encode_char(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup.take(code_points)


class NormalizedTexts(NamedTuple):
    """Concatenated normalized texts, each space-padded and terminated by ``END_OF_TEXT``."""

    symbols: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray

    def position(
        self, text_indices: np.ndarray, symbol_indices: np.ndarray
    ) -> np.ndarray:
        """Map symbol indices back to character offsets in the original texts."""
        return (
            self.sources[symbol_indices] - self.sources[self.bounds[text_indices]] - 1
        )


def normalize_texts(texts: list[str], categories: str) -> NormalizedTexts:
    """Lowercase characters in the given Unicode categories; collapse runs of others to a space."""

    def normalize_char(character: str) -> int:
        is_allowed = unicodedata.category(character)[0] in categories
        return ord(character.lower()[0]) if is_allowed else SPACE

    symbols = translate("".join(f" {text}  " for text in texts), normalize_char)
    offsets = counts_to_offsets([len(text) + 3 for text in texts])
    symbols[offsets[1:] - 1] = END_OF_TEXT
    keep_mask = symbols != SPACE
    keep_mask |= np.roll(keep_mask, 1)
    source_indices = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        symbols.take(source_indices),
        np.searchsorted(source_indices, offsets),
        source_indices,
    )
