"""Byte-level BPE encoding via a distinct-word table, and decoding via a token lookup table.

Texts are split into words, each distinct word in the corpus is encoded once, and the token ids are
joined back by position. Word frequencies are extremely skewed, so the join is split in two. The
most frequent words, bounded in number and length, are broadcast. The remaining words go through a
shuffle join, where none of them can be a hot key. Each document is shuffled as a "skeleton": its
varint-packed word codes, which take about two bytes per word and are much smaller than its text.
"""

import json
import re
import string
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from sensorlake.llm.arrays import (
    to_list_array,
    limit_arrow_batch_size,
    chunk_by_size,
    counts_to_offsets,
    broadcast_with_worker_cache,
    release_memory,
    iter_text_slices,
)
from sensorlake.llm.corpus import document_key
from sensorlake.session import eager_shuffle_cleanup
from sensorlake.sources.storage import discard, materialize

MAX_COMMON_WORDS = 1 << 18

_MAX_COMMON_WORD_BYTES = 128
_SLICE_BYTES = 1 << 22
_SLICES_PER_BATCH = 5
_PACKED_SLICE_BYTES = 1 << 18
_CODE_BYTES = 3
_IDS_PER_ROW = 16

# Characters the tokenizer treats as whitespace (the Unicode White_Space property).
_WHITE_SPACE = string.whitespace + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


class Vocabulary:
    """A byte-level BPE vocabulary in ``tokenizers`` JSON format, using the standard pre-tokenizer.

    Truncation and padding settings in the file are ignored.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_standard or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(
                f"{path} doesn't split texts in the standard byte-level way"
            )
        for token in added_tokens:
            is_multiword = len(token["content"].split()) != 1
            if (
                is_multiword
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
            ):
                raise ValueError(
                    f"the added token {token['content']!r} reaches beyond a word"
                )
        self.json = json.dumps(spec)
        self._merged = spec["model"]["vocab"]
        self._added = {token["id"]: token["content"] for token in added_tokens}

    @property
    def marks(self) -> str:
        """Punctuation characters that are safe to split before without breaking an added token."""
        unsafe_chars = re.findall(
            r"[A-Za-z0-9]([^A-Za-z0-9])", " ".join(self._added.values())
        )
        return "".join(char for char in string.punctuation if char not in unsafe_chars)

    def pieces(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table mapping each token ``id`` to its raw bytes, ``piece``."""
        # The file stores printable bytes as is and maps the rest to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        pieces = {
            i: text.translate(byte_decoder).encode("latin-1")
            for text, i in self._merged.items()
        }
        pieces |= {i: text.encode() for i, text in self._added.items()}
        ids = pa.array(list(pieces), pa.int32())
        return spark.createDataFrame(
            pa.table({"id": ids, "piece": list(pieces.values())})
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_common_words: int = MAX_COMMON_WORDS,
    staged: bool = True,
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id`` and ``token_ids`` (empty for null or empty text).

    The ids match the tokenizers library's output without added BOS/EOS tokens. A special token
    string in the text is encoded as that token. ``max_common_words`` caps the number of words that
    are broadcast and does not affect the result.

    ``staged`` materializes the rare words after each of their two shuffles so the shuffle files can
    be freed. It does not affect the result either. It saves disk space, but each affected task pays
    for a Parquet writer and, on a mounted disk, the subprocesses Hadoop spawns for each file.
    """
    if not 0 <= max_common_words < 128**_CODE_BYTES:
        raise ValueError(f"common_words must be below {128**_CODE_BYTES}")
    spark = docs.sparkSession
    punctuation = vocabulary.marks
    keyed_docs = docs.select(document_key().alias("key"), "text")

    def iter_word_codes(
        batches: Iterator[pa.Array],
    ) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        for word_batch in _iter_word_batches(batches, punctuation):
            words = pa.chunked_array([chunk.values for chunk in word_batch])
            codes = (
                pc.index_in(words, common_words_bc.value["word"])
                .fill_null(-1)
                .to_numpy()
                + 1
            )
            yield from zip(
                word_batch,
                np.split(codes, np.cumsum([len(chunk.values) for chunk in word_batch])),
            )

    @arrow_udf("array<string>")
    def extract_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, codes in iter_word_codes(batches):
            rare_indices = np.flatnonzero(codes == 0)
            yield to_list_array(
                np.searchsorted(rare_indices, words.offsets),
                words.values.take(rare_indices),
            )

    @arrow_udf("binary")
    def pack_word_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, codes in iter_word_codes(batches):
            yield _pack_varints(codes, words.offsets.to_numpy())

    @arrow_udf("array<int>")
    def resolve_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        release_memory()
        common_ids = common_words_bc.value["ids"].combine_chunks()
        for packed_codes, rare_ids in batches:
            slices = chunk_by_size(
                pc.binary_length(packed_codes).to_numpy(), _PACKED_SLICE_BYTES
            )
            yield pa.concat_arrays(
                [
                    _codes_to_token_ids(packed_codes[s], common_ids, rare_ids[s])
                    for s in slices
                ]
            )

    with eager_shuffle_cleanup(spark):
        word_table = materialize(build_word_table(docs, vocabulary))
        common_words_bc = spark.sparkContext.broadcast(
            _get_most_frequent_words(word_table, max_common_words)
        )
        rare_words = (
            keyed_docs.select(
                "key", posexplode(extract_rare_words("text")).alias("position", "word")
            )
            .join(word_table.hint("merge"), "word")
            .select("key", "position", "ids")
        )
        if staged:
            rare_words = materialize(rare_words)
            discard(word_table)
        # Deduplicate with collect_set, since duplicate rows share the same key.
        ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
        rare_ids_by_doc = rare_words.groupBy("key").agg(ordered_ids.alias("rare_ids"))
        if staged:
            rare_ids_by_doc = materialize(rare_ids_by_doc)
            discard(rare_words)
    packed_docs = keyed_docs.select("key", pack_word_codes("text").alias("skeleton"))
    joined = packed_docs.join(rare_ids_by_doc.hint("merge"), "key", "left")
    return joined.select(
        "key.doc_id", resolve_token_ids("skeleton", "rare_ids").alias("token_ids")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``token_ids`` and the decoded ``text``.

    Special tokens are included in the text. Null and unknown ids are skipped, a null array becomes
    an empty one, and invalid UTF-8 is replaced with U+FFFD.

    The ids are broadcast joined to the pieces table, whose size is fixed by the vocabulary. This
    keeps a document's rows contiguous and ordered, so they can be reassembled without a shuffle.
    Per-row overhead far exceeds the cost of a lookup, so each row joins several consecutive ids.
    """
    pieces = broadcast(materialize(vocabulary.pieces(encoded.sparkSession).coalesce(1)))
    ids = col("token_ids")
    start = col("start")
    offsets = range(_IDS_PER_ROW)
    starts = sequence(lit(0), greatest(size(ids) - 1, lit(0)), lit(_IDS_PER_ROW))
    rows = (
        encoded.select(col("doc_id").cast("long"), ids)
        .withColumn("token_ids", coalesce(ids.cast("array<int>"), array()))
        .withColumn("start", explode(starts))
        .select(
            "doc_id",
            when(start == 0, ids).alias("token_ids"),
            *(get(ids, start + offset).alias(f"id_{offset}") for offset in offsets),
        )
    )
    for offset in offsets:
        rows = rows.join(
            pieces.toDF(f"id_{offset}", f"piece_{offset}"), f"id_{offset}", "left"
        )
    data = concat(*(coalesce(f"piece_{offset}", lit(b"")) for offset in offsets))
    limit_arrow_batch_size(encoded.sparkSession)
    return rows.select("doc_id", "token_ids", data.alias("data")).mapInArrow(
        _reassemble_documents, "doc_id long, token_ids array<int>, text string"
    )


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``."""
    punctuation = vocabulary.marks
    # Each tokenizer instance leaks a few MB in its process, so tasks must not build their own.
    get_tokenizer = broadcast_with_worker_cache(
        docs.sparkSession, Tokenizer.from_str, vocabulary.json
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_batch in _iter_word_batches(
            (batch["text"] for batch in batches), punctuation
        ):
            counts = pa.chunked_array(
                [chunk.values for chunk in word_batch]
            ).value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "count"])

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = get_tokenizer()
        for words in batches:
            ids = [
                tokenizer.encode(w, add_special_tokens=False).ids
                for w in words.to_pylist()
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return word_counts.withColumn("ids", encode_words("word"))


def split_words(texts: pa.Array, punctuation: str) -> pa.ListArray:
    """Split texts, which must be non-null, into words that can be encoded independently.

    Splits occur at the start of each whitespace run, and between an ASCII letter or digit and a
    ``punctuation`` character. The tokenizer also splits there, regardless of its Unicode version.
    """
    encoded = texts.cast(pa.binary()).to_pylist()
    text_offsets = counts_to_offsets([len(text) for text in encoded])
    data = b"".join(encoded)
    byte_values = np.frombuffer(data, np.uint8)

    def build_ascii_mask(characters: str) -> np.ndarray:
        table = bytes(byte < 128 and chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.translate(table), bool)

    is_space = build_ascii_mask(_WHITE_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_non_ascii = 1 + np.flatnonzero(is_boundary[1:-1] & (byte_values[:-1] >= 128))
    prev_bytes = sum(
        byte_values.take(after_non_ascii - 1 - n, mode="clip").astype(int) << 8 * n
        for n in range(3)
    )
    for space_bytes in (
        space.encode() for space in _WHITE_SPACE if not space.isascii()
    ):
        is_boundary[
            after_non_ascii[
                prev_bytes % 256 ** len(space_bytes)
                == int.from_bytes(space_bytes, "big")
            ]
        ] = False
    is_boundary[1:-1] |= (
        build_ascii_mask(punctuation)[1:]
        & build_ascii_mask(string.ascii_letters + string.digits)[:-1]
    )
    is_boundary[text_offsets] = True

    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return to_list_array(np.searchsorted(offsets, text_offsets), words)


def _iter_word_batches(
    batches: Iterator[pa.Array], punctuation: str
) -> Iterator[list[pa.ListArray]]:
    """Yield words for several slices at once, as each count or lookup builds a new hash table."""
    slices = (
        chunk for texts in batches for chunk in iter_text_slices(texts, _SLICE_BYTES)
    )
    while word_batch := [
        split_words(chunk, punctuation) for chunk in islice(slices, _SLICES_PER_BATCH)
    ]:
        yield word_batch
    release_memory()


def _get_most_frequent_words(word_table: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` short words with their ids, most frequent first.

    The count threshold comes from a log-scale histogram, which avoids sorting the full table.
    """
    short_words = word_table.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    count_bucket = floor(log2("count") * 8)
    total, cutoff_bucket = 0, -1
    for bucket, n_words in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        total += n_words
        if total > limit:
            cutoff_bucket = bucket
            break
    top_words = short_words.filter(count_bucket > cutoff_bucket).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")]).select(
        ["word", "ids"]
    )


def _pack_varints(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each document's word codes as varints with seven data bits per byte."""
    sizes = 1 + sum((codes >= 128**n).view(np.int8) for n in range(1, _CODE_BYTES))
    byte_offsets = counts_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(codes):
        has_more = codes >= 128
        data[positions] = (codes & 127) | (has_more.view(np.uint8) << 7)
        positions, codes = positions[has_more] + 1, codes[has_more] >> 7
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_varints(packed_codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Recover the codes and offsets that were passed to :func:`_pack_varints`."""
    data = np.frombuffer(b"".join(packed_codes.to_pylist()), np.uint8)
    ends = np.flatnonzero(data < 128)
    codes = data[ends].astype(np.int32)
    sizes = np.diff(ends, prepend=-1)
    for n_read in range(1, _CODE_BYTES):
        incomplete = np.flatnonzero(sizes > n_read)
        codes[incomplete] = (codes[incomplete] << 7) | (
            data[ends[incomplete] - n_read] & 127
        )
    return codes, np.searchsorted(
        ends, counts_to_offsets(pc.binary_length(packed_codes).to_numpy())
    )


def _codes_to_token_ids(
    packed_codes: pa.Array, common_ids: pa.ListArray, rare_ids: pa.ListArray
) -> pa.Array:
    """Replace code n with the n-th common word's ids, and code 0 with the next rare word's ids."""
    codes, offsets = _unpack_varints(packed_codes)
    flat_rare_ids = rare_ids.flatten().cast(common_ids.type)
    indices = codes - 1
    indices[codes == 0] = len(common_ids) + np.arange(len(flat_rare_ids))
    ids = pa.concat_arrays([common_ids, flat_rare_ids]).take(indices)
    return to_list_array(ids.offsets.to_numpy()[offsets], ids.values)


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge rows into documents. Each starts at a non-null ``token_ids`` and may span batches."""
    release_memory()
    pending = []
    for batch in batches:
        doc_starts = _find_document_starts(batch)
        if len(doc_starts):
            yield _build_document_batch([*pending, batch[: doc_starts[-1]]])
            pending, batch = [], batch[doc_starts[-1] :]
        pending.append(batch)
    if pending:
        yield _build_document_batch(pending)


def _find_document_starts(rows: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(rows["token_ids"].is_valid())


def _build_document_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    doc_starts = _find_document_starts(rows)
    parts = to_list_array(
        np.append(doc_starts, len(rows)), rows["data"].cast(pa.binary())
    )
    texts = [
        data.decode(errors="replace") for data in pc.binary_join(parts, b"").to_pylist()
    ]
    documents = rows.select(["doc_id", "token_ids"]).take(doc_starts)
    return documents.append_column("text", pa.array(texts, pa.string()))
