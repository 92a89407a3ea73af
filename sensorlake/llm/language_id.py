"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1. An n-gram vector binds (multiplies) its letter
vectors, each permuted by position, and a text profile bundles (sums) its n-gram vectors. A language
prototype bundles the profiles of its training examples, and a text is assigned to the nearest
prototype by cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry Using Random
Indexing", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sqrt,
    xxhash64,
)

from sensorlake.llm.arrays import (
    END_OF_TEXT,
    limit_arrow_batch_size,
    normalize_texts,
    map_texts,
    splitmix64,
    iter_text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_NGRAM_LENGTH = 3
_LETTER_BITS = 21
_SLICE_BYTES = 1 << 17
_NGRAMS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language codes and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the nearest language (``lang``) and its cosine ``score`` from 0 to 1.

        Returns ``und`` and 0 if the text is null or has no letters, or if the model has no
        languages. Ties resolve to the first language code. Does not trigger a shuffle.
        """
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        prototypes = self.prototypes

        def predict_batch(texts: pa.Array) -> pa.Array:
            vectors = profiles(texts.to_pylist(), prototypes.shape[1])
            undetermined_scores = np.where(vectors.any(axis=1), -np.inf, np.inf)
            cosines = np.column_stack([vectors @ prototypes.T, undetermined_scores])
            scores = np.minimum(cosines[:, :-1].max(axis=1, initial=0), 1)
            predictions = lang_codes.take(cosines.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores)], ["lang", "score"]
            )

        return map_texts(predict_batch, text, "lang string, score double", _SLICE_BYTES)

    def accepts(self, text: Column | str, min_score: float = 0.1) -> Column:
        """Return whether the text is in one of the model's languages; never null.

        A text that shares no n-grams with a language scores within a few hundredths of zero, and
        the default ``min_score`` is just above that noise floor. Short texts can't reach a high
        similarity, so below 100 characters the threshold scales with the square root of the length.
        """
        prediction = self.predict(text)
        threshold = min_score * sqrt(least(length(text) / 100, lit(1)))
        return (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= threshold)


def fit(
    examples: DataFrame, dimensions: int = 2048, examples_per_language: int = 5000
) -> LanguageModel:
    """Fit prototypes on rows of ``text`` and ``lang``; ``dimensions`` must be a multiple of 64.

    Languages with more than ``examples_per_language`` rows are downsampled to about that many by
    text hash. Examples are deduplicated, and rows with a null language or no letters are ignored.
    Profiles are pre-aggregated per partition, and only one vector per language is collected.
    """
    if dimensions < 64 * _NGRAM_LENGTH or dimensions % 64:
        raise ValueError(
            f"dimensions must be a multiple of 64, from {64 * _NGRAM_LENGTH} on"
        )
    examples = examples.select("text", "lang").filter(col("lang").isNotNull())
    lang_counts = examples.groupBy("lang").count()
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    is_sampled = pmod(xxhash64("text"), col("count")) < examples_per_language
    sample = (
        examples.join(broadcast(lang_counts), "lang")
        .filter(is_sampled)
        .drop("count")
        .distinct()
    )

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            chunks = iter_text_slices(batch["text"], _SLICE_BYTES)
            vectors = (
                row
                for chunk in chunks
                for row in profiles(chunk.to_pylist(), dimensions)
            )
            for lang, vector in zip(batch["lang"].to_pylist(), vectors):
                if vector.any():
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    limit_arrow_batch_size(examples.sparkSession)
    totals = (
        sample.mapInArrow(sum_profiles, "lang string, vector array<double>")
        .select("lang", posexplode("vector").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("axis", "ascending")])
    )
    prototypes = _normalize_rows(totals["value"].to_numpy().reshape(-1, dimensions))
    return LanguageModel(tuple(totals["lang"].unique().to_pylist()), prototypes)


def profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """Return one unit-length profile per text, or a row of zeros for a text with no letters.

    Each n-gram is weighted by the square root of its count so that repeated words don't dominate.
    """
    ngrams, counts = _count_ngrams(texts)
    counts[[not any(map(str.isalpha, text)) for text in texts]] = 0
    weights = np.sqrt(counts, dtype=np.float32)
    negative_sums = np.zeros((len(texts), dimensions))
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        batch = slice(start, start + _NGRAMS_PER_BATCH)
        negative_sums += weights[:, batch] @ _encode_ngrams(
            ngrams[batch], dimensions
        ).astype(np.float32)
    return _normalize_rows(
        weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums
    )


def _count_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of code points, and their counts per text."""
    normalized = normalize_texts(texts, categories="LM")
    symbols = normalized.symbols.astype(np.int64)
    positions = range(_NGRAM_LENGTH)
    packed = sum(
        np.roll(symbols, -position) << (_LETTER_BITS * position)
        for position in positions
    )
    encoded = pa.array(packed).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    row_offsets = np.repeat(
        np.arange(len(texts)) * len(distinct), np.diff(normalized.bounds)
    )
    counts = np.bincount(
        row_offsets + encoded.indices.to_numpy(), minlength=len(texts) * len(distinct)
    )
    ngrams = (distinct[:, None] >> (_LETTER_BITS * np.array(positions))) % (
        1 << _LETTER_BITS
    )
    is_within_text = (ngrams != END_OF_TEXT).all(axis=1)
    return ngrams[is_within_text], counts.reshape(len(texts), -1)[:, is_within_text]


def _encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode n-grams as bit vectors where 1 marks a negative entry, so binding is an XOR."""
    letters, letter_idx = np.unique(ngrams, return_inverse=True)
    letter_vectors = splitmix64(letters, dimensions // 64)
    ngram_vectors = np.zeros((len(ngrams), dimensions // 64), np.uint64)
    for position, indices in enumerate(letter_idx.reshape(ngrams.shape).T):
        ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[indices]
    return np.unpackbits(ngram_vectors.view(np.uint8), axis=1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
