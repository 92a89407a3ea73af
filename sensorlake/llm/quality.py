"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line as good or bad using surface features of the line and its two neighbours.
A document's score is the length-weighted mean of its lines' probabilities of being good.
"""

import unicodedata
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size
from xxhash import xxh32_intdigest

from sensorlake.llm import crf
from sensorlake.llm.arrays import to_list_array, map_texts, counts_to_offsets, translate
from sensorlake.llm.corpus import sample_training_rows

_SLICE_BYTES = 1 << 21
_N_FEATURES = 13

# Character classes. Punctuation covers marks used in ordinary prose; all other marks are symbols.
_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
_SENTENCE_ENDS = ".!?。！？"
_PROSE_MARKS = ".,;:'\"()-’“”«»¿¡。，、"


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF, with the mean and scale used to standardize its features."""

    field: crf.LinearChainCRF
    mean: np.ndarray
    spread: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` from 0 to 1 and the underlying ``line_scores``.

        Blank lines are skipped, and a null or entirely blank text scores 0. Does not trigger a
        shuffle.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            lines, counts, features = _extract_line_features(texts.to_pylist())
            features = _with_neighbour_features(
                (features - self.mean) / self.spread, counts
            )
            line_scores = self.field.marginals(features, counts)
            doc_idx = np.arange(len(texts)).repeat(counts)
            weights = np.fromiter(map(len, lines), int)
            total_weights = np.maximum(np.bincount(doc_idx, weights, len(texts)), 1)
            scores = (
                np.bincount(doc_idx, line_scores * weights, len(texts)) / total_weights
            )
            columns = [
                pa.array(scores),
                to_list_array(counts_to_offsets(counts), pa.array(line_scores)),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "line_scores"])

        return map_texts(
            score_batch, text, "score double, line_scores array<double>", _SLICE_BYTES
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 200,
    penalty: float = 10.0,
) -> QualityModel:
    """Fit the model on ``labels`` with columns ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    The training set is bounded: up to ``max_documents`` labels are sampled by hash, and documents
    with more than ``max_lines`` lines are skipped. Features are computed on the executors, so the
    text is never collected. Other label values and null ids are ignored, and conflicting labels
    resolve to bad. With no labels, every line scores 0.5.

    Lines inherit their document's label, except that any line that also appears in a good document
    is labelled good. This lets the CRF learn label transitions within a document.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = docs.select("doc_id", "text").join(
        broadcast(sample_training_rows(valid_labels, max_documents)), "doc_id"
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        lines, counts, features = _extract_line_features(texts.to_pylist())
        hashes = pa.array(
            [xxh32_intdigest(line.encode()) for line in lines], pa.int64()
        )
        feature_rows = to_list_array(
            np.arange(len(lines) + 1) * _N_FEATURES, pa.array(features.ravel())
        )
        line_structs = pa.StructArray.from_arrays(
            [hashes, feature_rows], ["hash", "features"]
        )
        return to_list_array(counts_to_offsets(counts), line_structs)

    lines_schema = "array<struct<hash: long, features: array<double>>>"
    examples = (
        sample.withColumn(
            "lines", map_texts(featurize_batch, "text", lines_schema, _SLICE_BYTES)
        )
        .groupBy("doc_id", "quality")
        .agg(F.max("lines").alias("lines"))
        .filter(size("lines") <= max_lines)
        .toArrow()
        .sort_by("doc_id")
    )
    sequences = examples["lines"].combine_chunks()
    counts = sequences.value_lengths().to_numpy()
    lines = sequences.flatten()
    features = lines.field("features").flatten().to_numpy().reshape(-1, _N_FEATURES)
    hashes = lines.field("hash").to_numpy()
    is_good = np.isin(
        hashes, hashes[examples["quality"].to_numpy().repeat(counts) == 1]
    )

    mean = features.sum(axis=0) / max(len(features), 1)
    scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(features), 1)) + 0.01
    features = _with_neighbour_features((features - mean) / scale, counts)
    return QualityModel(
        crf.fit(features, counts, is_good.astype(int), penalty), mean, scale
    )


def _extract_line_features(
    texts: list[str],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return all non-blank lines, the line count per text, and one feature row per line."""
    lines, counts, line_stats = [], [], []
    for text in texts:
        doc_lines = [line for line in map(str.strip, text.split("\n")) if line]
        occurrences = Counter(doc_lines)
        for line in doc_lines:
            words = line.split()
            n_adjacent_repeats = sum(map(eq, words, words[1:]))
            ends_sentence = line[-1] in _SENTENCE_ENDS
            n_distinct = len(set(words))
            line_stats.append(
                (
                    len(line),
                    len(words),
                    n_distinct,
                    n_adjacent_repeats,
                    occurrences[line],
                    ends_sentence,
                )
            )
        lines += doc_lines
        counts.append(len(doc_lines))

    length, n_words, n_distinct, n_adjacent_repeats, occurrences, ends_sentence = (
        np.array(line_stats, int).reshape(-1, 6).T
    )
    char_classes = translate("".join(lines), _classify_character)
    flat_idx = np.repeat(np.arange(len(lines)) * len(_KINDS), length) + char_classes
    class_counts = np.bincount(flat_idx, minlength=len(lines) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    features = [
        np.log(length),
        np.log(length / n_words),
        *(
            class_counts[:, char_class] / length
            for char_class in (_UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL)
        ),
        n_distinct / n_words,
        np.log(n_words / n_distinct),
        n_adjacent_repeats / n_words,
        np.log(occurrences),
        ends_sentence,
        char_classes[counts_to_offsets(length)[:-1]] == _UPPER,
    ]
    return lines, np.array(counts, int), np.column_stack(features)


def _classify_character(character: str) -> int:
    if character in _PROSE_MARKS:
        return _PUNCTUATION
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _with_neighbour_features(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each feature row."""
    offsets = counts_to_offsets(counts[counts > 0])
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )
