"""Test the line-level CRF against brute-force enumeration, and its scores on held-out labels."""

from itertools import product

import numpy as np
import pytest

from sensorlake.llm import crf, quality, queries
from sensorlake.llm.corpus import read_table
from tests.compare import rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashes,
)


def junk(seed):
    """Generate deliberately corrupted, low-quality text."""
    return generate_text(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, junk(n) if n % 2 else generate_text(n)) for n in [0, *range(60)]] + [
        (70, None)
    ]
    labels = [
        *((n, 1 - n % 2) for n in range(60)),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (70, 0),
    ]
    return quality.fit(
        *map(with_clashes, (table("documents", texts), table("labels", labels)))
    )


def assess_texts(model, texts):
    scored_df = documents(texts).withColumn("found", model.assess("text"))
    return [row[1:] for row in rows(scored_df, "doc_id", "found.*")]


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    crf_model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths, expected = np.array([5, 0, 1, 3]), []
    chains = [rng.normal(size=(length, 3)) for length in lengths]
    for chain in filter(len, chains):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        transition_scores = crf_model.transitions[paths[:, :-1], paths[:, 1:]].sum(
            axis=1
        )
        potentials = np.exp(paths @ chain @ crf_model.weights + transition_scores)
        expected += list(potentials @ paths / potentials.sum())
    assert crf_model.marginals(np.vstack(chains), lengths) == pytest.approx(expected)


def test_fit_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 300).repeat(10)
    lengths = np.full(100, 30)
    features = (labels - 0.5 + rng.normal(size=3000))[:, None]
    marginals = crf.fit(features, lengths, labels, penalty=0.1).marginals(
        features, lengths
    )
    assert (
        np.mean((marginals > 0.5) == labels)
        > np.mean((features[:, 0] > 0) == labels) + 0.15
    )


def test_document_score_is_length_weighted_mean_of_line_scores(model):
    lines = f"{generate_text(80)}\n{junk(81)}".split("\n")
    ((score, line_scores),) = assess_texts(model, ["\n\n".join(lines)])
    assert score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )
    assert line_scores[0] > 0.9 and line_scores[-1] < 0.1


def test_edge_case_scores_are_between_0_and_1(model):
    scores = [score for score, _ in assess_texts(model, EDGE_CASE_TEXTS)]
    assert scores[:3] == [0, 0, 0] and scores[-1] > 0.9
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_inputs(model):
    assert assess_texts(model, []) == []
    assert assess_texts(model, [None]) == [(0, [])]
    assert assess_texts(
        quality.fit(documents([]), table("labels", [])), ["A line."]
    ) == [(0.5, [0.5])]


def test_predicts_both_classes_on_held_out_documents(spark, larger_data_dir):
    predictions_df = queries.score_quality(spark, larger_data_dir).filter("held_out")
    eval_df = predictions_df.join(
        read_table(spark, larger_data_dir, "labels"), "doc_id"
    )
    label, predicted = np.array(rows(eval_df, "quality", "predicted")).T
    assert predicted[label == 1].mean() >= 0.95 and predicted[label == 0].mean() <= 0.15
