"""Test language profiles against their definition, and predictions on held-out documents."""

from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import language_id, queries
from sensorlake.llm.arrays import splitmix64
from sensorlake.llm.corpus import in_fold, read_table
from tests.compare import rows
from tests.llm.builders import LONG_TEXT, documents, generate_text, table, with_clashes


@pytest.fixture(scope="module")
def model(spark):
    train_docs = [
        (n, generate_text(n, lang=lang), lang)
        for lang in ("en", "fi")
        for n in range(20)
    ]
    edge_cases = [
        (None, None, "de"),
        (1, "123", "de"),
        (2, generate_text(1, lang="ru"), None),
    ]
    return language_id.fit(with_clashes(table("documents", train_docs + edge_cases)))


def predictions(model, texts):
    predictions_df = documents(texts).withColumn("found", model.predict("text"))
    return [row[1:] for row in rows(predictions_df, "doc_id", "found.*")]


def test_profile_matches_reference_trigram_hypervector_encoding():
    def encode_letter(letter, position):
        bits = np.unpackbits(splitmix64(np.array([ord(letter)]), 4).view(np.uint8))
        return np.roll(1.0 - 2 * bits, 64 * position)

    padded = " banana é "
    trigrams = Counter(padded[i : i + 3] for i in range(len(padded) - 2))
    bundle = sum(
        n**0.5 * np.prod(list(map(encode_letter, g, range(3))), 0)
        for g, n in trigrams.items()
    )
    _, profile = language_id.profiles(["other", "Banana, 12 É"], 256)
    assert profile == pytest.approx(bundle / np.linalg.norm(bundle), abs=1e-6)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(model):
    assert predictions(model, [None, "", " 12, 3 🙂", "\u0301"]) == [("und", 0)] * 4
    actual = predictions(
        model,
        [generate_text(50, 500, "fi") + LONG_TEXT, *[generate_text(50, 8, "fi")] * 2],
    )
    assert [lang for lang, _ in actual] == ["en", "fi", "fi"]
    assert all(0 < score <= 1 for _, score in actual)


def test_accepts_only_languages_seen_in_training(model):
    docs_df = documents(
        [
            generate_text(60),
            generate_text(60, 3, "fi"),
            generate_text(60, lang="ru"),
            None,
            "42",
        ]
    )
    assert model.languages == ("en", "fi")
    assert rows(docs_df.filter(model.accepts("text")), "doc_id") == [(0,), (1,)]


def test_breaks_ties_by_language_code_and_ignores_duplicates(spark):
    examples = [(1, text, lang) for text in ("abc", "xyz") for lang in "ba"] + [
        (1, "xyz", "b")
    ] * 9
    tied_model = language_id.fit(table("documents", examples))
    assert predictions(tied_model, ["xyz"])[0][0] == "a"


def test_handles_empty_inputs(model):
    assert predictions(model, []) == []
    assert predictions(language_id.fit(documents([])), ["some text"]) == [("und", 0)]


def test_training_excludes_held_out_documents(spark):
    docs_df = table("documents", [(n, generate_text(n), f"l{n}") for n in range(20)])
    train_languages = rows(docs_df.filter(~in_fold(2, 4)), "lang")
    assert (
        list(zip(queries.train_language_model(docs_df).languages)) == train_languages
        and len(train_languages) < 20
    )


def test_accuracy_on_held_out_documents(spark, larger_data_dir):
    predictions_df = queries.predict_languages(spark, larger_data_dir).filter(
        "held_out"
    )
    eval_df = predictions_df.join(
        read_table(spark, larger_data_dir, "documents"), "doc_id"
    )
    is_correct = [
        lang == predicted for lang, predicted in rows(eval_df, "lang", "lang_pred")
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98
