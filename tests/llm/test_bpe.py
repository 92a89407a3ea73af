"""Test BPE encoding and decoding against the tokenizers library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlake.llm import bpe, queries
from sensorlake.llm.corpus import read_table, tokenizer_file
from tests.compare import physical_plan, rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, table, with_clashes

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0085\x1c'.,|<>a1é日",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(tokenizer_file(queries.BPE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(queries.BPE_VOCABULARY))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(text):
    return sha256(text.encode()).hexdigest()


@settings(max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=3
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, library, texts):
    for text, words in zip(
        texts, bpe.split_words(pa.array(texts), vocabulary.marks).to_pylist()
    ):
        assert [
            i for word in words for i in encode_with_library(library, word)
        ] == encode_with_library(library, text)


@pytest.mark.parametrize("common_words", [0, 300])
def test_edge_cases_round_trip_regardless_of_broadcast_size(
    spark, vocabulary, library, common_words
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice over")] * 2,
        (50, "unlike"),
        (None, "no id"),
    ]
    encoded_df = bpe.encode(
        with_clashes(table("documents", texts)), vocabulary, common_words
    )
    expected = [
        (doc_id, encode_with_library(library, text), text or "")
        for doc_id, text in texts
    ]
    assert rows(bpe.decode(encoded_df, vocabulary)) == expected


def test_report_digests_match_reference_tokenizer(spark, data_dir, library):
    expected = []
    for doc_id, text in rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = encode_with_library(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(decoded))
        )
    assert rows(queries.run_bpe_round_trip(spark, data_dir)) == expected


def test_each_distinct_word_is_encoded_once(spark, vocabulary):
    words_df = bpe.build_word_table(documents(["a cat, a cat", "a cat"]), vocabulary)
    assert rows(words_df, "word", "count") == [
        (" a", 1),
        (" cat", 3),
        (",", 1),
        ("a", 2),
    ]


def test_decode_avoids_shuffle_and_handles_invalid_ids(spark, vocabulary, library):
    truncated_ids = encode_with_library(library, "a日")[:-1]
    encoded_df = table(
        "doc_id long, token_ids array<int>",
        enumerate([None, truncated_ids, [64, None, -1, 65]]),
    )
    decoded_df = bpe.decode(with_clashes(encoded_df), vocabulary)
    assert rows(decoded_df, "doc_id", "text") == [
        (0, ""),
        (1, library.decode(truncated_ids)),
        (2, "ab"),
    ]
    assert "Exchange hashpartitioning" not in physical_plan(decoded_df)


def test_decode_preserves_token_order_across_sequence_lengths(
    spark, vocabulary, library
):
    sequences = [list(range(300, 300 + length)) for length in range(100)]
    decoded_df = bpe.decode(
        table("doc_id long, token_ids array<int>", enumerate(sequences)), vocabulary
    )
    assert rows(decoded_df) == [
        (n, ids, library.decode(ids)) for n, ids in enumerate(sequences)
    ]


def test_report_hashes_null_and_empty_texts_as_empty_string(spark, tmp_path):
    table("documents", enumerate([None, ""])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.run_bpe_round_trip(spark, str(tmp_path))
    assert rows(report_df) == [(n, 0, digest(""), digest("")) for n in range(2)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert rows(bpe.decode(bpe.encode(documents([]), vocabulary), vocabulary)) == []


def test_rejects_vocabulary_with_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(tokenizer_file("word_bpe_49k.json"))
