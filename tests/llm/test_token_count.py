"""Tests that token counts match the sentencepiece and tokenizers libraries."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorlake.llm import queries, token_count
from sensorlake.llm.corpus import read_table, tokenizer_file
from tests.compare import rows
from tests.llm.builders import EDGE_CASE_TEXTS, documents, table, with_clashes


def make_reference_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=tokenizer_file(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    symbols = list("aaabc")
    assert token_count.count_merges(symbols, {"bc": 0, "ab": 1, "aa": 2}) == 2
    assert list(filter(None, symbols)) == ["aa", "a", "bc"]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("   \n\t-.aaeth1é▁日🙂", k=n)) for n in range(300)
    ]
    texts = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        *[(None, "a repeated row")] * 2,
    ]
    docs = with_clashes(table("documents", texts))
    counts_df = token_count.with_token_counts(docs, tokenizer_file(name))
    count_tokens = make_reference_counter(name)
    assert rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, count_tokens(text)) for doc_id, text in texts
    ]


def test_report_flags_documents_exceeding_context_length(spark, larger_data_dir):
    count_tokens = make_reference_counter(queries.COUNTING_VOCABULARY)
    texts = rows(read_table(spark, larger_data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), count_tokens(text), count_tokens(text) > 4096)
        for doc_id, text in texts
    ]
    assert any(exceeds_context for *_, exceeds_context in expected)
    assert rows(queries.count_tokens(spark, larger_data_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    path = tokenizer_file(queries.COUNTING_VOCABULARY)
    assert rows(token_count.with_token_counts(documents([]), path)) == []
