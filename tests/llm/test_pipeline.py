"""Test the corpus pipeline on known cases. The texts and the credential are synthetic."""

from hashlib import sha1
from unittest.mock import patch

import pytest

import corpus_pipeline
from sensorlake.llm import bpe
from sensorlake.llm.secret_scan import MASK
from tests.compare import rows
from tests.llm.builders import LONG_TEXT, generate_text, table, with_clashes

ITEM = generate_text(100, 40)
TOKEN = sha1(b"made up").hexdigest()
CLEAN_DOCS = [
    (n, generate_text(n + 1, 600, lang), lang)
    for n, lang in enumerate(["en", "fi"] * 8)
]
CLEAN_DOCS += [(20, LONG_TEXT, None), (21, generate_text(50), "wrong")]
DOC_WITH_SECRET = (30, f'{generate_text(60)}\ntoken = "{TOKEN}"', "en")
REJECTED_DOCS_BY_STAGE = {
    "language_id": [
        (40, None),
        (41, ""),
        (42, "1 2 3"),
        (43, generate_text(70, lang="ru")),
    ],
    "simhash_near_dedup": [
        CLEAN_DOCS[0],
        (44, CLEAN_DOCS[1][1]),
        (None, LONG_TEXT + " Again."),
    ],
    "benchmark_decontamination": [(45, f"{generate_text(80)} {ITEM}")],
    "secret_scan": [],
}


def write_input_tables(path, docs, benchmark_items):
    table("documents", docs).write.parquet(str(path / "documents.parquet"))
    table("benchmark", benchmark_items).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs = sum(REJECTED_DOCS_BY_STAGE.values(), [*CLEAN_DOCS, DOC_WITH_SECRET])
    return write_input_tables(
        tmp_path_factory.mktemp("corpus"), docs, [(0, ITEM), (None, None)]
    )


def test_pipeline_filters_redacts_and_tokenizes_documents(spark, folder):
    result = rows(
        corpus_pipeline.run(spark, folder), "doc_id", "text", "token_ids", "n_tokens"
    )
    expected = [
        (n, text.replace(TOKEN, MASK)) for n, text, _ in [*CLEAN_DOCS, DOC_WITH_SECRET]
    ]
    assert [row[:2] for row in result] == expected
    assert all(len(ids) == n_tokens > 0 for *_, ids, n_tokens in result)


@pytest.mark.parametrize("name", REJECTED_DOCS_BY_STAGE)
def test_stage_drops_only_rejected_documents_and_preserves_schema(spark, folder, name):
    docs_df = with_clashes(
        table("documents", CLEAN_DOCS + REJECTED_DOCS_BY_STAGE[name])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert rows(result_df) == rows(with_clashes(table("documents", CLEAN_DOCS)))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))) == []


def test_tokenize_materializes_only_word_table_and_single_partition_vocabulary(
    spark, folder
):
    rare_words_doc = (22, f"{'x' * 200} and {'y' * 200}")
    docs_df = table("documents", [CLEAN_DOCS[0], rare_words_doc, rare_words_doc])
    with patch.object(bpe, "materialize", wraps=bpe.materialize) as materialize_spy:
        tokens_df = corpus_pipeline.tokenize(spark, docs_df, folder)
    materialized_dfs = [call.args[0] for call in materialize_spy.call_args_list]
    assert [df.columns for df in materialized_dfs] == [
        ["word", "count", "ids"],
        ["id", "piece"],
    ]
    assert materialized_dfs[1].rdd.getNumPartitions() == 1
    assert rows(tokens_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
