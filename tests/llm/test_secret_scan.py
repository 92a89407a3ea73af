"""Tests for secret detection and redaction. All credentials are fake, derived from a hash."""

import re
from base64 import b32encode
from hashlib import sha1

import pytest

from sensorlake.llm import queries, secret_scan
from sensorlake.llm.corpus import read_table
from sensorlake.llm.secret_examples import generate_training_examples
from sensorlake.llm.secret_scan import MASK
from tests.compare import physical_plan, rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_clashes,
)

HEX = sha1(b"made up").hexdigest()
KEY_ID = "AKIA" + b32encode(bytes.fromhex(HEX)).decode()[:16]


@pytest.fixture(scope="module")
def model(spark):
    return secret_scan.fit(generate_training_examples(spark))


def test_classifies_held_out_findings_accurately(spark, model):
    scored_df = model.score_findings(
        generate_training_examples(spark, count=1000, seed=1)
    )
    assert scored_df.filter("(score >= 0.5) = is_secret").count() >= 960


def test_locates_secrets_and_ignores_false_positives(model):
    lines = [
        f'é🙂 token = "{HEX}"',
        f"commit {HEX}",
        'api_key = "YOUR_API_KEY_HERE"',
        f"with {KEY_ID} inside",
        "see src/service/v2/request_handler",
    ]
    text = "\n".join(lines)
    scanned_df = secret_scan.with_secrets(with_clashes(documents([text])), model)
    ((n_candidates, secrets, redacted),) = rows(
        scanned_df, "n_candidates", "secrets", "redacted"
    )
    assert n_candidates == 5
    assert [text[secret["start"] : secret["stop"]] for secret in secrets] == [
        HEX,
        KEY_ID,
    ]
    assert redacted == text.replace(HEX, MASK, 1).replace(KEY_ID, MASK)


def test_fit_trains_on_custom_labelled_findings(spark):
    findings = [
        (HEX, "token=", None, path, path == ".env") for path in (".env", "tests/a.py")
    ] * 50
    schema = "value string, before string, after string, path string, is_secret boolean"
    forest = secret_scan.fit(
        table(schema, [*findings, (None, "", "", "", True), (HEX,)]), n_trees=1
    )
    paths = enumerate([".env", "test"])
    docs = table(
        "documents", [(doc_id, f"token={HEX}", None, path) for doc_id, path in paths]
    )
    assert rows(secret_scan.redact(docs, forest), "doc_id", "text") == [
        (0, f"token={MASK}"),
        (1, f"token={HEX}"),
    ]
    with pytest.raises(ValueError, match="no labelled findings"):
        secret_scan.fit(table(schema, []))


def test_redact_changes_only_rows_with_secrets(model):
    clean_rows = [
        (doc_id, text, None, None, -1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    secret_text = LONG_TEXT + f'\npassword: "{HEX}"' * 500
    docs = with_clashes(
        table("documents", [*clean_rows, (None, secret_text), (None, secret_text)])
    )
    redacted_df = secret_scan.redact(docs, model, length="n_chars")
    redacted_text = secret_text.replace(HEX, MASK)
    assert redacted_df.dtypes == docs.dtypes
    redacted_row = (None, redacted_text, None, None, len(redacted_text))
    assert rows(redacted_df, *docs.columns[:5]) == [
        *clean_rows,
        redacted_row,
        redacted_row,
    ]


def test_empty_input_returns_no_rows(model):
    assert rows(secret_scan.with_secrets(documents([]), model)) == []


def test_report_flags_token_assignments_without_python_udf_or_shuffle(
    spark, larger_data_dir
):
    texts = rows(read_table(spark, larger_data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, bool(re.search(r'(?i)token = "\w{40}"', text)))
        for doc_id, text in texts
    ]
    report_df = queries.find_secrets(spark, larger_data_dir)
    assert (
        any(dict(expected).values())
        and rows(report_df, "doc_id", "has_secret") == expected
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(report_df))
