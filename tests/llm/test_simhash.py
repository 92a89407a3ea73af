"""Tests for SimHash fingerprints and components against brute-force reference implementations."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from sensorlake.llm import queries, simhash
from sensorlake.llm.corpus import read_table
from tests.compare import rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_text,
    table,
    with_clashes,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]
    return find_connected_components(fingerprints, edges)


def test_report_matches_all_pairs_reference(spark, larger_data_dir):
    texts = rows(read_table(spark, larger_data_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    components = reference_components(fingerprints)
    assert len(set(components.values())) < len(fingerprints)
    assert rows(queries.find_simhash_components(spark, larger_data_dir)) == [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (None, "x"),
        (None, generate_text(1)),
    ]
    actual = rows(simhash.near_duplicates(with_clashes(table("documents", records))))
    components = {
        text: doc_id if doc_id > 2 else 0 for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    expected = [
        (doc_id, reference_simhash(text), components.get(text))
        for doc_id, text in records
    ]
    actual_unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert sorted(actual_unsigned, key=str) == sorted(expected, key=str)


def test_splitting_skewed_buckets_preserves_components(spark):
    rng, values = random.Random(1), [0]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.choice([1, 4, 4, 5]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {value - 2**63: value for value in values}
    distinct_df = table("fingerprint long", zip(fingerprints))
    edges = rows(
        simhash.find_near_duplicate_edges(distinct_df, max_distance=4, chunk_rows=8)
    )
    assert find_connected_components(fingerprints, edges) == reference_components(
        fingerprints
    )


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**11])
def test_at_least_one_block_mask_is_unaffected_by_four_bit_flips(n_fingerprints):
    masks = simhash.build_block_masks(4, n_fingerprints)
    rng = random.Random(2)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flip_mask & mask for mask in masks)


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2)
    records = [
        (7, long_text),
        (5, long_text + " more"),
        (None, long_text),
        (9, None),
        (8, ""),
    ] + [(1, other_text)] * 2
    docs = with_clashes(table("documents", records))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (1, other_text),
        (5, long_text + " more"),
        (8, ""),
    ]


def test_empty_input_returns_no_components(spark):
    assert rows(simhash.near_duplicates(documents([]))) == []
