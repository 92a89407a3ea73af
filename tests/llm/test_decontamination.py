"""Test the q-gram filter against a full alignment, using synthetic items and corrupted copies."""

import random

from sensorlake.llm import decontamination, queries
from sensorlake.llm.corpus import read_table
from sensorlake.llm.decontamination import MatchConfig
from tests.compare import rows
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashes,
)

BENCHMARK_ITEM = generate_text(100, 45, "fi")


def benchmark(*texts):
    return table("benchmark", enumerate(texts))


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos, (n_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(1, ""), (0, "q"), (1, "q")]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for n, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [n]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != passage_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def test_qgram_filter_matches_full_alignment(spark):
    rng = random.Random(1)

    def random_letters(count):
        return "".join(rng.choices("abcdef", k=count))

    items = [random_letters(length) for length in (30, 40, 57)]
    passages = [
        [items[0]],
        [items[1]],
        [items[2][start : start + 40] for start in (0, 10, 17)],
    ]
    texts = [
        random_letters(n % 7)
        + apply_random_edits(items[n % 3], n % 10, rng)
        + random_letters(9)
        for n in range(150)
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item_passages in enumerate(passages)
        if (edits := min(min_edit_distance(passage, text) for passage in item_passages))
        <= len(item_passages[0]) // 10
    ]
    config = MatchConfig(passage_length=40, stride=10, q=5)
    result_df = decontamination.with_leaks(documents(texts), benchmark(*items), config)
    assert 50 < len(expected) < 140
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)")
    assert rows(leaks_df, "doc_id", "item_id", "edits") == expected


def test_locates_leak_at_end_of_long_text(spark):
    text = f"{LONG_TEXT} 🙂 {BENCHMARK_ITEM}"
    (([leak],),) = rows(
        decontamination.with_leaks(documents([text]), benchmark(BENCHMARK_ITEM)),
        "leaks",
    )
    assert (text[leak["start"] : leak["stop"]], leak["edits"]) == (
        BENCHMARK_ITEM.rstrip("."),
        0,
    )


def test_drops_reformatted_edited_and_partial_copies_but_keeps_edge_cases(spark):
    copies = [
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"),
        apply_random_edits(BENCHMARK_ITEM, 12, random.Random(2)),
        BENCHMARK_ITEM[40:180],
    ]
    clean_docs = [
        *enumerate([*EDGE_CASE_TEXTS, BENCHMARK_ITEM[:60], BENCHMARK_ITEM[60:120]]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_clashes(
        table(
            "documents",
            [*clean_docs, *((99, generate_text(1) + copy) for copy in copies)],
        )
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark(BENCHMARK_ITEM, BENCHMARK_ITEM, None, "", "?!", "twice")
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id", "text") == clean_docs


def test_chunked_benchmark_finds_same_leaks(spark):
    items = [generate_text(seed, 30) for seed in range(3)]
    docs_df = documents([items[0] + items[2], items[1], generate_text(9)])
    result_df = decontamination.with_leaks(
        docs_df, benchmark(*items), part_characters=200
    )
    assert rows(result_df, "doc_id", "leaks.item_id") == [
        (0, [0, 2]),
        (1, [1]),
        (2, []),
    ]


def test_handles_empty_inputs(spark):
    assert (
        rows(decontamination.with_leaks(documents([]), benchmark(BENCHMARK_ITEM))) == []
    )
    for benchmark_df in (benchmark(), benchmark("too short")):
        assert rows(
            decontamination.with_leaks(documents([BENCHMARK_ITEM]), benchmark_df),
            "leaks",
        ) == [([],)]


def test_report_flags_all_verbatim_matches_and_few_other_documents(
    spark, larger_data_dir
):
    items = rows(read_table(spark, larger_data_dir, "benchmark"), "text")
    texts = rows(read_table(spark, larger_data_dir, "documents"), "doc_id", "text")
    verbatim_ids = {(n,) for n, text in texts if any(item in text for (item,) in items)}
    flagged_ids = rows(
        queries.find_benchmark_leaks(spark, larger_data_dir).filter("contaminated"),
        "doc_id",
    )
    assert (
        verbatim_ids
        and verbatim_ids <= set(flagged_ids)
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
