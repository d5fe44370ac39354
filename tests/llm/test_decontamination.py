"""Tests for spaced-seed decontamination against a brute-force alignment search."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallyhouse.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tallyhouse.llm.queries import benchmark_leaks, read_table
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose

ITEM_WORDS = [f"item{i}" for i in range(13)]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def replace_words(words, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(words)
    )


def brute_force_alignments(doc, item):
    """Yield (first_word, end_word, best_window) for each item-to-document alignment that meets the overlap threshold."""
    for offset in range(-len(item), len(doc)):
        matches = [
            pos
            for pos, word in enumerate(doc)
            if 0 <= pos - offset < len(item) and item[pos - offset] == word
        ]
        windows = [
            window
            for start in matches
            if len(window := [pos for pos in matches if 0 <= pos - start < 13]) >= 11
        ]
        if windows:
            yield windows[0][0], windows[-1][-1] + 1, max(map(len, windows))


def test_flags_up_to_two_substitutions_but_not_three(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs_df = make_documents_df(
        spark,
        (
            (i, f"Before it, {replace_words(ITEM_WORDS, positions).upper()}!")
            for i, positions in enumerate(substitutions)
        ),
    )
    flags_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, [(1, ", ".join(ITEM_WORDS))])
    )
    assert rows(flags_df, "doc_id", "contaminated") == [
        (i, len(positions) <= 2) for i, positions in enumerate(substitutions)
    ]


def test_overlaps_match_brute_force(spark, many_tasks):
    rng = random.Random(3)
    items = [rng.choices([f"a{i}", f"b{i}"], k=rng.randint(11, 17)) for i in range(4)]
    docs = [
        rng.choices([f"a{i % 4}", f"b{i % 4}"], k=rng.randint(5, 90)) for i in range(60)
    ]
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    overlaps_df = find_overlaps(
        make_documents_df(spark, enumerate(map(" ".join, docs))), benchmark_df
    )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for overlap in brute_force_alignments(doc, item)
    ]
    assert len(expected) > 20
    assert rows(overlaps_df.drop("text_hash")) == sorted(expected)


def test_short_items_require_exact_match_and_cjk_is_tokenized_by_character(spark):
    sentence = "这是一个为测试而编造的很长的句子"
    items = enumerate(
        [" ".join(ITEM_WORDS[:8]), "far too short to be evidence", sentence, None, ""]
    )
    texts = [
        " ".join(ITEM_WORDS[:8]),
        replace_words(ITEM_WORDS[:8], [3]),
        "far too short to be evidence",
        f"他说{sentence}。",
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert rows(flags_df) == [
        (0, True, 1, 8),
        (1, False, 0, 0),
        (2, False, 0, 0),
        (3, True, 1, len(sentence)),
    ]


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    leaked_texts = [prose(9010), prose(9011), prose(9007, 30_000)]
    benchmark_df = make_benchmark_df(
        spark, [(None, text[-150:]) for text in leaked_texts] * 2
    )
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert rows(drop_contaminated(docs_df, benchmark_df)) == [
        row for row in rows(docs_df) if row[1] not in leaked_texts
    ]


def test_empty_tables_flag_nothing(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, prose(1))]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, prose(1))])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedConfig(masks=("1111111",))


def test_detects_verbatim_leaks_in_sample_without_python_udfs(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    benchmark_df = read_table(spark, sample_dir, "benchmark")
    item_prefixes = [
        " ".join(text.lower().split()[:13]) for (text,) in rows(benchmark_df, "text")
    ]
    normalized_texts = {
        doc_id: " ".join(text.lower().split())
        for doc_id, text in rows(docs_df, "doc_id", "text")
    }
    verbatim_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(prefix in text for prefix in item_prefixes)
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in rows(
            benchmark_leaks(spark, sample_dir).where("contaminated"), "doc_id"
        )
    }
    assert verbatim_ids
    assert verbatim_ids <= flagged_ids
    assert len(flagged_ids) < 1.5 * len(verbatim_ids)
    assert (
        "Python"
        not in find_overlaps(docs_df, benchmark_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
