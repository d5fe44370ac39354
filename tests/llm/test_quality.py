"""Tests for text metrics, rule-based quality filtering and the additive classifier."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.quality import rules
from tallyhouse.llm.quality.additive import fit_additive
from tallyhouse.llm.quality.classifier import score_quality, train_quality_classifier
from tallyhouse.llm.quality.measurements import compute_text_metrics
from tallyhouse.llm.queries import quality_scores, quality_verdicts, read_table
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, words_of

BASE_METRICS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
FRAGMENTS = st.sampled_from(["a ", "a a a a ", "é\n", "#|", " \n", "\r\n", "😀\t"])

# Synthetic low-quality texts, keyed by the rule each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 19),
    "repeated_passages": " ".join([prose(2, 30)] * 3),
    "mostly_symbols": prose(3).replace(" ", "### "),
    "few_letter_words": prose(4).replace(" ", " 1234 "),
    "shouting": prose(5).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in prose(6).split()),
    "broken_encoding": prose(7).replace("a", "\ufffd"),
}


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENTS).map("".join), min_size=1))
def test_base_metrics_match_reference(texts):
    metrics = compute_text_metrics(pa.array(texts))
    assert list(zip(*(metrics[name].tolist() for name in BASE_METRICS))) == list(
        map(base_counts, texts)
    )


def test_metrics_table_has_one_row_per_edge_case_document(spark):
    metrics_df = rules.write_quality_metrics(make_documents_df(spark, EDGE_CASE_ROWS))
    assert Counter(rows(metrics_df, "doc_id", *BASE_METRICS)) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    )


def test_keeps_sample_documents_unless_low_quality_or_failing_base_rules(
    spark, sample_dir
):
    verdicts_df = quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    for row in verdicts_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect():
        assert tuple(row[name] for name in BASE_METRICS) == base_counts(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.quality is None or row.kept == (
            row.quality == 1 and not row.base_failed
        )


def test_policies_and_ablations_run_from_persisted_failure_bitmasks(spark, tmp_path):
    one_warning_text = prose(8).replace(".", "")
    two_warning_text = "\n".join(prose(9).replace(".", "").split())
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        two_warning_text,
        one_warning_text,
        prose(10, 20),
    ]
    rules.write_quality_metrics(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))

    failure_masks = dict(rows(metrics_df, "doc_id", "failures"))
    assert all(
        failure_masks[doc_id] & rules.RULE_BITS[rule]
        for doc_id, rule in enumerate(LOW_QUALITY_TEXTS)
    )
    assert rows(
        rules.apply_policy(metrics_df).where("kept"), "doc_id", "policy_version"
    ) == [(8, 2), (9, 2)]
    assert rows(
        rules.apply_policy(metrics_df, rules.BASE_POLICY).where("NOT kept"), "doc_id"
    ) == [(0,), (1,)]

    ablations = {
        row.rule: row[1:] for row in rules.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations["shouting"] == (1, 1, 120)
    assert ablations["unfinished_lines"] == (2, 1, 120)
    assert ablations["bullet_list"] == (0, 0, 0)
    comparison_df = rules.compare_policies(
        metrics_df, rules.BASE_POLICY, rules.PROSE_POLICY
    )
    assert rows(comparison_df, "kept_before", "kept_after", "docs") == [
        (False, False, 2),
        (True, False, 6),
        (True, True, 2),
    ]


def test_filter_returns_clean_rows_unchanged(spark):
    docs_df = make_documents_df(
        spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *EDGE_CASE_ROWS]
    )
    assert rows(rules.filter_by_policy(docs_df)) == rows(
        docs_df.where("coalesce(doc_id, 9999) >= 9007 AND text IS NOT NULL")
    )


def test_empty_corpus_produces_no_ablation_rows(spark):
    assert (
        rules.compute_rule_ablations(
            rules.write_quality_metrics(make_documents_df(spark, []))
        ).count()
        == 0
    )


@pytest.mark.parametrize(("pairs", "lowest", "highest"), [(0, 0.4, 0.6), (1, 0.9, 1.0)])
def test_additive_model_requires_pairwise_term_to_learn_interaction(
    pairs, lowest, highest
):
    features = np.random.default_rng(1).normal(size=(4_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    model = fit_additive(features[:3_000], labels[:3_000], np.ones(3_000), pairs=pairs)
    assert (
        lowest
        < np.mean((model.probability(features[3_000:]) > 0.5) == labels[3_000:])
        <= highest
    )
    assert [term.features for term in model.terms[4:]] == [(1, 3)][:pairs]


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(scored_df.where("held_out"), "quality", "predicted")
    )
    assert confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]


def test_edge_case_scores_depend_only_on_text(spark):
    examples = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        *((seed, prose(seed)) for seed in range(20, 40)),
        *EDGE_CASE_ROWS,
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int((doc_id or 0) >= 20)) for doc_id, _ in examples],
        "doc_id bigint, quality int",
    )
    docs_df = make_documents_df(spark, examples).withColumnRenamed("label", "score")
    scores = rows(
        score_quality(docs_df, train_quality_classifier(docs_df, labels_df)),
        "coalesce(text, '')",
        "score",
    )
    assert len(scores) == len(examples)
    assert len(set(scores)) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_classifier(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id bigint, quality int"),
    )
    assert rows(
        score_quality(make_documents_df(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
    assert score_quality(make_documents_df(spark, []), model).collect() == []
