"""Tests for the subword toxicity classifier on held-out documents. The toxic words are made-up placeholders."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.queries import read_table, toxicity_scores
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose

TOXIC_WORDS = ["snarkwhistle", "grubbledorf", "blatherskunk"]
MISSPELT_TOXIC_WORDS = ["SNARKWHISTEL!", "grubbled0rf", "blatherskunks,"]


def make_text_with_words(seed, candidate_words):
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(candidate_words))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (
            seed,
            make_text_with_words(seed, TOXIC_WORDS) if seed % 4 == 0 else prose(seed),
        )
        for seed in range(160)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in docs] + [
        (9001, 0),
        (9008, 0),
        (9009, None),
        (None, 1),
    ]
    return make_documents_df(spark, [*docs, *EDGE_CASE_ROWS]), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_detects_unseen_misspellings(spark, model):
    unseen_docs = [
        (
            seed,
            (
                make_text_with_words(seed, MISSPELT_TOXIC_WORDS)
                if seed % 2
                else prose(seed)
            ),
        )
        for seed in range(1_000, 1_060)
    ]
    predictions = rows(
        score_toxicity(make_documents_df(spark, unseen_docs), model),
        "doc_id",
        "score >= 0.5",
    )
    assert predictions == [(seed, seed % 2 == 1) for seed, _ in unseen_docs]


def test_edge_cases_are_non_toxic_and_scores_depend_only_on_text(spark, model):
    scores = rows(
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model, name="label"),
        "coalesce(text, '')",
        "label",
    )
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert len(set(scores)) == len(dict(scores))
    assert all(0 <= score < 0.5 for _, score in scores)


def test_toxic_prefix_and_suffix_score_equally_in_long_text(spark, model):
    clean_text = prose(1, 20_000)
    toxic_text = " ".join(TOXIC_WORDS * 300)
    [(_, prefix_score), (_, suffix_score)] = rows(
        score_toxicity(
            make_documents_df(
                spark,
                [(1, f"{toxic_text} {clean_text}"), (2, f"{clean_text} {toxic_text}")],
            ),
            model,
        ),
        "doc_id",
        "score",
    )
    assert prefix_score == pytest.approx(suffix_score)
    assert suffix_score > 0.5


def test_training_sample_respects_byte_limit_without_truncating_texts(
    examples, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "fit_subwords",
        lambda texts, is_toxic: list(zip(texts.to_pylist(), is_toxic)),
    )
    sample = train_toxicity_model(*examples, bytes_per_class=5_000)
    assert {text for text, _ in sample} <= {
        text or "" for (text,) in rows(examples[0], "text")
    }
    for label in (False, True):
        assert (
            4_000
            < sum(len(text.encode()) for text, is_toxic in sample if is_toxic == label)
            <= 5_000
        )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_model = train_toxicity_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id bigint, toxic int"),
    )
    assert rows(
        score_toxicity(make_documents_df(spark, [(1, "text"), (2, None)]), empty_model),
        "score",
    ) == [(0.5,), (0.5,)]
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(rows(scored_df.where("held_out"), "toxic", "predicted"))
    assert confusion_matrix[0, 0] > 19 * confusion_matrix[0, 1]
    assert confusion_matrix[1, 1] > 4 * confusion_matrix[1, 0]
