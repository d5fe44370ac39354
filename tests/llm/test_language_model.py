"""Tests for Elias-Fano encoding and the sharded n-gram model, checked against a pure-Python reference."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.language.elias_fano import EliasFano
from tallyhouse.llm.language.model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from tallyhouse.llm.language.trie import PROBABILITIES, quantise
from tallyhouse.llm.queries import language_scores, read_table
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    prose,
    words_of,
)


def compute_reference_scores(train_texts, docs, order=3, discount=0.75):
    """Return the expected (doc_id, n_tokens, n_known, base_score, score) tuples in the sort order of `rows`."""

    def tokenize(text):
        return ("", *words_of(text, lower=True), "")

    def get_ngrams_ending_at(tokens, pos):
        return [
            tokens[start : pos + 1] for start in range(pos, max(pos - order, -1), -1)
        ]

    def quantise_probability(probability):
        return (
            PROBABILITIES[quantise(np.float64(probability))] if probability > 0 else 0.0
        )

    counts = Counter(
        ngram
        for tokens in map(tokenize, train_texts)
        for pos in range(1, len(tokens))
        for ngram in get_ngrams_ending_at(tokens, pos)
    )
    context_totals = Counter()
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def score_tokens(tokens):
        n_known = base_score = score = 0
        for unigram, *longer_ngrams in (
            get_ngrams_ending_at(tokens, pos) for pos in range(1, len(tokens))
        ):
            probability = (counts[unigram] + 0.5) / (
                context_totals[()] + 0.5 * (successor_counts[()] + 1)
            )
            n_known = n_known + (unigram in counts)
            base_score = base_score + log10(probability)
            for ngram in (
                ngram for ngram in longer_ngrams if context_totals[ngram[:-1]]
            ):
                backoff = (
                    discount * successor_counts[ngram[:-1]] / context_totals[ngram[:-1]]
                )
                probability *= (
                    quantise_probability(backoff) if len(ngram) > 2 else backoff
                )
                probability += quantise_probability(
                    (counts[ngram] - discount) / context_totals[ngram[:-1]]
                )
            score += log10(probability)
        return len(tokens) - 1, n_known, base_score, score

    scored_rows = [(doc_id, *score_tokens(tokenize(text))) for doc_id, text in docs]
    scored_rows.sort(key=lambda row: (row[0] is not None, row))
    return [
        (*row[:3], *(pytest.approx(value, rel=1e-9) for value in row[3:]))
        for row in scored_rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), max_size=300),
    st.lists(st.integers(0, 2**50)),
)
def test_elias_fano_indexing_and_search_match_sorted_list(gaps, probes):
    values = np.cumsum(np.array(gaps, np.int64)).tolist()
    encoded = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    search_keys = [*probes, *values, *(value + 1 for value in values)]
    positions, is_exact_match = encoded.successor(np.array(search_keys, np.int64))
    assert encoded[np.arange(len(encoded))].tolist() == values
    assert positions.tolist() == [bisect_left(values, value) for value in search_keys]
    assert is_exact_match.tolist() == [value in values for value in search_keys]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2**11, 10_000))
    assert 8 * EliasFano.encode(values).nbytes < (10 + 2.1) * len(values)


def test_quantisation_error_is_within_ten_percent():
    probabilities = np.logspace(-8, 0, 1_000)
    assert PROBABILITIES[quantise(probabilities)] == pytest.approx(
        probabilities, rel=0.1
    )


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(2, 10**6), (3, 2_000), (5, 9_000)]
)
def test_scores_match_reference_across_orders_and_shard_sizes(
    spark, many_tasks, tmp_path, order, shard_tokens
):
    rng = random.Random(order)
    random_docs = [
        (
            seed,
            " ".join(rng.choices(["The", "the", "of", f"w{seed}", "É", "é"], k=seed)),
        )
        for seed in range(90)
    ]
    train_docs = [*random_docs[::2], *EDGE_CASE_ROWS]
    docs = [
        *random_docs,
        *EDGE_CASE_ROWS,
        (100, apply_random_edits(prose(9008), 1, 9)),
        (101, "never seen before"),
    ]
    train_language_model(
        make_documents_df(spark, train_docs),
        str(tmp_path / "first"),
        order,
        shard_tokens=shard_tokens,
    )
    model = LanguageModel.load(str(Path(tmp_path, "first").rename(tmp_path / "moved")))
    assert (
        len(list(Path(model.folder, "trie").iterdir()))
        == model.shards
        == model.n_tokens // shard_tokens + 1
    )
    assert rows(
        score_documents(make_documents_df(spark, docs), model)
    ) == compute_reference_scores([text for _, text in train_docs], docs, order)


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    docs = rows(read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    scores_df = language_scores(spark, corpus_dir)
    train_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    assert rows(scores_df.drop("held_out", "train_tokens")) == compute_reference_scores(
        train_texts, docs
    )
    assert set(rows(scores_df, "train_tokens")) == {
        (sum(len(words_of(text)) + 1 for text in train_texts),)
    }
    [(n_held_out, gain_per_token)] = rows(
        scores_df.where("held_out"),
        "count(*)",
        "sum(score - base_score) / sum(n_tokens)",
    )
    assert n_held_out == len(docs) - len(train_texts)
    assert gain_per_token > 0.1


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert rows(
        score_documents(make_documents_df(spark, [(1, "two words")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(make_documents_df(spark, []), model).collect() == []
