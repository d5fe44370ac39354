"""Document quality classifier: an additive model over text metric ratios, trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.quality.additive import AdditiveModel, fit_additive
from tallyhouse.llm.quality.measurements import compute_text_metrics
from tallyhouse.llm.support.arrays import to_arrow_lists
from tallyhouse.llm.support.execution import (
    column_to_numpy,
    map_text_batches,
    apply_corpus_settings,
)
from tallyhouse.llm.support.samples import build_labelled_sample

# Maps each feature to (numerator metric, optional denominator metric). Scores depend only on the text.
FEATURES = {
    "words": ("n_words", None),
    "longest_word": ("longest_word", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "stops": ("n_stops", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "letter_words": ("n_letter_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "stutter_words": ("n_stutter_words", "n_words"),
    "top_word": ("top_word_count", "n_words"),
    "letters": ("n_letters", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "vowels": ("n_vowels", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "broken_chars": ("n_broken_chars", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "short_lines": ("n_short_lines", "n_lines"),
    "bullet_lines": ("n_bullet_lines", "n_lines"),
    "ellipsis_lines": ("n_ellipsis_lines", "n_lines"),
    "ended_lines": ("n_ended_lines", "n_lines"),
}


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rows_per_class: int = 15_000,
) -> AdditiveModel:
    """Train the classifier on `docs` (doc_id, text) and `labels` (doc_id and the 0/1 column `label_col`).

    Samples at most `rows_per_class` documents per class and reweights them to the original class distribution.
    Only their features are collected to the driver. See `build_labelled_sample` for how null and duplicate labels
    and ids are handled. With no training examples, the model scores every document 0.5.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return to_arrow_lists(
            features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    sample = build_labelled_sample(docs, labels, label_col, rows_per_class)
    features_df = sample.rows.select(
        map_text_batches(extract_feature_vectors, "array<double>", "text").alias(
            "features"
        ),
        "label",
        "draw",
    )
    examples = features_df.toArrow().sort_by("draw")
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = column_to_numpy(examples, "label")
    class_priors = sample.class_sizes / max(sample.class_sizes.sum(), 1)
    class_weights = (
        class_priors * len(targets) / np.maximum(np.bincount(targets, minlength=2), 1)
    )
    return fit_additive(feature_matrix, targets, class_weights[targets])


def score_quality(
    docs: DataFrame, model: AdditiveModel, name: str = "score"
) -> DataFrame:
    """Add or replace column `name` with the probability that each row's full `text` has label 1.

    Rows are scored independently and without a shuffle, so identical texts get identical scores. Null text is
    treated as empty.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(features(texts)))

    return apply_corpus_settings(docs).withColumn(
        name, map_text_batches(score_batch, "double", "text")
    )


def features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    metrics = compute_text_metrics(texts)
    columns = [
        metrics[numerator] / (np.maximum(metrics[denominator], 1) if denominator else 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(columns)
