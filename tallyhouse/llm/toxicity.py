"""Toxicity scoring with a bag-of-subwords classifier (based on Joulin, Grave, Bojanowski and Mikolov, 2017).

A word vector is the mean of the embeddings of the hashed word and its character n-grams. A text vector is the mean of
its word vectors and feeds a linear softmax layer. The embeddings and the layer are trained jointly. Subwords help
detect misspelt or obfuscated insults, which are out of vocabulary but share many n-grams with known words.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tallyhouse.llm.support.arrays import (
    hash_to_bucket,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    reduce_lists,
    run_start_mask,
)
from tallyhouse.llm.support.execution import (
    column_to_numpy,
    map_text_batches,
    apply_corpus_settings,
    stored,
)
from tallyhouse.llm.support.samples import build_labelled_sample
from tallyhouse.llm.support.words import (
    hash_windows,
    hash_words,
    to_code_points,
    split_words,
)

NGRAM_LENGTHS = (3, 4, 5, 6)
PUNCTUATION = string.punctuation + "«»“”„‘’…–—¡¿"

# Number of zero vectors added to each text's mean, so that one spurious n-gram cannot dominate a very short text.
BLANK_WORDS = 20

# Pseudo-count that smooths each subword's fraction of toxic texts towards the overall base rate.
_PRIOR_TEXT_COUNT = 15
_WORD_BATCH_SIZE = 1 << 14


class ToxicityModel(NamedTuple):
    """Model parameters: one embedding per hash bucket, and the softmax weights and biases for (clean, toxic)."""

    embeddings: np.ndarray
    layer: np.ndarray
    biases: np.ndarray

    def margins(self) -> tuple[np.ndarray, float]:
        """Return the logit margin (toxic minus clean) of each bucket and of the bias. Averaging commutes with the
        linear layer, so these margins are sufficient to evaluate the two-class softmax.
        """
        return self.embeddings @ (self.layer[:, 1] - self.layer[:, 0]), float(
            self.biases[1] - self.biases[0]
        )


class SubwordBags:
    """Bag-of-subwords features: each text is a mean of words, and each distinct word is a mean of hash buckets.

    Words are lowercased and stripped of leading and trailing punctuation.
    """

    def __init__(self, texts: pa.Array, buckets: int) -> None:
        words = split_words(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), PUNCTUATION
        ).dictionary_encode()
        self._words = normalized.indices.to_numpy()[words.ids]
        self._offsets = words.offsets
        self._buckets = buckets
        self._n_distinct = len(normalized.dictionary)
        self._parts = [
            (
                batch := slice(start, start + _WORD_BATCH_SIZE),
                *_hash_subwords(normalized.dictionary[batch], buckets),
            )
            for start in range(0, self._n_distinct, _WORD_BATCH_SIZE)
        ]

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool per-bucket values into one value per text."""
        word_values = np.zeros(self._n_distinct)
        for batch, bucket_ids, offsets in self._parts:
            word_values[batch] = reduce_lists(
                bucket_values[bucket_ids], offsets
            ) / np.diff(offsets)
        return reduce_lists(word_values[self._words], self._offsets) / (
            np.diff(self._offsets) + BLANK_WORDS
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from texts to buckets. This is the transpose of `average`."""
        lengths = np.diff(self._offsets)
        word_values = np.bincount(
            self._words, np.repeat(text_values / (lengths + BLANK_WORDS), lengths)
        )
        return self._to_buckets(word_values, shared_out=True)

    def sightings(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each bucket's occurrences in the texts selected by `text_mask`, counting a word once per text."""
        pairs = np.sort(offsets_to_parent_indices(self._offsets) << 32 | self._words)
        pairs = pairs[run_start_mask(pairs) & text_mask[pairs >> 32]]
        return self._to_buckets(
            np.bincount(pairs & 0xFFFFFFFF, minlength=self._n_distinct),
            shared_out=False,
        )

    def _to_buckets(self, word_values: np.ndarray, shared_out: bool) -> np.ndarray:
        totals = np.zeros(self._buckets, np.float32)
        for batch, bucket_ids, offsets in self._parts:
            lengths = np.diff(offsets)
            contributions = (
                word_values[batch] / lengths if shared_out else word_values[batch]
            )
            np.add.at(
                totals, bucket_ids, np.repeat(contributions.astype(np.float32), lengths)
            )
        return totals


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows_per_class: int = 4_000,
    bytes_per_class: int = 6_000_000,
) -> ToxicityModel:
    """Train the model on `docs` (doc_id, text) and `labels` (doc_id and a 0/1 column named by `label`).

    Training runs on the driver, on a sample of whole texts capped at `rows_per_class` rows and `bytes_per_class` bytes
    per class. Identical texts are deduplicated. See `build_labelled_sample` for null and duplicate labels and ids.
    """
    sample = build_labelled_sample(docs, labels, label, rows_per_class).rows
    with stored(
        sample.groupBy("label", "text").agg(F.min("draw").alias("draw"))
    ) as deduplicated:
        sizes = deduplicated.select("label", "draw", octet_length("text").alias("size"))
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy("draw")
        )
        candidates = sizes.where(col("size") <= bytes_per_class).withColumn(
            "so_far", cumulative_bytes
        )
        selected = broadcast(candidates.where(col("so_far") <= bytes_per_class))
        examples = (
            deduplicated.join(selected, "draw", "left_semi").toArrow().sort_by("draw")
        )
    return fit_subwords(
        examples["text"].combine_chunks(), column_to_numpy(examples, "label") == 1
    )


def fit_subwords(
    texts: pa.Array,
    is_toxic: np.ndarray,
    buckets: int = 1 << 20,
    dimensions: int = 8,
    epochs: int = 40,
) -> ToxicityModel:
    """Minimise class-balanced cross-entropy with Adam. With no training examples, every score is 0.5.

    Only a few percent of words are insults, and there are far more subwords than examples. To avoid overfitting on
    uninformative subwords, each embedding's learning rate scales with its skew between the two classes.
    """
    bags = SubwordBags(texts, buckets)
    n_toxic = bags.sightings(is_toxic)
    n_clean = bags.sightings(~is_toxic)
    base_rate = n_toxic.sum() / max(n_toxic.sum() + n_clean.sum(), 1)
    skew = np.abs(n_toxic - base_rate * (n_toxic + n_clean)) / (
        n_toxic + n_clean + _PRIOR_TEXT_COUNT
    )
    active_buckets = np.flatnonzero(skew)
    lr_scale = (skew[active_buckets, None] / skew.max()) ** 2.5

    layer = (
        np.random.default_rng(0)
        .normal(0, 1 / dimensions, (dimensions, 2))
        .astype(np.float32)
    )
    embeddings = np.zeros((len(active_buckets), dimensions), np.float32)
    biases = np.zeros(2)
    optimisers = (
        _Adam(embeddings, 10 * lr_scale, decay=0.02),
        _Adam(layer, 0.25 / dimensions),
        _Adam(biases, 0.15),
    )
    sample_weights = 0.5 / np.bincount(is_toxic)[is_toxic.astype(int)]
    margins = np.zeros(buckets, np.float32)
    class_signs = np.array([-1, 1], np.float32)
    for _ in range(epochs):
        margin_weights = layer @ class_signs
        margins[active_buckets] = embeddings @ margin_weights
        errors = sample_weights * (
            _predict_toxic_probability(bags, margins, biases @ class_signs) - is_toxic
        )
        bucket_gradients = bags.spread(errors)[active_buckets]
        gradients = np.outer(bucket_gradients, margin_weights), np.outer(
            bucket_gradients @ embeddings, class_signs
        )
        for optimiser, gradient in zip(
            optimisers, (*gradients, errors.sum() * class_signs)
        ):
            optimiser.step(gradient)

    embedding_table = np.zeros((buckets, dimensions), np.float32)
    embedding_table[active_buckets] = embeddings
    return ToxicityModel(embedding_table, layer, biases)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add or replace the column `name` with the probability that each row's full `text` is toxic.

    Rows are scored independently and without a shuffle, so identical texts get the same score. Only one margin per
    bucket is sent to tasks. A null or empty text maps to the zero vector, so its score depends only on the biases.
    """
    margins, bias = model.margins()

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _predict_toxic_probability(SubwordBags(texts, len(margins)), margins, bias)
        )

    return apply_corpus_settings(docs).withColumn(
        name, map_text_batches(score_batch, "double", "text")
    )


class _Adam:
    """In-place Adam optimiser, with low betas (0.8, 0.9) suited to a small number of full-batch steps."""

    def __init__(
        self, values: np.ndarray, rate: float | np.ndarray, decay: float = 0.0
    ) -> None:
        self._values = values
        self._rate = rate
        self._decay = decay
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += 0.1 * (gradient**2 - self._square)
        bias_correction = (1 - 0.9**self._steps) ** 0.5 / (1 - 0.8**self._steps)
        self._values *= 1 - self._decay
        self._values -= (
            self._rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-12)
        )


def _predict_toxic_probability(
    bags: SubwordBags, margins: np.ndarray, bias: float
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((bags.average(margins) + bias) / 2)


def _hash_subwords(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its n-grams (with boundary markers). Return the bucket ids and per-word offsets."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    )
    char_hashes = mix64(code_points.astype(np.uint64))
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    bucket_ids = np.full((len(code_points), len(NGRAM_LENGTHS) + 1), -1, np.int32)
    bucket_ids[offsets[:-1], -1] = hash_to_bucket(hash_words(words), buckets)
    for column, length in enumerate(NGRAM_LENGTHS):
        starts = np.flatnonzero(remaining_chars >= length)
        bucket_ids[starts, column] = hash_to_bucket(
            hash_windows(char_hashes, length)[starts], buckets
        )
    valid_mask = bucket_ids.ravel() >= 0
    return bucket_ids.ravel()[valid_mask], lengths_to_offsets(
        reduce_lists(valid_mask, offsets * bucket_ids.shape[1])
    )
