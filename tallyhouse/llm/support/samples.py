"""Bounded, deterministic samples of labelled documents for training the classifiers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tallyhouse.llm.support.execution import apply_corpus_settings, sanitize_text

_HASH_RANGE = 1 << 62


class LabelledSample(NamedTuple):
    """Sampled `rows` (text, label, draw) and the class sizes before sampling. Lower `draw` values are sampled first."""

    rows: DataFrame
    class_sizes: np.ndarray


def sample_by_hash(
    df: DataFrame, key: Column, total_rows: int, limit: int
) -> DataFrame:
    """Sample up to `limit` rows with the lowest hash of `key`, adding that hash as the `draw` column.

    A hash threshold pre-filters the rows to about twice the limit, which bounds the input to the final sort.
    """
    fraction = min(2 * limit / max(total_rows, 1), 1.0)
    hashed = df.withColumn("draw", pmod(xxhash64(key), lit(_HASH_RANGE)))
    return (
        hashed.where(col("draw") < int(fraction * _HASH_RANGE))
        .orderBy("draw")
        .limit(limit)
    )


def build_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int
) -> LabelledSample:
    """Build a stratified sample with the texts of up to `rows_per_class` doc_ids for each of the labels 0 and 1.

    Other labels and null ids are ignored. Conflicting labels resolve to 1, and duplicate doc_ids to the
    lexicographically greatest text. Only the sampled ids are broadcast, so unsampled texts are never shuffled.
    """
    valid = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .dropna()
    )
    deduped = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = dict(deduped.groupBy("label").count().collect())
    negatives, positives = (
        sample_by_hash(
            deduped.where(col("label") == label),
            col("doc_id"),
            counts.get(label, 0),
            rows_per_class,
        )
        for label in (0, 1)
    )
    texts = apply_corpus_settings(docs).select(
        "doc_id", sanitize_text("text").alias("text")
    )
    matched = texts.join(broadcast(negatives.unionByName(positives)), "doc_id")
    sample = matched.groupBy("doc_id", "label", "draw").agg(F.max("text").alias("text"))
    return LabelledSample(
        sample.select("text", "label", "draw"),
        np.array([counts.get(0, 0), counts.get(1, 0)]),
    )
