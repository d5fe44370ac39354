"""Queries that run each corpus operator with its production parameters on the full tables of a corpus directory.

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html) as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import secrets
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.jaccard.join import cluster_near_duplicates
from tallyhouse.llm.language.model import score_documents, train_language_model
from tallyhouse.llm.pages.extraction import extract_main_text, train_extractor
from tallyhouse.llm.pages.layouts import generate_synthetic_pages
from tallyhouse.llm.quality import rules
from tallyhouse.llm.quality.classifier import score_quality, train_quality_classifier
from tallyhouse.llm.secret_samples import generate_labelled_strings
from tallyhouse.llm.tokens import bpe
from tallyhouse.llm.tokens.shards import write_shards
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.runtime import new_scratch_path, spread

FOLDS = 5
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spread(spark.read.parquet(f"{corpus_dir}/{name}.parquet"))


def in_fold(fold: int) -> Column:
    """Return whether doc_id hashes to `fold`, one of `FOLDS` deterministic folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def jaccard_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, 75% Jaccard threshold)."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for quality. Fold 0 is excluded from training and flagged as `held_out`."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    return _apply_threshold(
        score_quality(docs, train_quality_classifier(docs, labels.where(~in_fold(0)))),
        QUALITY_THRESHOLD,
    )


def training_shards(
    spark: SparkSession,
    corpus_dir: str,
    folder: str | None = None,
    key: str = "epoch-0",
) -> DataFrame:
    """Write all documents as shuffled token shards and list their sequences. `folder` defaults to a scratch path."""
    docs = read_table(spark, corpus_dir, "documents")
    return write_shards(
        docs, folder or new_scratch_path(spark, "shards"), bpe.load_vocabulary(), key
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on synthetic pages."""
    extracted_df = extract_main_text(
        read_table(spark, corpus_dir, "pages"),
        train_extractor(generate_synthetic_pages(spark)),
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def language_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a trigram model. Fold 1 is excluded from training and flagged as `held_out`."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_language_model(docs.where(~in_fold(1)))
    return score_documents(docs, model).select(
        *("doc_id", in_fold(1).alias("held_out"), "n_tokens", "n_known"),
        *(
            lit(model.n_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary()
    encoded_df = bpe.encode(read_table(spark, corpus_dir, "documents"), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as full-match spans, with counts and a digest of the pattern-based findings."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, corpus_dir, "documents")
    kinds = [pattern.kind for pattern in secrets.PATTERNS]
    return secrets.scan_secrets(
        docs,
        secrets.train_randomness_model(generate_labelled_strings(docs)),
        whole_matches=True,
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy and whether it passes the prose policy."""
    metrics_df = rules.apply_policy(
        rules.write_quality_metrics(read_table(spark, corpus_dir, "documents"))
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~rules.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with word substitutions."""
    return flag_contaminated(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity. Fold 0 is excluded from training and flagged as `held_out`."""
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels")
    return _apply_threshold(
        score_toxicity(docs, train_toxicity_model(docs, labels.where(~in_fold(0)))),
        TOXICITY_THRESHOLD,
    )


def _apply_threshold(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", in_fold(0).alias("held_out"), "score", predicted.alias("predicted")
    )
