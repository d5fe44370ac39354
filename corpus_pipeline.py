"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes the session, the previous stage's output, and the corpus directory, which holds other tables such as
`benchmark`. Every stage except the last preserves its input columns. The first stage drops documents that are too short
to evaluate, including null and empty texts, and the second removes duplicate rows. Extra columns pass through
unchanged, and empty input produces empty output.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard.join import keep_one_per_class
from tallyhouse.llm.quality.rules import filter_by_policy
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.secret_samples import generate_labelled_strings
from tallyhouse.llm.secrets import redact_secrets, train_randomness_model
from tallyhouse.llm.support.execution import store, stored
from tallyhouse.llm.tokens.bpe import encode, load_vocabulary
from tallyhouse.store.files import CommitLog


class StageResult(NamedTuple):
    """Output directory and document count of a completed stage."""

    name: str
    folder: str
    n_docs: int


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return keep_one_per_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` if the column exists."""
    redacted_df = redact_secrets(
        docs, train_randomness_model(generate_labelled_strings(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return doc_id, token_ids and n_tokens."""
    encoded_df = encode(docs.select("doc_id", "text"), load_vocabulary())
    return encoded_df.select(
        "doc_id", "token_ids", size("token_ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`.

    Each stage's output is materialized in the shared directory and deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            with stack.pop_all():
                docs = stack.enter_context(stored(stage(spark, docs, sf_dir)))
        return store(final_stage(spark, docs, sf_dir))


def write_stages(spark: SparkSession, sf_dir: str, folder: str) -> list[StageResult]:
    """Like `run`, but keep each stage's output in the shared `folder` and resume after the last completed stage.

    Each stage attempt writes to its own directory, so partial output from a failed run is never read. The corpus must
    not change between attempts. Raises ValueError if `folder` was initialized for a different corpus or stage list.
    """
    commit_log = CommitLog(spark, folder)
    job = {"corpus": sf_dir, "stages": [name for name, _ in STAGES]}
    progress = commit_log.latest() or {"job": job, "results": []}
    if progress["job"] != job:
        raise ValueError(f"{folder} was begun for {progress['job']}")
    results = [StageResult(*result) for result in progress["results"]]
    for name, stage in STAGES[len(results) :]:
        docs = (
            spark.read.parquet(results[-1].folder)
            if results
            else read_table(spark, sf_dir, "documents")
        )
        attempt_dir = f"{folder}/{name}-{uuid.uuid4().hex}"
        results.append(
            StageResult(
                name,
                attempt_dir,
                store(stage(spark, docs, sf_dir), attempt_dir).count(),
            )
        )
        commit_log.append(len(results), {"job": job, "results": results})
    return results
