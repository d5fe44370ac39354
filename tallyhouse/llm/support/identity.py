"""Join per-document results back to their documents, even when ids are duplicated or null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tallyhouse.llm.support.execution import apply_corpus_settings, sanitize_text

DOC_KEY = ["doc_id", "text_hash"]

# Session setting and default for the maximum number of keys `join_by_key` broadcasts. A key takes about 100 bytes.
BROADCAST_SETTING = "spark.tallyhouse.llm.broadcastKeys"
MAX_BROADCAST_KEYS = 1_000_000


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return each document's `DOC_KEY`, full `text` and original `row`, nested in a struct to avoid name collisions."""
    df = apply_corpus_settings(docs).select(
        "doc_id", sanitize_text("text").alias("text"), struct("*").alias("row")
    )
    return df.withColumn("text_hash", xxhash64("text"))


def join_by_key(
    keyed_docs: DataFrame, results: DataFrame, max_results: int, how: str = "inner"
) -> DataFrame:
    """Join the output of `with_doc_key` on `DOC_KEY` to `results`, which has at most `max_results` rows.

    Small results are broadcast to avoid shuffling the text. Otherwise the join shuffles, and Spark splits skewed keys.
    """
    if max_results <= int(
        keyed_docs.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_KEYS))
    ):
        results = broadcast(results)
    results = results.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        col("text_hash") == col("found_hash")
    )
    return keyed_docs.join(results, join_condition, how).drop("found_id", "found_hash")
