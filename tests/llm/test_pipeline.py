"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

import corpus_pipeline
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    prose,
)

# Dummy password used only for testing.
TEXT_WITH_SECRET = f"{prose(5)} password = hunter22 {prose(6)}"


def write_corpus(spark, corpus_dir, docs):
    make_documents_df(spark, docs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.save(f"{corpus_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, prose(100, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.save(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_applies_all_stages_and_retains_clean_documents(
    spark, tmp_path, library_encoding
):
    docs = [
        (1, prose(1).upper()),
        (2, prose(1)),
        (3, apply_random_edits(prose(1), 0, 1)),
        (4, f"{prose(4)} {prose(100, 20)}"),
        (5, TEXT_WITH_SECRET),
    ]
    tokenized_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [*docs, *EDGE_CASE_ROWS])
    )
    assert {
        (doc_id, library_encoding.decode(token_ids))
        for doc_id, token_ids, _ in rows(tokenized_df)
    } == {
        (2, prose(1)),
        (5, TEXT_WITH_SECRET.replace("hunter22", "[REDACTED]")),
        *(row for row in EDGE_CASE_ROWS if len(row[1] or "") > 100),
    }
    assert tokenized_df.where("n_tokens = size(token_ids)").count() == 7


def test_redaction_preserves_schema_and_updates_n_chars(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [(1, TEXT_WITH_SECRET), (2, None)])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    redacted_df = corpus_pipeline.redact(spark, docs_df, corpus_dir)
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows(redacted_df, "n_chars") == [(None,), (len(TEXT_WITH_SECRET) + 2,)]


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, library_encoding
):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, prose(1)), (2, "too short"), (3, None)]
    )
    output_dir = f"{tmp_path}/output"
    first_stage = Mock(wraps=corpus_pipeline.filter_quality)
    second_stage = Mock(wraps=corpus_pipeline.tokenize)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    second_stage.side_effect = OSError("The cluster is gone")
    with pytest.raises(OSError, match="is gone"):
        corpus_pipeline.write_stages(spark, corpus_dir, output_dir)

    second_stage.side_effect = None
    results = corpus_pipeline.write_stages(spark, corpus_dir, output_dir)
    assert [(result.name, result.n_docs) for result in results] == [
        ("first", 1),
        ("second", 1),
    ]
    assert rows(spark.read.parquet(results[-1].folder), "token_ids") == [
        (library_encoding.encode(prose(1)),)
    ]
    assert corpus_pipeline.write_stages(spark, corpus_dir, output_dir) == results
    assert (first_stage.call_count, second_stage.call_count) == (1, 2)
    with pytest.raises(ValueError, match="was begun for"):
        corpus_pipeline.write_stages(spark, f"{tmp_path}/another", output_dir)
