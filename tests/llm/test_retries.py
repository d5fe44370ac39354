"""Tests that jobs whose tasks write files directly are idempotent under task retries.

The shared SparkSession allows only one attempt per task, so these jobs run in a separate process and session.
"""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tallyhouse.llm.language.model import score_documents, train_language_model
from tallyhouse.llm.support import shared_files
from tallyhouse.llm.tokens.bpe import load_vocabulary
from tallyhouse.llm.tokens.shards import write_shards
from tallyhouse.runtime import build_session
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="module")
def own_process():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


def token_shards(docs, folder):
    sequence_rows = rows(
        write_shards(
            docs,
            folder,
            load_vocabulary(),
            "key",
            512,
            sequences_per_shard=100,
            waves=1,
        )
    )
    return sequence_rows, {
        path.name: path.read_bytes() for path in Path(folder).glob("shards/*.bin")
    }


def language_scores(docs, folder):
    model = train_language_model(docs, folder, shard_tokens=20_000)
    return rows(score_documents(docs, model), "doc_id", "n_known", "round(score, 6)")


def inject_two_failures(create_file):
    """Wrap `create_file` so a task's first attempt fails before the file is committed and its second just after."""

    def create_with_failures(uri):
        attempt = (
            task_context.attemptNumber()
            if (task_context := TaskContext.get())
            else None
        )
        with create_file(uri) as stream:
            yield stream
            if attempt == 0:
                raise OSError("Lost while writing")
        if attempt == 1:
            raise OSError("Lost after writing")

    return contextmanager(create_with_failures)


def run_undisturbed_and_with_failures(job, folder):
    spark = build_session(
        "local[3,3]",
        {"spark.sql.shuffle.partitions": "3", "spark.ui.showConsoleProgress": "false"},
    )
    spark.sparkContext.setLogLevel("OFF")
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    baseline_result = job(docs_df, f"{folder}/undisturbed")
    with patch.object(shared_files, "create", inject_two_failures(shared_files.create)):
        return baseline_result, job(docs_df, f"{folder}/retried")


@pytest.mark.parametrize("job", [token_shards, language_scores])
def test_writes_are_idempotent_under_task_retries(own_process, tmp_path, job):
    baseline_result, retried_result = own_process.submit(
        run_undisturbed_and_with_failures, job, tmp_path
    ).result()
    assert retried_result == baseline_result
    orphaned_temp_files = [
        path for path in (tmp_path / "retried").rglob(".*") if path.suffix != ".crc"
    ]
    assert len(orphaned_temp_files) > 1
