"""Tests for the keyed Feistel permutation and lossless write/read round trips of token shards."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm import __main__ as command_line
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.tokens.bpe import Vocabulary
from tallyhouse.llm.tokens.permutation import FeistelPermutation
from tallyhouse.llm.tokens.shards import ShardLayout, read_sequences, write_shards
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose

DOCS = [*((seed, prose(seed, 5 * seed)) for seed in range(30)), *EDGE_CASE_ROWS]
SMALL_SHARD_OPTIONS = {"sequence_length": 97, "sequences_per_shard": 150}


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    """Write `DOCS` to shards and return the layout and the sequence table rows, ordered by slot."""
    output_dir = str(tmp_path_factory.mktemp("shards"))
    sequences_df = write_shards(
        make_documents_df(spark, DOCS),
        output_dir,
        vocabulary,
        "first",
        **SMALL_SHARD_OPTIONS,
    )
    return ShardLayout.load(output_dir), sequences_df.orderBy("slot").collect()


def slots_from(layout, start_slot=0):
    return np.concatenate([sequences for _, sequences in layout.read(start_slot)])


def read_token_stream(layout):
    return slots_from(layout)[
        layout.order.forward(np.arange(layout.n_sequences))
    ].ravel()


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    positions = permutation.forward(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    positions_a, positions_b = (
        FeistelPermutation(10**12, key).forward(np.arange(10_000)) for key in "ab"
    )
    assert not (positions_a == positions_b).any()
    assert abs(np.corrcoef(positions_a[1:], positions_a[:-1])[0, 1]) < 0.05
    with pytest.raises(ValueError, match="Only numbers"):
        FeistelPermutation(5, "a").forward(np.array([5]))


def test_documents_round_trip_in_id_order(spark, written, library_encoding):
    layout, _ = written
    token_stream = read_token_stream(layout).tolist()
    doc_spans = (
        spark.read.parquet(f"{layout.folder}/documents")
        .orderBy("first_token")
        .collect()
    )
    doc_tokens = [token_stream[start : start + count] for _, start, count in doc_spans]
    decoded_docs = Counter(
        (row.doc_id, library_encoding.decode(token_ids[:-1]))
        for row, token_ids in zip(doc_spans, doc_tokens)
    )
    assert decoded_docs == Counter((doc_id, text or "") for doc_id, text in DOCS)
    assert [row.doc_id for row in doc_spans] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in DOCS if doc_id is not None),
    ]
    assert sum(doc_tokens, []) == token_stream[: layout.n_tokens]
    assert {token_ids[-1] for token_ids in doc_tokens} | set(
        token_stream[layout.n_tokens :]
    ) == {layout.end_id}


def test_sequence_table_has_fixed_stride_offsets_and_valid_checksums(written):
    layout, sequence_rows = written
    assert layout.n_shards > 3
    assert [row.slot for row in sequence_rows] == list(range(layout.n_sequences))
    assert [row.sequence for row in sequence_rows] == layout.order.backward(
        np.arange(layout.n_sequences)
    ).tolist()
    assert sum(row.n_tokens for row in sequence_rows) == layout.n_tokens
    for row in sequence_rows:
        assert (row.shard, row.byte_offset) == (
            row.slot // 150,
            row.slot % 150 * 97 * 2,
        )
        sequence_bytes = Path(layout.path(row.shard)).read_bytes()[
            row.byte_offset : row.byte_offset + layout.stride
        ]
        assert hashlib.sha256(sequence_bytes).hexdigest() == row.sha256


@pytest.mark.parametrize("start", [1, 150, 437])
def test_reading_resumes_at_any_slot(spark, written, start):
    layout, _ = written
    expected = slots_from(layout)[start:].tolist()
    assert slots_from(layout, start).tolist() == expected
    assert rows(read_sequences(spark, layout.folder, start)) == list(
        enumerate(expected, start)
    )


def test_output_is_independent_of_partitioning_and_wave_count(
    spark, many_tasks, vocabulary, written, tmp_path
):
    write_shards(
        make_documents_df(spark, DOCS[::-1], partitions=5),
        str(tmp_path),
        vocabulary,
        "first",
        waves=1,
        **SMALL_SHARD_OPTIONS,
    )
    assert (
        slots_from(ShardLayout.load(str(tmp_path))).tolist()
        == slots_from(written[0]).tolist()
    )


def test_rejects_overwriting_existing_shards(spark, vocabulary, written):
    with pytest.raises(FileExistsError):
        write_shards(
            make_documents_df(spark, DOCS), written[0].folder, vocabulary, "second"
        )


def test_large_vocabulary_uses_four_bytes_per_token(spark, tmp_path):
    large_vocabulary = Vocabulary.of(
        {bytes([value]): value for value in range(256)} | {b"ab": 70_000}
    )
    write_shards(
        make_documents_df(spark, [(1, "abc")]),
        str(tmp_path),
        large_vocabulary,
        "key",
        sequence_length=4,
    )
    assert slots_from(ShardLayout.load(str(tmp_path))).tolist() == [
        [70_000, ord("c"), 70_001, 70_001]
    ]


def test_empty_corpus_produces_no_shards(spark, vocabulary, tmp_path):
    assert (
        write_shards(
            make_documents_df(spark, []), str(tmp_path), vocabulary, "key"
        ).collect()
        == []
    )
    assert read_sequences(spark, str(tmp_path)).collect() == []


def test_cli_writes_entire_sample_corpus(
    spark, sample_dir, library_encoding, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["training_shards", "--corpus", sample_dir, "--output", str(tmp_path)]
    )
    layout = ShardLayout.load(str(tmp_path))
    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [
        token
        for _, text in docs
        for token in (*library_encoding.encode_ordinary(text), layout.end_id)
    ]
    assert read_token_stream(layout)[: layout.n_tokens].tolist() == expected
