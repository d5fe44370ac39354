"""Tests for array helpers, column packing, shared file I/O and labelled sampling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.support import shared_files
from tallyhouse.llm.support.arrays import (
    dense_ranks,
    lengths_to_offsets,
    reduce_lists,
    sort_with_indices,
)
from tallyhouse.llm.support.execution import BATCH_BYTES, iter_batch_slices
from tallyhouse.llm.support.parcels import address, unpack_columns
from tallyhouse.llm.support.samples import build_labelled_sample
from tallyhouse.llm.support.words import split_words
from tests.compare import rows
from tests.llm.corpus import make_documents_df, words_of

NUMBERS = st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1), max_size=40)


@settings(deadline=None)
@given(NUMBERS)
def test_sort_is_stable_and_ranks_are_dense_for_any_key_width(values):
    keys = np.array(values, np.int64)
    assert sort_with_indices(keys)[1].tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    assert dense_ranks(keys)[0].tolist() == [
        sorted(set(values)).index(value) for value in values
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-9, 9), max_size=3)))
def test_empty_lists_sum_to_zero_at_any_position(lists):
    flat_values = np.array([value for values in lists for value in values], np.int64)
    assert reduce_lists(
        flat_values, lengths_to_offsets(np.array(list(map(len, lists)), int))
    ).tolist() == list(map(sum, lists))


@settings(deadline=None)
@given(NUMBERS)
def test_packed_columns_round_trip(values):
    first_column = np.array(values, np.int64)
    targets = np.arange(len(values)) // 3
    columns, offsets = unpack_columns(
        address(targets, [first_column, first_column // 129])["parcel"], 2
    )
    assert columns.tolist() == [values, [value // 129 for value in values]]
    assert offsets.tolist() == [*range(0, len(values), 3), len(values)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x1c\x85\u00a0é")))
def test_splits_words_on_ascii_whitespace_only(texts):
    word_ids, offsets, vocabulary = split_words(pa.array(texts, pa.string()))
    actual = [
        vocabulary.take(word_ids[start:end]).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == list(map(words_of, texts))


def test_batches_cover_all_rows_and_split_after_oversized_text():
    texts = pa.array(["a", "b" * 2 * BATCH_BYTES, None, "c"])
    assert [(batch.start, batch.stop) for batch in iter_batch_slices(texts)] == [
        (0, 2),
        (2, 4),
    ]


def test_failed_write_does_not_commit_file(tmp_path):
    with pytest.raises(ZeroDivisionError), shared_files.create(
        f"file:{tmp_path}/shard.bin"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not (tmp_path / "shard.bin").exists()


def test_stored_arrays_are_memory_mapped_without_copying(tmp_path):
    shared_files.write_arrays(f"{tmp_path}/level", {"values": np.arange(100_000)})
    allocated_before = pa.total_allocated_bytes()
    values = shared_files.read_arrays(f"{tmp_path}/level")["values"]
    assert values[-1] == 99_999
    assert not values.flags.owndata
    assert pa.total_allocated_bytes() - allocated_before < values.nbytes / 100


def test_labelled_sample_is_capped_per_class_and_deterministic(spark):
    docs = [(doc_id, f"text {doc_id}") for doc_id in range(200)] + [
        (0, "text 0 again")
    ] * 50
    labels = [(doc_id, int(doc_id < 5)) for doc_id in range(200)] + [
        (0, 0),
        (None, 1),
        (7, None),
        (8, 3),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, good int")
    first_sample, second_sample = (
        build_labelled_sample(
            make_documents_df(spark, docs, n_partitions), labels, "good", 20
        )
        for n_partitions in (1, 4)
    )
    assert first_sample.class_sizes.tolist() == [195, 5]
    assert rows(first_sample.rows.groupBy("label").count()) == [(0, 20), (1, 5)]
    assert rows(first_sample.rows) == rows(second_sample.rows)
