"""The unigram level: the id and count of every training word, hash-partitioned so no task loads the full vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.language.blocks import Block, encode_block, count_block_words
from tallyhouse.llm.language.routing import (
    dispatch_requests,
    reduce_by_target,
    combine_with_responses,
)
from tallyhouse.llm.support.arrays import hash_to_bucket, sort_with_indices
from tallyhouse.llm.support.execution import releasing_shuffles, store, stored
from tallyhouse.llm.support.parcels import (
    PARCEL_SCHEMA,
    address,
    pack,
    unpack_columns,
    unpack_records,
)
from tallyhouse.llm.support.shared_files import read_arrays, write_arrays

_HASH_DTYPE = np.dtype("<u8")
_WORD_COUNT_DTYPE = np.dtype([("hash", _HASH_DTYPE), ("uses", "<u4")])


class Lexicon(NamedTuple):
    """A vocabulary keyed by 64-bit hash. Each bucket ranks its words by count from 1, and id = rank * buckets + bucket.

    This gives frequent words small ids without a global sort. Id 0 is reserved for out-of-vocabulary words.
    """

    folder: str
    buckets: int

    def words_file(self, bucket: int) -> str:
        """Return the path of the file holding a bucket's sorted `hashes` and their `ranks` and `counts`."""
        return f"{self.folder}/words/{bucket:07d}.arrow"

    def successors_file(self, bucket: int) -> str:
        """Return the path of the file holding the number of distinct `successors` for each rank in a bucket."""
        return f"{self.folder}/successors/{bucket:07d}.arrow"

    def entries(
        self, bucket: int, hashes: np.ndarray, with_successors: bool
    ) -> np.ndarray:
        """Look up words in one bucket and return rows of ids, counts and successor counts, all 0 for unknown words."""
        words = read_arrays(self.words_file(bucket))
        positions = np.searchsorted(words["hashes"], hashes)
        matched = np.flatnonzero(positions < len(words["hashes"]))
        matched = matched[words["hashes"][positions[matched]] == hashes[matched]]
        ranks = words["ranks"][positions[matched]]
        entries = np.zeros((3, len(hashes)), np.int64)
        entries[0, matched], entries[1, matched] = (
            ranks * self.buckets + bucket,
            words["counts"][positions[matched]],
        )
        if with_successors:
            entries[2, matched] = read_arrays(self.successors_file(bucket))[
                "successors"
            ][ranks]
        return entries


def write_word_counts(lexicon: Lexicon, tokenized_df: DataFrame) -> int:
    """Aggregate word counts from tokenized blocks, write them to the lexicon and return the vocabulary size."""

    def emit_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in (
            count_block_words(block) for batch in batches for block in batch.to_pylist()
        ):
            yield address(
                hash_to_bucket(hashes, lexicon.buckets),
                np.rec.fromarrays([hashes, counts], dtype=_WORD_COUNT_DTYPE),
            )

    def write_bucket(bucket: int, parcels: pa.ChunkedArray) -> pa.Table:
        partial_counts, _ = unpack_records(parcels, _WORD_COUNT_DTYPE)
        hashes, inverse = np.unique(partial_counts["hash"], return_inverse=True)
        counts = np.bincount(inverse, partial_counts["uses"]).astype(np.int64)
        ranks = np.empty(len(hashes), np.int64)
        ranks[sort_with_indices(counts.max(initial=0) - counts)[1]] = (
            np.arange(len(hashes)) + 1
        )
        write_arrays(
            lexicon.words_file(bucket),
            {"hashes": hashes, "ranks": ranks, "counts": counts},
        )
        return pa.table({"n_words": [len(hashes)]})

    partial_counts_df = tokenized_df.select("tokens", "hashes", "numbers").mapInArrow(
        emit_word_counts, PARCEL_SCHEMA
    )
    return _sum_counts(
        reduce_by_target(
            partial_counts_df, lexicon.buckets, write_bucket, "n_words bigint"
        )
    )


def write_successor_counts(lexicon: Lexicon, parcels_df: DataFrame) -> int:
    """Sum and write each bucket's (rank, successors) parcels, and return the number of distinct bigrams."""

    def write_bucket(bucket: int, parcels: pa.ChunkedArray) -> pa.Table:
        (ranks, successors), _ = unpack_columns(parcels, 2)
        write_arrays(
            lexicon.successors_file(bucket),
            {"successors": np.bincount(ranks, successors).astype(np.int64)},
        )
        return pa.table({"n_bigrams": [successors.sum()]})

    return _sum_counts(
        reduce_by_target(parcels_df, lexicon.buckets, write_bucket, "n_bigrams bigint")
    )


def assign_word_ids(
    lexicon: Lexicon, tokenized_df: DataFrame, folder: str, with_successors: bool
) -> DataFrame:
    """Look up word ids for tokenized blocks and write the result to `folder` as block, doc_ids and a packed `Block`."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            hashes = np.frombuffer(block["hashes"], _HASH_DTYPE)
            yield address(
                hash_to_bucket(hashes, lexicon.buckets), hashes, block["block"]
            )

    def look_up_words(bucket: int, parcels: pa.Array) -> pa.Array:
        hashes, offsets = unpack_records(parcels, _HASH_DTYPE)
        return pack(list(lexicon.entries(bucket, hashes, with_successors)), offsets)

    def encode_row(row: pa.Table, responses: pa.ChunkedArray) -> pa.Table:
        block = encode_block(
            row.drop_columns("doc_ids").to_pylist()[0], unpack_columns(responses, 3)[0]
        )
        return pa.table(
            {"block": row["block"], "doc_ids": row["doc_ids"], **block.pack()}
        )

    schema = tokenized_df.select("block", "doc_ids").schema.toNullable()
    for name in Block._fields:
        schema = schema.add(name, "binary")
    with stored(
        dispatch_requests(
            tokenized_df.select("block", "hashes").mapInArrow(
                emit_requests, PARCEL_SCHEMA
            ),
            look_up_words,
        )
    ) as responses_df:
        return store(
            combine_with_responses(
                tokenized_df.drop("hashes"), responses_df, encode_row, schema
            ),
            folder,
        )


def _sum_counts(counts_df: DataFrame) -> int:
    with releasing_shuffles(counts_df.sparkSession):
        return counts_df.agg(F.sum(counts_df.columns[0])).collect()[0][0]
