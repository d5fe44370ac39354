"""Group documents into blocks of about a million tokens, the unit for counting and looking up words and n-grams.

Words and n-grams are deduplicated within each block, so even the most frequent ones do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.llm.support.arrays import (
    dense_ranks,
    lengths_to_offsets,
    sort_with_indices,
    to_arrow_lists,
)
from tallyhouse.llm.support.execution import iter_batch_slices, sanitize_text
from tallyhouse.llm.support.words import hash_words, split_words

BLOCK_BYTES = 7 << 20

# Ends every text and serves as the context for its first word. It cannot collide with a real word.
END_TOKEN = ""


class Block(NamedTuple):
    """The `tokens` of texts with the given `lengths`, encoded as indices into a block-local vocabulary.

    The vocabulary is sorted by the words' model `ids`, with their training `counts` and number of distinct `successors`.
    """

    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    successors: np.ndarray

    @classmethod
    def unpack(cls, row: pa.RecordBatch | pa.Table) -> Block:
        """Deserialize a block from a single row produced by `pack`."""
        return cls(*(_unpack_byte_planes(row[name][0].as_py()) for name in cls._fields))

    def pack(self) -> dict[str, list[bytes]]:
        """Serialize the block as the binary columns of a single row."""
        return {
            name: [_pack_byte_planes(values)] for name, values in self._asdict().items()
        }

    def windows(self, order: int) -> list[np.ndarray]:
        """Return `order` columns per token: the previous token, itself and the next ones, clamped to its text's end."""
        ends = np.repeat(lengths_to_offsets(self.lengths)[1:] - 1, self.lengths)
        next_tokens = (
            self.tokens[np.minimum(np.arange(len(ends)) + offset, ends)]
            for offset in range(1, order - 1)
        )
        return [np.roll(self.tokens, 1), self.tokens, *next_tokens]


def tokenize_into_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into blocks without model ids. `numbers` maps the sorted word `hashes` to codes in `tokens`."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            buffer.append(rows)
            if sum(rows.nbytes for rows in buffer) >= BLOCK_BYTES:
                yield _tokenize_block(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _tokenize_block(pa.concat_batches(buffer))

    schema = f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, n_tokens bigint, n_words bigint"
    schema += ", lengths binary, tokens binary, hashes binary, numbers binary"
    blocks_df = docs.select("doc_id", sanitize_text("text").alias("text")).mapInArrow(
        build_blocks, schema
    )
    return blocks_df.withColumn("block", monotonically_increasing_id())


def count_block_words(raw_block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a tokenized block's word hashes and the number of occurrences of each."""
    counts = np.bincount(_unpack_byte_planes(raw_block["tokens"]))
    return (
        np.frombuffer(raw_block["hashes"], np.uint64),
        counts[_unpack_byte_planes(raw_block["numbers"])],
    )


def encode_block(raw_block: dict, entries: np.ndarray) -> Block:
    """Build a `Block` from a tokenized block and its words' (id, count, successors) entries, given in `hashes` order."""
    positions, first_indices = dense_ranks(entries[0])
    code_map = np.empty_like(positions)
    code_map[_unpack_byte_planes(raw_block["numbers"])] = positions
    return Block(
        _unpack_byte_planes(raw_block["lengths"]),
        code_map[_unpack_byte_planes(raw_block["tokens"])],
        *entries[:, first_indices],
    )


def _tokenize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(rows["text"]))
    tokens = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    hashes = np.append(hash_words(words.vocabulary), hash_words(pa.array([END_TOKEN])))
    # Give frequent words the smallest codes, which take the fewest bytes.
    codes = np.empty(len(hashes), np.int64)
    codes[sort_with_indices(len(tokens) - np.bincount(tokens))[1]] = np.arange(
        len(hashes)
    )
    hash_order = np.argsort(hashes)
    return pa.record_batch(
        {
            "doc_ids": to_arrow_lists(rows["doc_id"], np.array([0, len(rows)])),
            "n_tokens": [len(tokens)],
            "n_words": [len(hashes)],
            "lengths": [_pack_byte_planes(words.counts + 1)],
            "tokens": [_pack_byte_planes(codes[tokens])],
            "hashes": [hashes[hash_order].tobytes()],
            "numbers": [_pack_byte_planes(codes[hash_order])],
        }
    )


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, low byte first. Planes compress far better than whole integers."""
    width = int(values.max()).bit_length() // 8 + 1
    planes = b"".join(
        (values >> 8 * plane).astype(np.uint8).tobytes() for plane in range(width)
    )
    return bytes([width]) + zstandard.compress(planes, 1)


def _unpack_byte_planes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros(planes.shape[1], np.int64)
    for plane in planes[::-1]:
        values <<= 8
        values |= plane
    return values
