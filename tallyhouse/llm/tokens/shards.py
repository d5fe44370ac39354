"""Write a corpus as binary shards, pre-shuffled into training order.

Tokenized documents, each followed by an end token, are concatenated in doc_id order into one stream, which is split
into fixed-length sequences. A keyed permutation assigns each sequence a slot (its position in training order), and
shard n stores the n-th range of slots at a fixed stride. A trainer reads the files sequentially and can resume at any
slot with one seek. The output bytes depend only on the corpus and the parameters, not on input partitioning.

    layout.json    the `ShardLayout`; written last as a commit marker, so a folder without it is incomplete
    shards/        000000.bin, 000001.bin, ...: little-endian token ids with no header
    sequences/     Parquet: slot, sequence (index in the stream), shard, byte_offset, n_tokens, sha256
    documents/     Parquet: doc_id, first_token (offset in the stream), n_tokens
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, inline, xxhash64

from tallyhouse.llm.support import shared_files
from tallyhouse.llm.support.arrays import (
    from_arrow_lists,
    to_arrow_binary,
    to_arrow_lists,
)
from tallyhouse.llm.support.execution import (
    BATCH_BYTES,
    iter_batch_slices,
    store,
    stored,
    sanitize_text,
)
from tallyhouse.llm.tokens.bpe import Vocabulary
from tallyhouse.llm.tokens.permutation import FeistelPermutation

SEQUENCE_SCHEMA = "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, sha256 string"


class ShardLayout(NamedTuple):
    """The metadata needed to locate a slot in the shards under `folder`."""

    folder: str
    key: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    end_id: int

    @classmethod
    def load(cls, folder: str) -> ShardLayout:
        """Load the layout of completed shards. `folder` overrides the saved path, so the shards can be moved."""
        return cls(
            **shared_files.read_json(f"{folder}/layout.json") | {"folder": folder}
        )

    @property
    def dtype(self) -> np.dtype:
        """The storage dtype of a token id."""
        return _select_token_dtype(self.end_id)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.dtype.itemsize

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def path(self, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/shards/{shard:06d}.bin"

    def read(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Read slots [start, stop) in batches, yielding (first slot, matrix of consecutive sequences) pairs."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, row = divmod(start, self.sequences_per_shard)
            shard_stop = min(stop, (shard + 1) * self.sequences_per_shard)
            with shared_files.open_file(self.path(shard)) as stream:
                stream.seek(row * self.stride)
                while start < shard_stop:
                    count = min(shard_stop - start, BATCH_BYTES // self.stride + 1)
                    yield start, np.frombuffer(
                        stream.read(count * self.stride), self.dtype
                    ).reshape(count, -1)
                    start += count


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 3,
) -> DataFrame:
    """Tokenize the full texts of `docs` (doc_id, text), write them as shards and return the `sequences` table.

    `folder` must be on shared storage and either empty or missing. `key` seeds the sequence order. The end token
    takes the first id after the vocabulary and also pads the stream's last sequence. Shards are written in `waves`
    consecutive ranges, so only one range is shuffled at a time.

    A null or empty text produces only an end token, and a long text spans as many sequences as needed. Rows are not
    deduplicated: null ids sort first, and rows with the same id are ordered by a hash of their text.
    Other columns are ignored. Empty input produces a layout with no shards.
    """
    shared_files.require_empty_folder(folder)
    spark = docs.sparkSession
    end_id = len(vocabulary.tokens)
    with stored(_build_token_blocks(docs, vocabulary, end_id)) as staged_blocks:
        # Collects only one row per upstream task, regardless of the number of documents.
        sizes = dict(sorted(staged_blocks.groupBy("slice").sum("n_tokens").collect()))
        starts = list(accumulate(sizes.values(), initial=0))
        slices = pa.table(
            {
                "slice": pa.array(sizes, pa.int64()),
                "slice_start": pa.array(starts[:-1], pa.int64()),
            }
        )
        blocks = staged_blocks.join(broadcast(spark.createDataFrame(slices)), "slice")
        blocks = blocks.withColumn("start", col("slice_start") + col("start"))

        layout = ShardLayout(
            folder, key, starts[-1], sequence_length, sequences_per_shard, end_id
        )
        wave_starts = sorted({layout.n_shards * wave // waves for wave in range(waves)})
        for start, stop in pairwise([*wave_starts, layout.n_shards]):
            store(
                _write_shard_range(blocks, layout, range(start, stop)),
                f"{folder}/sequences/{start:06d}",
            )
        doc_offsets = blocks.select("start", inline("documents"))
        store(
            doc_offsets.selectExpr(
                "doc_id", "start + offset AS first_token", "n_tokens"
            ),
            f"{folder}/documents",
        )
    shared_files.write_json(f"{folder}/layout.json", layout._asdict())
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(
        f"{folder}/sequences", recursiveFileLookup=True
    )


def read_sequences(spark: SparkSession, folder: str, start_slot: int = 0) -> DataFrame:
    """Read the `slot` and `token_ids` of each sequence in completed shards, beginning at `start_slot`."""
    layout = ShardLayout.load(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            shard_start = shard * layout.sequences_per_shard
            for slot, rows in layout.read(
                max(shard_start, start_slot), shard_start + layout.sequences_per_shard
            ):
                ids = to_arrow_lists(
                    rows.ravel().astype(np.int32),
                    np.arange(len(rows) + 1) * layout.sequence_length,
                )
                yield pa.record_batch(
                    {"slot": slot + np.arange(len(rows)), "token_ids": ids}
                )

    shards = spark.range(start_slot // layout.sequences_per_shard, layout.n_shards)
    return shards.mapInArrow(read_partition, "slot bigint, token_ids array<int>")


def _select_token_dtype(max_id: int) -> np.dtype:
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def _build_token_blocks(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Tokenize `docs` into blocks of the stream. Each partition is one `slice`, and `start` is relative to it."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            ids, offsets = from_arrow_lists(vocabulary.encode(rows["text"]))
            tokens = np.insert(
                ids.astype(_select_token_dtype(end_id)), offsets[1:], end_id
            )
            offsets += np.arange(len(offsets))
            doc_fields = [rows["doc_id"], offsets[:-1], np.diff(offsets)]
            documents = pa.StructArray.from_arrays(
                doc_fields, ["doc_id", "offset", "n_tokens"]
            )
            metadata = {
                "slice": [TaskContext.get().partitionId()],
                "start": [start],
                "n_tokens": [len(tokens)],
            }
            payload = {
                "tokens": [tokens.tobytes()],
                "documents": to_arrow_lists(documents, np.array([0, len(rows)])),
            }
            yield pa.record_batch(metadata | payload)
            start += len(tokens)

    sort_keys = col("doc_id"), xxhash64("text")
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    doc_type = f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, offset: bigint, n_tokens: bigint>"
    schema = f"slice bigint, start bigint, n_tokens bigint, tokens binary, documents array<{doc_type}>"
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, schema)
    )


def _write_shard_range(
    blocks: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Return the `sequences` rows for a range of shards. Evaluating them writes the shard files as a side effect."""

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            fragments = _split_block(layout, block["start"], block["tokens"])
            shard_ids = fragments["shard"].to_numpy()
            yield fragments.filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (fragment for batch in batches for fragment in batch.to_pylist())
        for shard, shard_fragments in groupby(fragments, itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(layout, shard, shard_fragments))
            )

    schema = "shard bigint, slot bigint, start bigint, tokens binary"
    fragments = blocks.select("start", "tokens").mapInArrow(split_blocks, schema)
    shards_per_task = (
        len(shards) // int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        + 1
    )
    partition_id = ((col("shard") - shards.start) / shards_per_task).cast("int")
    partitioned = fragments.repartitionById(
        max(-(-len(shards) // shards_per_task), 1), partition_id
    )
    return partitioned.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, SEQUENCE_SCHEMA
    )


def _split_block(layout: ShardLayout, start: int, tokens: bytes) -> pa.RecordBatch:
    """Split a block into fragments at sequence boundaries. The first and last sequences may span adjacent blocks."""
    stop = start + len(tokens) // layout.dtype.itemsize
    sequences = np.arange(
        start // layout.sequence_length, (stop - 1) // layout.sequence_length + 1
    )
    boundaries = np.append(np.maximum(sequences * layout.sequence_length, start), stop)
    slots = layout.order.forward(sequences)
    fragments = to_arrow_binary(
        np.frombuffer(tokens, np.uint8), (boundaries - start) * layout.dtype.itemsize
    )
    shard_ids = slots // layout.sequences_per_shard
    return pa.record_batch(
        {
            "shard": shard_ids,
            "slot": slots,
            "start": boundaries[:-1],
            "tokens": fragments,
        }
    )


def _write_shard(
    layout: ShardLayout, shard: int, fragments: Iterator[dict]
) -> Iterator[dict]:
    padding = np.full(layout.sequence_length, layout.end_id, layout.dtype).tobytes()
    with shared_files.create(layout.path(shard)) as stream:
        for slot, (first, *rest) in groupby(fragments, itemgetter("slot")):
            tokens = b"".join(fragment["tokens"] for fragment in (first, *rest))
            padded = tokens + padding[len(tokens) :]
            yield {
                "slot": slot,
                "sequence": first["start"] // layout.sequence_length,
                "shard": shard,
                "byte_offset": stream.tell(),
                "n_tokens": len(tokens) // layout.dtype.itemsize,
                "sha256": hashlib.sha256(padded).hexdigest(),
            }
            stream.write(padded)
