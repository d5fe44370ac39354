"""Pack many small entries into a few binary rows to reduce shuffle overhead.

Spark's per-row overhead far exceeds the few bytes of a shingle or an n-gram. Each batch therefore emits one parcel per
target partition: a binary value that concatenates the entries for that partition. Packing and unpacking are vectorised
across parcels, so with more targets than entries in a batch the cost only rises to that of one row per entry.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tallyhouse.llm.support.arrays import (
    from_bytes,
    lengths_to_offsets,
    run_offsets,
    to_arrow_binary,
)

PARCEL_SCHEMA = "target int, origin bigint, parcel binary"

# Varints are encoded and decoded in chunks of this size to keep the working arrays in the CPU cache.
_CHUNK_SIZE = 1 << 16


def address(
    targets: np.ndarray, entries: np.ndarray | Sequence[np.ndarray], origin: int = 0
) -> pa.RecordBatch:
    """Build one `PARCEL_SCHEMA` row per run of equal `targets`, containing the corresponding entries."""
    offsets = run_offsets(targets)
    run_targets = targets[offsets[:-1]].astype(np.int32)
    origins = np.full(len(run_targets), origin)
    return pa.record_batch(
        {"target": run_targets, "origin": origins, "parcel": pack(entries, offsets)}
    )


def group_by_target(parcels: DataFrame, n_targets: int) -> GroupedData:
    """Group parcels by target, with one partition per target regardless of the session's settings."""
    return parcels.repartitionById(n_targets, "target").groupBy("target")


def pack(
    entries: np.ndarray | Sequence[np.ndarray], offsets: np.ndarray
) -> pa.BinaryArray:
    """Serialise entries into parcels split at `offsets`: an array as raw bytes, integer columns as rows of varints."""
    if isinstance(entries, np.ndarray):
        entry_size = entries.itemsize * int(np.prod(entries.shape[1:]))
        return to_arrow_binary(entries.ravel().view(np.uint8), offsets * entry_size)
    data, row_sizes = _encode_varints(entries)
    return to_arrow_binary(data, lengths_to_offsets(row_sizes)[offsets])


def unpack_records(
    parcels: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise parcels packed from an array, returning the entries and each parcel's offset into them."""
    data, offsets = from_bytes(_combine_chunks(parcels))
    return data.view(dtype), offsets // dtype.itemsize


def unpack_columns(
    parcels: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise varint-encoded parcels, returning the columns and each parcel's row offset."""
    data, offsets = from_bytes(_combine_chunks(parcels))
    ends = np.flatnonzero(data < 128)
    return (
        _decode_varints(data, ends).reshape(-1, n_columns).T,
        np.searchsorted(ends, offsets) // n_columns,
    )


def _encode_varints(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers row by row as base-128 varints, returning the bytes and each row's byte length."""
    chunks = [np.zeros(0, np.uint8)]
    row_sizes = [np.zeros(0, np.int64)]
    for start in range(0, len(columns[0]), _CHUNK_SIZE):
        values = np.column_stack(
            [column[start : start + _CHUNK_SIZE] for column in columns]
        ).ravel()
        sizes = np.ones(len(values), np.uint8)
        for bits in range(7, int(values.max()).bit_length(), 7):
            sizes += values >= 1 << bits
        offsets = lengths_to_offsets(sizes)
        data = np.empty(offsets[-1], np.uint8)
        positions = offsets[:-1]
        while len(values):
            data[positions] = values.astype(np.uint8) | 128
            continued = np.flatnonzero(values >= 128)
            values = values[continued] >> 7
            positions = positions[continued] + 1
        data[offsets[1:] - 1] &= 127
        chunks.append(data)
        row_sizes.append(np.diff(offsets[:: len(columns)]))
    return np.concatenate(chunks), np.concatenate(row_sizes)


def _decode_varints(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Decode varints by reading backwards from their terminal bytes at `ends`.

    The first varint needs no bounds check: index -1 wraps to the end of `data`, which is also a terminal byte.
    """
    values = data[ends].astype(np.int64)
    for start in range(0, len(ends), _CHUNK_SIZE):
        positions = ends[start : start + _CHUNK_SIZE] - 1
        pending = np.arange(start, start + len(positions))
        while len(continued := np.flatnonzero(data[positions] >= 128)):
            pending = pending[continued]
            positions = positions[continued]
            values[pending] = values[pending] << 7 | data[positions] & 127
            positions -= 1
    return values


def _combine_chunks(parcels: pa.Array | pa.ChunkedArray) -> pa.Array:
    return parcels.combine_chunks() if isinstance(parcels, pa.ChunkedArray) else parcels
