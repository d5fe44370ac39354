"""Build shingle sets and count the shingles that each set shares with the rest of the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.support.arrays import (
    dense_ranks,
    hash_to_bucket,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    run_start_mask,
    sort_with_indices,
    to_arrow_lists,
)
from tallyhouse.llm.support.execution import (
    iter_batch_slices,
    column_to_numpy,
    map_text_batches,
)
from tallyhouse.llm.support.parcels import (
    PARCEL_SCHEMA,
    address,
    group_by_target,
    unpack_records,
)
from tallyhouse.llm.support.words import hash_windows, hash_words, split_words

SHINGLES_PER_BUCKET = 1_500_000

_OCCURRENCE_DTYPE = np.dtype([("key", "<u4"), ("set_id", "<i8")])
_SHARED_COUNT_DTYPE = np.dtype([("set_id", "<i8"), ("n_shared", "<i8")])
_KNOWN_SHARED, _SEVERAL_SETS = 0, -1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, along with per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a blank text yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], words.counts)] = hash_words(
        words.vocabulary
    )[words.ids]
    counts = np.maximum(np.diff(padded_offsets) - width + 1, 0)
    shingles = hash_windows(hashes, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(
        reduce_lists(distinct_mask, offsets)
    )


def shingle_list(width: int) -> Column:
    """Return the shingle set of the `text` column as an array of hashes."""

    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        return to_arrow_lists(shingles.view(np.int64), offsets)

    return map_text_batches(to_shingle_lists, "array<bigint>", "text")


def shingle_summary(width: int) -> Column:
    """Return the `size` of the `text` column's shingle set and a 128-bit `fingerprint` that matches for equal sets."""

    def summarize(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(fingerprints)], ["size", "fingerprint"]
        )

    return map_text_batches(summarize, "size bigint, fingerprint binary", "text")


def count_shared_shingles(
    texts_df: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `n_shared`, an upper bound on shared shingles, for each row of `texts_df` (set_id, text) that may have any.

    This is the only step that shuffles every shingle, so records are kept small: a hash's upper half selects a bucket
    of bounded size and its lower half is the key within it. Collisions only raise the counts, so the bound still holds.
    """
    n_buckets = total_shingles // SHINGLES_PER_BUCKET + 1

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            rows = rows.take(dense_ranks(column_to_numpy(rows, "set_id"))[1])
            shingles, offsets = shingle_sets(rows["text"], width)
            yield _bucket_occurrences(
                shingles,
                np.repeat(column_to_numpy(rows, "set_id"), np.diff(offsets)),
                n_buckets,
            )

    def count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        occurrences, _ = unpack_records(bucket["parcel"], _OCCURRENCE_DTYPE)
        keys, order = sort_with_indices(occurrences["key"])
        set_ids = occurrences["set_id"][
            order[_duplicate_mask(keys) | (keys == _KNOWN_SHARED)]
        ]
        set_ids, counts = np.unique(
            set_ids[set_ids != _SEVERAL_SETS], return_counts=True
        )
        targets, order = sort_with_indices(set_ids % n_buckets)
        return pa.table(
            address(
                targets,
                np.rec.fromarrays(
                    [set_ids[order], counts[order]], dtype=_SHARED_COUNT_DTYPE
                ),
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        partial_counts, _ = unpack_records(bucket["parcel"], _SHARED_COUNT_DTYPE)
        ranks, first_indices = dense_ranks(partial_counts["set_id"])
        totals = np.bincount(ranks, partial_counts["n_shared"]).astype(np.int64)
        return pa.table(
            {"set_id": partial_counts["set_id"][first_indices], "n_shared": totals}
        )

    # An occurrence's target bucket depends on its batch, so a retried task must produce the same batches.
    occurrences_df = texts_df.sortWithinPartitions("set_id").mapInArrow(
        emit_occurrences, PARCEL_SCHEMA
    )
    counts_df = group_by_target(occurrences_df, n_buckets).applyInArrow(
        count_shared_in_bucket, PARCEL_SCHEMA
    )
    return group_by_target(counts_df, n_buckets).applyInArrow(
        sum_partial_counts, "set_id bigint, n_shared bigint"
    )


def _bucket_occurrences(
    shingles: np.ndarray, set_ids: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Route each shingle to its hash bucket, deduplicating within the batch to avoid skew.

    Each set that contains a duplicated shingle instead emits `_KNOWN_SHARED` to a bucket chosen by its set id.
    """
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]
    is_first = run_start_mask(shingles)
    is_duplicate = _duplicate_mask(shingles)
    sharing_ids = np.sort(set_ids[is_duplicate])
    targets, order = sort_with_indices(
        np.concatenate(
            [hash_to_bucket(shingles[is_first], n_buckets), sharing_ids % n_buckets]
        )
    )
    keys = np.concatenate(
        [
            shingles[is_first].astype(np.uint32),
            np.full(len(sharing_ids), _KNOWN_SHARED, np.uint32),
        ]
    )
    output_set_ids = np.concatenate(
        [np.where(is_duplicate, _SEVERAL_SETS, set_ids)[is_first], sharing_ids]
    )
    return address(
        targets,
        np.rec.fromarrays(
            [keys[order], output_set_ids[order]], dtype=_OCCURRENCE_DTYPE
        ),
    )


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))
