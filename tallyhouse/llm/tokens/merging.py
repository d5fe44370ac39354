"""Vectorised byte-pair merging over batches of pre-tokenized pieces.

Pieces are bucketed by length into the rows of a padded matrix. In each iteration, every row merges its leftmost
lowest-rank pair and shifts the remaining tokens left, shrinking the matrix by one column. Finished rows are removed.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.support.arrays import GOLDEN_RATIO_64, concat_ranges

# Sentinel for positions that hold no token, and for the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max

# A matrix needs one pass per merge, so its cost is quadratic in width. Longer pieces use a heap, with the same result.
BUCKET_WIDTHS = (2, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256)

_EMPTY_SLOT = np.iinfo(np.uint64).max


class PairTable(NamedTuple):
    """An open-addressing hash table from a pair of adjacent token ids to the merged id, which is also its rank."""

    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> PairTable:
        """Build the table from every possible split of a token into two vocabulary tokens."""
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        capacity = 4 << len(merges).bit_length()
        table = cls(
            np.full(capacity, _EMPTY_SLOT, np.uint64),
            np.full(capacity, NO_TOKEN, np.int32),
        )
        for key, rank in merges.items():
            slot = table._slot(key)
            table.keys[slot], table.merged[slot] = key, rank
        return table

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `NO_TOKEN` for pairs that cannot be merged."""
        query_keys = (left.astype(np.uint64) << 32 | right.astype(np.uint64)).ravel()
        slots = (query_keys * GOLDEN_RATIO_64 >> self._shift).astype(np.int64)
        slot_keys = self.keys[slots]
        probing = np.flatnonzero((slot_keys != query_keys) & (slot_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            slot_keys = self.keys[slots[probing]]
            probing = probing[
                (slot_keys != query_keys[probing]) & (slot_keys != _EMPTY_SLOT)
            ]
        return self.merged[slots].reshape(left.shape)

    def rank(self, left: int, right: int) -> int:
        """Return the rank of one pair, or `NO_TOKEN` if it cannot be merged."""
        return self.merged.item(self._slot(left << 32 | right))

    @property
    def _shift(self) -> int:
        return 65 - len(self.keys).bit_length()

    def _slot(self, key: int) -> int:
        slot = (key * int(GOLDEN_RATIO_64) & _EMPTY_SLOT) >> self._shift
        while self.keys.item(slot) not in (key, _EMPTY_SLOT):
            slot = (slot + 1) % len(self.keys)
        return slot


def merge_pieces(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pairs: PairTable
) -> None:
    """Apply BPE merges in place to the given spans of `ids`, filling vacated positions with `NO_TOKEN`."""
    buckets = np.searchsorted(BUCKET_WIDTHS, lengths)
    for bucket, width in enumerate(BUCKET_WIDTHS):
        in_bucket = buckets == bucket
        positions = concat_ranges(starts[in_bucket], lengths[in_bucket])
        token_mask = np.arange(width) < lengths[in_bucket, None]
        # Pad one column on each side so that every merged pair has two neighbours.
        matrix = np.full((len(token_mask), width + 2), NO_TOKEN, np.int32)
        matrix[:, 1:-1][token_mask] = ids[positions]
        ids[positions] = _merge_rows(matrix, pairs)[:, 1:-1][token_mask]
    oversized = buckets == len(BUCKET_WIDTHS)
    for start, length in zip(starts[oversized], lengths[oversized]):
        ids[start : start + length] = _merge_by_heap(
            ids[start : start + length].tolist(), pairs
        )


def _merge_rows(ids: np.ndarray, pairs: PairTable) -> np.ndarray:
    result = np.full_like(ids, NO_TOKEN)
    out_rows = np.arange(len(ids))
    ranks = pairs.ranks(ids[:, :-1], ids[:, 1:])
    while len(ids):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(ids)), pos]
        active = merged != NO_TOKEN
        result[out_rows[~active], : ids.shape[1]] = ids[~active]
        ids = ids[active]
        ranks = ranks[active]
        out_rows = out_rows[active]
        pos = pos[active]
        merged = merged[active]

        unshifted = np.arange(ids.shape[1] - 1) <= pos[:, None]
        ids = np.where(unshifted, ids[:, :-1], ids[:, 1:])
        ranks = np.where(unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(ids))
        ids[rows, pos] = merged
        ranks[rows, pos - 1] = pairs.ranks(ids[rows, pos - 1], merged)
        ranks[rows, pos] = pairs.ranks(merged, ids[rows, pos + 1])
    return result


def _merge_by_heap(piece: list[int], pairs: PairTable) -> list[int]:
    ids = [NO_TOKEN, *piece, NO_TOKEN]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    ranks = pairs.ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
    heap = [rank * len(ids) + pos for pos, rank in enumerate(ranks) if rank != NO_TOKEN]
    heapq.heapify(heap)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), len(ids))
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        ids[pos], ids[right], ranks[right] = rank, NO_TOKEN, NO_TOKEN
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            ranks[left] = pairs.rank(ids[left], ids[next_pos[left]])
            if ranks[left] != NO_TOKEN:
                heapq.heappush(heap, ranks[left] * len(ids) + left)
    return ids[1:-1]
