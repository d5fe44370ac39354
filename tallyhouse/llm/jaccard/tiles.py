"""Set similarity join within one tile, using both skipping techniques from "Leveraging Set Relations in Exact Set
Similarity Join" (Wang, Qin, Lin, Zhang and Chang, 2017).

Index-level skipping: each shingle's posting list is split into blocks of equal-sized sets, ordered by the shingle's
position in the set. A probe skips whole blocks by size and stops at a block's first entry to fail the position filter.

Answer-level skipping: once a set's overlaps are known, those of a highly similar set are derived from the few shingles
in which the two differ, so the second set never probes the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.support.arrays import (
    from_arrow_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    run_start_mask,
    run_offsets,
    sort_with_indices,
)
from tallyhouse.llm.support.execution import column_to_numpy

LINK_SCHEMA = "set_id bigint, root bigint, n_links bigint"

Overlaps = tuple[int, np.ndarray, np.ndarray]


class ShingleSets(NamedTuple):
    """Each set's shared shingles, dictionary-encoded and rarest first. `sizes` also counts unshared shingles."""

    shingles: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def of(self, set_idx: int) -> slice:
        """Return the slice of `shingles` that belongs to a set."""
        return slice(self.offsets[set_idx], self.offsets[set_idx + 1])

    def gather(self, set_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingles of the given sets and their offsets."""
        lengths = self.offsets[set_indices + 1] - self.offsets[set_indices]
        return self.shingles[
            concat_ranges(self.offsets[set_indices], lengths)
        ], lengths_to_offsets(lengths)

    def similar(
        self, set_idx: int, candidates: np.ndarray, overlaps: np.ndarray, percent: float
    ) -> np.ndarray:
        """Return a mask of the candidates whose Jaccard similarity with a set is at least `percent`."""
        return 100 * overlaps >= percent * (
            self.sizes[set_idx] + self.sizes[candidates] - overlaps
        )


class Postings:
    """An inverted index from keys to the ids that contain them."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray) -> None:
        self._keys, order = sort_with_indices(keys)
        self._members = ids[order]

    def holders(self, keys: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of `keys`. An id appears once per matching key."""
        starts = np.searchsorted(self._keys, keys)
        return self._members[
            concat_ranges(starts, np.searchsorted(self._keys, keys, "right") - starts)
        ]


class BlockIndex:
    """An inverted index over set prefixes.

    For each entry, `_reach` is the maximum size of a set that could still meet the threshold if this were the first
    common shingle. It decreases with position, so the entries that pass the position filter come first in a block.
    """

    def __init__(self, sets: ShingleSets, percent: int) -> None:
        self._sets, self._percent = sets, percent
        self._held = np.zeros(len(sets.shingles), bool)
        set_indices = offsets_to_parent_indices(sets.offsets)
        sizes = sets.sizes[set_indices]
        suffix_lengths = sets.offsets[set_indices + 1] - np.arange(len(set_indices))
        self._reach = suffix_lengths * (100 + percent) // percent - sizes
        self._in_prefix = 100 * suffix_lengths >= percent * sizes
        self._span = int(sets.sizes.max()) * 100 // percent + 1

        entries = np.flatnonzero(self._in_prefix)
        block_keys = sets.shingles[entries] * self._span + sizes[entries]
        order = np.lexsort((-self._reach[entries], block_keys))
        self._block_offsets = run_offsets(block_keys[order])
        self._block_keys = block_keys[order][self._block_offsets[:-1]]
        self._entry_keys = (
            offsets_to_parent_indices(self._block_offsets) * self._span
            - self._reach[entries[order]]
        )
        self._members = set_indices[entries[order]]

    def candidates(self, set_idx: int) -> np.ndarray:
        """Return the sets that share a prefix shingle with the given set and pass the size and position filters."""
        probe_slice = self._sets.of(set_idx)
        size = self._sets.sizes[set_idx]
        prefix_mask = self._in_prefix[probe_slice]
        base_keys = self._sets.shingles[probe_slice][prefix_mask] * self._span
        first_blocks = np.searchsorted(
            self._block_keys, base_keys + (size * self._percent + 99) // 100
        )
        stop_blocks = np.searchsorted(
            self._block_keys, base_keys + self._reach[probe_slice][prefix_mask], "right"
        )
        blocks = concat_ranges(first_blocks, np.maximum(stop_blocks - first_blocks, 0))
        starts = self._block_offsets[blocks]
        ends = np.searchsorted(self._entry_keys, blocks * self._span - size, "right")
        matches = np.sort(self._members[concat_ranges(starts, ends - starts)])
        return matches[run_start_mask(matches)]

    def overlaps(self, set_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size between a set and each candidate."""
        probe_shingles = self._sets.shingles[self._sets.of(set_idx)]
        shingles, offsets = self._sets.gather(candidates)
        self._held[probe_shingles] = True
        is_shared = self._held[shingles]
        self._held[probe_shingles] = False
        return reduce_lists(is_shared, offsets)


def find_overlaps(
    sets: ShingleSets, is_probe: np.ndarray, percent: int
) -> Iterator[Overlaps]:
    """Yield (set index, candidates, overlaps) for each probe set. The candidates cover all pairs meeting the threshold.

    A pair of two probe sets is only guaranteed to appear under the one that is yielded first.
    """
    index = BlockIndex(sets, percent)
    pending = is_probe.copy()
    all_indices = np.arange(len(is_probe))
    for set_idx in np.flatnonzero(is_probe):
        if not pending[set_idx]:
            continue
        pending[set_idx] = False
        candidates = index.candidates(set_idx)
        candidates = candidates[pending[candidates] | ~is_probe[candidates]]
        overlaps = index.overlaps(set_idx, candidates)
        yield set_idx, candidates, overlaps

        derivable = candidates[
            pending[candidates]
            & sets.similar(set_idx, candidates, overlaps, 100 - percent / 2)
        ]
        if len(derivable) * len(candidates) > len(all_indices):
            pending[derivable] = False
            overlaps = index.overlaps(set_idx, all_indices)
            # Jaccard distance obeys the triangle inequality, so no set farther from this one can match a derivable set.
            neighbors = all_indices[
                sets.similar(set_idx, all_indices, overlaps, percent / 2)
            ]
            yield from _derive_overlaps_from_pivot(
                sets, set_idx, neighbors, overlaps[neighbors], derivable
            )


def _derive_overlaps_from_pivot(
    sets: ShingleSets,
    pivot: int,
    neighbors: np.ndarray,
    pivot_overlaps: np.ndarray,
    derivable: np.ndarray,
) -> Iterator[Overlaps]:
    """Derive each `derivable` set's overlaps with `neighbors` from the pivot's overlaps with them.

    Subtract one for each pivot shingle that the set lacks, then add one for each difference from the pivot (a missing
    or extra shingle) that the set and the neighbor have in common.
    """
    pivot_shingles = np.sort(sets.shingles[sets.of(pivot)])
    shingles, offsets = sets.gather(neighbors)
    rows = offsets_to_parent_indices(offsets)
    positions = np.searchsorted(pivot_shingles, shingles) % len(pivot_shingles)
    in_pivot = pivot_shingles[positions] == shingles
    is_missing = np.ones((len(neighbors), len(pivot_shingles)), bool)
    is_missing[rows[in_pivot], positions[in_pivot]] = False
    missing_rows, missing_positions = np.nonzero(is_missing)
    differences = np.concatenate(
        [pivot_shingles[missing_positions], shingles[~in_pivot]]
    )
    rows = np.concatenate([missing_rows, rows[~in_pivot]])
    by_shingle = Postings(differences, rows)
    by_row = Postings(rows, differences)
    for set_idx, row in zip(derivable, np.searchsorted(neighbors, derivable)):
        n_shared_diffs = np.bincount(
            by_shingle.holders(by_row.holders(np.array([row]))),
            minlength=len(neighbors),
        )
        yield set_idx, neighbors, pivot_overlaps - (
            len(pivot_shingles) - pivot_overlaps[row]
        ) + n_shared_diffs


def join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the linked document count and connected component `root` for each set with a match in this tile.

    A tile holds either one chunk of sets, which is self-joined, or a `low` and a `high` chunk, which are joined with
    each other. Pairs that share a `settled` value are handled elsewhere and skipped. Pairs are never shuffled.
    """
    tile = tile.sort_by(
        [("typicality", "descending"), ("set_id", "ascending")]
    ).combine_chunks()
    shingle_lists = tile["shingles"].chunk(0)
    shingles = (
        shingle_lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    sets = ShingleSets(
        shingles, from_arrow_lists(shingle_lists)[1], column_to_numpy(tile, "size")
    )
    settled_keys, settled_offsets = from_arrow_lists(tile["settled"].chunk(0))
    settled_index = Postings(settled_keys, offsets_to_parent_indices(settled_offsets))
    chunks = column_to_numpy(tile, "chunk")
    copies = column_to_numpy(tile, "copies")
    set_ids = column_to_numpy(tile, "set_id")

    is_eligible = chunks == column_to_numpy(tile, "high")
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for set_idx, candidates, overlaps in find_overlaps(
        sets, chunks == column_to_numpy(tile, "low"), percent
    ):
        is_eligible[set_idx] = False
        matches = candidates[
            is_eligible[candidates]
            & sets.similar(set_idx, candidates, overlaps, percent)
        ]
        probe_settled_keys = settled_keys[
            settled_offsets[set_idx] : settled_offsets[set_idx + 1]
        ]
        if len(matches) and len(probe_settled_keys):
            matches = matches[
                ~_membership_mask(settled_index.holders(probe_settled_keys), len(tile))[
                    matches
                ]
            ]
        n_links[set_idx] += copies[matches].sum()
        n_links[matches] += copies[set_idx]
        if (roots[matches] != roots[set_idx]).any():
            roots[_membership_mask(roots[matches], len(tile))[roots]] = roots[set_idx]
    return pa.table(
        {"set_id": set_ids, "root": set_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


def _membership_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask
