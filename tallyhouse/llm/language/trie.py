"""One shard of the n-gram trie (after Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets").

Level n stores the shard's n-grams in sorted order, so a context's successors form a contiguous range. Arrays per level:

    ranges   start offset of each context's range; monotonic, so Elias-Fano encoded
    words    each successor's id plus the last value of the previous range; also monotonic and Elias-Fano encoded
    shares   level 2 and up: the n-gram's discounted probability given its context, quantised to one byte
    backoffs level 2 and up, except the last: the backoff weight of the n-gram when used as a context

The smoothing is interpolated absolute discounting: P(w | h) = share(h w) + backoff(h) * P(w | h[1:]).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from tallyhouse.llm.language.elias_fano import EliasFano
from tallyhouse.llm.support.arrays import (
    dense_ranks,
    lengths_to_offsets,
    reduce_lists,
    run_start_mask,
    run_offsets,
)

# Code c represents 10 ** -((c / _SCALE) ** 2), a quantisation grid that is finest at high probabilities. The grid is
# fixed so that scores don't depend on how the trie is sharded.
_SCALE = 72
ONE, ZERO = 0, 255
PROBABILITIES = np.append(10.0 ** -((np.arange(ZERO) / _SCALE) ** 2), 0.0)

# Small enough for the working arrays to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 14


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each probability to the code of the nearest positive value in `PROBABILITIES`."""
    return np.minimum(
        np.rint(np.sqrt(-np.log10(probabilities)) * _SCALE), ZERO - 1
    ).astype(np.uint8)


def codes_per_window(order: int) -> int:
    """Return the number of `look_up` codes per window: a bigram share, plus a backoff and a share per higher order."""
    return 2 * order - 3


class WindowKeys:
    """Bit-packs each window's word ids into one integer in `keys`, preserving lexicographic order.

    If the next word would overflow the key, the packed prefix is first replaced by its dense rank.
    """

    def __init__(self, columns: Sequence[np.ndarray]) -> None:
        self.keys = np.zeros_like(columns[0])
        self._ranked = []
        self._widths = []
        for column in columns:
            width = int(column.max(initial=0)).bit_length()
            if int(self.keys.max(initial=0)).bit_length() + width > 63:
                ranks, first_indices = dense_ranks(self.keys)
                self.keys, self._ranked, self._widths = (
                    ranks,
                    self.columns(self.keys[first_indices]),
                    [],
                )
            self.keys <<= width
            self.keys |= column
            self._widths.append(width)

    def columns(self, keys: np.ndarray) -> list[np.ndarray]:
        """Unpack the given keys into one array of word ids per window position."""
        keys, words = keys.copy(), []
        for width in reversed(self._widths):
            words.insert(0, keys & ((1 << width) - 1))
            keys >>= width
        return [*(column[keys] for column in self._ranked), *words]


def build_shard(
    windows: np.ndarray, counts: np.ndarray, word_counts: np.ndarray, discount: float
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Build a shard and return its arrays, its first words, and their distinct successor counts within the shard.

    `windows` has one row of word ids per n-gram position. Duplicate n-grams are allowed and their partial `counts` are
    summed. `word_counts` holds corpus-wide counts of the first words, because their successors may span shards.
    """
    ranks, first_indices = dense_ranks(WindowKeys(windows).keys)
    counts = np.bincount(ranks, counts).astype(np.int64)
    arrays = {}
    is_new = np.zeros(len(first_indices), bool)
    context_offsets = np.array([0, len(first_indices)])
    context_counts = None
    for level, column in enumerate(windows, 1):
        words = column[first_indices]
        is_new |= run_start_mask(words)
        node_offsets = np.append(np.flatnonzero(is_new), len(first_indices))
        words = words[node_offsets[:-1]]
        starts = lengths_to_offsets(is_new)[context_offsets]
        successor_counts = np.diff(starts)
        bases = lengths_to_offsets(reduce_lists(words, starts, np.maximum) + 1)[:-1]
        arrays[f"ranges{level}"] = EliasFano.encode(starts)
        arrays[f"words{level}"] = EliasFano.encode(
            np.append(0, np.repeat(bases, successor_counts) + words + 1)
        )

        node_counts = (
            reduce_lists(counts, node_offsets)
            if level > 1
            else word_counts[first_indices[node_offsets[:-1]]]
        )
        if level == 1:
            first_words = words
        else:
            arrays[f"shares{level}"] = quantise(
                (node_counts - discount) / np.repeat(context_counts, successor_counts)
            )
        if level == 2:
            first_word_successor_counts = successor_counts
        elif level > 2:
            arrays[f"backoffs{level - 1}"] = quantise(
                discount * successor_counts / context_counts
            )
        context_offsets = node_offsets
        context_counts = node_counts
    return arrays, first_words, first_word_successor_counts


def look_up(arrays: Mapping[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Look up each window's codes in a shard. An unseen n-gram gets share `ZERO` and backoff `ONE`.

    Windows are deduplicated and sorted in trie order, so each level is read sequentially.
    """
    inverse_indices, first_indices = dense_ranks(WindowKeys(windows).keys)
    windows = windows[:, first_indices]
    order, num_windows = windows.shape
    codes = np.full((num_windows, codes_per_window(order)), ONE, np.uint8)
    codes[:, ::2] = ZERO
    levels = [
        (EliasFano(arrays[f"ranges{n}"]), EliasFano(arrays[f"words{n}"]))
        for n in range(1, order + 1)
    ]
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        active_indices = np.arange(start, min(start + _WINDOW_BATCH_SIZE, num_windows))
        nodes = np.zeros_like(active_indices)
        for level, column in enumerate(windows, 1):
            nodes = _find_child_nodes(*levels[level - 1], nodes, column[active_indices])
            found = np.flatnonzero(nodes >= 0)
            active_indices = active_indices[found]
            nodes = nodes[found]
            if level > 1:
                codes[active_indices, 2 * level - 4] = arrays[f"shares{level}"][nodes]
            if 1 < level < order:
                codes[active_indices, 2 * level - 3] = arrays[f"backoffs{level}"][nodes]
    return codes.take(inverse_indices, axis=0)


def _find_child_nodes(
    ranges: EliasFano, successors: EliasFano, contexts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return each (context, word) pair's child node, or -1. Input is sorted, so duplicates are searched only once."""
    is_new = run_start_mask(contexts) | run_start_mask(words)
    contexts, words = contexts[is_new], words[is_new]
    offsets = run_offsets(contexts)
    unique_contexts = contexts[offsets[:-1]]
    run_lengths = np.diff(offsets)
    positions, is_match = successors.successor(
        np.repeat(successors[ranges[unique_contexts]], run_lengths) + words + 1
    )
    nodes = (
        positions
        * (
            is_match
            & (positions <= np.repeat(ranges[unique_contexts + 1], run_lengths))
        )
        - 1
    )
    return nodes[np.cumsum(is_new) - 1]
