"""Elias-Fano encoding: sorted integers in about 2 + log2(mean gap) bits each, read and searched without decompression.

The low bits of each value are stored at a fixed width. The high bits are stored in unary: the i-th value sets bit
(value >> width) + i. Selecting the i-th one bit therefore recovers a value, and selecting the h-th zero bit locates
the end of the values with high part h.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.support.arrays import lengths_to_offsets, offsets_to_parent_indices

# Usable bits in a byte-aligned 64-bit read, since a field can start up to 7 bits into its first byte.
_BITS_PER_READ = 57
_SAMPLE_INTERVAL = 16

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)

# Lookup table of bit positions for each byte value, with the set bits listed first.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


class EliasFano:
    """A view over a possibly memory-mapped array of 64-bit words, laid out as count, width, low bits, high bits."""

    def __init__(self, words: np.ndarray) -> None:
        self._count, self._width = map(int, words[:2])
        low, high = np.split(words[2:], [_count_low_words(self._count, self._width)])
        self._low_at_byte = _unaligned_word_view(low)
        self._high_at_byte = _unaligned_word_view(high)
        self._ones = _SelectIndex(high, 1)
        self._zeros = _SelectIndex(high, 0)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode non-negative, non-decreasing values as an array of 64-bit words."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = min(
            max((max_value // max(count, 1)).bit_length() - 1, 0), _BITS_PER_READ
        )
        low = np.zeros(_count_low_words(count, width), np.uint64)
        low_bits = (values & ((1 << width) - 1)).view(np.uint64)
        bit_offsets = np.arange(count) * width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        # The fields don't overlap, so addition is equivalent to bitwise OR.
        np.add.at(low, word_idx, low_bits << shift)
        np.add.at(low, word_idx + 1, low_bits >> (63 - shift) >> 1)
        unary = np.zeros((((max_value >> width) + count) // 64 + 2) * 64, bool)
        unary[(values >> width) + np.arange(count)] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        return np.concatenate([np.array([count, width], np.uint64), low, high])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.position(indices) - indices) << self._width | self._low_bits(
            indices
        )

    def successor(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each query (or the length if none), and a mask of exact matches."""
        high = np.minimum(queries >> self._width, self._zeros.count - 64)
        low = queries & ((1 << self._width) - 1)
        first = np.where(high > 0, self._count_through(np.maximum(high - 1, 0)), 0)

        # Values with the same high part form a run of one bits, which usually fits in a single read.
        run = _read_bits(self._high_at_byte, first + high, _BITS_PER_READ)
        counts = np.bitwise_count(run & ~(run + 1)).astype(np.int64)
        long_runs = np.flatnonzero(counts == _BITS_PER_READ)
        counts[long_runs] = self._count_through(high[long_runs]) - first[long_runs]

        end = first + counts
        active = np.flatnonzero(counts > 1)
        starts = first[active]
        counts = counts[active]
        targets = low[active]
        while len(active):
            half = counts >> 1
            starts += half * (self._low_bits(starts + half - 1) < targets)
            counts -= half
            first[active] = starts
            pending = np.flatnonzero(counts > 1)
            active = active[pending]
            starts = starts[pending]
            counts = counts[pending]
            targets = targets[pending]
        found_low = self._low_bits(first)
        in_range = first < end
        return first + (in_range & (found_low < low)), in_range & (found_low == low)

    def _count_through(self, high: np.ndarray) -> np.ndarray:
        """Count the values whose high part is at most `high`."""
        return self._zeros.position(high) - high

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        return _read_bits(self._low_at_byte, indices * self._width, self._width)


class _SelectIndex:
    """Select the n-th one or zero bit using cumulative popcounts and the word of every `_SAMPLE_INTERVAL`-th such bit."""

    def __init__(self, words: np.ndarray, bit: int) -> None:
        self._words = words
        self._flip = np.uint64(0) if bit else ~np.uint64(0)
        self._before = lengths_to_offsets(np.bitwise_count(words ^ self._flip))
        self._samples = offsets_to_parent_indices(
            (self._before + _SAMPLE_INTERVAL - 1) // _SAMPLE_INTERVAL
        )
        self.count = int(self._before[-1])

    def position(self, n: np.ndarray) -> np.ndarray:
        word_idx = self._samples[n // _SAMPLE_INTERVAL]
        cumulative_counts = self._before[1:]
        word_idx += cumulative_counts[word_idx] <= n
        unresolved = np.flatnonzero(cumulative_counts[word_idx] <= n)
        word_idx[unresolved] = np.searchsorted(
            cumulative_counts, n[unresolved], "right"
        )
        return word_idx * 64 + _select_in_word(
            self._words[word_idx] ^ self._flip, n - self._before[word_idx]
        )


def _count_low_words(count: int, width: int) -> int:
    return count * width // 64 + 2


def _unaligned_word_view(words: np.ndarray) -> np.ndarray:
    """Return a view with an overlapping 64-bit word at every byte offset, so any field takes a single read."""
    return np.ndarray(8 * len(words) - 7, "<i8", words, strides=(1,))


def _read_bits(
    unaligned_words: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    return unaligned_words[positions >> 3] >> (positions & 7) & ((1 << width) - 1)


def _select_in_word(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the position of the `n`-th set bit in each word, using broadword selection (Vigna, 2008)."""
    n = n.view(np.uint64)
    cumulative_counts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    byte_idx = np.bitwise_count(
        ((n * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - cumulative_counts) & _BYTE_MSB_MASK
    )
    shift = byte_idx.astype(np.uint64) << 3
    lookup_idx = (words >> shift & 0xFF) << 3 | n - (
        cumulative_counts << 8 >> shift & 0xFF
    )
    return shift.view(np.int64) + _SELECT_IN_BYTE[lookup_idx.view(np.int64)]
