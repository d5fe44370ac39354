"""Dictionary-encode the words in a batch of texts, so string operations run once per distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.support.arrays import (
    GOLDEN_RATIO_64,
    decode_code_points,
    from_bytes,
    mix64,
    lengths_to_offsets,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `ids[offsets[i]:offsets[i + 1]]` are the `vocabulary` indices of text i's words."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        lengths_to_offsets(words.value_lengths().fill_null(0).to_numpy()),
        encoded.dictionary,
    )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the words and each word's offset into them."""
    return decode_code_points(from_bytes(words)[0]), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each full sliding window of `window_size` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)
