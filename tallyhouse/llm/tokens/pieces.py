"""Pre-tokenize a batch of texts into pieces matching `SPLIT_PATTERN`. BPE merges never cross piece boundaries."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from tallyhouse.llm.support.arrays import (
    decode_code_points,
    from_bytes,
    to_arrow_binary,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, number, whitespace or other."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    class_table = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            class_table[match.start() : match.end()] = char_class
    return class_table


def pretokenize(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts into pieces, returning a flat array of pieces and each text's offset into it.

    The pattern's matches cover every character, so only their start positions need to be found.
    """
    data, offsets = from_bytes(texts)
    code_points = decode_code_points(data)
    char_classes = class_table[code_points]
    is_byte_boundary = np.zeros(len(data) + 1, bool)
    is_byte_boundary[offsets] = True
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    is_text_start = is_byte_boundary[is_char_start]

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # The last whitespace character before non-whitespace starts a new piece. A plain space joins the following piece.
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_piece_start[:-2] |= is_last_space
    is_piece_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True

    is_byte_boundary[is_char_start] = is_piece_start
    piece_offsets = np.flatnonzero(is_byte_boundary)
    return to_arrow_binary(data, piece_offsets), np.searchsorted(piece_offsets, offsets)
