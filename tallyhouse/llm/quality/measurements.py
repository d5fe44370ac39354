"""Document-level text metrics. Words are split on ASCII whitespace and lines on line feeds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.arrays import (
    GOLDEN_RATIO_64,
    dense_ranks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from tallyhouse.llm.support.words import (
    TokenizedTexts,
    hash_windows,
    hash_words,
    to_code_points,
    split_words,
)

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of REPEAT_WINDOW words that the text holds more than once",
    "n_distinct_words": "different words",
    "n_letter_words": "words with a letter",
    "n_short_words": "words of at most SHORT_WORD code points, as most function words are",
    "n_stutter_words": "words that equal the word before",
    "top_word_count": "uses of the commonest word",
    "longest_word": "code points in the longest word",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_vowels": "letters among VOWELS",
    "n_digits": "digits",
    "n_stops": "full stops and commas",
    "n_exclamations": "exclamation marks",
    "n_broken_chars": "control and replacement characters",
    "n_lines": "lines with a word",
    "n_short_lines": "lines of under SHORT_LINE code points",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_ended_lines": "lines that end as a sentence does",
}

SYMBOLS = "#*$%&|<>"
VOWELS = "aeiouyAEIOUY"
BULLETS = "-*•‣◦·–"
SENTENCE_ENDS = ".!?\"'”’»。！？"
REPEAT_WINDOW = 8
SHORT_WORD_LENGTH = 3
SHORT_LINE_LENGTH = 30


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `METRICS` for each text, in declaration order. Every metric is 0 for an empty text."""
    words = split_words(texts)
    metrics = {
        **_compute_char_metrics(words),
        **_compute_word_metrics(words),
        "n_repeat_words": _count_repeated_words(words),
        **_compute_line_metrics(texts),
    }
    return {name: metrics[name].astype(np.int64) for name in METRICS}


def _compute_char_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(words.vocabulary)
    characters = code_points.view("<U1")
    lengths = np.diff(offsets)
    letter_counts = reduce_lists(np.strings.isalpha(characters), offsets)

    def count_chars(charset: str) -> np.ndarray:
        return reduce_lists(np.isin(code_points, list(map(ord, charset))), offsets)

    per_word = {
        "word_chars": lengths,
        "n_symbols": count_chars(SYMBOLS),
        "n_vowels": count_chars(VOWELS),
        "n_stops": count_chars(".,"),
        "n_short_words": lengths <= SHORT_WORD_LENGTH,
        "n_letters": letter_counts,
        "n_letter_words": letter_counts > 0,
        "n_capitals": reduce_lists(np.strings.isupper(characters), offsets),
        "n_digits": reduce_lists(np.strings.isdigit(characters), offsets),
        "n_exclamations": count_chars("!"),
        "n_broken_chars": reduce_lists(
            (code_points < ord(" "))
            | (code_points == ord("\N{REPLACEMENT CHARACTER}")),
            offsets,
        ),
    }
    totals = {
        name: reduce_lists(values[words.ids], words.offsets)
        for name, values in per_word.items()
    }
    return {
        **totals,
        "longest_word": reduce_lists(lengths[words.ids], words.offsets, np.maximum),
    }


def _compute_word_metrics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    text_word_keys = offsets_to_parent_indices(words.offsets) << 32 | words.ids
    is_consecutive_repeat = np.diff(text_word_keys, prepend=-1) == 0
    text_word_keys.sort()
    runs = run_offsets(text_word_keys)
    runs_by_text = np.searchsorted(runs, words.offsets)
    return {
        "n_words": words.counts,
        "n_stutter_words": reduce_lists(is_consecutive_repeat, words.offsets),
        "n_distinct_words": np.diff(runs_by_text),
        "top_word_count": reduce_lists(np.diff(runs), runs_by_text, np.maximum),
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text's repeated n-grams, compared by a 64-bit hash salted with the text's index."""
    window_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    window_hashes = hash_windows(
        hash_words(words.vocabulary)[words.ids], REPEAT_WINDOW
    )[starts]
    window_hashes += np.repeat(
        np.arange(len(window_counts), dtype=np.uint64) * GOLDEN_RATIO_64, window_counts
    )
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = starts[
        pc.is_in(window_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        covered[repeated_starts + shift] = True
    return reduce_lists(covered, words.offsets)


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines_by_text.flatten())
    has_word = pc.not_equal(trimmed, "")
    lines = lines_by_text.flatten().filter(has_word)
    trimmed = trimmed.filter(has_word)
    text_indices = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))

    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        dense_ranks(
            text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
        )[1]
    ] = False
    flags = {
        "n_dup_lines": is_duplicate,
        "n_short_lines": pc.less(pc.utf8_length(trimmed), SHORT_LINE_LENGTH),
        "n_bullet_lines": pc.is_in(
            pc.utf8_slice_codeunits(trimmed, 0, 1), pa.array(list(BULLETS))
        ),
        "n_ellipsis_lines": pc.or_(
            pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…")
        ),
        "n_ended_lines": pc.is_in(
            pc.utf8_slice_codeunits(trimmed, -1), pa.array(list(SENTENCE_ENDS))
        ),
    }
    return {"n_lines": np.diff(offsets)} | {
        name: reduce_lists(np.array(flag), offsets) for name, flag in flags.items()
    }
