"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ché mü ño".split()

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = "row text_hash measured n_words failures size set_id source words position seed label draw block".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, num_words: int = 120) -> str:
    """Generate multiline text of synthetic words that is distinct for each seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
        partitions
    )
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


# Null and blank texts, unusual whitespace and characters, a very long text, and null and duplicate IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "\n ONE\t"),
    (9006, "Émile\u00a0İstanbul \U0001f600 漢字\x00\x1c a\u2028b \ufffd"),
    (9007, prose(9007, 30_000)),
    (9008, prose(9008)),
    (9008, prose(9008)),
    (9009, prose(9009)),
    (9009, prose(9010)),
    (None, prose(9011)),
    (None, None),
]
