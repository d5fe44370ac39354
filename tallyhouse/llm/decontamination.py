"""Detect benchmark contamination in training documents using spaced seeds, allowing for word substitutions.

A document overlaps a benchmark item if `window` consecutive words match with at most `substitutions` mismatches. A
seed is a hash of the words selected by a mask. The masks are chosen so that at least one placement in the window
avoids any such set of mismatches, so joining on seeds has no false negatives. Each candidate match is then verified
against its surrounding words.

Words are lowercased runs of letters and digits, or single Chinese and Japanese characters, and are compared by hash.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    bit_count,
    bit_or,
    broadcast,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.support.execution import store, sanitize_text
from tallyhouse.llm.support.identity import DOC_KEY, join_by_key, with_doc_key
from tallyhouse.operators.lookups import lookup

# Kana and Han characters, which are written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
WORD = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"

# Each seed sets this many bits in one 64-bit cell of the Bloom filter.
_FILTER_BITS = 4


def _hashed_positions(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria and spaced-seed masks. A 1 in a mask marks a hashed position.

    `filter_cells` caps the row count of the broadcast Bloom filter regardless of benchmark size. The default suits up
    to a few million benchmark words; beyond that, more false positives reach the join.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101111", "110101111", "11110010011")
    filter_cells: int = 1 << 21

    def __post_init__(self) -> None:
        if not all(mask[0] == mask[-1] == "1" for mask in self.masks):
            raise ValueError("A mask must begin and end with 1")
        placements = [
            {shift + offset for offset in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


DEFAULT_SEED_CONFIG = SeedConfig()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Find overlaps of `docs` (doc_id, text) with `benchmark` (item_id, text), one row per document, item and alignment.

    Returns doc_id, text_hash, item_id, first_word and end_word (zero-based document offsets, end exclusive), and
    `best_window`, the maximum number of matching words in one window. A passage that appears in several items with the
    same context is attributed to the lowest item_id.

    An item with fewer words than an overlap requires must match in full. Items shorter than every mask are too short
    to indicate contamination and never match, nor do null or empty texts. Texts are not truncated. Overlaps from
    duplicate rows are deduplicated.
    """
    items = benchmark.select("item_id", _words(sanitize_text("text")).alias("words"))
    in_bounds = col("position") + lit(list(map(len, config.masks)))[
        col("mask")
    ] <= size("words")
    min_matches = least(size("words"), lit(config.window - config.substitutions)).alias(
        "needed"
    )
    item_seeds = (
        _explode_seeds(items, config)
        .where(in_bounds)
        .select("*", _context_words(config).alias("item_words"), min_matches)
    )
    item_seeds = item_seeds.groupBy("seed", "item_words", "needed").agg(
        F.min(struct("item_id", "position")).alias("item")
    )

    cell, bits = _bloom_filter_entry(config)
    bloom = item_seeds.groupBy(cell.alias("cell")).agg(bit_or(bits).alias("bits"))
    doc_seeds = _explode_seeds(
        with_doc_key(docs).select(*DOC_KEY, _words(col("text")).alias("words")), config
    )
    candidates = doc_seeds.join(
        broadcast(bloom), (cell == col("cell")) & (bits.bitwiseAND(col("bits")) == bits)
    )
    hits = lookup(
        candidates.select(
            *DOC_KEY, "position", "seed", _context_words(config).alias("doc_words")
        ),
        item_seeds,
        "seed",
    )

    context_start = col("position") - config.lead
    match_bits = col("agreeing")
    trailing_zeros_mask = match_bits.bitwiseAND(-match_bits) - 1
    alignment = (col("position") - col("item.position")).alias("alignment")
    return (
        _verify_hits(hits, config)
        .groupBy(*DOC_KEY, col("item.item_id").alias("item_id"), alignment)
        .agg(
            F.min(context_start + bit_count(trailing_zeros_mask)).alias("first_word"),
            F.max(context_start + length(F.bin(match_bits))).alias("end_word"),
            F.max(bit_count(match_bits)).alias("best_window"),
        )
        .drop("alignment")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Return doc_id, `contaminated`, `n_overlaps` and `longest_overlap` (in words) for each row of `docs`.

    Each row is evaluated on its own text, even if its id is duplicated or null. Other columns are ignored.
    """
    longest = (
        F.max(col("end_word") - col("first_word"))
        .cast("bigint")
        .alias("longest_overlap")
    )
    stats = store(
        find_overlaps(docs, benchmark, config)
        .groupBy(*DOC_KEY)
        .agg(count("*").alias("n_overlaps"), longest)
    )
    joined = join_by_key(
        with_doc_key(docs).select(*DOC_KEY), stats, stats.count(), "left"
    )
    flagged = joined.select(
        "doc_id",
        isnotnull("n_overlaps").alias("contaminated"),
        *stats.drop(*DOC_KEY).columns,
    )
    return flagged.fillna(0, ["n_overlaps", "longest_overlap"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Drop rows of `docs` that overlap a benchmark item, preserving all columns. An empty benchmark drops nothing."""
    contaminated_keys = store(
        find_overlaps(docs, benchmark, config).select(*DOC_KEY).distinct()
    )
    return join_by_key(
        with_doc_key(docs), contaminated_keys, contaminated_keys.count(), "left_anti"
    ).select("row.*")


def _words(text: Column) -> Column:
    return transform(
        regexp_extract_all(lower(text), lit(WORD), 0), lambda word: F.hash(word)
    )


def _explode_seeds(df: DataFrame, config: SeedConfig) -> DataFrame:
    """Explode `words` into one row per `position` and `mask`, with the corresponding `seed` hash."""
    seed_hashes = (
        xxhash64(
            lit(index),
            *(
                get("words", col("position") + offset)
                for offset in _hashed_positions(mask)
            ),
        )
        for index, mask in enumerate(config.masks)
    )
    # posexplode_outer stops the optimiser from adding an empty-array filter, which would tokenise every text again.
    positions = df.select("*", posexplode_outer("words").alias("position", "word"))
    return positions.select("*", posexplode(array(*seed_hashes)).alias("mask", "seed"))


def _context_words(config: SeedConfig) -> Column:
    """Return the words of all windows that can contain a seed at `position`, null-padded before the text starts."""
    n_preceding = least("position", lit(config.lead))
    padding = array_repeat(lit(None).cast("int"), config.lead - n_preceding)
    return concat(
        padding,
        F.slice(
            "words", col("position") - n_preceding + 1, n_preceding + config.window
        ),
    )


def _bloom_filter_entry(config: SeedConfig) -> tuple[Column, Column]:
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {58 - 6 * n}) & 63))"
        for n in range(_FILTER_BITS)
    )
    return pmod("seed", lit(config.filter_cells)), expr(bits)


def _verify_hits(hits: DataFrame, config: SeedConfig) -> DataFrame:
    """Return one row per window around a hit with enough matching words. `agreeing` is the bitmask of the matches."""
    match_flags = zip_with(
        "doc_words",
        "item_words",
        lambda left, right: when(left == right, "1").otherwise("0"),
    )
    match_bits = conv(reverse(array_join(match_flags, "")), 2, 10).cast("bigint")
    window_masks = array(
        *(
            lit((1 << config.window) - 1 << shift).cast("bigint")
            for shift in range(config.lead + 1)
        )
    )
    windows = hits.withColumn("equal", match_bits).withColumn(
        "window", explode(window_masks)
    )
    window_matches = windows.withColumn(
        "agreeing", col("equal").bitwiseAND(col("window"))
    )
    return window_matches.where(bit_count("agreeing") >= col("needed"))
