"""Heuristic quality rules, with failures stored as a bitmask per document.

The texts are scanned once: every rule is evaluated and sets its own bit of `failures`, which is stored with the
metrics. A versioned policy, defined by a pair of bitmasks, then decides which documents to keep. Changing the policy
or measuring a rule's impact therefore reads one integer per document and no text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.llm.quality.measurements import METRICS, compute_text_metrics
from tallyhouse.llm.support.execution import (
    map_text_batches,
    apply_corpus_settings,
    store,
)

# Failure condition for each rule. A rule's position is its bit in stored tables, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "mostly_symbols": "100 * n_symbols > 30 * n_words",
    "few_letter_words": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "stuttering": "100 * n_stutter_words > 30 * n_words",
    "broken_encoding": "100 * n_broken_chars > 2 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "one_word_dominates": "100 * top_word_count > 25 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_ended_lines < 12 * n_lines",
    "short_lines": "100 * n_short_lines > 67 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A filtering policy that keeps documents failing no `fatal` rule and at most `tolerance` of the `warnings`."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the `failures` bitmask passes this policy."""
        warning_count = bit_count(failures.bitwiseAND(get_rule_mask(self.warnings)))
        return (failures.bitwiseAND(get_rule_mask(self.fatal)) == 0) & (
            warning_count <= self.tolerance
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "mostly_symbols",
        "few_letter_words",
        "shouting",
        "stuttering",
        "broken_encoding",
    ),
    warnings=(
        *(
            "odd_word_length",
            "repeated_lines",
            "many_symbols",
            "many_digits",
            "one_word_dominates",
        ),
        *("bullet_list", "cut_off_lines", "unfinished_lines", "short_lines"),
    ),
    tolerance=1,
)


def get_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rules."""
    return sum({RULE_BITS[name] for name in rules})


def write_quality_metrics(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write and return a table of doc_id, all metrics and `failures` for each row of `docs` (doc_id, text).

    Null text is treated as empty and fails `too_few_words`. Texts are never truncated. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces an empty table. If `output_dir` is omitted,
    the table is written to the shared scratch directory.
    """
    metrics_df = (
        apply_corpus_settings(docs)
        .select("doc_id", _metrics_struct().alias("measured"))
        .select("doc_id", "measured.*")
    )
    return store(metrics_df.withColumn("failures", _failure_bitmask()), output_dir)


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag and `policy_version` columns, replacing those from any previously applied policy."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows of `docs` that pass the policy, preserving all input columns regardless of their names.

    Computes the same bitmask as `write_quality_metrics`, but inline, which avoids joining the results to the texts.
    """
    metrics_df = apply_corpus_settings(docs).select(
        struct("*").alias("row"), _metrics_struct().alias("measured")
    )
    return (
        metrics_df.select("row", "measured.*")
        .where(policy.keeps(_failure_bitmask()))
        .select("row.*")
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = PROSE_POLICY
) -> DataFrame:
    """For each rule, count the failing documents and the additional documents and words kept if it were disabled.

    The input is first aggregated by failure bitmask. Empty input produces no rows.
    """
    failures, bit = col("failures"), col("bit")
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
            for name in RULES
        )
    )
    kept_only_without_rule = policy.keeps(
        failures.bitwiseAND(bitwise_not(bit))
    ) & ~policy.keeps(failures)
    return (
        _aggregate_by_failures(metrics_df)
        .select("*", inline(rules))
        .groupBy("rule")
        .agg(
            _sum_if("docs", failures.bitwiseAND(bit) != 0).alias("failing_docs"),
            _sum_if("docs", kept_only_without_rule).alias("rescued_docs"),
            _sum_if("words", kept_only_without_rule).alias("rescued_words"),
        )
    )


def compare_policies(metrics_df: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Group by the outcomes of two policies and return document counts, word counts and combined failure bitmasks."""
    kept_flags = before.keeps(col("failures")).alias("kept_before"), after.keeps(
        col("failures")
    ).alias("kept_after")
    totals = (
        F.sum("docs").alias("docs"),
        F.sum("words").alias("words"),
        bit_or("failures").alias("any_failures"),
    )
    return _aggregate_by_failures(metrics_df).groupBy(*kept_flags).agg(*totals)


def _metrics_struct() -> Column:
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            compute_text_metrics(texts).values(), list(METRICS)
        )

    return map_text_batches(
        compute_batch_metrics, ", ".join(f"{name} bigint" for name in METRICS), "text"
    )


def _failure_bitmask() -> Column:
    bits = (
        expr(condition).cast("bigint") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _aggregate_by_failures(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
