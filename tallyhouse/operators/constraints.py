"""DataFrame equivalents of SQL CHECK, UNIQUE and FOREIGN KEY constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from tallyhouse.functions.columns import case_when
from tallyhouse.functions.keys import fingerprint


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint enforced by the caller."""


class RangeRule(NamedTuple):
    """A named SQL constraint on a single value, such as `RangeRule("price", "item.price", ">= 0")`."""

    name: str
    value: str
    allowed: str


def first_failed_check(checks: Mapping[str, str]) -> Column:
    """Return the name of the first SQL condition that is false. As with a CHECK constraint, a null result passes."""
    return case_when((~expr(condition), name) for name, condition in checks.items())


def count_violations(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Return one row per rule with its `examined`, `null_values` and `violations` counts, computed in a single pass."""
    rule_counts = (
        struct(
            lit(rule.name).alias("rule_name"),
            count("*").alias("examined"),
            count_if(expr(rule.value).isNull()).alias("null_values"),
            count_if(~expr(f"{rule.value} {rule.allowed}")).alias("violations"),
        )
        for rule in rules
    )
    return df.agg(array(*rule_counts).alias("rules")).select(inline("rules"))


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], content_col: str | None = None
) -> DataFrame:
    """Return duplicate keys with their `row_count` and, if `content_col` is given, its distinct count as `variants`.

    Rows are pre-aggregated by key and content fingerprint to avoid skew on keys with many variants.
    """
    if content_col is None:
        key_counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    else:
        variant_counts = df.groupBy(*key_cols, fingerprint(content_col)).count()
        key_counts = variant_counts.groupBy(*key_cols).agg(
            F.sum("count").alias("row_count"), count("*").alias("variants")
        )
    return key_counts.where("row_count > 1")


def find_orphaned_keys(
    children: DataFrame, parents: DataFrame, key_col: str
) -> DataFrame:
    """Return foreign keys with no matching parent, with their `child_count`. As in SQL, null keys are ignored."""
    child_counts = (
        children.where(isnotnull(key_col))
        .groupBy(key_col)
        .agg(count("*").alias("child_count"))
    )
    return child_counts.join(parents.select(key_col).distinct(), key_col, "left_anti")


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `ConstraintViolation` with a few example rows if `violations` is not empty."""
    examples = violations.take(3)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
