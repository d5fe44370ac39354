"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def case_when(
    branches: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    first, *rest = branches
    case_expr = when(*first)
    for branch in rest:
        case_expr = case_expr.when(*branch)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return transform(array(value), func)[0]
