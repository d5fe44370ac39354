"""Turn a column of JSON text into typed columns, and say what is wrong with the rows that don't convert."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    expr,
    get_json_object,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.json import FieldType, parse_strict
from tallyhouse.runtime import spread

UNREADABLE = "unreadable"
MISSING_FIELD = "missing_field"
MISTYPED_FIELD = "mistyped_field"
BROKEN_RULE = "broken_rule"


@dataclass(frozen=True)
class PayloadField:
    """A column to take from a payload.

    `kind` is a scalar type, or the fields of the elements if the member is an array of objects.
    `member` is the dotted path inside the payload, where that differs from the column's name. A text field
    that isn't `kept` must be present like any other, but gives no column.
    """

    name: str
    kind: FieldType | tuple[PayloadField, ...]
    member: str | None = None
    required: bool = True
    kept: bool = True

    @property
    def path(self) -> list[str]:
        """The member names that lead to the value."""
        return (self.member or self.name).split(".")

    @property
    def elements(self) -> tuple[PayloadField, ...]:
        """The fields of each element; none for a scalar."""
        return self.kind if isinstance(self.kind, tuple) else ()

    @property
    def sql_type(self) -> str:
        """The type of the resulting column."""
        if self.elements:
            members = ", ".join(
                f"`{field.name}`: {field.sql_type}"
                for field in self.elements
                if field.kept
            )
            return f"array<struct<{members}>>"
        return self.kind.sql_type

    def raw(self, parent: Column) -> Column:
        """The unconverted value inside the parsed object `parent`."""
        return reduce(getitem, self.path, parent)

    def typed(self, parent: Column) -> Column:
        """The converted value inside the parsed object `parent`."""
        if self.elements:
            return _cast_elements(self.raw(parent), self.elements)
        return self.kind.convert(self.raw(parent))


def conform(
    rows: DataFrame, text: str, fields: Sequence[PayloadField], in_place: bool = False
) -> DataFrame:
    """Add one typed column per field, null where it is missing or mistyped, and two more columns.

    `readable` says that the text is exactly one JSON object, and `missing` has a flag for each required field.
    With `in_place`, even a small input is parsed in the tasks that read it, and never shuffled.
    """
    return (rows if in_place else spread(rows)).select(
        "*", _build_conformed_columns(text, tuple(fields))
    )


def validate(
    rows: DataFrame, text: str, fields: Sequence[PayloadField], rule: str = "true"
) -> DataFrame:
    """`conform`, and add the first `reason` that makes a row invalid; it is null for a valid row.

    `rule` is a SQL condition on the input columns and the typed fields; it is broken unless it is true.
    """
    return (
        conform(rows, text, fields)
        .select("*", first_fault(tuple(fields), rule))
        .drop("readable", "missing")
    )


@cache
def first_fault(fields: tuple[PayloadField, ...], rule: str = "true") -> Column:
    """The `reason` of `validate`, for rows that were conformed to these fields or to more."""
    missing = _any(col("missing")[field.name] for field in fields if field.required)
    mistyped = _any(
        _has_null(field, col(field.name))
        for field in fields
        if field.required and field.kept
    )
    return (
        when(~col("readable"), UNREADABLE)
        .when(missing, MISSING_FIELD)
        .when(mistyped, MISTYPED_FIELD)
        .when(~expr(rule).eqNullSafe(True), BROKEN_RULE)
        .alias("reason")
    )


def parse_record_array(text: ColumnOrName, fields: Sequence[PayloadField]) -> Column:
    """The typed records of a text that is one JSON array; null for any other text."""
    return _cast_elements(
        parse_strict(text, f"array<{_build_parse_schema(fields)}>"), fields
    )


@cache
def _build_conformed_columns(text: str, fields: tuple[PayloadField, ...]) -> Column:
    """The columns come out of a generator. No filter is pushed through one, so the text is parsed once per row."""

    def columns(document: Column) -> Column:
        gaps = [
            _is_missing(field, document, text).alias(field.name)
            for field in fields
            if field.required
        ]
        flags = document.isNotNull().alias("readable"), struct(*gaps).alias("missing")
        return struct(*_cast_fields(document, fields), *flags)

    return inline(
        transform(F.array(parse_strict(text, _build_parse_schema(fields))), columns)
    )


def _cast_fields(parent: Column, fields: Sequence[PayloadField]) -> list[Column]:
    return [field.typed(parent).alias(field.name) for field in fields if field.kept]


def _cast_elements(array: Column, fields: Sequence[PayloadField]) -> Column:
    return transform(array, lambda element: struct(*_cast_fields(element, fields)))


def _build_parse_schema(fields: Sequence[PayloadField], depth: int = 0) -> str:
    """The struct type that holds just the wanted members, every leaf as text."""
    members = {}
    for field in fields:
        name = field.path[depth]
        if len(field.path) > depth + 1:
            members[name] = _build_parse_schema(
                [other for other in fields if other.path[depth] == name], depth + 1
            )
        else:
            members[name] = (
                f"array<{_build_parse_schema(field.elements)}>"
                if field.elements
                else "string"
            )
    declared = ", ".join(f"`{name}`: {shape}" for name, shape in members.items())
    return f"struct<{declared}>"


def _is_missing(field: PayloadField, parent: Column, text: str) -> Column:
    value = field.raw(parent)
    if not field.elements:
        return value.isNull()
    # Something other than an array parses to null too, but is mistyped rather than missing.
    absent = get_json_object(text, ".".join(["$", *field.path])).isNull()
    required = [inner for inner in field.elements if inner.required]
    has_gap = exists(
        value, lambda element: _any(inner.raw(element).isNull() for inner in required)
    )
    return when(value.isNull(), absent).otherwise(has_gap)


def _has_null(field: PayloadField, value: Column) -> Column:
    required = [inner for inner in field.elements if inner.required and inner.kept]
    if not required:
        return value.isNull()
    return value.isNull() | exists(
        value, lambda element: _any(element[inner.name].isNull() for inner in required)
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
