"""Strict JSON parsing, JSON canonicalization and payload field types."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, evaluate_once

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?0*\d{1,3})?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"

_ANY_NUMBER = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?(?:[eE]([+-]?\d++))?"
_NEXT_BARE_NUMBER = rf'\G((?:{_STRING}|[^"\d-])*+)({_ANY_NUMBER})(?=\s*+[,\]}}])'
_TOKEN = rf"(?s){_STRING}|[\w.+-]++(?:\s*+:)?|."

# A variant stores a number losslessly if it has no exponent and at most 38 digits.
_INEXACT_NUMBER = r"[:,\[]\s*+-?(?:[\d.]++[eE]|[\d.]{38})"
_MAX_PLAIN_ZEROS = 50

# A variant sorts keys by UTF-16 code unit, so characters above U+FFFF sort before those in U+E000..U+FFFF.
_MAX_BMP_CHAR = "\uffff"
_MAX_BMP_PATTERN = r"\x{FFFF}|\\u[fF]{4}"
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]|\\u[dD][89abAB]"

# Marks content that this module injects before Spark parses the text. Random, so payloads cannot collide with it.
_SENTINEL = f"seal{secrets.token_hex(8)}"

# Only amounts containing these digits can be so close below half a cent that conversion to double makes them round up.
_JUST_UNDER_HALF = "4999"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "failed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class FieldType:
    """A payload field's SQL type and the regex that a value must match to be cast to it."""

    sql_type: str
    spelling: str | None = None

    def convert(self, text: Column) -> Column:
        """Cast `text` to this type, returning null if it is malformed or out of range."""
        if self.spelling is None:
            return text
        return when(text.rlike(rf"\A{self.spelling}\z"), text.try_cast(self.sql_type))


TEXT = FieldType("string")
INT = FieldType("int", r"-?\d{1,9}")
LONG = FieldType("bigint", r"-?\d{1,18}")
AMOUNT = FieldType("decimal(14,2)", _NUMBER)
TIME = FieldType("timestamp_ntz", f"{_DATE} {_TIME_OF_DAY}")
FRACTIONAL_TIME = FieldType(
    "timestamp_ntz", rf"{_DATE}[ T]{_TIME_OF_DAY}(?:\.\d{{1,6}})?"
)


def parse_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse `text` with `schema`, a struct or array of structs whose leaf fields are strings.

    Returns null unless the text is exactly one well-formed JSON value of the expected top-level type. A nested
    value of the wrong type becomes null without affecting its siblings.

    `from_json` is fastest on clean input, but cannot distinguish syntax errors from schema mismatches, and parses
    numbers as doubles. Only rows that may be affected by either are reparsed losslessly as a variant.
    """
    is_array = schema.startswith("array<")
    schema_with_sentinel = schema.replace(
        "struct<", f"struct<{_SENTINEL}: string, ", 1
    ).replace(", >", ">")
    fields_ddl = f"{_SENTINEL} array<{schema_with_sentinel}>"
    wrapped = _wrap_with_sentinel(text, is_array)
    exact_result = _read_variant(
        regexp_replace(wrapped, _NEXT_BARE_NUMBER, '$1"$2"'), fields_ddl
    )

    def unwrap(parsed: Column) -> Column:
        return _unwrap(
            parsed,
            lambda trailer: (get(trailer, 0) if is_array else trailer)[_SENTINEL],
        )

    def unwrap_with_fallback(fast_result: Column) -> Column:
        is_reliable = fast_result["failed"].isNull() & ~as_column(text).contains(
            _JUST_UNDER_HALF
        )
        return when(is_reliable, unwrap(fast_result)).otherwise(
            evaluate_once(exact_result, unwrap)
        )

    return evaluate_once(
        from_json(wrapped, f"{fields_ddl}, failed string", _STRICT_JSON_OPTIONS),
        unwrap_with_fallback,
    )


def parse_object(text: ColumnOrName) -> Column:
    """Parse `text` into a map of variants sorted by key. Returns null unless it is exactly one JSON object."""
    parsed = _read_variant(
        _wrap_with_sentinel(text, is_array=False),
        f"{_SENTINEL} array<map<string, variant>>",
    )
    return evaluate_once(
        parsed, lambda wrapper: _unwrap(wrapper, lambda trailer: trailer[_SENTINEL])
    )


def split_json_array(text: ColumnOrName) -> Column:
    """Split a JSON array into JSON strings, preserving number formatting; null unless `text` is exactly one array."""
    marked = regexp_replace(text, _NEXT_BARE_NUMBER, f'$1"{_SENTINEL}$2"')
    parsed = _read_variant(
        _wrap_with_sentinel(marked, is_array=True), f"{_SENTINEL} array<array<variant>>"
    )

    def get_sentinel(trailer: Column) -> Column:
        return try_variant_get(get(trailer, 0), f"$.{_SENTINEL}", "string")

    elements = evaluate_once(parsed, lambda wrapper: _unwrap(wrapper, get_sentinel))
    return transform(
        elements,
        lambda element: _unmark_numbers(coalesce(to_json(element), lit("null"))),
    )


@cache
def canonical_text(name: str) -> Column:
    """Canonicalize the JSON object in column `name` so equal objects serialize identically; null for non-objects.

    The canonical form has keys sorted by code point at every depth, no whitespace, and no redundant escapes or zeros.
    Numbers and characters that a variant would mishandle are temporarily escaped in the few rows that contain them.
    """
    text = col(name)
    has_inexact_numbers = text.rlike(_INEXACT_NUMBER)
    has_high_code_points = text.rlike(f"{_MAX_BMP_PATTERN}|{_NON_BMP_PATTERN}")
    escaped = _escape_for_code_point_order(
        when(has_inexact_numbers, _normalize_and_mark_numbers(text)).otherwise(text)
    )
    restored = regexp_replace(
        _unmark_numbers(to_json(parse_object(escaped))), r"(\x{FFFF}) |\x{FFFF}", "$1"
    )
    return when(has_inexact_numbers | has_high_code_points, restored).otherwise(
        to_json(parse_object(text))
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""

    def to_json_type(sql_type: Column) -> Column:
        has_same_name = sql_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN")
        return (
            when(has_same_name, lower(sql_type))
            .when(sql_type == "VOID", "null")
            .otherwise("number")
        )

    return evaluate_once(
        substring_index(schema_of_variant(value), "<", 1), to_json_type
    )


def _wrap_with_sentinel(text: ColumnOrName, is_array: bool) -> Column:
    """Wrap `text` in an array, followed by a sentinel, to detect trailing content that Spark's parsers would ignore.

    The sentinel is the second element of that array only if the text is exactly one JSON value.
    """
    sentinel_json = f'[{{"{_SENTINEL}":""}}]' if is_array else f'{{"{_SENTINEL}":""}}'
    return concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))


def _unwrap(parsed: Column, get_sentinel: Callable[[Column], Column]) -> Column:
    values = parsed[_SENTINEL]
    return when(get_sentinel(get(values, 1)).isNotNull(), values[0])


def _read_variant(text: Column, fields_ddl: str) -> Column:
    return try_variant_get(try_parse_json(text), "$", f"struct<{fields_ddl}>")


def _normalize_and_mark_numbers(text: Column) -> Column:
    """Rewrite each number as a sentinel-prefixed canonical string, using an exponent only to avoid excessive zeros."""

    def parse_number(token: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(token, _ANY_NUMBER, group) for group in (1, 2, 3, 4)
        )
        significand = rtrim(concat(integer_part, fraction), lit("0"))
        power = when(exponent == "", 0).otherwise(exponent.try_cast("decimal(36,0)"))
        adjusted_exponent = power + (length(integer_part) - length(significand))
        return struct(
            sign.alias("sign"),
            ltrim(significand, lit("0")).alias("digits"),
            adjusted_exponent.alias("zeros"),
        )

    def format_number(number: Column) -> Column:
        digits = number["digits"]
        exponent = number["zeros"].try_cast("int")
        padded = lpad(digits, greatest(length(digits), 1 - exponent), "0")
        magnitude = (
            when(
                F.abs(number["zeros"]) > _MAX_PLAIN_ZEROS,
                concat_ws("e", digits, number["zeros"]),
            )
            .when(exponent >= 0, concat(digits, repeat(lit("0"), exponent)))
            .otherwise(overlay(padded, lit("."), length(padded) + exponent + 1, 0))
        )
        return when(digits == "", "0").otherwise(concat(number["sign"], magnitude))

    def mark_number(token: Column) -> Column:
        marked = concat(
            lit(f'"{_SENTINEL}'),
            coalesce(evaluate_once(parse_number(token), format_number), token),
            lit('"'),
        )
        return when(token.rlike(rf"\A{_ANY_NUMBER}\z"), marked).otherwise(token)

    return array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), mark_number), ""
    )


def _unmark_numbers(text: Column) -> Column:
    return regexp_replace(text, f'"{_SENTINEL}([^"]++)"', "$1")


def _escape_for_code_point_order(text: Column) -> Column:
    """Append a space to each U+FFFF and prefix non-BMP characters with U+FFFF, so UTF-16 sorts in code point order."""
    unambiguous = replace(text, lit("\\\\"), lit("\\u005c"))
    return regexp_replace(
        regexp_replace(unambiguous, _MAX_BMP_PATTERN, "$0 "),
        _NON_BMP_PATTERN,
        f"{_MAX_BMP_CHAR}$0",
    )
