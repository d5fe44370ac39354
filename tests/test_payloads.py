"""Tests for strict JSON parsing and field conversion. The malformed payloads here are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.functions.json import (
    AMOUNT,
    FRACTIONAL_TIME,
    INT,
    LONG,
    TEXT,
    TIME,
    canonical_text,
    split_json_array,
)
from tallyhouse.model.records import PAYMENT
from tallyhouse.operators.payloads import (
    PayloadField,
    conform,
    parse_record_array,
    validate,
)
from tests.feeds import NOON, make_payment_line

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.sampled_from("abЖ"), inner, max_size=3),
    max_leaves=6,
)
JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["v", "w", "Z", "я", "", "😀", "！", "\uffff"]),
    JSON_VALUES,
    max_size=4,
)


def make_text_df(spark, values):
    return spark.createDataFrame([(text,) for text in values], "text string")


def assert_converts(spark, field_type, expected):
    typed_df = conform(
        make_text_df(spark, [f'{{"v": {literal}}}' for literal in expected]),
        "text",
        [PayloadField("v", field_type)],
    )
    assert {row.text[6:-1]: row.v for row in typed_df.collect()} == expected


def canonicalize_values(spark, values):
    return dict(
        make_text_df(spark, values).select("text", canonical_text("text")).collect()
    )


def test_integers_parse_from_quoted_or_unquoted_digits(spark):
    invalid = [
        "4.5",
        "4.0",
        "4e0",
        '" 4"',
        '"4\\n"',
        '"+4"',
        '"٤"',
        "1234567890",
        "true",
        '""',
        "[4]",
    ]
    assert_converts(
        spark,
        INT,
        {
            "4": 4,
            '"4"': 4,
            '"-007"': -7,
            "999999999": 999999999,
            **dict.fromkeys(invalid),
        },
    )
    assert_converts(spark, LONG, {"9" * 18: int("9" * 18), "1" * 19: None})


def test_amounts_round_half_away_from_zero_and_reject_overflow(spark):
    valid = {
        "1.005": "1.01",
        '"-1.005"': "-1.01",
        "1.00499999999999999999": "1.00",
        "-0.004": "0.00",
        "1.5e2": "150.00",
        '"1E-2"': "0.01",
        "999999999999.994": "999999999999.99",
    }
    invalid = [
        "999999999999.995",
        "1e400",
        '"12,5"',
        '".5"',
        '"5."',
        '"007"',
        '"NaN"',
        '"1d"',
        '" 1"',
        "false",
    ]
    assert_converts(
        spark,
        AMOUNT,
        {
            **{text: Decimal(value) for text, value in valid.items()},
            **dict.fromkeys(invalid),
        },
    )


def test_timestamps_require_strict_format_and_valid_datetime(spark):
    invalid = [
        '"2024"',
        '"2024-01-01"',
        '"2023-02-29 10:00:00"',
        '"2024-01-01 24:00:00"',
        '"2024-01-01 10:00:00Z"',
    ]
    dst_gap = {'"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30)}
    fractional = {'"2024-01-01T10:00:00.5"': datetime(2024, 1, 1, 10, 0, 0, 500000)}
    assert_converts(spark, TIME, {**dst_gap, **dict.fromkeys([*invalid, *fractional])})
    assert_converts(
        spark,
        FRACTIONAL_TIME,
        {**fractional, **dict.fromkeys([*invalid, '"2024-01-01 10:00:00.1234567"'])},
    )


def test_only_a_single_json_object_is_readable(spark):
    readable = [
        "{}",
        ' \n{"v": 1}\t',
        '{"v": 1, "v": 2}',
        '{"v": {"deep": [1]}}',
        '{"w": "no object"}',
    ]
    unreadable = [
        "",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'v': 1}",
        '{"v": NaN}',
        '{"v": 01}',
    ]
    unreadable += [
        '{"v": 1,}',
        '{"v": "a\tb"}',
        '{"other": "\\x"}',
        "{1: 4999}",
        '{"w": {x"id": 1}}',
    ]
    unreadable += [
        '{"a":1}],"x":[',
        '{"a":1}],"whole":true} junk',
        '{},{}],"x":[{}',
        "{},{}]} x",
        "{1e1: 2}",
    ]
    fields = [PayloadField("v", TEXT), PayloadField("nested", TEXT, "w.id")]
    readable_df = conform(
        make_text_df(spark, readable + unreadable), "text", fields
    ).where("readable")
    assert {row.text for row in readable_df.collect()} == set(readable)
    assert {
        text
        for text, value in canonicalize_values(spark, readable + unreadable).items()
        if value
    } == set(readable)


def test_validate_reports_first_applicable_rejection_reason(spark):
    def payment_json(**overrides):
        return json.dumps(
            {
                "user_id": 1,
                "order_id": "o",
                "order_date": NOON,
                "product_payments": [make_payment_line()],
                **overrides,
            }
        )

    expected = {
        payment_json(): None,
        payment_json(product_payments=[]): None,
        payment_json(product_payments=[make_payment_line(cost=-0.004)]): None,
        payment_json()[:-1]: "unreadable",
        payment_json(product_payments=None): "missing_field",
        payment_json(
            user_id="x", product_payments=[make_payment_line(cost=None)]
        ): "missing_field",
        payment_json(product_payments=[make_payment_line(), 5]): "missing_field",
        payment_json(product_payments="null"): "mistyped_field",
        payment_json(product_payments=make_payment_line()): "mistyped_field",
        payment_json(
            product_payments=[
                make_payment_line(quantity=1.0),
                make_payment_line(cost=-4999),
            ]
        ): "mistyped_field",
        payment_json(
            product_payments=[make_payment_line(), make_payment_line(granted=-1)]
        ): "broken_rule",
    }
    validated_df = validate(
        make_text_df(spark, expected), "text", PAYMENT.fields, PAYMENT.rule
    )
    assert dict(validated_df.select("text", "reason").collect()) == expected


def test_invalid_array_element_does_not_affect_other_elements(spark):
    expected = {
        '[{"v": 1}, 7, null, [], {"v": 2.0}, {"v": "3"}]': [
            1,
            None,
            None,
            None,
            None,
            3,
        ],
        "[]": [],
        '{"v": 1}': None,
    }
    parsed_df = make_text_df(spark, expected).select(
        "text", parse_record_array("text", [PayloadField("v", INT)])["v"]
    )
    assert dict(parsed_df.collect()) == expected


def test_equal_numbers_have_same_canonical_form(spark):
    payloads = [
        f'{{"n": [{number}], "s": ":1e2"}}'
        for number in ("12000000", "12000000.0", "1.2e7", "120000000E-1")
    ]
    assert set(canonicalize_values(spark, payloads).values()) == {
        '{"n":[12000000],"s":":1e2"}'
    }


def test_canonicalization_preserves_arbitrary_precision_numbers(spark):
    digits = "123456789012345678901234567890123456789012"
    cases = {
        digits: [f"{digits}.0", f"0.{digits}e42"],
        f"{digits[:-1]}3": [],
        "7" * 1500: [],
        f"-0.00{digits}": [f"-{digits}E-44"],
        "1e400": ["10.0E+399", "1" + "0" * 400],
        "-25e-400": ["-2.5e-399"],
        "0.05": ["5e-2"],
        "0": ["-0.0", "-0e999"],
    }
    expected = {
        f'{{"n": {literal}}}': f'{{"n":{canonical}}}'
        for canonical, variants in cases.items()
        for literal in (canonical, *variants)
    }
    assert canonicalize_values(spark, expected) == expected


def test_keys_sort_by_code_point_regardless_of_escaping(spark):
    document = {
        key: {key: key, "！": 1}
        for key in ("😀", "！", "\uffff", "\uffff ", "\uffff😀", "\\ud83d", "\\😀")
    }
    actual = canonicalize_values(
        spark, [json.dumps(document), json.dumps(document, ensure_ascii=False)]
    )
    assert set(actual.values()) == {
        json.dumps(document, sort_keys=True, ensure_ascii=False, separators=(",", ":"))
    }


def test_split_json_array_preserves_element_types_and_numeric_literals(spark):
    expected = {
        '[{"id": "d4999", "rate": 5, "sum": 1.50e400}]': [
            '{"id":"d4999","rate":5,"sum":1.50e400}'
        ],
        '["{}", null]': ['"{}"', "null"],
        "[]": [],
        **dict.fromkeys(["{}", "[1],[2]", "[01]", "[1"]),
    }
    assert (
        dict(
            make_text_df(spark, expected)
            .select("text", split_json_array("text"))
            .collect()
        )
        == expected
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_OBJECTS, min_size=20, max_size=40))
def test_canonical_form_is_sorted_compact_and_idempotent(spark, documents):
    compact = [
        json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))
        for value in documents
    ]
    indented = [json.dumps(document, indent=2) for document in documents]
    actual = canonicalize_values(spark, compact + indented)
    for compact_text, indented_text in zip(compact, indented, strict=True):
        assert actual[compact_text] == actual[indented_text]
        assert actual[compact_text].lower() == compact_text.lower() and json.loads(
            actual[compact_text]
        ) == json.loads(compact_text)
    assert all(
        text == canonical
        for text, canonical in canonicalize_values(spark, actual.values()).items()
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_OBJECTS, min_size=3, max_size=5))
def test_readable_flag_matches_python_parser_on_mutated_json(spark, documents):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    mutated_payloads = {
        text[:offset] + replacement + text[offset + delete_count :]
        for text in map(json.dumps, documents)
        for offset in range(len(text) + 1)
        for replacement, delete_count in [
            ("", 1),
            ("", 999),
            ("}", 0),
            ("]", 0),
            (",", 0),
            ('"', 0),
            ("{", 1),
        ]
    }
    fields = [
        PayloadField("nested", TEXT, "v.a"),
        PayloadField("w", (PayloadField("a", INT),)),
    ]
    actual_df = conform(make_text_df(spark, mutated_payloads), "text", fields).select(
        "text", "readable"
    )
    assert dict(actual_df.collect()) == {
        text: is_json_object(text) for text in mutated_payloads
    }
