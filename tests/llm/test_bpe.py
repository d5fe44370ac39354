"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import hashlib
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import bpe_round_trip, read_table
from tallyhouse.llm.tokens.bpe import Vocabulary, decode, encode
from tallyhouse.llm.tokens.pieces import SPLIT_PATTERN, pretokenize
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

EDGE_CASE_TEXTS = st.lists(
    st.text("'strevmld S1٣.!  \n\t\x1c\x85\u00a0\u3000é漢😀", max_size=25),
    min_size=1,
    max_size=6,
)
BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@settings(deadline=None, max_examples=400)
@given(texts=EDGE_CASE_TEXTS)
def test_pretokens_match_regex_and_token_ids_match_tiktoken(
    vocabulary, library_encoding, texts
):
    pretokens, offsets = pretokenize(pa.array(texts), vocabulary.classes)
    actual = [
        pretokens[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library_encoding.encode_ordinary, texts)
    )


def test_character_classes_match_tiktoken_for_all_assigned_code_points(
    vocabulary, library_encoding
):
    assigned_chars = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    text = "".join(f"{character}'s  {character}" for character in assigned_chars)
    assert vocabulary.encode(pa.array([text]))[
        0
    ].values.to_numpy().tolist() == library_encoding.encode_ordinary(text)


@pytest.mark.parametrize("length", [3, 64, 256, 257, 5_000])
def test_merges_leftmost_first_for_any_pretoken_length(
    vocabulary, library_encoding, length
):
    texts = [
        (pattern * length)[:length]
        for pattern in ("a", " ", "=", "ab", "0123456789", "schließlich")
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library_encoding.encode_ordinary, texts)
    )


def test_pretoken_in_vocabulary_encodes_without_merges():
    assert Vocabulary.of(BYTE_VOCAB | {b"abc": 300}).encode(
        pa.array(["abc", "abcd"])
    ).to_pylist() == [[300], list(b"abcd")]


def test_edge_case_documents_round_trip_losslessly(spark, vocabulary, library_encoding):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumnsRenamed(
        {"label": "token_ids", "draw": "decoded"}
    )
    actual = decode(encode(docs_df, vocabulary), vocabulary).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        assert row.token_ids == library_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert rows(
        decode(encode(invalid_df, vocabulary), vocabulary), "string(decoded)"
    ) == [("a\ufffdb",)]


def test_invalid_token_ids_decode_to_null(spark):
    token_ids_df = spark.createDataFrame(
        enumerate([[97], [], None, [97, -1], [256], [None]]),
        "n int, token_ids array<int>",
    )
    decoded = [
        value
        for _, value in rows(
            decode(token_ids_df, Vocabulary.of(BYTE_VOCAB)), "n", "decoded"
        )
    ]
    assert decoded == [b"a", b"", None, None, None, None]


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, library_encoding):
    def compute_digests(text):
        token_ids = library_encoding.encode_ordinary(text)
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )

    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert rows(bpe_round_trip(spark, sample_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    ]
