"""Byte-level BPE encoding and decoding with a published rank table, without special tokens."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.support.arrays import (
    from_bytes,
    lengths_to_offsets,
    reduce_lists,
    to_arrow_lists,
)
from tallyhouse.llm.support.execution import map_text_batches, apply_corpus_settings
from tallyhouse.llm.tokens.merging import NO_TOKEN, PairTable, merge_pieces
from tallyhouse.llm.tokens.pieces import build_character_classes, pretokenize

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


class Vocabulary(NamedTuple):
    """Token bytes by id and the lookup tables for encoding. Its size depends only on the rank file (about 8 MB)."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: PairTable
    classes: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from token ranks, which are also the token ids. All 256 single bytes must be tokens."""
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(tokens, byte_ids, PairTable.of(ranks), build_character_classes())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Pieces are deduplicated within the batch, so each is merged only once."""
        pieces, offsets = pretokenize(texts, self.classes)
        dict_encoded = pieces.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_arrow_lists(ids.values, ids.offsets.to_numpy()[offsets])

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, offsets = from_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece that is in the vocabulary maps directly to its id, even if no sequence of merges produces it.
        piece_ids = pc.index_in(pieces, self.tokens).fill_null(NO_TOKEN).to_numpy()
        in_vocab = piece_ids != NO_TOKEN
        ids = np.where(np.repeat(in_vocab, lengths), NO_TOKEN, self.byte_ids[data])
        ids[starts[in_vocab]] = piece_ids[in_vocab]
        merge_pieces(ids, starts[~in_vocab], lengths[~in_vocab], self.pairs)
        has_token = ids != NO_TOKEN
        return to_arrow_lists(
            ids[has_token], lengths_to_offsets(reduce_lists(has_token, offsets))
        )


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a vocabulary from a file with one base64-encoded token and its rank per line.

    `path` defaults to `MULTILINGUAL_RANKS` in `$TOKENIZER_DIR`. Executors don't need the file.
    """
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
        .read_bytes()
        .splitlines()
    )
    return Vocabulary.of(
        {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    input_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Encode the full text in `input_col` to token ids in `output_col`, replacing any column of that name.

    Null and empty texts have no tokens. Rows are encoded independently, with no shuffle or deduplication.
    """
    return apply_corpus_settings(docs).withColumn(
        output_col, map_text_batches(vocabulary.encode, "array<int>", input_col)
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the token ids in `input_col` to bytes in `output_col`, replacing any column of that name.

    The result is null if the list is null or contains an unknown id. Cast it to a string to recover the text.
    """
    tokens = vocabulary.tokens

    def decode_batch(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            to_arrow_lists(tokens.take(pc.if_else(in_range, flat_ids, None)), offsets),
            b"",
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    return apply_corpus_settings(df).withColumn(
        output_col, arrow_udf(decode_batch, "binary")(input_col)
    )
