"""Train the n-gram model and score documents with it.

No words or n-grams are pruned, so the model grows with the corpus and is never broadcast or collected. It is stored as
a folder of small files: lexicon buckets and trie shards. N-grams are sharded by their first two words, so one trie
traversal covers all orders at a position. To limit skew, the successors of a frequent first word are spread over a
number of shards proportional to its count. Scores don't depend on the number of shards or on the partitioning.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and one end token is appended to each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.language import trie
from tallyhouse.llm.language.blocks import Block, tokenize_into_blocks
from tallyhouse.llm.language.lexicon import (
    Lexicon,
    assign_word_ids,
    write_successor_counts,
    write_word_counts,
)
from tallyhouse.llm.language.routing import (
    dispatch_requests,
    reduce_by_target,
    combine_with_responses,
)
from tallyhouse.llm.support import shared_files
from tallyhouse.llm.support.arrays import (
    hash_to_bucket,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    run_start_mask,
    run_offsets,
    sort_with_indices,
)
from tallyhouse.llm.support.execution import store, stored
from tallyhouse.llm.support.parcels import (
    PARCEL_SCHEMA,
    address,
    pack,
    unpack_columns,
    unpack_records,
)
from tallyhouse.runtime import new_scratch_path
from tallyhouse.store.files import temporary_folder

_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}

# A first word can fill up to 1 / _PARTS_PER_SHARD of a shard before its successors are spread over more shards.
_PARTS_PER_SHARD = 16


class LanguageModel(NamedTuple):
    """Metadata for a model stored in `folder`."""

    folder: str
    order: int
    discount: float
    n_tokens: int
    n_words: int
    buckets: int
    shards: int

    @classmethod
    def load(cls, folder: str) -> LanguageModel:
        """Load a trained model from `folder`, even if it has been moved since training."""
        return cls(
            **shared_files.read_json(f"{folder}/model.json") | {"folder": folder}
        )

    @property
    def lexicon(self) -> Lexicon:
        """The unigram level of the model."""
        return Lexicon(self.folder, self.buckets)

    def shard_file(self, shard: int) -> str:
        """Return the path of a trie shard."""
        return f"{self.folder}/trie/{shard:07d}.arrow"


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.75,
    shard_tokens: int = 1_000_000,
) -> LanguageModel:
    """Train on all n-grams up to `order` in the full texts of `docs` (doc_id, text), writing to an empty shared `folder`.

    Each task builds one shard of about `shard_tokens` n-grams at a time. A null text is treated as empty and contributes
    its end token. Duplicate rows are each counted. Empty input produces a model with an empty vocabulary.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 2, and the discount between 0 and 1"
        )
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "language-model")
    shared_files.require_empty_folder(folder)
    with temporary_folder(spark) as temp_dir:
        with stored(tokenize_into_blocks(docs)) as tokenized_df:
            n_tokens, n_block_words = (
                total or 0
                for total in tokenized_df.agg(
                    F.sum("n_tokens"), F.sum("n_words")
                ).first()
            )
            lexicon = Lexicon(folder, n_block_words // shard_tokens + 1)
            n_words = write_word_counts(lexicon, tokenized_df)
            blocks_df = assign_word_ids(
                lexicon, tokenized_df, temp_dir, with_successors=False
            )
        model = LanguageModel(
            folder,
            order,
            discount,
            n_tokens,
            n_words,
            lexicon.buckets,
            n_tokens // shard_tokens + 1,
        )
        write_successor_counts(lexicon, _write_trie(model, blocks_df))
    shared_files.write_json(f"{folder}/model.json", model._asdict())
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each row of `docs` (doc_id, text). Return doc_id, n_tokens, n_known, base_score and score.

    `n_known` counts the tokens seen in training. `score` is the text's log10 probability, and `base_score` is the
    unigram-only equivalent, with add-0.5 smoothing over the vocabulary plus one unknown word. A null or empty text is
    scored on its end token. Duplicate rows and null ids are preserved, and other columns are ignored.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            sharded = _ShardedWindows(model, Block.unpack(row))
            yield address(sharded.shards, sharded.gapped_ids(), row["block"][0].as_py())

    def look_up_ngrams(shard: int, parcels: pa.Array) -> pa.Array:
        windows, offsets = _unpack_windows(parcels, model.order)
        return pack(
            trie.look_up(shared_files.read_arrays(model.shard_file(shard)), windows),
            offsets,
        )

    def compute_scores(row: pa.Table, responses: pa.ChunkedArray) -> pa.Table:
        block = Block.unpack(row)
        codes = unpack_records(responses, np.dtype(np.uint8))[0].reshape(
            -1, trie.codes_per_window(model.order)
        )
        scores = _score_block(
            model, block, codes.take(_ShardedWindows(model, block).places(), axis=0)
        )
        return pa.table({"doc_id": row["doc_ids"][0].values, **scores})

    schema = docs.select("doc_id").schema.toNullable()
    for name, data_type in _SCORE_TYPES.items():
        schema = schema.add(name, data_type)
    with temporary_folder(docs.sparkSession) as temp_dir:
        with stored(tokenize_into_blocks(docs)) as tokenized_df:
            blocks_df = assign_word_ids(
                model.lexicon, tokenized_df, temp_dir, with_successors=True
            )
        with stored(
            dispatch_requests(
                blocks_df.drop("doc_ids").mapInArrow(emit_requests, PARCEL_SCHEMA),
                look_up_ngrams,
            )
        ) as responses_df:
            return store(
                combine_with_responses(blocks_df, responses_df, compute_scores, schema)
            )


def _write_trie(model: LanguageModel, blocks_df: DataFrame) -> DataFrame:
    """Return parcels for `write_successor_counts`. Evaluating the result writes the trie shards as a side effect."""

    def emit_ngram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(Block.unpack, _iter_single_rows(batches)):
            sharded = _ShardedWindows(model, block)
            ids = sharded.gapped_ids()
            # A shard reads a word's count from the first n-gram that starts with it, which has a nonzero delta.
            yield address(
                sharded.shards,
                [*ids, sharded.counts, block.counts[sharded.windows[0]] * (ids[0] > 0)],
            )

    def write_shard(shard: int, parcels: pa.ChunkedArray) -> pa.Table:
        columns, _ = _unpack_windows(parcels, model.order + 2)
        arrays, word_ids, successors = trie.build_shard(
            columns[:-2], columns[-2], columns[-1], model.discount
        )
        shared_files.write_arrays(model.shard_file(shard), arrays)
        buckets, order = sort_with_indices(word_ids % model.buckets)
        return pa.table(
            address(buckets, [word_ids[order] // model.buckets, successors[order]])
        )

    return reduce_by_target(
        blocks_df.drop("doc_ids").mapInArrow(emit_ngram_counts, PARCEL_SCHEMA),
        model.shards,
        write_shard,
        PARCEL_SCHEMA,
    )


class _ShardedWindows:
    """A block's distinct `windows` with their `counts` and `shards`, sorted by shard and then by word ids."""

    def __init__(self, model: LanguageModel, block: Block) -> None:
        self._block = block
        self._coded = trie.WindowKeys(block.windows(model.order))
        sorted_keys = np.sort(self._coded.keys)
        offsets = run_offsets(sorted_keys)
        distinct_keys = sorted_keys[offsets[:-1]]
        first_words, second_words, *_ = self._coded.columns(distinct_keys)
        id_hashes = mix64(block.ids.astype(np.uint64))
        shards_per_word = (
            block.counts // (model.n_tokens // (model.shards * _PARTS_PER_SHARD) + 1)
            + 1
        )
        salts = (id_hashes & 0xFFFFFFFF).view(np.int64)[second_words] * shards_per_word[
            first_words
        ] >> 32
        shards = (
            hash_to_bucket(id_hashes, model.shards)[first_words] + salts
        ) % model.shards
        self.shards, self._order = sort_with_indices(shards)
        self.windows, self.counts = (
            self._coded.columns(distinct_keys[self._order]),
            np.diff(offsets)[self._order],
        )

    def gapped_ids(self) -> list[np.ndarray]:
        """Return the windows as word ids. The first column is sorted per parcel and delta-encoded to save space."""
        first_ids, *other_ids = (self._block.ids[column] for column in self.windows)
        return [
            np.where(
                run_start_mask(self.shards), first_ids, np.diff(first_ids, prepend=0)
            ),
            *other_ids,
        ]

    def places(self) -> np.ndarray:
        """Return the index of each token's window among the block's distinct windows."""
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        window_indices = np.empty_like(self._coded.keys)
        window_indices[np.argsort(self._coded.keys)] = np.repeat(
            inverse_order, self.counts[inverse_order]
        )
        return window_indices


def _unpack_windows(
    parcels: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    columns, offsets = unpack_columns(parcels, n_columns)
    prefix_sums = lengths_to_offsets(columns[0])
    columns[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return columns, offsets


def _score_block(
    model: LanguageModel, block: Block, codes: np.ndarray
) -> dict[str, np.ndarray]:
    """Score texts by interpolating from unigrams up. Each token's `codes` row is for the window one token earlier."""
    unigram = ((block.counts + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1)))[
        block.tokens
    ]
    backoff = np.where(
        block.counts > 0,
        model.discount * block.successors / np.maximum(block.counts, 1),
        1.0,
    )
    probability = (
        trie.PROBABILITIES[codes[:, 0]] + backoff[np.roll(block.tokens, 1)] * unigram
    )
    token_positions = concat_ranges(np.zeros_like(block.lengths), block.lengths)
    for lag in range(1, model.order - 1):
        backoff, discounted_prob = (
            trie.PROBABILITIES[np.roll(codes[:, 2 * lag - i], lag)] for i in (1, 0)
        )
        probability = np.where(
            token_positions >= lag, discounted_prob + backoff * probability, probability
        )
    is_known = block.counts[block.tokens] > 0
    per_token = {
        "n_known": is_known,
        "base_score": np.log10(unigram),
        "score": np.log10(probability),
    }
    offsets = lengths_to_offsets(block.lengths)
    return {"n_tokens": block.lengths} | {
        name: reduce_lists(values, offsets) for name, values in per_token.items()
    }


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))
