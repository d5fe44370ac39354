"""Train the node classifier and use its scores to extract each page's main text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tallyhouse.llm.pages.boosting import BoostedTrees, fit_trees
from tallyhouse.llm.pages.dom import Nodes, parse_pages
from tallyhouse.llm.pages.features import compute_node_features
from tallyhouse.llm.support.arrays import to_arrow_lists
from tallyhouse.llm.support.execution import (
    iter_batch_slices,
    column_to_numpy,
    map_text_batches,
    apply_corpus_settings,
    stored,
    sanitize_text,
)
from tallyhouse.llm.support.samples import sample_by_hash

BLOCK_SEPARATOR = "\n\n"


def train_extractor(labelled_df: DataFrame, max_nodes: int = 120_000) -> BoostedTrees:
    """Train a main-text node classifier on pages (html) labelled with `dom.LABEL_ATTRIBUTE`.

    Pages are parsed on the executors, and features for at most `max_nodes` nodes are collected to the driver.
    `layouts.generate_synthetic_pages` generates labelled pages; add hand-labelled ones for sites the model gets wrong.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["html"])
        ):
            nodes = parse_pages(pages["html"].to_pylist())
            features = compute_node_features(nodes)
            index = np.arange(len(nodes.text))
            page = np.cumsum(nodes.parent == index) - 1
            yield pa.record_batch(
                {
                    "node": column_to_numpy(pages, "page")[page]
                    + index
                    - np.flatnonzero(nodes.parent == index)[page],
                    "features": to_arrow_lists(
                        features.ravel(),
                        np.arange(len(features) + 1) * features.shape[1],
                    ),
                    "label": nodes.subtree_sums(nodes.labelled_main) > 0,
                }
            )

    pages_df = labelled_df.select(sanitize_text("html").alias("html")).withColumn(
        "page", xxhash64("html")
    )
    with stored(
        pages_df.mapInArrow(
            build_examples, "node bigint, features array<float>, label boolean"
        )
    ) as nodes_df:
        examples = sample_by_hash(
            nodes_df, col("node"), nodes_df.count(), max_nodes
        ).toArrow()
    if not len(examples):
        raise ValueError("There are no labelled pages to learn from")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    return fit_trees(features, column_to_numpy(examples, "label"))


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees, output_col: str = "text"
) -> DataFrame:
    """Extract the main text of each full `html` page into `output_col`, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. A single line break counts as whitespace; two in a row end a block. Null or empty html and pages
    without main text yield an empty string. Pages of any size and depth are processed independently, with no shuffle
    or deduplication.
    """

    def extract(html: pa.Array) -> pa.Array:
        nodes = parse_pages(html.to_pylist())
        return join_page_texts(
            nodes, decode(nodes.parent, model.log_odds(compute_node_features(nodes)))
        )

    return apply_corpus_settings(pages_df).withColumn(
        output_col, map_text_batches(extract, "string", "html")
    )


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely mask of nodes to keep, subject to no kept node having a dropped ancestor.

    A bottom-up pass scores each node as its own log-odds plus the positive scores of its children. A top-down pass
    keeps a node if its score is positive and its parent is kept. High-confidence paragraphs can therefore outweigh an
    uncertain container, while a fluent paragraph inside a confidently rejected comment thread is dropped.
    """
    parent_ids = parents.tolist()
    scores = log_odds.tolist()
    for node in reversed(range(len(parent_ids))):
        if scores[node] > 0 and parent_ids[node] != node:
            scores[parent_ids[node]] += scores[node]
    keep_mask = [score > 0 for score in scores]
    for node, parent in enumerate(parent_ids):
        keep_mask[node] &= keep_mask[parent]
    return np.array(keep_mask, bool)


def join_page_texts(nodes: Nodes, keep_mask: np.ndarray) -> pa.Array:
    """Concatenate the text of the leaves selected by `keep_mask` into one string per page."""
    roots = np.flatnonzero(nodes.parent == np.arange(len(keep_mask)))
    blocks = [
        text if keep else "" for text, keep in zip(nodes.text, keep_mask.tolist())
    ]
    pages = (
        blocks[start:end] for start, end in pairwise([*roots.tolist(), len(keep_mask)])
    )
    return pa.array(
        [BLOCK_SEPARATOR.join(filter(None, page)) for page in pages], pa.string()
    )
