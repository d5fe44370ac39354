"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard import neighbourhoods, tiles
from tallyhouse.llm.jaccard.join import (
    SimilarityConfig,
    keep_one_per_class,
    cluster_near_duplicates,
)
from tallyhouse.llm.queries import jaccard_classes, read_table
from tallyhouse.llm.support.arrays import lengths_to_offsets
from tallyhouse.llm.support.identity import BROADCAST_SETTING
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    prose,
    words_of,
)


def brute_force_components(docs, shingle_size=5, threshold_pct=75):
    """Compare all pairs and return a Counter of (doc_id, n_shingles, component_id, n_links), one tuple per row."""
    tokenized_docs = [words_of(text, lower=True) for _, text in docs]
    shingle_sets = [
        {
            tuple(w[i : i + shingle_size])
            for i in range(max(len(w) - shingle_size + 1, bool(w)))
        }
        for w in tokenized_docs
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j
            and a
            and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
        ]
        for i, a in enumerate(shingle_sets)
    ]

    def find_component_id(start):
        visited, frontier = {start}, {start}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in adjacency[node]
            }
            - visited
        ):
            visited |= frontier
        return min(
            (docs[node][0] for node in visited if docs[node][0] is not None),
            default=None,
        )

    return Counter(
        (docs[i][0], len(shingle_sets[i]), find_component_id(i), len(adjacency[i]))
        for i in range(len(docs))
    )


def make_near_duplicate_corpus():
    """Build tight and loose clusters, a transitive chain, shared boilerplate, and a pair on each side of the threshold."""
    texts = [apply_random_edits(prose(1, 200), seed, seed % 2) for seed in range(60)]
    texts += [apply_random_edits(prose(2, 90), seed, seed % 5) for seed in range(90)]
    texts += [
        " ".join(prose(3, 400).split()[start : start + 80])
        for start in range(0, 320, 8)
    ]
    texts += [
        f"{prose(4, 40)} {prose(100 + seed, seed % 15 + 1)}" for seed in range(60)
    ]
    texts += [prose(200 + seed, 30) for seed in range(20)] + [
        prose(1, 200).upper(),
        "a b c d",
        "A  b c D",
        "a b c",
    ]
    for seed, prefix_length in ((5, 79), (6, 78)):
        texts += [prose(seed, 104), " ".join(prose(seed, 104).split()[:prefix_length])]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, prose(2, 90))]


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    assert Counter(rows(jaccard_classes(spark, sample_dir))) == brute_force_components(
        docs
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_shingles=1_500),
        SimilarityConfig(3, 50, 3_000),
    ],
)
def test_links_and_clusters_match_brute_force_for_any_tile_size(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr("tallyhouse.llm.jaccard.shingles.SHINGLES_PER_BUCKET", 5_000)
    docs = make_near_duplicate_corpus()
    assert Counter(
        rows(cluster_near_duplicates(make_documents_df(spark, docs), similarity))
    ) == brute_force_components(docs, *similarity[:2])


def test_keeps_one_row_per_cluster_and_preserves_schema_without_broadcasts(
    spark, settings, many_tasks
):
    settings({BROADCAST_SETTING: "0"})
    docs = make_near_duplicate_corpus()
    docs_df = make_documents_df(spark, docs)
    deduplicated_df = keep_one_per_class(docs_df, SimilarityConfig(tile_shingles=1_500))
    representatives = Counter(
        doc_id
        for doc_id, _, component_id, _ in brute_force_components(docs).elements()
        if doc_id == component_id
    )
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    assert Counter(
        row.doc_id for row in deduplicated_df.collect()
    ) == representatives - Counter([9008])


def test_duplicate_rows_across_partitions_do_not_inflate_link_counts(spark):
    docs = [
        *[(1, prose(1))] * 300,
        (2, apply_random_edits(prose(1), 0, 1)),
        (3, prose(3)),
    ]
    assert Counter(
        rows(cluster_near_duplicates(make_documents_df(spark, docs, partitions=4)))
    ) == brute_force_components(docs)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_finds_overlaps_of_similar_sets_with_few_index_probes(monkeypatch, seed):
    rng = random.Random(seed)
    members = [
        set(range(10, 60)) ^ set(rng.sample(range(70), rng.randint(0, 12)))
        for _ in range(80)
    ]
    sizes = np.array(list(map(len, members)))
    shingle_sets = tiles.ShingleSets(
        np.concatenate([sorted(member) for member in members]),
        lengths_to_offsets(sizes),
        sizes,
    )
    probes = []
    original_candidates = tiles.BlockIndex.candidates
    monkeypatch.setattr(
        tiles.BlockIndex,
        "candidates",
        lambda index, query: probes.append(query) or original_candidates(index, query),
    )

    overlap_by_pair = {
        frozenset((i, j)): overlap
        for i, neighbours, overlaps in tiles.find_overlaps(
            shingle_sets, np.ones(len(members), bool), 75
        )
        for j, overlap in zip(neighbours, overlaps)
    }
    for i, a in enumerate(members):
        for j, b in enumerate(members[:i]):
            if frozenset((i, j)) in overlap_by_pair or 4 * len(a & b) >= 3 * len(a | b):
                assert overlap_by_pair[frozenset((i, j))] == len(a & b)
    assert len(probes) < len(members) / 4


def test_dense_cluster_needs_no_tiles_and_outliers_use_bounded_tiles(spark):
    def make_members_df(num_outliers):
        shingle_sets = [
            [
                *range(1_000 + i, 1_001 + i),
                *range(150 if i >= 400 - num_outliers else 199),
            ]
            for i in range(400)
        ]
        records = [
            (i, len(shingles), shingles, 1.0, [0], 1)
            for i, shingles in enumerate(shingle_sets)
        ]
        schema = "set_id long, size long, shingles array<long>, typicality double, leaders array<long>, copies long"
        return spark.createDataFrame(records, schema)

    def get_tile_sizes(members_df):
        tiled_df = neighbourhoods.assign_tiles(
            members_df, neighbourhoods.find_cores(members_df, 87.5, 8_000), 8_000
        )
        return [
            size
            for (size,) in rows(
                tiled_df.groupBy("low", "high").agg(F.sum("size").alias("size")), "size"
            )
        ]

    assert get_tile_sizes(make_members_df(num_outliers=0)) == []
    sizes = get_tile_sizes(make_members_df(num_outliers=3))
    assert max(sizes) < 2 * 8_000
    assert sum(sizes) < 1.2 * 400 * 200
