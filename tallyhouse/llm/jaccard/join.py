"""Exact Jaccard self-join, in stages that progressively reduce the data.

1. Deduplicate identical shingle sets, so any number of exact duplicates becomes a single row.
2. Prune sets that share too few shingles with the whole corpus to be similar to any other set (`shingles`).
3. Group the remaining sets with their candidate matches in tiles of bounded size (`neighbourhoods`).
4. Find the links in each tile by set-relation skipping, and emit them as counts and a spanning forest (`tiles`).
5. Merge the forests into connected components.

No stage introduces false negatives. Shingles are compared by 64-bit hash, and each stage is written to shared storage.
"""

from __future__ import annotations

from contextlib import ExitStack
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.llm.jaccard import neighbourhoods
from tallyhouse.llm.jaccard.shingles import (
    count_shared_shingles,
    shingle_list,
    shingle_summary,
)
from tallyhouse.llm.jaccard.tiles import LINK_SCHEMA, join_tile
from tallyhouse.llm.support.execution import store, stored
from tallyhouse.llm.support.identity import DOC_KEY, join_by_key, with_doc_key
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookups import lookup


class SimilarityConfig(NamedTuple):
    """Settings for linking documents whose `words`-word shingle sets have a Jaccard similarity of at least `percent`.

    A task holds at most about twice `tile_shingles` shingles at a time. This only affects the plan, not the result.
    """

    words: int = 5
    percent: int = 75
    tile_shingles: int = 1_000_000


NEAR_DUPLICATES = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Cluster `docs` (doc_id, text) and return doc_id, n_shingles, component_id and n_links for each row.

    `component_id` is the smallest doc_id in the row's connected component, and `n_links` is the number of other rows
    directly linked to it. Null and blank texts have no shingles or links, and long texts are not truncated.
    Duplicate rows are treated as separate documents and linked like any other duplicates. `component_id` is null only
    if every id in the component is null. Other columns are ignored, and empty input produces no rows.
    """
    clusters = _assign_components(with_doc_key(docs), config, count_links=True)
    component_id = coalesce("head.doc_id", "doc_id").alias("component_id")
    return clusters.select(
        "doc_id", col("size").alias("n_shingles"), component_id, "n_links"
    )


def keep_one_per_class(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest doc_id in each `cluster_near_duplicates` cluster.

    All columns are preserved. If several rows share that id, only one is kept. Rows without words belong to no cluster
    and are always kept.
    """
    keyed_docs = with_doc_key(docs)
    clusters = _assign_components(keyed_docs, config, count_links=False).where(
        "copies > 1 OR source != head"
    )
    is_canonical = col("head.doc_id").eqNullSafe(col("doc_id")) & (
        col("head.text_hash") == col("text_hash")
    )
    duplicate_keys = store(
        clusters.select(*DOC_KEY, is_canonical.alias("stays")).distinct()
    )
    n_keys = duplicate_keys.count()
    canonical = join_by_key(
        keyed_docs, duplicate_keys.where("stays"), n_keys, "left_semi"
    ).dropDuplicates(DOC_KEY)
    return (
        join_by_key(keyed_docs, duplicate_keys, n_keys, "left_anti")
        .unionByName(canonical)
        .select("row.*")
    )


def _assign_components(
    keyed_docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's key with its shingle set's size, copies and n_links.

    `source` identifies the canonical row of the set, and `head` the canonical row of its connected component.
    """
    if not 0 < config.percent <= 100 or config.words < 1:
        raise ValueError(f"Cannot join by {config}")
    summaries = store(
        keyed_docs.select(*DOC_KEY, shingle_summary(config.words).alias("set")).select(
            *DOC_KEY, "set.*"
        )
    )
    source = F.min(struct(isnull("doc_id").alias("nameless"), *DOC_KEY)).alias("source")
    distinct_sets = (
        summaries.where("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.count("*").alias("copies"), source)
    )
    sets = store(distinct_sets.withColumn("set_id", monotonically_increasing_id()))

    links = _link_similar_sets(keyed_docs, sets, config, count_links)
    labels = find_connected_components(
        links.selectExpr("set_id AS node", "root AS value")
    ).selectExpr("node AS set_id", "label")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked = store(
        sets.select("set_id", "source")
        .join(labels, "set_id")
        .join(link_counts, "set_id")
    )
    components = lookup(
        linked.drop("source"),
        linked.groupBy("label").agg(F.min("source").alias("head")),
        "label",
    )

    assignments = sets.join(components, "set_id", "left").select(
        *("fingerprint", "copies", "source"),
        coalesce("head", "source").alias("head"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return lookup(summaries, assignments, "fingerprint", "left").fillna({"n_links": 0})


def _link_similar_sets(
    keyed_docs: DataFrame, sets: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Find similar sets and return `LINK_SCHEMA` rows, in which sets with the same root are connected.

    If `count_links` is true, summing n_links per set gives its total link count.
    """
    words, percent, tile_shingles = config
    # Sets within half the maximum distance of a pivot are pairwise linked; within the full distance they are at least
    # transitively connected.
    core_percent = (100 + percent) / 2 if count_links else percent

    def get_texts(selected_sets: DataFrame, count: int) -> DataFrame:
        return join_by_key(
            keyed_docs, selected_sets.select("set_id", "source.*"), count
        ).select("set_id", "text")

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return join_tile(tile, percent)

    with ExitStack() as stack:

        def store_stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(stored(df))

        n_sets, n_shingles = sets.agg(F.count("*"), F.sum("size")).first()
        shared_counts = count_shared_shingles(
            get_texts(sets, n_sets), words, n_shingles or 0
        )
        candidates = sets.join(shared_counts, "set_id").where(
            100 * col("n_shared") >= percent * col("size")
        )
        candidates = store_stage(candidates.select("set_id", "source", "copies"))

        texts = get_texts(candidates, candidates.count()).dropDuplicates(["set_id"])
        shingled = store_stage(
            texts.select("set_id", shingle_list(words).alias("shingles"))
        )
        ranked = store_stage(neighbourhoods.rank_shingles(shingled, percent))
        leaders = neighbourhoods.elect_leaders(ranked, percent)
        members = store_stage(
            ranked.join(leaders, "set_id").join(candidates.drop("source"), "set_id")
        )

        cores = store_stage(
            neighbourhoods.find_cores(members, core_percent, tile_shingles)
        )
        tiles = neighbourhoods.assign_tiles(members, cores, tile_shingles).groupBy(
            *neighbourhoods.TILE_KEY
        )
        cores_with_totals = lookup(
            cores,
            cores.groupBy("core").agg(F.sum("copies").alias("all_copies")),
            "core",
        )
        core_links = cores_with_totals.selectExpr(
            "set_id", "core AS root", "all_copies - copies AS n_links"
        )
        return store(
            tiles.applyInArrow(find_tile_links, LINK_SCHEMA).unionByName(core_links)
        )
