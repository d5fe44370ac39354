"""Candidate generation: partition potentially similar sets into tiles of bounded size using prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their short prefixes. Each prefix
posting list is assigned a leader, and a set is shuffled once per distinct leader rather than once per shingle. Near
duplicates usually share one leader. A leader's neighbourhood that exceeds the tile size is split into chunks, which
are compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.lookups import lookup

TILE_KEY = ("leader", "low", "high")

# Minimum weight of a set, in shingles, so that the number of sets per tile is also bounded.
_MIN_WEIGHT = 128


def rank_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Reduce `sets` (set_id, shingles) to shared shingles, rarest first, and drop sets with too few to reach `percent`.

    `typicality` is the mean frequency of a set's shingles. Among near duplicates, it is highest for the original.
    """
    postings = sets.select(
        "set_id", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    ranked = (
        lookup(postings, frequencies, "shingle")
        .groupBy("set_id", col("size").cast("bigint").alias("size"))
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shingles"
            ),
            F.sum("count").alias("sightings"),
        )
    )
    candidates = ranked.where(
        100 * size("shingles").cast("bigint") >= percent * col("size")
    )
    return candidates.select(
        "set_id",
        "size",
        "shingles",
        (col("sightings") / col("size")).alias("typicality"),
    )


def elect_leaders(ranked: DataFrame, percent: int) -> DataFrame:
    """Return, per set_id, the `leaders` of its prefix posting lists that may contain a match, most typical first."""
    min_overlap = expr(f"(size * {percent} + 99) div 100").cast("int")
    prefix = F.slice("shingles", 1, size("shingles") - min_overlap + 1)
    postings = ranked.select(
        "*", posexplode(prefix).alias("position", "shingle")
    ).select(
        *("set_id", "size", "shingle"),
        struct((-col("typicality")).alias("rank"), "set_id").alias("claim"),
        expr(
            f"(size(shingles) - position) * {100 + percent}L div {percent} - size"
        ).alias("reach"),
    )
    # Positional filter: `reach` is the largest set size a posting can match. The smaller of two similar sets has
    # reach >= size, so a posting list without such an entry produces no links.
    list_stats = (
        postings.where("reach >= size")
        .groupBy("shingle")
        .agg(
            F.min("claim").alias("leader"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
    )
    candidates = lookup(postings, list_stats, "shingle").where(
        "reach >= smallest AND size <= farthest"
    )
    return candidates.groupBy("set_id").agg(
        sort_array(collect_set("leader"))["set_id"].alias("leaders")
    )


def find_cores(
    members: DataFrame, core_percent: float, tile_shingles: int
) -> DataFrame:
    """Return (set_id, core, copies) for members that are at least `core_percent` similar to their first leader.

    Only groups that exceed `tile_shingles` are considered. Links within a core are inferred from similarity to the
    leader without pairwise comparisons, which keeps the cost linear for very large groups of near duplicates.
    """
    assigned = members.select("*", col("leaders")[0].alias("core"))
    oversized = (
        assigned.groupBy("core")
        .agg(F.sum(_weight()).alias("weight"))
        .where(col("weight") > tile_shingles)
    )
    pivots = members.selectExpr(
        "set_id AS core", "size AS core_size", "shingles AS core_shingles"
    )
    pairs = lookup(assigned, pivots.join(oversized, "core", "left_semi"), "core")
    overlap = size(array_intersect("shingles", "core_shingles")).cast("bigint")
    is_similar = overlap * (100 + core_percent) >= core_percent * (
        col("size") + col("core_size")
    )
    return pairs.where(is_similar).select("set_id", "core", "copies")


def assign_tiles(members: DataFrame, cores: DataFrame, tile_shingles: int) -> DataFrame:
    """Replicate each member to every tile (leader, low, high) that needs it, adding `chunk` and `settled`.

    A pair is compared only under its first common leader, and is skipped if both sets are in the same core. To track
    this, `settled` lists a member's earlier leaders, or its core. The largest group with a common `settled` entry
    (`bloc`) gets separate chunks, which are never compared with each other. A neighbourhood that consists of a single
    such group produces no tiles.
    """
    memberships = members.join(cores.drop("copies"), "set_id", "left")
    memberships = memberships.select("*", posexplode("leaders").alias("n", "leader"))
    covered_leaders = F.slice(
        "leaders", 1, greatest("n", isnotnull("core").cast("int"))
    )
    memberships = memberships.withColumn("settled", covered_leaders).withColumn(
        "bloc", get("settled", 0)
    )

    groups = memberships.groupBy("leader", "bloc").agg(
        F.sum(_weight()).alias("weight"), count("*").alias("seats")
    )
    largest = F.max(when(isnotnull("bloc"), struct("weight", "bloc"))).alias("largest")
    totals = groups.groupBy("leader").agg(
        F.sum("weight").alias("weight"), F.sum("seats").alias("seats"), largest
    )
    largest_weight = coalesce("largest.weight", lit(0))
    isolated_weight = when(col("weight") > tile_shingles, largest_weight).otherwise(0)
    chunk_plans = totals.where(
        (col("seats") > 1) & (col("weight") > largest_weight)
    ).select(
        "leader",
        when(isolated_weight > 0, col("largest.bloc")).alias("bloc_apart"),
        ceil((col("weight") - isolated_weight) / tile_shingles).alias("open_chunks"),
        ceil(isolated_weight / tile_shingles).alias("bloc_chunks"),
    )

    is_isolated = col("bloc") == col("bloc_apart")
    salt = xxhash64("set_id")
    n_regular = col("open_chunks")
    chunk = when(is_isolated, n_regular + pmod(salt, "bloc_chunks")).otherwise(
        pmod(salt, n_regular)
    )
    paired_chunks = sequence(
        lit(0),
        when(is_isolated, n_regular).otherwise(n_regular + col("bloc_chunks")) - 1,
    )
    replicated = lookup(memberships, chunk_plans, "leader").select(
        "*", chunk.alias("chunk"), explode(paired_chunks).alias("partner")
    )
    tiled = replicated.select(
        "leader",
        least("chunk", "partner").alias("low"),
        greatest("chunk", "partner").alias("high"),
        *("chunk", "settled", "set_id", "size", "copies", "typicality", "shingles"),
    )
    # Repartition to avoid skew. The join already partitions by leader, so Spark would skip the shuffle and leave all
    # tiles of a large neighbourhood in one task.
    return tiled.repartition(*TILE_KEY)


def _weight() -> Column:
    return greatest("size", lit(_MIN_WEIGHT))
