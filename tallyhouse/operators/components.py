"""Connected components of a graph in which nodes are linked by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020)
directly on the (node, value) pairs, avoiding pairwise edges between nodes that share a value. Each iteration merges
every node into a neighbour chosen by a reseeded hash. The graph shrinks by a constant factor on average, so even
a long chain takes a logarithmic number of iterations, each cheaper than the last.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from tallyhouse.operators.lookups import lookup
from tallyhouse.runtime import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return one row per `node` that shares a `value` with another node, with its component `label`.

    The label is one of the component's nodes. `pairs` is read twice, so it should already be materialized.
    """
    merge_mappings: list[DataFrame] = []
    for seed in count():
        observation = Observation()
        shared_pairs = materialize(
            _find_shared_values(pairs, seed).observe(
                observation, F.count("*").alias("pairs")
            )
        )
        if observation.get["pairs"] == 0:
            break
        merge_mappings.append(materialize(_find_merge_targets(shared_pairs)))
        pairs = (
            lookup(shared_pairs, merge_mappings[-1], "node")
            .selectExpr("label AS node", "value")
            .distinct()
        )

    labels = shared_pairs.selectExpr("node", "node AS label")
    for mapping in reversed(merge_mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final_label")
        labels = lookup(mapping, final_labels, "label", "left").selectExpr(
            "node", "coalesce(final_label, label) AS label"
        )
    return labels


def _find_shared_values(pairs: DataFrame, seed: int) -> DataFrame:
    """Return the pairs whose value still links multiple nodes, with that value's lowest-hash node as `leader`."""
    leaders = pairs.groupBy("value").agg(
        F.min(struct(xxhash64("node", lit(seed)).alias("hash"), "node")).alias(
            "leader"
        ),
        (F.min("node") != F.max("node")).alias("links"),
    )
    return lookup(pairs, leaders.where("links").drop("links"), "value")


def _find_merge_targets(shared_pairs: DataFrame) -> DataFrame:
    """Follow each node's lowest-hash leader for two hops, which contracts chains about twice as fast as one hop."""
    min_leaders = shared_pairs.groupBy("node").agg(F.min("leader")["node"].alias("via"))
    return lookup(
        min_leaders, min_leaders.selectExpr("node AS via", "via AS label"), "via"
    ).select("node", "label")
