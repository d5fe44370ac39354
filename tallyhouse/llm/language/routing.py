"""Shuffle counts and lookup requests by target model file, and responses back to blocks. Model files aren't shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.llm.support.arrays import run_offsets
from tallyhouse.llm.support.execution import column_to_numpy
from tallyhouse.llm.support.parcels import group_by_target


def reduce_by_target(
    parcels_df: DataFrame,
    n_targets: int,
    reduce_fn: Callable[[int, pa.ChunkedArray], pa.Table],
    schema: str,
) -> DataFrame:
    """Reduce the parcels of each target below `n_targets`, including empty targets so that every file is written."""

    def reduce_group(group: pa.Table) -> pa.Table:
        return reduce_fn(group["target"][0].as_py(), group["parcel"])

    placeholders_df = parcels_df.sparkSession.range(n_targets).selectExpr(
        "int(id) AS target", "0L AS origin", "X'' AS parcel"
    )
    return group_by_target(
        parcels_df.unionByName(placeholders_df), n_targets
    ).applyInArrow(reduce_group, schema)


def dispatch_requests(
    requests_df: DataFrame, lookup_fn: Callable[[int, pa.Array], pa.Array]
) -> DataFrame:
    """Return one (block, target, reply) row per request parcel, where `block` is the request's origin.

    Any task can open any file, so Spark may split a skewed target across tasks, each handling requests batch by batch.
    """

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(run_offsets(column_to_numpy(batch, "target"))):
                requests = batch[start:end]
                responses = lookup_fn(requests["target"][0].as_py(), requests["parcel"])
                yield pa.record_batch(
                    {
                        "block": requests["origin"],
                        "target": requests["target"],
                        "reply": responses,
                    }
                )

    rebalanced_df = requests_df.hint("rebalance", "target").sortWithinPartitions(
        "target"
    )
    return rebalanced_df.mapInArrow(
        handle_requests, "block bigint, target int, reply binary"
    )


def combine_with_responses(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    combine_fn: Callable[[pa.Table, pa.ChunkedArray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Combine each block's row with its responses, sorted by target to match the order of the requests."""

    def combine_group(row: pa.Table, responses: pa.Table) -> pa.Table:
        return combine_fn(row, responses.sort_by("target")["reply"])

    return (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(combine_group, schema)
    )
