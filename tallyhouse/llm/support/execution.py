"""Run vectorised code over texts in bounded batches, and materialise intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyhouse.llm.support.arrays import lengths_to_offsets, run_offsets
from tallyhouse.runtime import QUERY_SETTINGS, configure, new_scratch_path
from tallyhouse.store.files import temporary_folder

# A task's working memory is tens of times its batch size. A single text over this limit is still processed whole.
BATCH_BYTES = 2 << 20

CORPUS_SETTINGS = {
    **QUERY_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be megabytes and readers load whole row groups, so keep groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def apply_corpus_settings(rows: DataFrame) -> DataFrame:
    """Apply any `CORPUS_SETTINGS` not already set on the session and return `rows` unchanged."""
    configure(rows.sparkSession, CORPUS_SETTINGS)
    return rows


def sanitize_text(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices covering about `BATCH_BYTES` of text each, regardless of the session's batch size."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, end) for start, end in pairwise(run_offsets(starts // BATCH_BYTES))
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str
) -> Column:
    """Apply `func` as an Arrow UDF to batches of untruncated texts, passing nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    # Mark the UDF nondeterministic, or the optimiser inlines it into every filter on its result and evaluates it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(column))


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `rows` as Parquet in a new folder (under the shared folder by default) and read them back.

    Upstream shuffle files are cleaned up, since they are not needed after the write, even if executors are lost.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    with releasing_shuffles(spark):
        apply_corpus_settings(rows).write.options(**_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise `rows` with `store` in a temporary folder that is deleted on exit."""
    with temporary_folder(rows.sparkSession) as folder:
        yield store(rows, folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files as each action finishes, instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def column_to_numpy(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Convert a numeric or boolean column, which must not contain nulls, to a NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)
