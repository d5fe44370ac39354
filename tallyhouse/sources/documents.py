"""Read the document store directly through a Spark connector, or from JSON Lines exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, to_json

from tallyhouse.functions.json import TEXT, TIME
from tallyhouse.functions.times import timestamp
from tallyhouse.operators.payloads import PayloadField, validate

_KEY_AND_TIME = (
    PayloadField("object_id", TEXT, "_id"),
    PayloadField("update_ts", TIME),
)
_PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@dataclass(frozen=True)
class DocumentStore:
    """A Spark data source `format` and reader `options`; `{collection}` is a placeholder for the collection name."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, collection: str) -> DataFrame:
        """Read a collection as rows of document ID, update timestamp and JSON payload."""
        options = {
            name: str(value).replace("{collection}", collection)
            for name, value in self.options.items()
        }
        return wrap_documents(spark.read.format(self.format).options(**options).load())


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Convert typed documents to `object_id`, `update_ts` and a JSON `payload`.

    The payload preserves null fields and formats timestamps with second precision.
    """
    return documents.select(
        col("_id").cast("string").alias("object_id"),
        col("update_ts").cast("timestamp_ntz"),
        to_json(struct("*"), _PAYLOAD_JSON_OPTIONS).alias("payload"),
    )


def read_export(spark: SparkSession, export_dir: str, cursor: datetime) -> DataFrame:
    """Read the ID, update timestamp and raw line of each document updated after `cursor`.

    Lines without a valid ID or timestamp are also returned, with a rejection `reason`. Files are read as text to
    preserve undeclared fields.
    """
    lines = spark.read.text(export_dir, recursiveFileLookup=True).withColumnRenamed(
        "value", "object_value"
    )
    validated = validate(lines, "object_value", _KEY_AND_TIME)
    updated_or_invalid = validated.where(
        isnotnull("reason") | (col("update_ts") > timestamp(cursor))
    )
    return updated_or_invalid.select("object_id", "update_ts", "object_value", "reason")


def extract_export(
    spark: SparkSession, export_dir: str, cursor: datetime, target_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write an export to `target_dir` in one pass, partitioned by `quarantined`, and return (valid, quarantined) rows.

    `target_dir` must not already exist.
    """
    validated = read_export(spark, export_dir, cursor).selectExpr(
        "*", "reason IS NOT NULL AS quarantined"
    )
    validated.write.parquet(target_dir, partitionBy="quarantined")
    stored = spark.read.schema(validated.schema).parquet(target_dir)
    return (
        stored.where("NOT quarantined").select(
            "object_id", "update_ts", "object_value"
        ),
        stored.where("quarantined").selectExpr("reason", "object_value AS raw_text"),
    )
