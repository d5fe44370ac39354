"""Data quality checks on raw payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, explode, inline, isnull, lit, when

from tallyhouse.functions.json import canonical_text, json_type, parse_object
from tallyhouse.functions.keys import fingerprint
from tallyhouse.model.records import (
    COURIER,
    DELIVERY,
    LINE_NUMBERS,
    ORDER,
    ORDER_YEARS,
    PAYMENT,
    RESTAURANT,
    USER,
)
from tallyhouse.operators.constraints import (
    RangeRule,
    count_violations,
    raise_on_violations,
)
from tallyhouse.operators.lookups import with_canonical_id
from tallyhouse.operators.merges import union_all
from tallyhouse.operators.payloads import PayloadField, conform
from tallyhouse.runtime import materialize, spread
from tallyhouse.sources.landing import (
    API_DELIVERIES,
    ORDER_DOCS,
    RESTAURANT_DOCS,
    USER_DOCS,
    Landing,
)
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

_REJECT_SCHEMA = "source_table string, row_id bigint, reason string, raw_text string"
QUARANTINE = Table.of("quality", "quarantine", _REJECT_SCHEMA, "source_table", "row_id")


def quarantine_payloads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write every invalid record to the quarantine table, with its reject reason and raw text.

    With `strict`, raise `ConstraintViolation` after writing if any record is invalid, so that a run fails fast.
    """
    landing = Landing(spark, source_dir)
    rejects = union_all(
        record_type.invalid(landing.read(record_type.feed))
        .withColumnRenamed(record_type.row_id, "row_id")
        .withColumn("source_table", lit(record_type.feed.name))
        for record_type in (USER, RESTAURANT, ORDER, PAYMENT, COURIER, DELIVERY)
    )
    quarantined = Warehouse(spark, warehouse_dir).store(QUARANTINE, rejects)
    if strict:
        raise_on_violations(
            quarantined.drop("raw_text"), "The feeds hold invalid records"
        )
    return quarantined


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast delivery fields to their declared types; `bad_fields` lists those that are missing or failed to cast."""
    fields = [PayloadField(field.path[0], field.kind) for field in DELIVERY.fields]
    field_names = [field.name for field in fields]
    bad_fields = concat_ws(",", *(when(isnull(name), name) for name in field_names))
    conformed = conform(
        Landing(spark, source_dir).read(API_DELIVERIES), API_DELIVERIES.text, fields
    )
    return conformed.select("arrival_id", *field_names, bad_fields.alias("bad_fields"))


def check_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the incoming values that are null or out of range under each of the warehouse's constraints."""
    landing = Landing(spark, source_dir)
    orders = ORDER.readable(landing.read(ORDER.feed), "order_ts")
    menu_items = RESTAURANT.readable(landing.read(RESTAURANT.feed), "menu").select(
        inline("menu")
    )
    payments = PAYMENT.readable(landing.read(PAYMENT.feed), "lines")
    lines = payments.dropDuplicates(["event_id"]).select(inline("lines"))
    return union_all(
        [
            count_violations(
                orders, [RangeRule("order_year", "year(order_ts)", ORDER_YEARS)]
            ),
            count_violations(
                menu_items, [RangeRule("product_price", "product_price", ">= 0")]
            ),
            count_violations(
                lines,
                [
                    RangeRule(f"line_{field.name}", field.name, ">= 0")
                    for field in LINE_NUMBERS
                ],
            ),
        ]
    )


def profile_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the schemaless feeds' top-level fields by JSON type, with row counts and first and last seen times."""
    landing = Landing(spark, source_dir)
    payloads = union_all(
        spread(landing.read(feed)).select(
            lit(feed.name).alias("source_table"), "fetched_at", "payload"
        )
        for feed in (USER_DOCS, RESTAURANT_DOCS, ORDER_DOCS, API_DELIVERIES)
    )
    json_fields = payloads.select(
        "*", explode(parse_object("payload")).alias("member_name", "value")
    )
    return json_fields.groupBy(
        "source_table", "member_name", json_type("value").alias("json_type")
    ).agg(
        count("*").alias("row_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def canonicalize_order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order document as canonical JSON, with the first arrival id that has the same canonical content."""
    documents = spread(Landing(spark, source_dir).read(ORDER_DOCS))
    canonical = documents.select(
        "arrival_id", canonical_text("payload").alias("canonical")
    )
    fingerprinted = materialize(
        canonical.withColumn("content", fingerprint("canonical"))
    )
    return with_canonical_id(
        fingerprinted, "content", "arrival_id", "first_arrival_id"
    ).drop("content")
