"""Dimension tables, each built from one feed's valid records, with one row per business key and a surrogate key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode

from tallyhouse.functions.keys import surrogate_id
from tallyhouse.functions.times import (
    OPEN_END,
    calendar_parts,
    timestamp,
    truncate_to_second,
)
from tallyhouse.model.records import API_VERSION, DOCUMENT_VERSION
from tallyhouse.operators.constraints import first_failed_check
from tallyhouse.operators.merges import earliest, latest

# If a product appears more than once in a menu, the last position takes precedence.
LISTING_VERSION = (*DOCUMENT_VERSION, "menu_position")

MENU_ITEM_CHECKS = {
    "no_product_id": "product_id IS NOT NULL",
    "no_name": "product_name IS NOT NULL",
    "no_usable_price": "product_price IS NOT NULL",
    "negative_price": "product_price >= 0",
}


def build_surrogate_keys(**business_keys: str) -> dict[str, Column]:
    """Build an `<entity>_sk` surrogate key column from each entity's business key column."""
    return {
        f"{entity}_sk": surrogate_id(key_col)
        for entity, key_col in business_keys.items()
    }


def build_open_validity_columns(start_col: str) -> dict[str, Column]:
    """Build `active_from` and `active_to` for an open-ended validity interval starting at `start_col`."""
    return {
        "active_from": truncate_to_second(start_col),
        "active_to": timestamp(OPEN_END),
    }


def users(versions: DataFrame) -> DataFrame:
    """Return the latest version of each user."""
    return latest(versions, ["user_id"], DOCUMENT_VERSION).withColumns(
        build_surrogate_keys(user="user_id")
    )


def restaurants(versions: DataFrame) -> DataFrame:
    """Return the latest version of each restaurant, valid from its update timestamp."""
    latest_versions = latest(versions.drop("menu"), ["restaurant_id"], DOCUMENT_VERSION)
    return latest_versions.withColumns(
        build_surrogate_keys(restaurant="restaurant_id")
        | build_open_validity_columns("update_ts")
    )


def explode_menu_items(versions: DataFrame) -> DataFrame:
    """Explode each restaurant version into one row per menu item, setting `reason` on invalid items."""
    items = versions.select(
        "*", posexplode("menu").alias("menu_position", "item")
    ).select("*", "item.*")
    return items.drop("restaurant_name", "menu", "item").withColumn(
        "reason", first_failed_check(MENU_ITEM_CHECKS)
    )


def listings(versions: DataFrame) -> DataFrame:
    """Return the valid menu items of each restaurant version."""
    return explode_menu_items(versions).where("reason IS NULL").drop("reason")


def products(versions: DataFrame) -> DataFrame:
    """Return each product's latest listing across all menu versions, so that historical sales still resolve."""
    surrogate_keys = build_surrogate_keys(
        product="product_id", restaurant="restaurant_id"
    )
    return latest(listings(versions), ["product_id"], LISTING_VERSION).withColumns(
        surrogate_keys | build_open_validity_columns("update_ts")
    )


def get_distinct_order_times(order_versions: DataFrame) -> DataFrame:
    """Return each distinct order timestamp as `ts`, with its `date`."""
    return order_versions.selectExpr(
        "to_date(order_ts) AS date", "order_ts AS ts"
    ).distinct()


def build_time_dimension_columns() -> dict[str, Column]:
    """Build the surrogate key and calendar columns for `ts`."""
    return build_surrogate_keys(timestamp="ts") | calendar_parts("ts")


def couriers(records: DataFrame) -> DataFrame:
    """Return the earliest record of each courier, valid from its fetch time. Later name changes are ignored."""
    earliest_records = earliest(records, ["courier_id"], API_VERSION)
    return earliest_records.withColumns(
        build_surrogate_keys(courier="courier_id")
        | build_open_validity_columns("fetched_at")
    )
