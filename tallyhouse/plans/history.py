"""Type 2 slowly changing dimensions for restaurant names and for menu item names and prices.

A late-arriving document can split any earlier version, so the history is recomputed and only the changes are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.times import OPEN_END, timestamp, truncate_to_second
from tallyhouse.model.dimensions import listings
from tallyhouse.model.records import DOCUMENT_VERSION, RESTAURANT
from tallyhouse.operators.merges import latest
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

_VALIDITY_SCHEMA = "active_from timestamp_ntz, active_to timestamp_ntz"

RESTAURANT_HISTORY = Table.of(
    "dds",
    "restaurant_history",
    f"restaurant_id string, version_no int, restaurant_name string, {_VALIDITY_SCHEMA}",
    "restaurant_id",
    "version_no",
)
PRODUCT_HISTORY = Table.of(
    "dds",
    "product_history",
    f"restaurant_id string, product_id string, {_VALIDITY_SCHEMA}, product_name string, product_price decimal(14,2)",
    "restaurant_id",
    "product_id",
    "active_from",
)


def build_name_history(versions_df: DataFrame) -> DataFrame:
    """Return one row per validity interval of a restaurant's name, with no gaps or overlaps."""
    name_changes = (
        _build_ordered_snapshots(versions_df.drop("menu"))
        .previous("name_before", "restaurant_name")
        .where("restaurant_name IS DISTINCT FROM name_before")
    )
    numbered_df = (
        name_changes.running("version_no", "sum", lit(1))
        .following("next_from", "active_from")
        .rows
    )
    return numbered_df.select(
        "restaurant_id", "version_no", "restaurant_name", "active_from", _active_to()
    )


def build_menu_history(versions_df: DataFrame) -> DataFrame:
    """Return one row per validity interval of a menu item's name and price.

    Each listing is emitted at its own snapshot and, as the previous state, at the restaurant's next snapshot. Where the
    two states differ, the product was added, changed or removed. This avoids cross-joining products with snapshots.
    """
    key_cols = ["restaurant_id", "product_id"]
    listings_df = listings(
        _build_ordered_snapshots(versions_df).following("next_from", "active_from").rows
    )
    exploded_df = listings_df.withColumn(
        "moment", explode(array("active_from", "next_from"))
    ).where("moment IS NOT NULL")
    tracked_attrs = struct("product_name", "product_price")
    position = col("menu_position")
    is_own_snapshot = col("moment") == col("active_from")
    states_df = exploded_df.groupBy(*key_cols, "moment").agg(
        max_by(tracked_attrs, when(is_own_snapshot, position)).alias("offer"),
        max_by(tracked_attrs, when(~is_own_snapshot, position)).alias("offer_before"),
    )
    changes_df = states_df.where("offer IS DISTINCT FROM offer_before").selectExpr(
        *key_cols, "moment AS active_from", "offer"
    )
    intervals_df = (
        OrderedGroups.of(changes_df, key_cols, ["active_from"])
        .following("next_from", "active_from")
        .rows
    )
    return intervals_df.where("offer IS NOT NULL").select(
        *key_cols, "active_from", _active_to(), "offer.*"
    )


def restaurant_history(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each restaurant's name history, closing each version when the next one starts."""
    versions_df = get_snapshot(spark, source).valid(RESTAURANT)
    return Warehouse(spark, warehouse_dir).store(
        RESTAURANT_HISTORY, build_name_history(versions_df)
    )


def product_history(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the name and price history of every menu item, with gaps for periods when it was off the menu."""
    versions_df = get_snapshot(spark, source).valid(RESTAURANT)
    return Warehouse(spark, warehouse_dir).store(
        PRODUCT_HISTORY, build_menu_history(versions_df)
    )


def _active_to() -> Column:
    return coalesce("next_from", timestamp(OPEN_END)).alias("active_to")


def _build_ordered_snapshots(versions_df: DataFrame) -> OrderedGroups:
    """Return the latest version per restaurant and second, grouped by restaurant and ordered by time."""
    truncated_df = versions_df.withColumn(
        "active_from", truncate_to_second("update_ts")
    )
    snapshots_df = latest(
        truncated_df, ["restaurant_id", "active_from"], DOCUMENT_VERSION
    )
    return OrderedGroups.of(snapshots_df, ["restaurant_id"], ["active_from"])
