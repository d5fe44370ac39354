"""Cross-source reconciliation: find courier service data that is missing or different in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, isnull, when

from tallyhouse.model.records import API_VERSION, DELIVERY, LISTED_RESTAURANT
from tallyhouse.operators.merges import latest
from tallyhouse.operators.payloads import parse_record_array
from tallyhouse.plans.snapshot import Snapshot
from tallyhouse.runtime import spread
from tallyhouse.sources.landing import API_PAGES, Landing
from tallyhouse.sources.pages import FIRST_ERROR_STATUS, explode_page_records


def reconcile_restaurant_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each restaurant's name in the order system with its latest name from the courier API."""
    snapshot = Snapshot(spark, source_dir)
    store_names = snapshot.restaurants.selectExpr(
        "restaurant_id", "restaurant_name AS store_name"
    )
    api_restaurants = latest(
        snapshot.valid(LISTED_RESTAURANT), ["restaurant_id"], API_VERSION
    )
    api_names = api_restaurants.selectExpr(
        "restaurant_id", "restaurant_name AS api_name"
    )
    match_status = (
        when(isnull("api_name"), "only_store")
        .when(isnull("store_name"), "only_api")
        .when(col("store_name") == col("api_name"), "same_name")
        .otherwise("name_differs")
    )
    return store_names.join(api_names, "restaurant_id", "full").withColumn(
        "verdict", match_status
    )


def find_missed_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find deliveries in paginated API responses with no valid record in the regular feed, leaving couriers unpaid."""
    landing = Landing(spark, source_dir)
    responses = landing.read(API_PAGES).where(
        f"endpoint = 'deliveries' AND http_status < {FIRST_ERROR_STATUS}"
    )
    page_records = explode_page_records(
        spread(responses), parse_record_array("body", DELIVERY.fields)
    )
    valid_records = page_records.dropna(
        subset=[field.name for field in DELIVERY.fields]
    ).where(DELIVERY.rule)
    page_deliveries = latest(
        valid_records.select(
            "delivery_key", "courier_id", "order_key", "sum", "response_id", "item_no"
        ),
        ["delivery_key"],
        ["response_id", "item_no"],
        count("*").alias("times_seen"),
    )
    feed_records = DELIVERY.check(landing.read(DELIVERY.feed))
    feed_deliveries = feed_records.groupBy("delivery_key").agg(
        bool_or(isnull("reason")).alias("usable")
    )
    return (
        page_deliveries.join(feed_deliveries, "delivery_key", "left")
        .where("usable IS NOT TRUE")
        .selectExpr(
            "delivery_key AS delivery_id",
            "courier_id",
            "order_key AS order_id",
            "sum",
            "times_seen",
            "IF(usable IS NULL, 'never_arrived', 'only_invalid') AS cause",
        )
    )
