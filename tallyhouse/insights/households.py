"""Link users by shared logins or delivery addresses to detect households and duplicate bonus accounts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, translate, trim

from tallyhouse.functions.keys import fingerprint
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookups import lookup
from tallyhouse.plans.snapshot import Source, get_snapshot
from tallyhouse.runtime import materialize


def group_linked_users(users: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each user's group id (the smallest user id in the group) and group size.

    `deliveries` must include the order's user_id. Values are trimmed and ASCII-lowercased before matching. Empty
    values are ignored, and a login never matches an address.
    """
    logins = users.selectExpr("user_id", "'login' AS kind", "user_login AS text")
    known_user_deliveries = lookup(deliveries, users.select("user_id"), "user_id")
    addresses = known_user_deliveries.selectExpr(
        "user_id", "'address' AS kind", "address AS text"
    )
    match_key = fingerprint(
        concat("kind", translate(trim("text"), ascii_uppercase, ascii_lowercase))
    )
    identifiers = logins.unionByName(addresses).where("trim(text) != ''")
    edges = materialize(
        identifiers.select(
            col("user_id").alias("node"), match_key.alias("value")
        ).distinct()
    )
    labels = materialize(
        find_connected_components(edges).withColumnRenamed("node", "user_id")
    )
    groups = labels.groupBy("label").agg(
        F.min("user_id").alias("least_id"), count("*").alias("members")
    )
    return users.join(lookup(labels, groups, "label"), "user_id", "left").selectExpr(
        "user_id",
        "coalesce(least_id, user_id) AS group_id",
        "coalesce(members, 1) AS group_size",
    )


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group known users that are transitively linked by shared logins or delivery addresses."""
    snapshot = get_snapshot(spark, source)
    deliveries = lookup(
        snapshot.current_deliveries,
        snapshot.current_orders.select("order_key", "user_id"),
        "order_key",
    )
    return group_linked_users(
        materialize(snapshot.users.select("user_id", "user_login")), deliveries
    )
