"""The detail layer: five dimensions, and the orders, deliveries and sales that reference them.

Each table has its own workflow and reads only what changed in its parents since its last load. Any sequence
of incremental loads produces exactly the same result as a single full load.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, isnotnull, lit

from tallyhouse.model import dimensions, facts
from tallyhouse.model.records import API_VERSION, DOCUMENT_VERSION
from tallyhouse.operators.lookups import ParentFilter, lookup
from tallyhouse.operators.merges import (
    CHANGE_COL,
    DUE_COL,
    RETRACTED,
    find_new_rows,
    additions,
    earliest,
    latest,
    matching,
    filter_matching_any,
    select_merge_candidates,
    union_with_stored,
    diff_against_stored,
    keep_latest_version,
    union_all,
)
from tallyhouse.plans.staging import stage
from tallyhouse.plans.tables import (
    DETAIL,
    DM_COURIERS,
    DM_DELIVERIES,
    DM_ORDERS,
    DM_PRODUCTS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_USERS,
    FCT_PRODUCT_SALES,
    VALID_COURIERS,
    VALID_DELIVERIES,
    VALID_ORDERS,
    VALID_PAYMENTS,
    VALID_RESTAURANTS,
    VALID_USERS,
    VALIDATED,
)
from tallyhouse.runtime import run_in_dependency_order
from tallyhouse.sources.landing import Landing
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Load, Warehouse


def load_users(load: Load) -> None:
    """Upsert the latest valid version of each user."""
    versions = load.arrivals(VALID_USERS)
    if load.has_input:
        load.upsert(dimensions.users(versions), DOCUMENT_VERSION)


def load_restaurants(load: Load) -> None:
    """Upsert the latest valid version of each restaurant."""
    versions = load.arrivals(VALID_RESTAURANTS)
    if load.has_input:
        load.upsert(dimensions.restaurants(versions), DOCUMENT_VERSION)


def load_products(load: Load) -> None:
    """Upsert the latest listing of each product and quarantine invalid menu items. Products are never deleted."""
    versions = load.arrivals(VALID_RESTAURANTS)
    if load.has_input:
        invalid_items = dimensions.explode_menu_items(versions).where(
            "reason IS NOT NULL"
        )
        load.upsert(
            union_all([dimensions.products(versions), invalid_items]),
            dimensions.LISTING_VERSION,
        )


def load_timestamps(load: Load) -> None:
    """Insert new order timestamps."""
    versions = load.arrivals(VALID_ORDERS)
    if load.has_input:
        load.insert_absent(
            dimensions.get_distinct_order_times(versions),
            dimensions.build_time_dimension_columns(),
        )


def load_couriers(load: Load) -> None:
    """Keep the earliest record of each courier, even if a stream delivers it out of order."""
    records = load.arrivals(VALID_COURIERS)
    if load.has_input:
        stored = load.with_keys_of(DM_COURIERS, records)
        earliest_in_batch = dimensions.couriers(records)
        load.replace(
            stored,
            earliest(
                union_all([stored, earliest_in_batch]), DM_COURIERS.key, API_VERSION
            ),
        )


def load_orders(load: Load) -> None:
    """Merge new order versions and retry the pending orders.

    A loaded order returns to pending if its new version references an unknown restaurant or user.
    """
    versions = load.arrivals(VALID_ORDERS)
    new_parents = _get_new_parent_keys(load, DM_RESTAURANTS, DM_USERS)
    if load.has_input:
        orders = _select_candidates(load, versions, DOCUMENT_VERSION, new_parents)
        restaurants, users = load.parents_of(orders, DM_RESTAURANTS, DM_USERS)
        load.write(
            _compute_changes(
                load,
                facts.resolve_orders(
                    orders, restaurants, users, _build_dimension_filter(load, versions)
                ),
            )
        )


def load_deliveries(load: Load) -> None:
    """Merge new delivery records, retry pending ones, and reprocess those whose order was removed from its month.

    Such an order has either moved to another month or been retracted.
    """
    records = load.arrivals(VALID_DELIVERIES)
    new_parents = _get_new_parent_keys(load, DM_COURIERS, DM_ORDERS)
    order_months = (
        load.changes(DM_ORDERS)
        .groupBy("order_month", "order_key")
        .agg(F.sum(CHANGE_COL).alias("net"))
    )
    if load.has_input:
        deliveries = _select_delivery_candidates(
            load, records, new_parents, order_months.where("net < 0").drop("net")
        )
        couriers, orders = load.parents_of(deliveries, DM_COURIERS, DM_ORDERS)
        resolved = facts.resolve_deliveries(
            deliveries, couriers, orders, _build_dimension_filter(load, records)
        )
        load.write(_compute_changes(load, resolved))


def load_sales(load: Load) -> None:
    """Add the lines of new payments, retry pending lines, and move the lines of retracted orders to pending.

    Stored lines are selected for reprocessing by order key, which keeps the lines of a payment together.
    """
    lines = facts.explode_payment_lines(load.arrivals(VALID_PAYMENTS))
    new_orders = load.arrivals(DM_ORDERS)
    new_products = load.arrivals(DM_PRODUCTS)
    retracted_orders = _get_retracted_order_keys(load)
    if not load.has_input:
        return
    if not load.is_first:
        pending = FCT_PRODUCT_SALES.aside
        affected_orders = (
            new_orders,
            retracted_orders,
            load.candidates(pending, new_products.select("product_id")),
        )
        retry_lines = load.candidates(
            pending, union_all(df.select("order_key") for df in affected_orders)
        )
        stored = union_all(
            [retry_lines, _get_retracted_order_lines(load, retracted_orders)]
        ).drop(*_get_surrogate_key_columns(load.table))
        lines = load.pin(
            union_with_stored(
                stored if load.is_small else load.materialize(stored), lines
            )
        )
    orders, products = load.parents_of(lines, DM_ORDERS, DM_PRODUCTS)
    load.write(
        _compute_changes(
            load,
            facts.resolve_sales(
                lines, orders, products, load.screen(lines), load.shortlist
            ),
        )
    )


def _get_new_parent_keys(load: Load, *parents: Table) -> DataFrame:
    """Return the keys added to `parents` since the last run, as a `missing_key` column to match pending rows on."""
    return union_all(
        load.arrivals(parent).select(*parent.key).toDF("missing_key")
        for parent in parents
    )


def _get_retracted_order_keys(load: Load) -> DataFrame:
    """Return the keys of orders that became pending since the last run, the only way a loaded order is removed."""
    return load.arrivals(DM_ORDERS.aside).select("order_key")


def _get_retracted_order_lines(load: Load, retracted_orders: DataFrame) -> DataFrame:
    """Return the loaded lines of `retracted_orders`. Most pending orders were never loaded, so they have none."""
    if load.is_small:
        return load.matching(FCT_PRODUCT_SALES, retracted_orders)
    previously_loaded = (
        load.changes(DM_ORDERS).where(col(CHANGE_COL) == RETRACTED).select("order_key")
    )
    return load.matching_few(
        FCT_PRODUCT_SALES,
        matching(previously_loaded, load.shortlist(retracted_orders), ["order_key"]),
    )


def _select_candidates(
    load: Load,
    batch: DataFrame,
    version: Sequence[str],
    new_parents: DataFrame,
    *removed_parents: DataFrame,
) -> DataFrame:
    """Return the latest version of each record that is in `batch` or may be affected by an added or removed parent."""
    table = load.table
    if load.is_first:
        return latest(batch, table.key, version)
    if not load.is_small:
        stored = load.warehouse.read_by_key(
            table, _get_surrogate_key_columns(table)
        ).withColumn(DUE_COL, isnotnull("reason"))
        for removed in removed_parents:
            flagged = lookup(
                stored,
                load.shortlist(removed).withColumn("_lost", lit(True)),
                removed.columns,
                "left",
            )
            stored = flagged.withColumn(DUE_COL, coalesce("_lost", DUE_COL)).drop(
                "_lost"
            )
        return select_merge_candidates(
            stored, latest(batch, table.key, version), table.key, version
        )
    return load.pin(
        _lookup_candidates(
            load,
            batch,
            batch.select(*table.key),
            version,
            new_parents,
            *removed_parents,
        )
    )


def _select_delivery_candidates(
    load: Load, records: DataFrame, new_parents: DataFrame, removed_orders: DataFrame
) -> DataFrame:
    """Select the deliveries to process.

    Unlike orders, deliveries are rarely updated, and a record whose key occurs only once needs no merge.
    """
    key = DM_DELIVERIES.key
    stored_keys = (
        load.warehouse.added(part, load.before.folders).select(*key)
        for part in DM_DELIVERIES.parts
    )
    duplicate_keys = load.repeats(records.select(*key), *stored_keys)
    if duplicate_keys is None:
        return _select_candidates(
            load, records, API_VERSION, new_parents, removed_orders
        )
    updates = matching(records, duplicate_keys, key)
    if load.is_first:
        merged = latest(updates, key, API_VERSION)
    else:
        merged = _lookup_candidates(
            load,
            updates,
            duplicate_keys,
            API_VERSION,
            new_parents,
            load.shortlist(removed_orders),
        )
    return union_all([merged, find_new_rows(duplicate_keys, records, key)])


def _lookup_candidates(
    load: Load,
    batch: DataFrame,
    keys: DataFrame,
    version: Sequence[str],
    new_parents: DataFrame,
    *removed_parents: DataFrame,
) -> DataFrame:
    """Like `_select_candidates`, for a batch with few enough `keys` to look up the stored rows directly.

    A small load runs one lookup per key set. A large load cannot skip any data, so it scans each table once
    for all key sets.
    """
    table = load.table
    pending = [load.candidates(table.aside, new_parents)]
    if load.is_small:
        batch_filter = load.among(keys)
        pending.append(load.warehouse.read(table.aside, only=batch_filter))
        loaded = [
            load.warehouse.read(table, key_filter)
            for key_filter in (batch_filter, *map(load.among, removed_parents))
        ]
    else:
        loaded = [
            load.warehouse.read(
                table, only=lambda df: filter_matching_any(df, keys, *removed_parents)
            )
        ]
    stored = union_all([*pending, *loaded]).drop(*_get_surrogate_key_columns(table))
    return keep_latest_version(union_with_stored(stored, batch), table.key, version)


def _build_dimension_filter(load: Load, batch: DataFrame) -> ParentFilter:
    """Build a parent filter from the batch and previously pending rows.

    Dimension keys are never deleted, so only these rows can reference a missing key.
    """
    return load.screen(
        union_all([batch, load.warehouse.added(load.table.aside, load.before.folders)])
    )


def _get_surrogate_key_columns(table: Table) -> list[str]:
    """Return the table's surrogate key columns.

    They don't compress and can be derived from the business keys, so loads recompute them instead of shuffling them.
    """
    return [name for name in table.columns if name.endswith("_sk")]


def _compute_changes(load: Load, resolved: DataFrame) -> DataFrame:
    return (
        additions(resolved)
        if load.is_first
        else diff_against_stored(resolved, _get_surrogate_key_columns(load.table))
    )


LOADERS = {
    DM_USERS: load_users,
    DM_RESTAURANTS: load_restaurants,
    DM_PRODUCTS: load_products,
    DM_TIMESTAMPS: load_timestamps,
    DM_COURIERS: load_couriers,
    DM_ORDERS: load_orders,
    DM_DELIVERIES: load_deliveries,
    FCT_PRODUCT_SALES: load_sales,
}
PARENTS = {
    DM_USERS: (VALID_USERS,),
    DM_RESTAURANTS: (VALID_RESTAURANTS,),
    DM_PRODUCTS: (VALID_RESTAURANTS, DM_RESTAURANTS),
    DM_TIMESTAMPS: (VALID_ORDERS,),
    DM_COURIERS: (VALID_COURIERS,),
    DM_ORDERS: (VALID_ORDERS, DM_RESTAURANTS, DM_TIMESTAMPS, DM_USERS),
    DM_DELIVERIES: (VALID_DELIVERIES, DM_COURIERS, DM_ORDERS),
    FCT_PRODUCT_SALES: (VALID_PAYMENTS, DM_ORDERS, DM_PRODUCTS),
}


def with_ancestors(targets: Iterable[Table]) -> set[Table]:
    """Return `targets` and all of their upstream tables."""
    return {
        table
        for target in targets
        for table in (target, *with_ancestors(PARENTS.get(target, ())))
    }


def load_detail(
    warehouse: Warehouse, landing: Landing | None, targets: Iterable[Table] = DETAIL
) -> None:
    """Load `targets` and their upstream tables in dependency order.

    If `landing` is given, its new rows are validated first; otherwise only previously validated records are used.
    """

    def load_table(table: Table) -> None:
        with warehouse.load(table) as load:
            LOADERS[table](load)

    jobs = {
        table: partial(stage, warehouse, landing, [table])
        for table in VALIDATED
        if landing
    }
    jobs.update({table: partial(load_table, table) for table in LOADERS})
    required = with_ancestors(targets)
    run_in_dependency_order(
        warehouse.spark,
        {table: job for table, job in jobs.items() if table in required},
        PARENTS,
    )


def get_pending_payments(warehouse: Warehouse) -> DataFrame:
    """Return the event id of each pending payment.

    A payment without lines has no row in the pending table, but still counts as pending if its order is missing.
    """
    without_lines = warehouse.read(VALID_PAYMENTS).where("size(lines) = 0")
    without_order = lookup(
        without_lines, warehouse.read(DM_ORDERS), "order_key", "left_anti"
    )
    with_lines = warehouse.read(FCT_PRODUCT_SALES.aside).where("line_no = 0")
    return with_lines.select("event_id").union(without_order.select("event_id"))


def get_detail_status(warehouse: Warehouse) -> DataFrame:
    """Count the loaded rows, records pending on a parent, and rejected source records for each detail table."""

    def tag_rows_by_status(table: Table) -> Iterable[DataFrame]:
        rejects = table.aside if table == DM_PRODUCTS else PARENTS[table][0].aside
        rows_by_status = {
            "loaded_rows": warehouse.read(table),
            "rejected": warehouse.read(rejects),
        }
        if table in (DM_ORDERS, DM_DELIVERIES):
            rows_by_status["pending"] = warehouse.read(table.aside)
        elif table == FCT_PRODUCT_SALES:
            rows_by_status["pending"] = get_pending_payments(warehouse)
        for status, df in rows_by_status.items():
            yield df.select(lit(table.name), lit(status)).toDF("table_name", "part")

    # Add one uncounted placeholder row per table so that empty tables still appear in the report.
    table_names = warehouse.spark.range(1).select(
        explode(lit([table.name for table in DETAIL])).alias("table_name")
    )
    tagged = union_all(
        [table_names, *(df for table in DETAIL for df in tag_rows_by_status(table))]
    )
    counts = (
        count_if(col("part") == status).alias(status)
        for status in ("loaded_rows", "pending", "rejected")
    )
    return tagged.groupBy("table_name").agg(*counts)


def select_business_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a detail table without its surrogate keys and the version columns that only loads need."""
    technical_cols = (*dimensions.LISTING_VERSION, "fetched_at", "order_month")
    return warehouse.read(table).drop(
        *technical_cols, *_get_surrogate_key_columns(table)
    )


def build_detail_layer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all eight detail tables, and return the loaded, pending and rejected counts for each."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_detail(warehouse, Landing(spark, source_dir))
    return get_detail_status(warehouse)


def dm_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the user dimension: name and login from each user's latest valid document."""
    return _load_detail_table(DM_USERS, spark, source_dir, warehouse_dir)


def dm_restaurants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the restaurant dimension: one open-ended version per restaurant."""
    return _load_detail_table(DM_RESTAURANTS, spark, source_dir, warehouse_dir)


def dm_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the product dimension from all current and historical menus."""
    return _load_detail_table(DM_PRODUCTS, spark, source_dir, warehouse_dir)


def dm_timestamps(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the time dimension: the calendar fields of every order timestamp."""
    return _load_detail_table(DM_TIMESTAMPS, spark, source_dir, warehouse_dir)


def dm_couriers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the courier dimension from the API's courier lists."""
    return _load_detail_table(DM_COURIERS, spark, source_dir, warehouse_dir)


def dm_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the orders whose latest valid version references a known restaurant and user."""
    return _load_detail_table(DM_ORDERS, spark, source_dir, warehouse_dir)


def dm_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the deliveries whose latest valid record references a known courier and a loaded order."""
    return _load_detail_table(DM_DELIVERIES, spark, source_dir, warehouse_dir)


def fct_product_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales fact table: one row per line of each payment whose order and products are all loaded."""
    return _load_detail_table(FCT_PRODUCT_SALES, spark, source_dir, warehouse_dir)


def _load_detail_table(
    table: Table, spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    load_detail(warehouse, Landing(spark, source_dir), [table])
    return select_business_columns(warehouse, table)
