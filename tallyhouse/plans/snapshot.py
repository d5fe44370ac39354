"""Input tables for reports, either derived from the raw feeds or read from a loaded warehouse."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import STANDARD_TARIFF, Tariff
from tallyhouse.model import dimensions, facts, marts
from tallyhouse.model.records import (
    COURIER,
    DELIVERY,
    ORDER,
    PAYMENT,
    RESTAURANT,
    RESTAURANT_NAME,
    USER,
    RecordType,
)
from tallyhouse.operators.lookups import ParentTable, lookup, resolve_parents_by_group
from tallyhouse.plans import tables
from tallyhouse.runtime import checkpoint, run_concurrently, materialize
from tallyhouse.sources.landing import BONUS_RANKS, BONUS_USERS, Landing
from tallyhouse.store.table import Table
from tallyhouse.store.warehouse import Warehouse

# A report's data source: a landing directory or a loaded warehouse.
Source = str | Warehouse


class Snapshot:
    """The tables a full load of the feeds in `source_dir` would produce, as lazy DataFrames that need no stored state."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: date | None = None,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        self._landing = Landing(spark, source_dir, as_of)
        self._valid: dict[RecordType, DataFrame] = {}
        self.tariff = tariff

    def valid(self, record_type: RecordType) -> DataFrame:
        """Return all valid records of one type, including historical versions."""
        if record_type not in self._valid:
            self._valid[record_type] = record_type.valid(
                self._landing.read(record_type.feed)
            )
        return self._valid[record_type]

    def known(self, record_type: RecordType, key_col: str) -> DataFrame:
        """Return the distinct keys of the valid records, for referential integrity checks."""
        return self.valid(record_type).select(key_col).distinct()

    def parse_once(self, *record_types: RecordType) -> Snapshot:
        """Materialize the valid records of `record_types` for reuse in a report. Call this before reading them."""
        jobs = [
            lambda record_type=record_type: materialize(self.valid(record_type))
            for record_type in record_types
        ]
        self._valid.update(
            zip(record_types, run_concurrently(self._landing.spark, *jobs), strict=True)
        )
        return self

    def share_orders(self) -> Snapshot:
        """Checkpoint the orders for reuse in a report. Call this before reading them."""
        self._orders_of_known_users = checkpoint(
            self._orders_of_known_users.drop("user_id")
        )
        return self

    @property
    def accounts(self) -> DataFrame:
        """The deduplicated loyalty accounts."""
        return self._landing.read(BONUS_USERS).distinct()

    @property
    def ranks(self) -> DataFrame:
        """The loyalty ranks."""
        return self._landing.read(BONUS_RANKS)

    @property
    def users(self) -> DataFrame:
        """The user dimension."""
        return dimensions.users(self.valid(USER))

    @property
    def restaurants(self) -> DataFrame:
        """The restaurant dimension."""
        return dimensions.restaurants(self.valid(RESTAURANT_NAME))

    @property
    def listings(self) -> DataFrame:
        """The valid menu items across all menu versions."""
        return dimensions.listings(self.valid(RESTAURANT))

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return dimensions.products(self.valid(RESTAURANT))

    @property
    def known_products(self) -> DataFrame:
        """The distinct product ids across all menu versions."""
        return self.listings.select("product_id").distinct()

    @property
    def couriers(self) -> DataFrame:
        """The courier dimension."""
        return dimensions.couriers(self.valid(COURIER))

    @cached_property
    def current_orders(self) -> DataFrame:
        """The latest valid version of each order, before referential integrity checks."""
        return facts.current_orders(self.valid(ORDER).drop("fetched_at")).drop(
            "update_ts", "arrival_id"
        )

    @property
    def orders(self) -> DataFrame:
        """The loaded orders: current orders with a known user and restaurant."""
        return lookup(
            self._orders_of_known_users,
            self.known(RESTAURANT_NAME, "restaurant_id"),
            "restaurant_id",
        )

    @property
    def current_deliveries(self) -> DataFrame:
        """The latest valid record of each delivery, before referential integrity checks."""
        return facts.current_deliveries(self.valid(DELIVERY))

    @property
    def delivery_figures(self) -> DataFrame:
        """`current_deliveries` without the address, which would account for half of the shuffle size."""
        return facts.current_deliveries(
            self.valid(DELIVERY).drop("address", "fetched_at")
        )

    @property
    def deliveries_with_orders(self) -> DataFrame:
        """`delivery_figures` joined to current orders for the order time and restaurant, which may be unknown."""
        orders_df = self.current_orders.select("order_key", "order_ts", "restaurant_id")
        return lookup(self.delivery_figures, orders_df, "order_key")

    @property
    def paid_lines(self) -> DataFrame:
        """Line items of payments whose products are all known. Those matching a loaded order are the sale lines."""
        lines_df = facts.explode_payment_lines(self.valid(PAYMENT))
        return facts.filter_resolved(
            resolve_parents_by_group(
                lines_df,
                "event_id",
                ParentTable("product", self.known_products, "product_id"),
            )
        )

    @property
    def monthly_deliveries(self) -> DataFrame:
        """The loaded deliveries, each with its order's year and month."""
        deliveries_df = marts.with_order_month(self.delivery_figures, self.orders)
        return lookup(deliveries_df, self.known(COURIER, "courier_id"), "courier_id")

    @property
    def settlements(self) -> DataFrame:
        """Daily settlements per restaurant, including rejected rows. The name lookup drops unknown restaurants."""
        return marts.settle_restaurants(
            self.paid_lines, self._orders_of_known_users, self.restaurants, self.tariff
        )

    @property
    def ledger(self) -> DataFrame:
        """Monthly ledger rows per courier, including rejected rows. The name lookup drops unknown couriers."""
        deliveries_df = marts.with_order_month(self.delivery_figures, self.orders)
        return marts.settle_couriers(deliveries_df, self.couriers, self.tariff)

    @cached_property
    def _orders_of_known_users(self) -> DataFrame:
        return lookup(self.current_orders, self.known(USER, "user_id"), "user_id")


class StoredSnapshot(Snapshot):
    """A snapshot of the tables stored by the last warehouse run. Skips JSON parsing and referential integrity checks."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(
            warehouse.spark,
            warehouse.root,
            tariff=get_effective_tariff(warehouse, tables.COURIER_LEDGER),
        )
        self._warehouse = warehouse

    def valid(self, record_type: RecordType) -> DataFrame:
        [table] = (
            table
            for table, stored_type in tables.VALIDATED.items()
            if stored_type.feed == record_type.feed
        )
        extra_cols = (
            field.name
            for field in tables.VALIDATED[table].fields
            if field not in record_type.fields
        )
        return self._warehouse.read(table).drop(*extra_cols)

    def parse_once(self, *record_types: RecordType) -> Snapshot:
        return self

    def share_orders(self) -> Snapshot:
        return self

    @property
    def accounts(self) -> DataFrame:
        return self._warehouse.read(tables.STG_BONUS_USERS)

    @property
    def ranks(self) -> DataFrame:
        return self._warehouse.read(tables.STG_BONUS_RANKS)

    @property
    def users(self) -> DataFrame:
        return self._warehouse.read(tables.DM_USERS)

    @property
    def restaurants(self) -> DataFrame:
        return self._warehouse.read(tables.DM_RESTAURANTS)

    @property
    def products(self) -> DataFrame:
        return self._warehouse.read(tables.DM_PRODUCTS)

    @property
    def known_products(self) -> DataFrame:
        return self.products.select("product_id")

    @property
    def couriers(self) -> DataFrame:
        return self._warehouse.read(tables.DM_COURIERS)

    @property
    def current_orders(self) -> DataFrame:
        return self._warehouse.read_all(tables.DM_ORDERS).select(
            *tables.VALID_ORDERS.columns
        )

    @property
    def orders(self) -> DataFrame:
        return self._warehouse.read(tables.DM_ORDERS)

    @property
    def current_deliveries(self) -> DataFrame:
        return self._warehouse.read_all(tables.DM_DELIVERIES).select(
            *tables.VALID_DELIVERIES.columns
        )

    @property
    def delivery_figures(self) -> DataFrame:
        return self.current_deliveries.drop("address", "fetched_at")

    @property
    def paid_lines(self) -> DataFrame:
        return self._warehouse.read(tables.FCT_PRODUCT_SALES)

    @property
    def monthly_deliveries(self) -> DataFrame:
        return marts.with_settlement_month(self._warehouse.read(tables.DM_DELIVERIES))

    @property
    def settlements(self) -> DataFrame:
        return self._warehouse.read_all(tables.SETTLEMENT_REPORT)

    @property
    def ledger(self) -> DataFrame:
        return self._warehouse.read_all(tables.COURIER_LEDGER)


def get_effective_tariff(warehouse: Warehouse, mart: Table) -> Tariff:
    """Return the tariff last applied to `mart`, defaulting to the standard tariff."""
    return Tariff.from_terms(warehouse.progress(mart).cursors.get("tariff", {}))


def get_snapshot(spark: SparkSession, source: Source) -> Snapshot:
    """Return a snapshot backed by the given warehouse or landing directory."""
    return (
        StoredSnapshot(source)
        if isinstance(source, Warehouse)
        else Snapshot(spark, source)
    )
