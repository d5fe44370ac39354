"""Table definitions for the staging, detail and mart layers, with side tables for rejected or pending rows."""

from __future__ import annotations

from tallyhouse.functions.money import MEASURE, MONEY
from tallyhouse.model import records
from tallyhouse.model.marts import (
    COURIER_MONTH_KEY,
    LEDGER_MEASURES,
    RESTAURANT_DAY_KEY,
    SETTLEMENT_MEASURES,
)
from tallyhouse.model.records import RecordType
from tallyhouse.sources import landing as feeds
from tallyhouse.store.table import Table

_VERSION_SCHEMA = "update_ts timestamp_ntz, arrival_id bigint"
_ARRIVAL_SCHEMA = "arrival_id bigint, fetched_at timestamp_ntz"
_REJECT_SCHEMA = "reason string, raw_text string"
_VALIDITY_SCHEMA = "active_from timestamp_ntz, active_to timestamp_ntz"


def _build_money_schema(*columns: str) -> str:
    return ", ".join(f"{column} {MONEY}" for column in columns)


def _build_measures_schema(count: str, *amounts: str) -> str:
    return ", ".join(
        [f"{count} bigint", *(f"{amount} {MEASURE}" for amount in amounts)]
    )


def _define_envelope_table(name: str) -> Table:
    """Define a staging table that holds the latest raw JSON payload for each key."""
    schema = "object_id string, arrival_id bigint, update_ts timestamp_ntz, object_value string"
    table = Table.of("stg", name, schema, "object_id")
    return table.setting_aside(
        "rejects", f"arrival_id bigint, {_REJECT_SCHEMA}", "arrival_id"
    )


def _define_validated_table(name: str, record_type: RecordType, envelope: str) -> Table:
    """Define a staging table that holds every valid record version in typed columns.

    In its rejects table, `staged` indicates whether the raw staging table still accepted the record.
    """
    fields_schema = ", ".join(
        f"{field.name} {field.sql_type}" for field in record_type.fields
    )
    table = Table.of("stg", name, f"{envelope}, {fields_schema}", record_type.row_id)
    return table.setting_aside(
        "rejects", f"{record_type.row_id} bigint, {_REJECT_SCHEMA}, staged boolean"
    )


def _with_side_table(
    table: Table, label: str, reason_schema: str = "reason string"
) -> Table:
    return table.setting_aside(label, f"{table.schema}, {reason_schema}")


STG_BONUS_RANKS = _with_side_table(
    Table.of("stg", "stg_bonus_ranks", feeds.BONUS_RANKS.schema, "id"), "rejects"
)
STG_BONUS_USERS = Table.of("stg", "stg_bonus_users", feeds.BONUS_USERS.schema, "id")
STG_BONUS_EVENTS = Table.of("stg", "stg_bonus_events", feeds.BONUS_OUTBOX.schema, "id")
STG_RESTAURANTS = _define_envelope_table("stg_restaurants")
STG_USERS = _define_envelope_table("stg_users")
STG_ORDERS = _define_envelope_table("stg_orders")
STG_API_COURIERS = _define_envelope_table("stg_api_couriers")
STG_API_RESTAURANTS = _define_envelope_table("stg_api_restaurants")
STG_API_DELIVERIES = _define_envelope_table("stg_api_deliveries")

VALID_USERS = _define_validated_table(
    "valid_users", records.USER, f"user_id string, {_VERSION_SCHEMA}"
)
VALID_RESTAURANTS = _define_validated_table(
    "valid_restaurants", records.RESTAURANT, f"restaurant_id string, {_VERSION_SCHEMA}"
)
VALID_ORDERS = _define_validated_table(
    "valid_orders",
    records.ORDER,
    f"order_key string, {_VERSION_SCHEMA}, fetched_at timestamp_ntz",
)
VALID_PAYMENTS = _define_validated_table(
    "valid_payments", records.PAYMENT, "event_id bigint, event_ts timestamp_ntz"
)
VALID_COURIERS = _define_validated_table(
    "valid_couriers", records.COURIER, _ARRIVAL_SCHEMA
)
VALID_DELIVERIES = _define_validated_table(
    "valid_deliveries", records.DELIVERY, _ARRIVAL_SCHEMA
)

DM_USERS = Table.of(
    "dds",
    "dm_users",
    f"user_sk string, user_id string, user_name string, user_login string, {_VERSION_SCHEMA}",
    "user_id",
)
DM_RESTAURANTS = Table.of(
    "dds",
    "dm_restaurants",
    f"restaurant_sk string, restaurant_id string, restaurant_name string, {_VALIDITY_SCHEMA}, {_VERSION_SCHEMA}",
    "restaurant_id",
)
_LISTING = f"product_id string, restaurant_id string, product_name string, {_build_money_schema('product_price')}"
DM_PRODUCTS = Table.of(
    "dds",
    "dm_products",
    f"product_sk string, restaurant_sk string, {_LISTING}, {_VALIDITY_SCHEMA}, {_VERSION_SCHEMA}, menu_position int",
    "product_id",
).setting_aside(
    "rejects",
    f"{_LISTING}, arrival_id bigint, menu_position int, reason string",
    "arrival_id",
    "menu_position",
)
DM_TIMESTAMPS = Table.of(
    "dds",
    "dm_timestamps",
    "timestamp_sk string, ts timestamp_ntz, year int, month int, day int, time string, date date",
    "date",
    "ts",
)
DM_COURIERS = Table.of(
    "dds",
    "dm_couriers",
    f"courier_sk string, courier_id string, courier_name string, {_VALIDITY_SCHEMA}, arrival_id bigint",
    "courier_id",
)
DM_ORDERS = _with_side_table(
    Table.of(
        "dds",
        "dm_orders",
        f"order_sk string, restaurant_sk string, timestamp_sk string, user_sk string, {VALID_ORDERS.schema}, "
        "order_month date",
        "order_key",
        partitioned_by="order_month",
    ),
    "pending",
    "reason string, missing_key string",
)
DM_DELIVERIES = _with_side_table(
    Table.of(
        "dds",
        "dm_deliveries",
        "delivery_sk string, courier_sk string, order_sk string, delivery_key string, courier_id string, "
        f"order_key string, delivery_ts timestamp_ntz, address string, {_build_money_schema('rate', 'sum', 'tip_sum')}, {_ARRIVAL_SCHEMA}, "
        "order_month date",
        "delivery_key",
        partitioned_by="order_month",
        clustered_by="courier_id",
    ),
    "pending",
    "reason string, missing_key string",
)
FCT_PRODUCT_SALES = _with_side_table(
    Table.of(
        "dds",
        "fct_product_sales",
        "order_sk string, product_sk string, event_id bigint, line_no int, order_key string, product_id string, "
        f"count int, {_build_money_schema('price', 'total_sum', 'bonus_payment', 'bonus_grant')}",
        "event_id",
        "line_no",
        clustered_by="order_key",
    ),
    "pending",
)

SETTLEMENT_REPORT = _with_side_table(
    Table.of(
        "cdm",
        "settlement_report",
        f"restaurant_id string, restaurant_name string, settlement_date date, {_build_measures_schema(*SETTLEMENT_MEASURES)}",
        *RESTAURANT_DAY_KEY,
        clustered_by="settlement_date",
    ),
    "rejects",
)
COURIER_LEDGER = _with_side_table(
    Table.of(
        "cdm",
        "courier_ledger",
        "courier_id string, courier_name string, settlement_year int, settlement_month int, "
        f"{_build_measures_schema(*LEDGER_MEASURES)}",
        *COURIER_MONTH_KEY,
    ),
    "rejects",
)

STAGING = {
    STG_BONUS_RANKS: feeds.BONUS_RANKS,
    STG_BONUS_USERS: feeds.BONUS_USERS,
    STG_BONUS_EVENTS: feeds.BONUS_OUTBOX,
    STG_RESTAURANTS: feeds.RESTAURANT_DOCS,
    STG_USERS: feeds.USER_DOCS,
    STG_ORDERS: feeds.ORDER_DOCS,
    STG_API_COURIERS: feeds.API_COURIERS,
    STG_API_RESTAURANTS: feeds.API_RESTAURANTS,
    STG_API_DELIVERIES: feeds.API_DELIVERIES,
}
VALIDATED = {
    VALID_USERS: records.USER,
    VALID_RESTAURANTS: records.RESTAURANT,
    VALID_ORDERS: records.ORDER,
    VALID_PAYMENTS: records.PAYMENT,
    VALID_COURIERS: records.COURIER,
    VALID_DELIVERIES: records.DELIVERY,
}
FEED_BY_TABLE = STAGING | {
    table: record_type.feed for table, record_type in VALIDATED.items()
}
DIMENSIONS = (DM_USERS, DM_RESTAURANTS, DM_PRODUCTS, DM_TIMESTAMPS, DM_COURIERS)
DETAIL = (*DIMENSIONS, DM_ORDERS, DM_DELIVERIES, FCT_PRODUCT_SALES)
MARTS = (SETTLEMENT_REPORT, COURIER_LEDGER)
ALL_TABLES = (*STAGING, *VALIDATED, *DETAIL, *MARTS)
