"""Raw envelopes, which hold a record's key, canonical JSON text and update timestamp.

Only the fields required for staging are validated; rejected rows have a `reason`. Canonicalizing JSON costs several
times as much as validating it, so envelopes keep the original `payload` until the versions to store are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from tallyhouse.functions.json import canonical_text
from tallyhouse.model.records import (
    COURIER,
    DELIVERY,
    LISTED_RESTAURANT,
    UPDATED_SINCE_START,
)
from tallyhouse.operators.payloads import PayloadField, first_fault


@dataclass(frozen=True)
class EnvelopeType:
    """A feed's envelope definition: its `key` and `time` columns, the payload `fields` they need, and a `scope` filter.

    Its methods expect rows already parsed by `conform` with at least those fields.
    """

    key: str
    time: str
    fields: tuple[PayloadField, ...] = ()
    scope: str = "true"

    def wrap(self, parsed: DataFrame) -> DataFrame:
        """Build envelopes for the rows that match `scope`."""
        object_id = col(self.key).alias("object_id")
        update_ts = col(self.time).alias("update_ts")
        return parsed.where(self.scope).select(
            object_id, "arrival_id", update_ts, "payload", first_fault(self.fields)
        )

    def takes(self) -> Column:
        """Return a predicate for rows eligible for staging, whether or not their version is selected for storage."""
        return first_fault(self.fields).isNull() & expr(self.scope).eqNullSafe(True)


DOCUMENTS = EnvelopeType("object_id", "update_ts", scope=UPDATED_SINCE_START)
# API list entries have no timestamp of their own, so use the fetch time.
COURIERS = EnvelopeType("courier_id", "fetched_at", COURIER.pick("courier_id"))
LISTED_RESTAURANTS = EnvelopeType(
    "restaurant_id", "fetched_at", LISTED_RESTAURANT.pick("restaurant_id")
)


def build_delivery_envelope_type(start_ts: str) -> EnvelopeType:
    """Build the envelope type for delivery records, excluding deliveries made before `start_ts`."""
    scope = f"delivery_key IS NULL OR delivery_ts IS NULL OR delivery_ts >= TIMESTAMP_NTZ'{start_ts}'"
    return EnvelopeType(
        "delivery_key",
        "delivery_ts",
        DELIVERY.pick("delivery_key", "delivery_ts"),
        scope,
    )


def canonicalize_payloads(envelopes: DataFrame) -> DataFrame:
    """Convert `payload` to canonical JSON in `object_value`. Rejected rows keep the original in `raw_text`."""
    text_columns = {
        "object_value": when(
            isnull("reason"), coalesce(canonical_text("payload"), "payload")
        ),
        "raw_text": when(isnotnull("reason"), col("payload")),
    }
    return envelopes.withColumns(text_columns).drop("payload")
