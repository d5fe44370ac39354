"""Money helpers and the platform's tariff, using exact decimal arithmetic. Only final values are rounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, when, zeroifnull

from tallyhouse.functions.columns import ColumnOrName, case_when

MONEY = "decimal(14,2)"
TOTAL = "decimal(20,2)"
# Wide enough for any sum of amounts. Measures keep this type until `cast_measures_to_money` narrows them for a report.
MEASURE = "decimal(25,2)"
CENT = Decimal("0.01")


def round_money(amount: Column) -> Column:
    """Round to cents, half away from zero."""
    return amount.cast(MEASURE)


def cast_measures_to_money(df: DataFrame) -> DataFrame:
    """Cast `MEASURE` columns to `MONEY`, with null on overflow. For reporting only, not for further calculation."""
    return df.withColumns(
        {
            name: col(name).try_cast(MONEY)
            for name, dtype in df.dtypes
            if dtype == MEASURE
        }
    )


def truncate_money(amount: Column) -> Column:
    """Truncate to cents, toward zero."""
    return round_money(amount - amount % CENT)


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the wider `TOTAL` type, treating null as zero."""
    return zeroifnull(amount).cast(TOTAL)


def sum_amount(amount: ColumnOrName) -> Column:
    """Sum an amount column and cast the result to `TOTAL`."""
    return as_total(F.sum(amount))


def sum_line_amounts(lines: ColumnOrName, field: str) -> Column:
    """Sum an amount field over an array of payment lines."""
    return aggregate(
        lines, lit(0).cast(TOTAL), lambda acc, line: (acc + line[field]).cast(TOTAL)
    )


@dataclass(frozen=True)
class Tier:
    """Per-delivery pay tier for couriers whose monthly mean rating is less than `below` (None: no upper bound)."""

    below: Decimal | None
    percent: int
    minimum: Decimal

    def payout(self, order_sum: Column) -> Column:
        """Return the greater of the tier's percentage of the order and its minimum, or null if `order_sum` is null."""
        share = order_sum * (Decimal(self.percent) / 100)
        return when(share < self.minimum, self.minimum).otherwise(share)


# Courier pay by monthly mean rating: exclusive upper bound, percent of the order, minimum per delivery.
STANDARD_TIERS = (
    Tier(Decimal("4"), 5, Decimal(100)),
    Tier(Decimal("4.5"), 7, Decimal(150)),
    Tier(Decimal("4.9"), 8, Decimal(175)),
    Tier(None, 10, Decimal(200)),
)


@dataclass(frozen=True)
class Tariff:
    """The sales commission, courier payment fee and courier pay tiers.

    The payment fee applies only to tips, unless `fee_on_payout` extends it to the whole reward.
    """

    commission: Decimal = Decimal("0.25")
    payment_fee: Decimal = Decimal("0.05")
    tiers: tuple[Tier, ...] = STANDARD_TIERS
    fee_on_payout: bool = False

    def __post_init__(self) -> None:
        *bounds, last_bound = (tier.below for tier in self.tiers)
        if (
            not bounds
            or last_bound is not None
            or None in bounds
            or bounds != sorted(set(bounds))
        ):
            raise ValueError(
                "A tariff needs two or more tiers with rising upper ends, the last one open"
            )
        if not all(isinstance(tier.percent, int) for tier in self.tiers):
            raise ValueError("A tier pays a whole number of percent")

    @classmethod
    def from_terms(cls, terms: Mapping[str, Any]) -> Tariff:
        """Build a tariff from a config mapping, using the standard values for missing keys."""
        settings = {**cls().terms, **terms}
        tiers = tuple(
            Tier(
                _to_decimal(tier["below"]) if "below" in tier else None,
                tier["percent"],
                _to_decimal(tier["minimum"]),
            )
            for tier in settings.pop("tiers")
        )
        return cls(
            _to_decimal(settings.pop("commission")),
            _to_decimal(settings.pop("payment_fee")),
            tiers,
            **settings,
        )

    @property
    def terms(self) -> dict[str, Any]:
        """The tariff as a serializable dict, stored alongside the marts that were priced with it."""
        tiers = [
            {"below": str(t.below), "percent": t.percent, "minimum": str(t.minimum)}
            for t in self.tiers
        ]
        del tiers[-1]["below"]
        rates = {
            "commission": str(self.commission),
            "payment_fee": str(self.payment_fee),
        }
        return {**rates, "tiers": tiers, "fee_on_payout": self.fee_on_payout}

    def processing_fee(self, sales: Column) -> Column:
        """Compute the platform's commission on `sales`."""
        return round_money(sales * self.commission)

    def restaurant_reward(self, sales: Column, bonus_payments: Column) -> Column:
        """Compute sales net of the unrounded commission and customer bonus payments."""
        return round_money(sales * (1 - self.commission) - bonus_payments)

    def by_tier(
        self, rating_sum: Column, rating_count: Column, values: Sequence[object]
    ) -> Column:
        """Select the entry of `values` for the tier that the mean rating falls in.

        Compares the sum with count * bound instead of dividing, so rounding cannot push a mean across a tier boundary.
        """
        *bounded_tiers, (_, top_value) = zip(self.tiers, values, strict=True)
        return case_when(
            (
                (rating_sum < rating_count * tier.below, value)
                for tier, value in bounded_tiers
            ),
            otherwise=top_value,
        )

    def courier_reward(self, payout: Column, tips: Column) -> Column:
        """Compute the courier's reward from the unrounded payout and tips, net of the payment fee."""
        net_rate = 1 - self.payment_fee
        if self.fee_on_payout:
            return truncate_money((payout + tips) * net_rate)
        return round_money(payout + tips * net_rate)


STANDARD_TARIFF = Tariff()


def _to_decimal(number: object) -> Decimal:
    return Decimal(str(number))
