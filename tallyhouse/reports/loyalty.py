"""Loyalty programme reports: account ranks and bonus balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.money import as_total, sum_line_amounts
from tallyhouse.model.records import PAYMENT
from tallyhouse.operators.lookups import lookup
from tallyhouse.operators.merges import latest
from tallyhouse.operators.ordered import OrderedGroups, as_of_join
from tallyhouse.plans.snapshot import Source, get_snapshot


def assign_loyalty_ranks(
    accounts: DataFrame, ranks: DataFrame, payments: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each account with its customer login, total spend and the highest rank whose threshold it meets."""
    spending = payments.groupBy("account_id").agg(
        F.sum(sum_line_amounts("lines", "product_cost")).alias("spent")
    )
    logins = users.selectExpr("user_id AS order_user_id", "user_login")
    accounts_with_login = lookup(
        accounts.withColumnRenamed("id", "account_id"), logins, "order_user_id", "left"
    )
    account_totals = accounts_with_login.join(spending, "account_id", "left").select(
        "account_id",
        "order_user_id",
        "user_login",
        as_total("spent").alias("spent_sum"),
    )
    thresholds = latest(ranks, ["min_payment_threshold"], ["id"]).withColumnsRenamed(
        {"id": "rank_id", "name": "rank_name"}
    )
    return as_of_join(
        account_totals,
        thresholds,
        [],
        at="spent_sum",
        since="min_payment_threshold",
        probe_id=["account_id"],
    )


def compute_running_balances(payments: DataFrame) -> DataFrame:
    """Return each payment's bonuses with the account's running balance and running minimum, in commit order."""
    transactions = payments.select(
        "event_id",
        "account_id",
        sum_line_amounts("lines", "bonus_grant").alias("granted"),
        sum_line_amounts("lines", "bonus_payment").alias("spent"),
    )
    balances = (
        OrderedGroups.of(transactions, ["account_id"], ["event_id"])
        .running("balance", "sum", col("granted") - col("spent"))
        .running("lowest_balance", "min", "balance")
    )
    return balances.rows.withColumns(
        {name: as_total(name) for name in ("balance", "lowest_balance")}
    )


def report_loyalty_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Report each loyalty account with its customer and spend-based rank."""
    snapshot = get_snapshot(spark, source)
    return assign_loyalty_ranks(
        snapshot.accounts, snapshot.ranks, snapshot.valid(PAYMENT), snapshot.users
    )


def report_bonus_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Replay outbox payment events to compute a running bonus balance per loyalty account."""
    return compute_running_balances(get_snapshot(spark, source).valid(PAYMENT))
