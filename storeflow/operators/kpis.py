"""Header KPIs and order-level rollups.

Revenue is the sum of ``net_line_revenue`` and profit the sum of
``gross_profit``; nulls are skipped and a sum over no values is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions import count_label, exact_mean, money_label, percent_label, safe_div, sum_or_zero
from storeflow.operators.customers import one_user_row
from storeflow.operators.etl import RETURN_STATUSES
from storeflow.operators.grouping import count_orders
from storeflow.operators.ordering import ordered_positions


def revenue() -> Column:
    return sum_or_zero("net_line_revenue")


def profit() -> Column:
    return sum_or_zero("gross_profit")


def is_return(status: Column) -> Column:
    """True for cancelled or unavailable orders (exact text)."""
    return status.isin(*RETURN_STATUSES)


def order_economics(f: DataFrame) -> DataFrame:
    """Per order: revenue, shipping and discount over its remaining lines."""
    return f.groupBy("order_id").agg(
        revenue().alias("revenue"),
        sum_or_zero("ship_share").alias("shipping"),
        sum_or_zero("discount_share").alias("discount"),
    )


def kpi_summary(f: DataFrame) -> DataFrame:
    """One row: revenue, profit, distinct orders, average order value, margin.

    Per-order sums come first (one shuffle on ``order_id``, which the fact
    is already partitioned by); the global figures are then a single-row
    aggregate of those, with partial aggregation in every task.
    """
    per_order = f.groupBy("order_id").agg(
        revenue().alias("order_revenue"), profit().alias("order_profit")
    )
    totals = per_order.agg(
        sum_or_zero("order_revenue").alias("revenue"),
        sum_or_zero("order_profit").alias("profit"),
        F.count("order_id").alias("orders"),
        exact_mean("order_revenue").alias("aov"),
    )
    margin = F.coalesce(safe_div(F.col("profit"), F.col("revenue")), F.lit(0.0))
    return totals.select("revenue", "profit", "orders", "aov", margin.alias("margin"))


def return_rate(orders: DataFrame) -> DataFrame:
    """Distinct cancelled or unavailable orders over distinct orders (0 when none)."""
    totals = orders.agg(
        count_orders(orders).alias("orders"),
        count_orders(orders, is_return(F.col("status"))).alias("returned"),
    )
    rate = F.coalesce(safe_div(F.col("returned"), F.col("orders")), F.lit(0.0))
    return totals.select("orders", "returned", rate.cast("double").alias("rate"))


def kpi_header_labels(summary: DataFrame, returns: DataFrame) -> DataFrame:
    """The header figures as display text.

    The two one-row inputs are stacked and folded with ``max``, which
    ignores the other input's nulls, so no join is needed to combine them.
    """
    a = summary.select(
        "revenue", "profit", "margin", "aov", F.col("orders").cast("bigint").alias("orders"),
        F.lit(None).cast("double").alias("rate"),
    )
    b = returns.select(
        *[F.lit(None).cast("double").alias(c) for c in ("revenue", "profit", "margin", "aov")],
        F.lit(None).cast("bigint").alias("orders"),
        F.col("rate").cast("double").alias("rate"),
    )
    row = a.unionByName(b).agg(*[F.max(c).alias(c) for c in ("revenue", "profit", "margin", "aov", "orders", "rate")])
    return row.select(
        money_label(F.col("revenue")).alias("revenue_label"),
        money_label(F.col("profit")).alias("profit_label"),
        percent_label(F.col("margin")).alias("margin_label"),
        count_label(F.col("orders")).alias("orders_label"),
        F.when(F.col("aov").isNull(), F.lit("N/A")).otherwise(money_label(F.col("aov"))).alias("aov_label"),
        percent_label(F.col("rate")).alias("return_rate_label"),
    )


def repeat_purchase_rate(orders: DataFrame, key: str = "user_id") -> DataFrame:
    """Buyers, buyers with more than one distinct order, and their share."""
    per_buyer = (
        orders.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(count_orders(orders).alias("n"))
    )
    totals = per_buyer.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("repeat_buyers"),
    )
    return totals.select(
        "buyers", "repeat_buyers", safe_div(F.col("repeat_buyers"), F.col("buyers")).cast("double").alias("rate")
    )


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per exact status text, largest first, with a rank."""
    counts = orders.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    ranked = ordered_positions(counts, [F.col("orders").desc(), F.col("status").asc()], position_col="rank")
    return ranked.select("status", "orders", F.col("rank").cast("int").alias("rank"))


def orders_by_customer_state(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders per state of the buying person (one users row per person).

    Orders are counted per person first, so the join to users carries one row
    per buyer instead of one per order.
    """
    per_user = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    located = per_user.join(one_user_row(users), "user_id")
    return (
        located.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.sum("orders").cast("bigint").alias("orders"))
    )


def revenue_by_channel(f: DataFrame) -> DataFrame:
    """Filtered revenue per non-null channel."""
    return f.where(F.col("channel").isNotNull()).groupBy("channel").agg(revenue().alias("revenue"))
