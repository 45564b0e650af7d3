"""Warehouse (seller) views of the filtered fact.

A warehouse can hold a large share of all lines. Every view here is a hash
aggregate with partial aggregation in each task, so a hot warehouse becomes
one partial row per task before the shuffle; distinct order counts shuffle
on (warehouse, order) first, which spreads a hot warehouse over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions import sum_or_zero
from storeflow.operators.grouping import count_orders, two_groupings
from storeflow.operators.ordering import top_n, top_n_per_level


def _present(f: DataFrame, *keys: str) -> DataFrame:
    out = f
    for k in keys:
        out = out.where(F.col(k).isNotNull())
    return out


def warehouse_scorecard(f: DataFrame) -> DataFrame:
    """Per warehouse id and per warehouse name: revenue, profit, orders, shipping, qty."""
    return two_groupings(
        f,
        "warehouse_id",
        "warehouse_name",
        sum_or_zero("net_line_revenue").alias("revenue"),
        sum_or_zero("gross_profit").alias("profit"),
        count_orders(f).alias("orders"),
        sum_or_zero("ship_share").alias("shipping"),
        sum_or_zero("qty").alias("qty"),
    )


def warehouse_month_revenue(f: DataFrame) -> DataFrame:
    """Revenue per (month, warehouse name), long form; pairs without rows are absent.

    Kept long rather than pivoted: the number of warehouses is unbounded.
    """
    return (
        _present(f, "month", "warehouse_name")
        .groupBy("month", "warehouse_name")
        .agg(sum_or_zero("net_line_revenue").alias("revenue"))
    )


def top_warehouses(f: DataFrame, n: int = 20) -> DataFrame:
    """Top warehouse names by revenue, by profit and by quantity."""
    totals = _present(f, "warehouse_name").groupBy("warehouse_name").agg(
        sum_or_zero("net_line_revenue").alias("revenue"),
        sum_or_zero("gross_profit").alias("profit"),
        sum_or_zero("qty").alias("qty"),
    )
    measures = totals.unpivot("warehouse_name", ["revenue", "profit", "qty"], "measure", "value")
    ranked = top_n_per_level(
        measures, n, [F.col("value").desc(), F.col("warehouse_name").asc()], level_col="measure"
    )
    return ranked.select("measure", "warehouse_name", "value", F.col("rank").cast("int").alias("rank"))


def top_warehouse_regions(f: DataFrame, n: int = 20) -> DataFrame:
    """Top warehouse cities and states by revenue."""
    places = two_groupings(
        f, "warehouse_city", "warehouse_state", sum_or_zero("net_line_revenue").alias("revenue")
    ).select(F.replace("dim", F.lit("warehouse_")).alias("level"), F.col("value").alias("place"), "revenue")
    ranked = top_n_per_level(places, n, [F.col("revenue").desc(), F.col("place").asc()])
    return ranked.select("level", "place", "revenue", F.col("rank").cast("int").alias("rank"))


def warehouse_leaderboard(f: DataFrame, n: int = 100) -> DataFrame:
    """Warehouses keyed by name, city and state, by revenue, with order counts."""
    keys = ("warehouse_name", "warehouse_city", "warehouse_state")
    totals = _present(f, *keys).groupBy(*keys).agg(
        sum_or_zero("net_line_revenue").alias("revenue"), count_orders(f).alias("orders")
    )
    ranked = top_n(totals, n, [F.col("revenue").desc(), *[F.col(k).asc() for k in keys]])
    return ranked.select(*keys, "revenue", "orders", F.col("rank").cast("int").alias("rank"))
