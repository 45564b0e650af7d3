"""What products cost over time, and what order lines earned at the cost of their day.

A product's history is a row per version: its price and cost with the days
on which they were in force. Versions of a product neither overlap nor leave gaps, and the latest has no end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions import round2
from storeflow.operators.etl import COST_RATIO
from storeflow.operators.fact import LINE_KEYS
from storeflow.operators.joins import left_join_split_hot

#: A price that differs by no more than this is the same.
SAME_PRICE = 0.001


def _versions(prices: str) -> Column:
    """The elements of an array of (run, unit_price), by run, that start a new version, as (valid_from, unit_price)."""
    none = F.array().cast("array<struct<valid_from:date,unit_price:double>>")

    def add(found: Column, run: Column) -> Column:
        changed = F.abs(F.element_at(found, -1)["unit_price"] - run["unit_price"]) > SAME_PRICE
        new = F.struct(F.add_months(run["run"], 1).alias("valid_from"), run["unit_price"].alias("unit_price"))
        return F.when((F.size(found) == 0) | changed, F.concat(found, F.array(new))).otherwise(found)

    return F.aggregate(prices, none, add)


def price_history(purchases: DataFrame, order_lines: DataFrame, products: DataFrame, until: dt.date | None = None) -> DataFrame:
    """The history that ETL runs at the end of every month would have left, ``until`` the month that begins on that day.

    A run gives each product the median price of its lines so far. That changes
    only in months with new lines, so only those are computed, all in one pass:
    lines are counted by product, month and price first, and the counts are
    joined to the product's later months. No line is read once per run.
    """
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    dated = purchases.where("order_purchase_timestamp is not null").select("order_id", month)
    if until is not None:
        dated = dated.where(F.col("month") <= F.lit(until))
    sold = order_lines.where("price is not null").join(dated, "order_id")
    counts = sold.groupBy("product_id", "month", "price").agg(F.count(F.lit(1)).alias("n"))
    runs = counts.select("product_id", F.col("month").alias("run")).distinct()
    prices = counts.join(runs, "product_id").where("month <= run")
    prices = prices.groupBy("product_id", "run").agg(F.percentile("price", 0.5, F.col("n")).alias("unit_price"))
    # An element per month, so the arrays are short.
    listed = prices.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("run", "unit_price"))).alias("prices"))
    listed = listed.join(products.select("product_id").distinct(), "product_id").select("product_id", _versions("prices").alias("found"))
    rows = listed.select("product_id", "found", F.posexplode("found").alias("at", "version"))
    return rows.select(
        "product_id",
        "version.valid_from",
        F.get("found", F.col("at") + 1)["valid_from"].alias("valid_to"),
        "version.unit_price",
        round2(F.lit(COST_RATIO) * F.col("version.unit_price")).alias("unit_cost"),
    )


def record_prices(history: DataFrame, products: DataFrame, since: dt.date) -> DataFrame:
    """``history`` after a run whose prices are in force from the day ``since``.

    ``products`` has the run's ``unit_price`` and ``unit_cost`` per ``product_id``. Versions whose
    price has changed are closed, and new ones are added. What an earlier run for the same or a later day did is undone
    first, so a repeated run changes nothing and a corrected one replaces its own versions.
    """
    day = F.lit(since)
    before = history.where(F.col("valid_from") < day).withColumn("valid_to", F.when(F.col("valid_to") < day, F.col("valid_to")))
    priced = products.where("unit_price is not null").select("product_id", F.col("unit_price").alias("_price"), F.col("unit_cost").alias("_cost"))
    changed = F.abs(F.col("unit_price") - F.col("_price")) > SAME_PRICE
    still = before.join(priced, "product_id", "left").select(
        "product_id", "valid_from", F.when(F.col("valid_to").isNull() & changed, day).otherwise(F.col("valid_to")).alias("valid_to"), "unit_price", "unit_cost"
    )
    current = before.where("valid_to is null").select("product_id", "unit_price")
    new = priced.join(current, "product_id", "left").where(F.col("unit_price").isNull() | changed)
    new = new.select("product_id", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.col("_price").alias("unit_price"), F.col("_cost").alias("unit_cost"))
    return still.unionByName(new)


def profit_at_order_time(fact: DataFrame, history: DataFrame, hot_products: DataFrame) -> DataFrame:
    """Every fact line with the unit cost in force when it was ordered, and its profit at that cost.

    The versions of a product are joined as one short array, so no line is lost or doubled, and the lines of
    ``hot_products`` are spread. Without a version, the cost is 70 % of the line's own price.
    """
    version = F.struct("valid_from", "valid_to", "unit_cost")
    costs = history.groupBy("product_id").agg(F.collect_list(version).alias("_costs"))
    lines = left_join_split_hot(fact, costs, "product_id", hot_products, spread_by=LINE_KEYS)

    def in_force(v: Column) -> Column:
        return (F.col("order_date") >= v["valid_from"]) & (v["valid_to"].isNull() | (F.col("order_date") < v["valid_to"]))

    lines = lines.withColumn("unit_cost_then", F.get(F.filter("_costs", in_force), F.lit(0))["unit_cost"])
    cogs = F.coalesce(F.col("qty") * F.coalesce("unit_cost_then", F.lit(COST_RATIO) * F.col("unit_price")), F.lit(0.0))
    profit = (F.col("net_line_revenue") - cogs - F.col("ship_share")).alias("profit_then")
    return lines.select("order_id", "product_id", "order_date", "gross_profit", "unit_cost_then", profit)
