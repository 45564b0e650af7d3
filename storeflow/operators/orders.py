"""Views of whole orders: payment checks, delivery times, buyer cohorts and baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import as_exact, exact_mean, month_label, round2
from storeflow.operators.etl import main_sellers
from storeflow.operators.joins import heavy_hitters, left_join_split_hot
from storeflow.operators.quantiles import exact_percentiles
from storeflow.session import shared_dir

#: Products of an order that one task compares with as many others.
BASKET_BLOCK = 1000


def reconcile_payments(purchases: DataFrame, order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order was billed and what was paid, in cents, and how it came out.

    Rows of the same line or payment count once; if they differ, the smallest
    counts. ``outcome`` is ``unknown_order`` (no purchase), ``settled``,
    ``unpaid`` (no payment row), ``underpaid`` or ``overpaid``. The three
    tables are stacked and grouped once, so orders missing from any of them
    keep their row.
    """

    def once(df: DataFrame, number: str, *amounts: str) -> DataFrame:
        return df.groupBy("order_id", number).agg(F.min(F.struct(*amounts)).alias("_row")).select("order_id", "_row.*")

    def entry(df: DataFrame, billed: Column, paid: Column, kind: str) -> DataFrame:
        return df.select("order_id", billed.alias("billed"), paid.alias("paid"), F.lit(kind).alias("kind"))

    def amount(*names: str) -> Column:
        return sum((F.coalesce(as_exact(n), as_exact(F.lit(0.0))) for n in names[1:]), F.coalesce(as_exact(names[0]), as_exact(F.lit(0.0))))

    nothing = F.lit(None).cast("decimal(38,18)")
    entries = entry(purchases, nothing, nothing, "purchase")
    entries = entries.union(entry(once(order_lines, "order_item_id", "price", "freight_value"), amount("price", "freight_value"), nothing, "line"))
    entries = entries.union(entry(once(payments, "payment_sequential", "payment_value"), nothing, amount("payment_value"), "payment"))

    def has(kind: str) -> Column:
        return F.bool_or(F.col("kind") == kind)

    def cents(name: str) -> Column:
        return round2(F.coalesce(F.sum(name).cast("double"), F.lit(0.0))).alias(name)

    orders = entries.groupBy("order_id").agg(cents("billed"), cents("paid"), has("purchase").alias("known"), has("payment").alias("has_payment"))
    orders = orders.withColumn("difference", round2(F.col("paid") - F.col("billed")))
    outcome = (
        F.when(~F.col("known"), "unknown_order")
        .when(F.col("difference") == 0, "settled")
        .when(~F.col("has_payment"), "unpaid")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return orders.select("order_id", "billed", "paid", "difference", outcome.alias("outcome"))


def delivery_lanes(purchases: DataFrame, customers: DataFrame, order_lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered orders, lateness and delivery days from each warehouse state to each customer state.

    An order is late if it arrives on a later calendar day than estimated.
    Days have 24 hours and fractions. Orders without either state are left out.
    """
    delivered = purchases.where(F.col("order_delivered_customer_date").isNotNull())
    people = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    states = sellers.groupBy(F.col("seller_id").alias("warehouse_id")).agg(F.min("seller_state").alias("warehouse_state"))
    hot = heavy_hitters(order_lines.select(F.col("seller_id").alias("warehouse_id")), "warehouse_id")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    took = F.expr("order_delivered_customer_date - order_purchase_timestamp")
    seconds = F.extract(F.lit("DAY"), took) * 86400 + F.extract(F.lit("HOUR"), took) * 3600 + F.extract(F.lit("MINUTE"), took) * 60
    days = (seconds + F.extract(F.lit("SECOND"), took)).cast("double") / 86400
    located = delivered.join(people, "customer_id").join(main_sellers(order_lines), "order_id")
    located = located.select("order_id", "customer_state", "warehouse_id", late.alias("late"), days.alias("days"))
    located = left_join_split_hot(located, states, "warehouse_id", hot, spread_by=["order_id"])
    located = located.where(F.col("warehouse_state").isNotNull() & F.col("customer_state").isNotNull())
    shared_dir(purchases.sparkSession)
    lane = F.struct("warehouse_state", "customer_state").alias("lane")
    orders = located.select(lane, "late", "days").checkpoint()

    lanes = orders.groupBy("lane").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.coalesce("late", F.lit(False))).alias("late"), exact_mean("days").alias("mean_days")
    )
    lanes = lanes.join(exact_percentiles(orders, "lane", "days", [0.9], ["p90_days"]), "lane", "left")
    rate = (F.col("late") / F.col("delivered")).alias("late_rate")
    return lanes.select("lane.*", "delivered", "late", rate, "mean_days", "p90_days")


def customer_retention(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Buyers by the month of their first order: how many order again in each later month, and for how much.

    Orders without a buyer or a date are left out; months without orders have no row.
    """
    dated = F.col("user_id").isNotNull() & F.col("order_date").isNotNull()
    month = month_label(F.col("order_date")).alias("month")
    visits = orders.where(dated).select("user_id", month, as_exact(F.lit(0.0)).alias("revenue"))
    earned = fact.where(dated).select("user_id", month, as_exact("net_line_revenue").alias("revenue"))
    active = visits.union(earned).groupBy("user_id", "month").agg(F.sum("revenue").alias("revenue"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))

    def number(label: str) -> Column:
        return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")

    later = (number("month") - number("cohort")).alias("months_since")
    cohorts = active.groupBy("cohort", later).agg(F.count("user_id").alias("buyers"), F.sum("revenue").cast("double").alias("revenue"))
    # One row per cohort and month, so the window is small.
    first = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    cohorts = cohorts.withColumn("cohort_buyers", first)
    return cohorts.select("cohort", "months_since", "cohort_buyers", "buyers", (F.col("buyers") / F.col("cohort_buyers")).alias("retention"), "revenue")


def products_bought_together(order_lines: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance (``lift``).

    An order contains a product once, however many lines it has. Lines without an order or product form no pair.
    Orders with more than ``block`` products are cut into blocks, and every two
    blocks meet in a task of their own.
    """
    total = order_lines.select(F.count_distinct("order_id")).scalar()
    baskets = order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    large = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = baskets.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    a = dealt.select("order_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("product_a"))
    b = dealt.select("order_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["order_id", "i", "j"]).where(F.col("product_a") < F.col("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    popular = heavy_hitters(baskets, "product_id")
    for x in "ab":
        sales = sold.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}"))
        hot = popular.select(F.col("product_id").alias(f"product_{x}"))
        pairs = left_join_split_hot(pairs, sales, f"product_{x}", hot, spread_by=["product_a", "product_b"])
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def sales_cube(fact: DataFrame) -> DataFrame:
    """Revenue, profit, quantity, lines and orders for every combination of month, channel, warehouse state and category.

    ``level`` names the grouped columns, joined by commas; it is empty for the
    grand total. Other columns are null. A null value inside a grouped column is a group of its own.

    The fact is read once and reduced to a row per order and category. As an
    order has one month, channel and warehouse, it counts once in each
    combination of these, and all levels are sums over small tables, numbers of orders included.
    """
    heads = ("month", "channel", "warehouse_state")
    dims, sums = (*heads, "category"), ("revenue", "profit", "qty", "lines")

    def total(name: str, alias: str) -> Column:
        return F.coalesce(F.sum(as_exact(name)), as_exact(F.lit(0.0))).cast("decimal(38,18)").alias(alias)

    def level(*names: str) -> Column:
        return F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in names)).alias("level")

    def added(*names: str) -> list[Column]:
        return [F.sum(n).cast("long" if n in ("lines", "orders") else "decimal(38,18)").alias(n) for n in names]

    lines = fact.groupBy("order_id", *dims).agg(
        total("net_line_revenue", "revenue"), total("gross_profit", "profit"), total("qty", "qty"), F.count(F.lit(1)).alias("lines")
    )
    lines = lines.withColumn("first", F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1)
    cells = lines.groupBy(*dims).agg(*added(*sums), F.count("order_id").alias("orders"), F.count(F.when(F.col("first"), F.col("order_id"))).alias("whole"))
    cube = cells.cube(*dims).agg(level(*dims), *added(*sums, "orders"), F.sum("whole").alias("whole"), F.grouping("category").alias("all"))
    amounts = [F.col(c).cast("double").alias(c) for c in sums[:3]]
    return cube.select("level", *dims, *amounts, "lines", F.when(F.col("all") == 1, F.col("whole")).otherwise(F.col("orders")).alias("orders"))
