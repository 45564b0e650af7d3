"""The order-line profitability fact.

One row per order line, with its order, product and warehouse attributes,
the order's discount and shipping spread over its lines in proportion to
line value, cost of goods and gross profit.

Plan shape, chosen for scale:

* Warehouses join orders, one row per order, before orders meet the lines.
* Lines join products first, then orders. The allocation window that
  follows is partitioned by ``order_id``, so it reuses the orders join's
  hash partitioning instead of shuffling again, and so does a later
  aggregation by order. Any join after that would undo it.
* The warehouse and person lookups are grouped by their key. Spark then
  knows that they add no rows, and drops them from a query that reads none
  of their columns.
* The window is partitioned by ``(order_id, order_date)``. Each order has
  one date, so this changes nothing, but it lets a date filter placed on
  the fact pass below the window down to the purchases scan.
* No dimension is broadcast on faith. The few most frequent products are
  split off and joined by broadcast (a bounded number of rows), and the
  rest go through a join that adaptive execution turns into a broadcast
  only when it measures the dimension small. The warehouse join is split
  the same way when the caller lists the hot sellers. One product or
  seller holding a large share of all rows therefore never lands in a
  single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import clean_category, exact_sum_over, month_label, safe_div, sum_or_zero
from storeflow.operators.etl import COST_RATIO, ORDER_CHANNEL, SKU_LENGTH
from storeflow.operators.joins import heavy_hitters, left_join_split_hot
from storeflow.schemas import FACT_COLUMNS

#: Deals out the lines of a hot product; hashing more columns would keep them all in the plan.
LINE_KEYS = ("order_id", "product_id")


def conform_items(items: DataFrame) -> DataFrame:
    """Line input with a numeric quantity (missing or null as 1) and unit price.

    ``unit_price`` is coerced to a number; without the column it comes from
    ``price``, else it is null.
    """
    cols = set(items.columns)
    qty = F.coalesce(F.col("qty").try_cast("double"), F.lit(1.0)) if "qty" in cols else F.lit(1.0)
    if "unit_price" in cols:
        price = F.col("unit_price").try_cast("double")
    elif "price" in cols:
        price = F.col("price").try_cast("double")
    else:
        price = F.lit(None).cast("double")
    return items.select("order_id", "product_id", qty.alias("qty"), price.alias("unit_price"))


def conform_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order attributes the fact needs, deriving absent columns from the raw ones that are there.

    An absent ``order_date`` is the purchase time, ``shipping_cost`` the
    freight of the order's ``items``, ``discount_amount`` what their prices
    and shipping exceed ``payment_value`` by, ``warehouse_id`` the seller of
    the first item and ``channel`` ``online``. Without the raw column, amounts
    are 0 and the rest is null.
    """
    cols = set(orders.columns)
    sources = {"shipping_cost": "freight_value", "discount_amount": "price", "warehouse_id": "seller_id"}
    wanted = {raw for name, raw in sources.items() if name not in cols and raw in items.columns}
    totals = [sum_or_zero(raw).alias(f"_{raw}") for raw in ("freight_value", "price") if raw in wanted]
    if "seller_id" in wanted:
        number = ["order_item_id"] if "order_item_id" in items.columns else []
        totals.append(F.min(F.struct(*number, "seller_id")).getField("seller_id").alias("_seller_id"))
    if totals:
        orders = orders.join(items.groupBy("order_id").agg(*totals), "order_id", "left")

    zero = F.lit(0.0)
    freight = F.coalesce("_freight_value", zero) if "freight_value" in wanted else zero
    shipping = F.col("shipping_cost").try_cast("double") if "shipping_cost" in cols else freight
    discount = zero
    if "payment_value" in cols:
        prices = F.coalesce("_price", zero) if "price" in wanted else zero
        unpaid = prices + F.coalesce(shipping, zero) - F.col("payment_value")
        # Less than this is what is left of rounding doubles.
        discount = F.when(unpaid >= 1e-6, unpaid).otherwise(zero)

    def pick(name: str, default: Column, dtype: str) -> Column:
        value = F.col(name).try_cast(dtype) if name in cols else default.cast(dtype)
        return value.alias(name)

    return orders.select(
        "order_id",
        pick("user_id", F.lit(None), "string"),
        pick("order_date", F.col("order_purchase_timestamp") if "order_purchase_timestamp" in cols else F.lit(None), "timestamp_ntz"),
        pick("status", F.lit(None), "string"),
        pick("channel", F.lit(ORDER_CHANNEL), "string"),
        pick("warehouse_id", F.col("_seller_id") if "seller_id" in wanted else F.lit(None), "string"),
        shipping.alias("shipping_cost"),
        pick("discount_amount", discount, "double"),
    )


def conform_products(products: DataFrame | None, items: DataFrame) -> DataFrame:
    """Product attributes: sku, category, unit cost and catalog price.

    An absent ``sku`` is the id prefix, ``category`` the raw category name or
    null, ``unit_price`` the median price of the product's ``items``, and
    ``unit_cost`` 70 % of the unit price. Without a product table
    (``None``), the products are those of the items, with neither price nor category.
    """
    if products is None:
        products = items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
        products = products.withColumn("unit_price", F.lit(None).cast("double"))
    if "unit_price" not in products.columns and "price" in items.columns:
        prices = items.where(F.col("price").isNotNull()).groupBy("product_id").agg(F.median("price").alias("unit_price"))
        products = products.join(prices, "product_id", "left")
    cols = set(products.columns)
    sku = F.col("sku") if "sku" in cols else F.substring("product_id", 1, SKU_LENGTH)
    if "category" in cols:
        category = F.col("category")
    elif "product_category_name" in cols:
        category = F.col("product_category_name")
    else:
        category = F.lit(None).cast("string")
    price = F.col("unit_price").try_cast("double") if "unit_price" in cols else F.lit(None).cast("double")
    cost = F.col("unit_cost").try_cast("double") if "unit_cost" in cols else F.lit(COST_RATIO) * price
    return products.select(
        "product_id",
        sku.alias("sku"),
        category.alias("category"),
        cost.alias("unit_cost"),
        price.alias("unit_price_prod"),
    )


def conform_warehouses(warehouses: DataFrame) -> DataFrame:
    """Warehouse attributes renamed for the fact, one row per ``warehouse_id``."""
    attributes = F.struct(
        F.col("name").alias("warehouse_name"),
        F.col("city").alias("warehouse_city"),
        F.col("state").alias("warehouse_state"),
    )
    return warehouses.groupBy("warehouse_id").agg(F.min(attributes).alias("_at")).select("warehouse_id", "_at.*")


def allocate_order_amounts(lines: DataFrame) -> DataFrame:
    """Spread each order's discount and shipping over its lines pro rata.

    ``w = line_total / order total`` (null when the total is 0);
    ``discount_share = w * discount``, ``ship_share = w * shipping`` and
    ``net_line_revenue = line_total - discount_share``.
    """
    order = Window.partitionBy("order_id", "order_date")
    weight = safe_div(F.col("line_total"), exact_sum_over("line_total", order))
    with_weight = lines.withColumn("_w", weight)
    return with_weight.withColumns(
        {
            "discount_share": F.col("_w") * F.coalesce(F.col("discount_amount"), F.lit(0.0)),
            "ship_share": F.col("_w") * F.coalesce(F.col("shipping_cost"), F.lit(0.0)),
        }
    ).withColumn(
        "net_line_revenue", F.col("line_total") - F.coalesce(F.col("discount_share"), F.lit(0.0))
    ).drop("_w")


def line_profitability(lines: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Cost of goods, gross profit and margin per line.

    ``cogs = qty * coalesce(unit_cost, cost_ratio * unit_price)`` (0 when
    unknown); ``gross_profit = net_line_revenue - cogs - ship_share`` with
    nulls propagating; ``margin_pct = gross_profit / net_line_revenue``, 0 when
    revenue is 0.
    """
    unit_cost = F.coalesce(F.col("unit_cost"), F.lit(cost_ratio) * F.col("unit_price"))
    cogs = F.coalesce(F.col("qty") * unit_cost, F.lit(0.0))
    profit = F.col("net_line_revenue") - F.col("cogs") - F.col("ship_share")
    margin = F.when(F.col("net_line_revenue") == 0, F.lit(0.0)).otherwise(
        safe_div(F.col("gross_profit"), F.col("net_line_revenue"))
    )
    return (
        lines.withColumn("cogs", cogs)
        .withColumn("gross_profit", profit)
        .withColumn("margin_pct", margin)
    )


def join_order_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame, hot_key_limit: int | None = None
) -> DataFrame:
    """Lines left-joined to products, then orders; orphans keep null attributes.

    A null line price falls back to the catalog price, and
    ``line_total = qty * unit_price``. The category is cleaned after the join
    so that lines of unknown products get ``unknown``. The most frequent
    products are joined by broadcast, so a hot product does not pile up in
    one task (see :mod:`storeflow.operators.joins`).
    """
    hot_products = heavy_hitters(items, "product_id", hot_key_limit)
    with_products = left_join_split_hot(items, products, "product_id", hot_products, spread_by=LINE_KEYS)
    joined = with_products.join(orders, "order_id", "left")
    price = F.coalesce(F.col("unit_price"), F.col("unit_price_prod"))
    return joined.withColumns(
        {
            "unit_price": price,
            "category": clean_category(F.col("category")),
            "month": month_label(F.col("order_date")),
        }
    ).withColumn("line_total", F.col("qty") * F.col("unit_price"))


def attach_warehouses(
    orders: DataFrame,
    warehouses: DataFrame | None,
    hot_warehouses: DataFrame | None = None,
) -> DataFrame:
    """Warehouse name, city and state of each order.

    Without a warehouse table the name is the warehouse id and the rest null.
    Warehouses listed in ``hot_warehouses`` are joined by broadcast, so a
    hot seller does not pile up in one task.
    """
    if warehouses is None:
        return orders.withColumns(
            {
                "warehouse_name": F.col("warehouse_id"),
                "warehouse_city": F.lit(None).cast("string"),
                "warehouse_state": F.lit(None).cast("string"),
            }
        )
    dim = conform_warehouses(warehouses)
    if hot_warehouses is None:
        return orders.join(dim, "warehouse_id", "left")
    return left_join_split_hot(orders, dim, "warehouse_id", hot_warehouses, spread_by=["order_id"])


def build_fact(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame | None,
    warehouses: DataFrame | None,
    cost_ratio: float = COST_RATIO,
    hot_key_limit: int | None = None,
    hot_warehouses: DataFrame | None = None,
) -> DataFrame:
    """The profitability fact from curated orders, items, products and warehouses.

    The most frequent products (counted over ``items``) are split off the
    product join. ``hot_warehouses`` (a bounded list of ``warehouse_id``,
    such as :func:`storeflow.operators.joins.heavy_hitters` of the sellers'
    lines or of stored orders) does the same for the warehouse join; which
    keys are listed only affects balance, never the result.

    One row per item row, duplicates kept. Columns follow
    :data:`storeflow.schemas.FACT_COLUMNS`.
    """
    located = attach_warehouses(conform_orders(orders, items), warehouses, hot_warehouses)
    lines = join_order_lines(conform_items(items), located, conform_products(products, items), hot_key_limit)
    return line_profitability(allocate_order_amounts(lines), cost_ratio).select(*FACT_COLUMNS)


def fallback_orders(purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders rebuilt from raw purchases and lines when curated columns are absent.

    Shipping is the sum of the lines' freight (0 without any), discount 0, the
    warehouse is the seller of the lowest-numbered line (null when that line
    has none), channel ``online``; user and status are unknown.
    """
    per_order = order_lines.groupBy("order_id").agg(
        sum_or_zero("freight_value").alias("shipping_cost"),
        F.min(F.struct("order_item_id", "seller_id")).getField("seller_id").alias("warehouse_id"),
    )
    return purchases.join(per_order, "order_id", "left").select(
        "order_id",
        F.lit(None).cast("string").alias("user_id"),
        F.col("order_purchase_timestamp").alias("order_date"),
        F.lit(None).cast("string").alias("status"),
        F.lit(ORDER_CHANNEL).alias("channel"),
        "warehouse_id",
        F.coalesce(F.col("shipping_cost"), F.lit(0.0)).alias("shipping_cost"),
        F.lit(0.0).alias("discount_amount"),
    )


def fallback_products(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Products rebuilt from raw tables: median line price, untranslated category, no cost."""
    prices = (
        order_lines.where(F.col("price").isNotNull())
        .groupBy("product_id")
        .agg(F.median("price").alias("unit_price"))
    )
    return products.join(prices, "product_id", "left").select(
        "product_id",
        F.substring("product_id", 1, SKU_LENGTH).alias("sku"),
        F.col("product_category_name").alias("category"),
        F.lit(None).cast("double").alias("unit_cost"),
        "unit_price",
    )


def fact_from_raw(purchases: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The fact built straight from raw purchases, lines and products.

    Lines have quantity 1 and their own price; orders and products are
    rebuilt by :func:`fallback_orders` and :func:`fallback_products`; there is
    no warehouse table, so the warehouse name is its id.
    """
    return build_fact(
        fallback_orders(purchases, order_lines),
        order_lines,
        fallback_products(products, order_lines),
        None,
    )
