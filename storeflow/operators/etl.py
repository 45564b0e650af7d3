"""Batch ETL: the raw marketplace export to the eight curated tables.

Every builder is a lazy DataFrame plan. Per-order and per-product inputs
are aggregated before they are joined, so the joins are one-to-one or
many-to-one and never fan out (a payments x order lines join would). The
aggregates run with map-side partial aggregation, which keeps a hot seller,
product or order from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import exact_sum, month_label, round0, round2, sum_or_zero

# Order statuses that count as a return (exact, case-sensitive text).
RETURN_STATUSES = ("canceled", "unavailable")

USER_CHANNEL = "marketplace"
ORDER_CHANNEL = "online"
RETURN_REASON = "canceled/unavailable"
RETURN_ID_PREFIX = "RT_"

# Share of the median sold price taken as a product's unit cost.
COST_RATIO = 0.7
# Marketing spend model: the busiest month's ads budget, and social's share of ads.
ADS_PEAK = 50000.0
SOCIAL_SHARE = 0.4

SKU_LENGTH = 8


def build_users(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Curated users: one row per distinct (person, first-purchase date, city, state).

    ``created_at`` is the date of the earliest dated purchase of the row's
    customer id (null without one). A person with several customer ids can
    have several rows.
    """
    first = (
        purchases.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_purchase_timestamp").alias("first_purchase"))
    )
    return (
        customers.join(first, "customer_id", "left")
        .select(
            F.col("customer_unique_id").alias("user_id"),
            F.to_date("first_purchase").alias("created_at"),
            F.col("customer_city").alias("city"),
            F.col("customer_state").alias("state"),
            F.lit(USER_CHANNEL).alias("channel"),
        )
        .distinct()
    )


def build_warehouses(sellers: DataFrame) -> DataFrame:
    """Curated warehouses: each seller, named by the first 8 characters of its id."""
    return sellers.select(
        F.col("seller_id").alias("warehouse_id"),
        F.substring("seller_id", 1, SKU_LENGTH).alias("name"),
        F.col("seller_city").alias("city"),
        F.col("seller_state").alias("state"),
    ).distinct()


def _median_line_price(order_lines: DataFrame, approximate: bool, accuracy: int) -> DataFrame:
    prices = order_lines.where(F.col("price").isNotNull())
    if approximate:
        return prices.groupBy("product_id").agg(F.percentile_approx("price", 0.5, accuracy).alias("unit_price"))
    # The exact median keeps one count per distinct price of a product, merged
    # across tasks; prices are in cents, so even a product with a large share
    # of all lines has few distinct prices. Box plots of continuous measures
    # use storeflow.operators.quantiles, which also handles huge groups.
    return prices.groupBy("product_id").agg(F.median("price").alias("unit_price"))


def build_products(
    products: DataFrame,
    order_lines: DataFrame,
    category_names: DataFrame,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Curated products with translated category, median sold price and cost.

    ``unit_price`` is the exact median of the product's non-null line prices
    (interpolated for an even count); ``approximate`` swaps in a mergeable
    quantile sketch whose memory does not grow with the number of lines, for
    catalogs where one product has very many lines. ``unit_cost`` is
    ``round2(0.7 * unit_price)`` and ``sku`` the first 8 characters of the id.
    """
    translated = products.join(category_names, "product_category_name", "left")
    prices = _median_line_price(order_lines, approximate, accuracy)
    return translated.join(prices, "product_id", "left").select(
        "product_id",
        F.substring("product_id", 1, SKU_LENGTH).alias("sku"),
        F.coalesce(
            "product_category_name_english", "product_category_name", F.lit("unknown")
        ).alias("category"),
        round2(F.lit(COST_RATIO) * F.col("unit_price")).alias("unit_cost"),
        F.col("unit_price"),
    )


def _line_totals(order_lines: DataFrame) -> DataFrame:
    """Per order: price and freight sums and the main seller.

    The main seller is the seller of the lowest ``order_item_id`` among lines
    with a seller, ties to the lowest seller id; ``min`` over a struct that is
    null for seller-less lines expresses exactly that.
    """
    return order_lines.groupBy("order_id").agg(
        exact_sum("price").alias("price_sum"),
        exact_sum("freight_value").alias("freight_sum"),
        _main_seller(),
    )


def _main_seller() -> Column:
    seller_key = F.when(F.col("seller_id").isNotNull(), F.struct("order_item_id", "seller_id"))
    return F.min(seller_key).getField("seller_id").alias("warehouse_id")


def main_sellers(order_lines: DataFrame) -> DataFrame:
    """Per order, its main seller as ``warehouse_id``, as in :func:`build_orders`."""
    return order_lines.groupBy("order_id").agg(_main_seller())


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per order with payment rows, the sum ``paid`` (0 when all values are null)."""
    return payments.groupBy("order_id").agg(
        sum_or_zero("payment_value").alias("paid"),
    )


def build_orders(
    purchases: DataFrame,
    customers: DataFrame,
    order_lines: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Curated orders: one row per purchase with seller, freight and implied discount.

    ``discount_amount = round2(max(basket - paid, 0))`` where the basket is
    the order's prices plus freight; an order without payment rows has no
    discount.
    """
    lines = _line_totals(order_lines)
    paid = payment_totals(payments)
    # Grouped, so that repeated customer rows add no orders, and so that Spark
    # drops the lookup from a query that doesn't read the person.
    people = customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("user_id"))
    basket = F.coalesce(F.col("price_sum"), F.lit(0.0)) + F.coalesce(F.col("freight_sum"), F.lit(0.0))
    discount = F.when(
        F.col("paid").isNull(), F.lit(0.0)
    ).otherwise(round2(F.greatest(basket - F.col("paid"), F.lit(0.0))))
    # The person lookup goes first, so that the result leaves the last joins
    # hash-partitioned by order_id, which the fact's join on order_id reuses.
    return (
        purchases.join(people, "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "user_id",
            F.col("order_purchase_timestamp").alias("order_date"),
            "warehouse_id",
            F.lit(ORDER_CHANNEL).alias("channel"),
            F.col("order_status").alias("status"),
            F.coalesce(F.col("freight_sum"), F.lit(0.0)).alias("shipping_cost"),
            discount.alias("discount_amount"),
        )
    )


def build_order_items(order_lines: DataFrame) -> DataFrame:
    """Curated order items: every raw line, quantity one, its price; no deduplication."""
    return order_lines.select(
        "order_id",
        "product_id",
        F.lit(1).cast("int").alias("qty"),
        F.col("price").alias("unit_price"),
    )


def first_line_product(order_lines: DataFrame) -> DataFrame:
    """Per order, the product of its lowest ``order_item_id`` (ties: lowest product id)."""
    return order_lines.groupBy("order_id").agg(
        F.min(F.struct("order_item_id", "product_id")).getField("product_id").alias("product_id")
    )


def build_reviews(reviews: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Curated reviews: renamed, dated to the day, with the product of the order's first line."""
    return reviews.join(first_line_product(order_lines), "order_id", "left").select(
        "review_id",
        "order_id",
        "product_id",
        F.col("review_score").alias("rating"),
        F.col("review_comment_message").alias("review_text"),
        F.to_date("review_creation_date").alias("review_date"),
    )


def build_returns(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Curated returns: cancelled or unavailable orders and the sum paid as refund.

    The refund is null for an order without payment rows and 0 when all of
    its payment values are null.
    """
    paid = payments.groupBy("order_id").agg(
        sum_or_zero("payment_value").alias("refund_amount")
    )
    returned = purchases.where(F.col("order_status").isin(*RETURN_STATUSES))
    return returned.join(paid, "order_id", "left").select(
        F.concat(F.lit(RETURN_ID_PREFIX), F.col("order_id")).alias("return_id"),
        "order_id",
        F.lit(None).cast("string").alias("product_id"),
        F.lit(1).cast("int").alias("qty"),
        F.lit(RETURN_REASON).alias("reason"),
        F.to_date("order_purchase_timestamp").alias("processed_date"),
        "refund_amount",
    )


def build_marketing_spend(
    purchases: DataFrame, peak: float = ADS_PEAK, social_share: float = SOCIAL_SHARE
) -> DataFrame:
    """Curated marketing spend: two rows per month with purchases.

    ``ads`` is the month's distinct orders scaled so that the busiest month
    gets ``peak``, rounded half-even to a whole number; ``social`` is
    ``max(0, social_share * ads)``, unrounded. The busiest-month maximum is a
    window over the monthly rows, one per calendar month, so its single
    partition holds a bounded handful of rows.
    """
    monthly = (
        purchases.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_label(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    busiest = F.max("orders").over(Window.partitionBy())
    ads = round0(F.col("orders") / busiest * F.lit(peak))
    with_ads = monthly.select("month", ads.alias("ads"))
    social = F.greatest(F.lit(0.0), F.lit(social_share) * F.col("ads"))
    return with_ads.select(
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("ads").alias("channel"), F.col("ads").alias("spend")),
                F.struct(F.lit("social").alias("channel"), social.alias("spend")),
            )
        ),
    )


CURATED_BUILDERS = {
    "users": lambda raw: build_users(raw["customers"], raw["purchases"]),
    "warehouses": lambda raw: build_warehouses(raw["sellers"]),
    "products": lambda raw: build_products(raw["products"], raw["order_lines"], raw["category_names"]),
    "orders": lambda raw: build_orders(raw["purchases"], raw["customers"], raw["order_lines"], raw["payments"]),
    "order_items": lambda raw: build_order_items(raw["order_lines"]),
    "reviews": lambda raw: build_reviews(raw["reviews"], raw["order_lines"]),
    "returns": lambda raw: build_returns(raw["purchases"], raw["payments"]),
    "marketing_spend": lambda raw: build_marketing_spend(raw["purchases"]),
}


#: The columns that the curated tables are made from, of the raw tables with others besides.
SOURCE_COLUMNS = {
    "purchases": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_lines": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "payments": ("order_id", "payment_value"),
    "reviews": ("review_id", "order_id", "review_score", "review_comment_message", "review_creation_date"),
}


class CuratedTables(dict):
    """The curated tables over one set of raw tables, each planned on first use."""

    def __init__(self, raw: dict[str, DataFrame]):
        super().__init__()
        self.raw = raw

    def __missing__(self, name: str) -> DataFrame:
        table = CURATED_BUILDERS[name](self.raw)
        self[name] = table
        return table


def build_curated(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight curated tables from the raw tables, as lazy plans built on first use."""
    return CuratedTables(raw)
