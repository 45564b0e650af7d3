"""Monthly sales figures per category that are brought up to date from changed orders only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions import as_exact, clean_category, month_label
from storeflow.operators.joins import heavy_hitters, left_join_split_hot

KEYS = ("month", "category")
FIGURES = ("lines", "orders", "sales", "freight")


def order_lines_of(purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The lines that count, those of purchases with a time: ``order_id``, ``month``, ``product_id``, ``price`` and ``freight_value``."""
    dated = purchases.where("order_purchase_timestamp is not null")
    dated = dated.select("order_id", month_label(F.col("order_purchase_timestamp")).alias("month"))
    return order_lines.join(dated, "order_id").select("order_id", "month", "product_id", "price", "freight_value")


def changed_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """The ids of orders whose lines (see :func:`order_lines_of`) were added, changed or removed.

    Each order's lines are reduced to their number and the sum of their hashes, so their order doesn't matter and repeats count.
    """

    def marks(lines: DataFrame, sign: int) -> DataFrame:
        values = [x for c in lines.columns if c != "order_id" for x in (F.col(c).isNull(), F.col(c))]
        return lines.select("order_id", F.lit(sign).alias("n"), (F.xxhash64(*values).cast("decimal(20,0)") * sign).alias("mark"))

    both = marks(before, -1).unionAll(marks(after, 1))
    sums = both.groupBy("order_id").agg(F.sum("n").alias("n"), F.sum("mark").alias("mark"))
    return sums.where("n <> 0 or mark <> 0").select("order_id")


def sales_figures(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``lines``, ``orders``, ``sales`` and ``freight`` by month and category, as exact sums that can be added and subtracted."""
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    hot = heavy_hitters(lines, "product_id")
    lines = left_join_split_hot(lines, categories, "product_id", hot, spread_by=["order_id"])
    lines = lines.withColumn("category", clean_category(F.col("category")))

    def total(amount: str) -> Column:
        return F.coalesce(F.sum(as_exact(amount)), as_exact(F.lit(0.0))).cast("decimal(38,18)").alias(amount)

    per_order = lines.groupBy("order_id", *KEYS).agg(F.count(F.lit(1)).alias("lines"), total("price"), total("freight_value"))
    return per_order.groupBy(*KEYS).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"), total("price").alias("sales"), total("freight_value").alias("freight")
    )


def updated_figures(figures: DataFrame, before: DataFrame, after: DataFrame, products: DataFrame) -> DataFrame:
    """``figures`` of the lines ``before`` turned into those of the lines ``after``.

    Only the lines of changed orders are added up: their old figures are taken away, and their new ones added.
    ``products`` must be those that the figures were made with; a changed catalog needs new figures.
    """
    ids = changed_orders(before, after)
    old, new = (sales_figures(lines.join(ids, "order_id", "left_semi"), products) for lines in (before, after))
    old = old.select(*KEYS, *((-F.col(c)).alias(c) for c in FIGURES))
    sums = [F.sum(c).cast(figures.schema[c].dataType).alias(c) for c in FIGURES]
    return figures.unionByName(old).unionByName(new).groupBy(*KEYS).agg(*sums).where("lines > 0")
