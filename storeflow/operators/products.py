"""Product and category views of the filtered fact and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import clean_category, exact_mean, exact_sum, exact_sum_over, number_label, safe_div, sum_or_zero
from storeflow.operators.ordering import ordered_positions, top_n, top_n_per_level
from storeflow.operators.grouping import two_groupings


def _grouped(f: DataFrame, keys: Sequence[str]) -> DataFrame:
    present = f
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys)


def product_profitability(f: DataFrame) -> DataFrame:
    """Per (product, sku, category): revenue, profit, quantity, plain mean margin."""
    return _grouped(f, ["product_id", "sku", "category"]).agg(
        sum_or_zero("net_line_revenue").alias("revenue"),
        sum_or_zero("gross_profit").alias("profit"),
        sum_or_zero("qty").alias("qty"),
        exact_mean("margin_pct").alias("mean_margin"),
    )


def product_popularity(f: DataFrame) -> DataFrame:
    """Per (product, sku): quantity and mean gross profit per line."""
    return _grouped(f, ["product_id", "sku"]).agg(
        sum_or_zero("qty").alias("qty"), exact_mean("gross_profit").alias("mean_profit")
    )


def category_totals(f: DataFrame) -> DataFrame:
    """Per cleaned category: revenue, profit and line count."""
    return _grouped(f, ["category"]).agg(
        sum_or_zero("net_line_revenue").alias("revenue"),
        sum_or_zero("gross_profit").alias("profit"),
        F.count(F.lit(1)).alias("lines"),
    )


def category_profitability(f: DataFrame) -> DataFrame:
    """Per category: revenue and profit, ranked by profit (ties by category)."""
    totals = category_totals(f).select("category", "revenue", "profit")
    ranked = ordered_positions(
        totals, [F.col("profit").desc(), F.col("category").asc()], position_col="profit_rank"
    )
    return ranked.select("category", "revenue", "profit", F.col("profit_rank").cast("int").alias("profit_rank"))


def quantity_vs_revenue(f: DataFrame) -> DataFrame:
    """Quantity and revenue per SKU and per category, tagged by ``dim``; one pass over ``f``."""
    return two_groupings(
        f, "sku", "category", sum_or_zero("qty").alias("qty"), sum_or_zero("net_line_revenue").alias("revenue")
    )


def category_revenue_share(f: DataFrame, n: int | None = 15) -> DataFrame:
    """Each top-``n`` category's share of the top categories' revenue.

    ``n=None`` takes every category, and the denominator is then one scalar
    total. Otherwise it is a window over the kept rows, at most ``n`` of them.
    """
    totals = category_totals(f).select("category", "revenue")
    order = [F.col("revenue").desc(), F.col("category").asc()]
    if n is None:
        total = totals.agg(exact_sum("revenue")).first()[0]
        share = safe_div(F.col("revenue"), F.lit(total).cast("double"))
        return totals.select("category", "revenue", share.alias("share"))
    kept = top_n(totals, n, order)
    total = exact_sum_over("revenue", Window.partitionBy())
    return kept.select("category", "revenue", safe_div(F.col("revenue"), total).alias("share"))


def top_products(f: DataFrame, n: int = 15) -> DataFrame:
    """Top (product, sku) pairs by filtered revenue."""
    totals = _grouped(f, ["product_id", "sku"]).agg(sum_or_zero("net_line_revenue").alias("revenue"))
    ranked = top_n(totals, n, [F.col("revenue").desc(), F.col("product_id").asc(), F.col("sku").asc()])
    return ranked.select("product_id", "sku", "revenue", F.col("rank").cast("int").alias("rank"))


def top_products_by_profit(f: DataFrame, n: int = 15) -> DataFrame:
    """Top (product, sku) pairs by filtered gross profit."""
    totals = _grouped(f, ["product_id", "sku"]).agg(sum_or_zero("gross_profit").alias("profit"))
    ranked = top_n(totals, n, [F.col("profit").desc(), F.col("product_id").asc(), F.col("sku").asc()])
    return ranked.select("product_id", "sku", "profit", F.col("rank").cast("int").alias("rank"))


def loss_making_products(f: DataFrame, n: int = 20, totals: DataFrame | None = None) -> DataFrame:
    """Products with negative filtered profit, worst first. ``totals`` is :func:`product_profitability` of ``f`` if the caller has it."""
    losing = (product_profitability(f) if totals is None else totals).where(F.col("profit") < 0)
    ranked = top_n(
        losing,
        n,
        [F.col("profit").asc(), F.col("product_id").asc(), F.col("sku").asc(), F.col("category").asc()],
    )
    return ranked.select(
        "product_id", "sku", "category", "revenue", "profit", "qty", F.col("rank").cast("int").alias("rank")
    )


def top_categories(f: DataFrame, products: DataFrame, n: int = 15) -> DataFrame:
    """Top categories by revenue, with two fallbacks decided inside the plan.

    Three candidate top-``n`` lists are built: by revenue, by line count and
    by catalog product count. A window over them (at most ``3n`` rows) picks
    one: revenue when the fact has rows and the kept revenues are not all
    zero, line counts when they are, and catalog counts when the fact is empty.
    """
    totals = category_totals(f).select("category", "revenue", F.col("lines").cast("double").alias("lines"))
    catalog = (
        products.select(clean_category(F.col("category")).alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    measures = totals.unpivot("category", ["revenue", "lines"], "basis", "value").unionByName(
        catalog.withColumn("basis", F.lit("products"))
    )
    candidates = top_n_per_level(measures, n, [F.col("value").desc(), F.col("category").asc()], level_col="basis")
    everything = Window.partitionBy()
    has_rows = F.max(F.when(F.col("basis") == "revenue", F.lit(1)).otherwise(F.lit(0))).over(everything) == 1
    revenue_abs = F.coalesce(
        F.sum(F.when(F.col("basis") == "revenue", F.abs(F.col("value")))).over(everything), F.lit(0.0)
    )
    chosen = (
        F.when(~has_rows, F.lit("products"))
        .when(revenue_abs == 0, F.lit("lines"))
        .otherwise(F.lit("revenue"))
    )
    picked = candidates.withColumn("_chosen", chosen).where(F.col("basis") == F.col("_chosen"))
    return picked.select("category", "basis", "value", F.col("rank").cast("int").alias("rank"))


def point_dataset(df: DataFrame, columns: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Scatter points: ``columns`` of every row whose ``required`` columns are all set; no aggregation."""
    kept = df
    for c in required:
        kept = kept.where(F.col(c).isNotNull())
    return kept.select(*columns)


def price_cost_points(products: DataFrame) -> DataFrame:
    """Catalog price against unit cost for products that have both."""
    return point_dataset(
        products, ["product_id", "sku", "category", "unit_price", "unit_cost"], ["unit_price", "unit_cost"]
    )


def line_price_cost_points(f: DataFrame) -> DataFrame:
    """Line price against the product's unit cost, one point per fact line."""
    return point_dataset(f, ["order_id", "product_id", "sku", "unit_price", "unit_cost"], ["unit_price", "unit_cost"])


def line_revenue_qty_points(f: DataFrame) -> DataFrame:
    """Line revenue against quantity, one point per fact line."""
    return point_dataset(f, ["order_id", "product_id", "qty", "net_line_revenue"], ["qty", "net_line_revenue"])


def table_preview(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    n: int = 50,
    distinct: bool = True,
) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, every value as text.

    Strings stay unchanged, doubles are written as by
    :func:`storeflow.functions.number_label`, and nulls stay null; ``position`` is the 1-based place.
    """
    rows = df.select(*columns)
    if distinct:
        rows = rows.distinct()
    order: list[Column] = [F.col(c).asc() for c in order_by] + [
        F.col(c).asc() for c in columns if c not in order_by
    ]
    kept, types = top_n(rows, n, order, rank_col="position"), dict(rows.dtypes)
    texts = [(number_label(F.col(c)) if types[c] == "double" else F.col(c).cast("string")).alias(c) for c in columns]
    return kept.select(F.col("position").cast("int").alias("position"), *texts)
