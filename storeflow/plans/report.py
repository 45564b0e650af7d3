"""The dashboard report job: every dataset of the seven sections, written once.

Steps:

1. The ETL job writes the curated tables, which are read back.
2. The filtered fact is built once and written; every dataset then reads
   the stored fact, so no dataset recomputes the joins and the allocation,
   and a lost executor never has to replay them.
3. What only adds up lines by day, product or warehouse reads stored sums
   instead of the fact, and the histograms of lines share two passes over it.
   Figures per order, buyer, product or warehouse that several datasets need are also computed once.
4. Each distinct dataset is computed and written once, even when several
   sections show it. Writes run a few at a time from driver threads, so
   small datasets share the cluster instead of queueing behind each other.

The result lists ``(section, dataset, rows)``, counted from the written
files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import customers as customer_ops
from storeflow.operators import distributions as dist_ops
from storeflow.operators import kpis as kpi_ops
from storeflow.operators import marketing as marketing_ops
from storeflow.operators import products as product_ops
from storeflow.operators import reviews as review_ops
from storeflow.operators import timeseries as ts_ops
from storeflow.operators import warehouses as warehouse_ops
from storeflow.operators.fact import build_fact
from storeflow.operators.grouping import ORDER_MARK, line_sums, mark_orders
from storeflow.operators.joins import heavy_hitters
from storeflow.operators.filters import FactFilters, filter_fact, filter_options, order_date_bounds
from storeflow.plans.etl_job import run_etl
from storeflow.schemas import CURATED_SCHEMAS
from storeflow.session import store
from storeflow.sources.files import current_set, read_written, write_table
from storeflow.sources.versions import publish_version

# Datasets shown in each section of the dashboard.
SECTIONS: dict[str, tuple[str, ...]] = {
    "overview": (
        "kpi_summary", "kpi_header_labels", "return_rate", "order_date_bounds", "filter_options",
        "weekly_revenue", "cumulative_revenue", "monthly_revenue_profit", "monthly_aov",
        "orders_per_month", "revenue_pareto", "repeat_purchase_rate", "order_economics",
        "warehouse_month_revenue", "top_products", "top_categories", "top_warehouses",
        "top_customers", "order_revenue_histogram", "margin_histogram", "qty_histogram",
    ),
    "products": (
        "top_products", "top_products_by_profit", "top_categories", "product_preview",
        "revenue_pareto", "quantity_vs_revenue", "price_cost_points", "product_profitability",
        "product_popularity", "category_profitability", "category_revenue_share",
        "loss_making_products", "order_revenue_histogram", "margin_histogram", "qty_histogram",
        "line_total_histogram", "unit_price_histogram", "unit_cost_histogram", "margin_by_sku_box", "margin_by_category_box",
    ),
    "customers": (
        "monthly_revenue_profit", "monthly_aov", "orders_per_month", "repeat_purchase_rate",
        "customer_value", "customer_order_span", "new_users_per_month", "top_products",
        "top_categories", "top_customers", "top_user_locations", "user_preview",
        "orders_by_customer_state", "order_revenue_histogram", "line_total_histogram",
        "positive_revenue_histogram", "orders_per_user_histogram", "span_days_histogram", "revenue_by_user_box",
    ),
    "operations": (
        "weekly_revenue", "rolling_revenue_7d", "orders_per_month", "revenue_pareto",
        "order_economics", "warehouse_scorecard", "warehouse_month_revenue", "orders_by_status",
        "monthly_return_rate", "line_price_cost_points", "top_products", "top_categories", "top_warehouses",
        "order_revenue_histogram", "qty_histogram", "margin_histogram", "cogs_histogram", "ship_share_histogram",
        "discount_share_histogram", "positive_revenue_histogram", "revenue_by_warehouse_box",
        "shipping_by_warehouse_box",
    ),
    "marketing": (
        "revenue_by_channel", "marketing_spend_monthly", "spend_by_channel", "cpa_by_channel",
        "line_revenue_qty_points",
        "monthly_revenue_profit", "monthly_spend", "trailing_months_long", "revenue_pareto",
        "top_products", "top_categories", "top_warehouses", "top_customers", "spend_preview",
        "order_revenue_histogram", "spend_histogram",
    ),
    "reviews": (
        "warehouse_month_revenue", "rating_distribution", "return_rate_by_rating",
        "review_order_revenue", "reviews_with_sku", "reviews_per_month", "revenue_pareto",
        "top_products", "top_categories", "top_customers", "low_rated_skus",
        "most_reviewed_products", "review_preview", "sample_reviews", "order_revenue_histogram",
        "margin_histogram", "qty_histogram", "rating_histogram",
    ),
    "warehouses": (
        "order_economics", "warehouse_scorecard", "warehouse_month_revenue", "revenue_pareto",
        "top_products", "top_categories", "top_warehouses", "top_warehouse_regions",
        "warehouse_leaderboard", "top_customers", "warehouse_preview", "order_revenue_histogram",
        "qty_histogram", "margin_histogram", "discount_share_histogram", "shipping_per_warehouse_histogram",
        "revenue_by_warehouse_box", "shipping_by_warehouse_box",
    ),
}

# Concurrent dataset writes submitted from the driver.
WRITE_THREADS = 8


def _shared(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """``build`` for several threads: the first to call it stores the result, which all of them get."""
    lock, stored = Lock(), []

    def get() -> DataFrame:
        with lock:
            if not stored:
                stored.append(store(build(), "report-sums"))
            return stored[0]

    return get


def report_datasets(f: DataFrame, c: dict[str, DataFrame], whole: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every report dataset over the stored fact ``f`` and catalog ``c``; filter choices come from the ``whole`` fact."""
    orders, users, products = c["orders"], c["users"], c["products"]
    reviews, spend, warehouses = c["reviews"], c["marketing_spend"], c["warehouses"]
    money = ["net_line_revenue", "gross_profit"]
    days = _shared(lambda: line_sums(f, [F.to_date("order_date").alias("order_date"), "month", "channel"], money))
    sold = _shared(lambda: line_sums(f, ["product_id", "sku", "category"], [*money, "qty"]))
    sellers = _shared(lambda: line_sums(f, ["month", "warehouse_name", "warehouse_city", "warehouse_state"], [*money, "qty"]))
    histograms = _shared(lambda: dist_ops.line_histograms(f))

    summary = _shared(lambda: kpi_ops.kpi_summary(f))
    returns = _shared(lambda: kpi_ops.return_rate(orders))
    economics = _shared(lambda: kpi_ops.order_economics(f))
    buyers = _shared(lambda: customer_ops.customer_value(f))
    spans = _shared(lambda: customer_ops.customer_order_span(f))
    profits = _shared(lambda: product_ops.product_profitability(f))
    scores = _shared(lambda: warehouse_ops.warehouse_scorecard(f))

    def line_histogram(measure: str) -> DataFrame:
        return histograms().where(F.col("name") == measure).drop("name")

    return {
        "kpi_summary": summary,
        "kpi_header_labels": lambda: kpi_ops.kpi_header_labels(summary(), returns()),
        "return_rate": returns,
        "order_date_bounds": lambda: order_date_bounds(orders),
        "filter_options": lambda: filter_options(orders, warehouses, whole),
        "weekly_revenue": lambda: ts_ops.weekly_revenue(days()),
        "cumulative_revenue": lambda: ts_ops.cumulative_revenue(days()),
        "rolling_revenue_7d": lambda: ts_ops.rolling_revenue(days()),
        "monthly_revenue_profit": lambda: ts_ops.monthly_revenue_profit(days()),
        "trailing_months_long": lambda: ts_ops.trailing_months_long(days()),
        "monthly_aov": lambda: ts_ops.monthly_aov(f),
        "orders_per_month": lambda: ts_ops.orders_per_month(f),
        "monthly_return_rate": lambda: ts_ops.monthly_return_rate(orders),
        "revenue_pareto": lambda: ts_ops.revenue_pareto(sold()),
        "repeat_purchase_rate": lambda: kpi_ops.repeat_purchase_rate(orders),
        "order_economics": economics,
        "orders_by_status": lambda: kpi_ops.orders_by_status(orders),
        "orders_by_customer_state": lambda: kpi_ops.orders_by_customer_state(orders, users),
        "revenue_by_channel": lambda: kpi_ops.revenue_by_channel(days()),
        "top_products": lambda: product_ops.top_products(sold()),
        "top_products_by_profit": lambda: product_ops.top_products_by_profit(sold()),
        "top_categories": lambda: product_ops.top_categories(f, products),
        "product_profitability": profits,
        "product_popularity": lambda: product_ops.product_popularity(f),
        "category_profitability": lambda: product_ops.category_profitability(sold()),
        "category_revenue_share": lambda: product_ops.category_revenue_share(sold()),
        "loss_making_products": lambda: product_ops.loss_making_products(f, totals=profits()),
        "quantity_vs_revenue": lambda: product_ops.quantity_vs_revenue(sold()),
        "price_cost_points": lambda: product_ops.price_cost_points(products),
        "line_price_cost_points": lambda: product_ops.line_price_cost_points(f),
        "line_revenue_qty_points": lambda: product_ops.line_revenue_qty_points(f),
        "product_preview": lambda: product_ops.table_preview(
            products, ["product_id", "sku", "category", "unit_price", "unit_cost"], ["sku", "product_id"]
        ),
        "user_preview": lambda: product_ops.table_preview(
            users, ["user_id", "created_at", "city", "state", "channel"], ["user_id"]
        ),
        "spend_preview": lambda: product_ops.table_preview(
            spend, ["month", "channel", "spend"], ["month", "channel"], distinct=False
        ),
        "review_preview": lambda: product_ops.table_preview(
            reviews, ["review_id", "order_id", "product_id", "rating", "review_text", "review_date"],
            ["review_date", "review_id"], distinct=False,
        ),
        "warehouse_preview": lambda: product_ops.table_preview(
            warehouses, ["warehouse_id", "name", "city", "state"], ["warehouse_id"]
        ),
        "customer_value": buyers,
        "customer_order_span": spans,
        "new_users_per_month": lambda: customer_ops.new_users_per_month(users),
        "top_customers": lambda: customer_ops.top_customers(f, users, values=buyers()),
        "top_user_locations": lambda: customer_ops.top_user_locations(users),
        "warehouse_scorecard": scores,
        "warehouse_month_revenue": lambda: warehouse_ops.warehouse_month_revenue(sellers()),
        "top_warehouses": lambda: warehouse_ops.top_warehouses(sellers()),
        "top_warehouse_regions": lambda: warehouse_ops.top_warehouse_regions(sellers()),
        "warehouse_leaderboard": lambda: warehouse_ops.warehouse_leaderboard(f),
        "rating_distribution": lambda: review_ops.rating_distribution(reviews),
        "return_rate_by_rating": lambda: review_ops.return_rate_by_rating(reviews, orders),
        "review_order_revenue": lambda: review_ops.review_order_revenue(reviews, f, economics()),
        "reviews_with_sku": lambda: review_ops.reviews_with_sku(reviews, products),
        "reviews_per_month": lambda: review_ops.reviews_per_month(reviews),
        "low_rated_skus": lambda: review_ops.low_rated_skus(reviews, products),
        "most_reviewed_products": lambda: review_ops.most_reviewed_products(reviews),
        "sample_reviews": lambda: review_ops.sample_reviews(reviews),
        "marketing_spend_monthly": lambda: marketing_ops.marketing_spend_monthly(spend),
        "spend_by_channel": lambda: marketing_ops.spend_by_channel(spend),
        "monthly_spend": lambda: marketing_ops.monthly_spend(spend),
        "cpa_by_channel": lambda: marketing_ops.cpa_by_channel(spend, f),
        "order_revenue_histogram": lambda: dist_ops.order_revenue_histogram(f, economics=economics()),
        "margin_histogram": lambda: line_histogram("margin_pct"),
        "qty_histogram": lambda: line_histogram("qty"),
        "line_total_histogram": lambda: line_histogram("line_total"),
        "cogs_histogram": lambda: line_histogram("cogs"),
        "ship_share_histogram": lambda: line_histogram("ship_share"),
        "discount_share_histogram": lambda: line_histogram("discount_share"),
        "positive_revenue_histogram": lambda: line_histogram("positive_revenue"),
        "unit_price_histogram": lambda: dist_ops.attribute_histogram(products, "unit_price"),
        "unit_cost_histogram": lambda: dist_ops.attribute_histogram(products, "unit_cost"),
        "spend_histogram": lambda: dist_ops.attribute_histogram(spend, "spend"),
        "rating_histogram": lambda: dist_ops.attribute_histogram(reviews, "rating"),
        "orders_per_user_histogram": lambda: dist_ops.rollup_histogram(f, "orders_per_user", rollup=buyers()),
        "span_days_histogram": lambda: dist_ops.rollup_histogram(f, "span_days", rollup=spans()),
        "shipping_per_warehouse_histogram": lambda: dist_ops.rollup_histogram(f, "shipping_per_warehouse", rollup=scores()),
        "margin_by_sku_box": lambda: dist_ops.box_stats(f, "sku", "margin_pct", stored=True),
        "margin_by_category_box": lambda: dist_ops.box_stats(f, "category", "margin_pct", stored=True),
        "revenue_by_user_box": lambda: dist_ops.box_stats(f, "user_id", "net_line_revenue", stored=True),
        "revenue_by_warehouse_box": lambda: dist_ops.box_stats(f, "warehouse_name", "net_line_revenue", stored=True),
        "shipping_by_warehouse_box": lambda: dist_ops.box_stats(f, "warehouse_name", "ship_share", stored=True),
    }


def build_report(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    filters: FactFilters | None = None,
    sections: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Write every dataset of ``sections`` under ``out_dir``; rows per dataset.

    Each run writes a version of its own, whose folder
    :func:`storeflow.sources.versions.versions` gives: ``curated`` (a set of tables), ``fact`` and
    ``datasets/<name>`` (Parquet). It is listed when it is complete, so a stopped run leaves the earlier report in use.
    """
    counts: list[DataFrame] = []
    publish_version(spark, out_dir.rstrip("/"), 0, lambda root: counts.append(_write_report(spark, raw_dir, root, filters, sections or SECTIONS)))
    return counts[0]


def _write_report(spark: SparkSession, raw_dir: str, root: str, filters: FactFilters | None, sections: dict[str, tuple[str, ...]]) -> DataFrame:
    run_etl(spark, raw_dir, f"{root}/curated")
    # Read strictly: a table that fails to load must stop the report, not count as empty.
    curated = current_set(spark, f"{root}/curated")
    catalog = {name: read_written(spark, f"{curated}/{name}", schema) for name, schema in CURATED_SCHEMAS.items()}
    fact = build_fact(
        catalog["orders"], catalog["order_items"], catalog["products"], catalog["warehouses"],
        hot_warehouses=heavy_hitters(catalog["orders"], "warehouse_id"),
    )
    kept = filter_fact(fact, filters)
    repeated = catalog["orders"].where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeated.isEmpty():
        # Many datasets count orders. With one row of each marked, they needn't shuffle the ids.
        kept = mark_orders(kept)
        catalog["orders"] = catalog["orders"].withColumn(ORDER_MARK, F.col("order_id").isNotNull())
    write_table(kept, f"{root}/fact")
    stored_fact = spark.read.parquet(f"{root}/fact")

    builders = report_datasets(stored_fact, catalog, fact if filters else stored_fact)
    wanted = sorted({name for names in sections.values() for name in names})
    unknown = [name for name in wanted if name not in builders]
    if unknown:
        raise ValueError(f"unknown report datasets: {unknown}")

    def write_one(name: str) -> None:
        write_table(builders[name](), f"{root}/datasets/{name}")

    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        list(pool.map(write_one, wanted))

    counts = {
        name: spark.read.parquet(f"{root}/datasets/{name}").agg(F.count(F.lit(1)).alias("rows"))
        for name in wanted
    }
    parts = [
        counts[name].select(
            F.lit(section).alias("section"), F.lit(name).alias("dataset"), F.col("rows").cast("bigint").alias("rows")
        )
        for section, names in sections.items()
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
