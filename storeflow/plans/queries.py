"""Every dashboard dataset as a query over a folder of raw tables.

Each function takes a session and the folder holding the raw export
(``<raw_dir>/<table>.parquet``), plus the dataset's own parameters and the
dashboard filters, and returns a lazy DataFrame. They all follow one path:
raw tables -> curated tables -> fact -> filters -> the dataset, so a
dataset's numbers always agree with the header KPIs and with each other.

Queries that write (the ETL and report jobs, the export and the catalog
round trips) write under a new folder in the session's shared checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import customers as customer_ops
from storeflow.operators import distributions as dist_ops
from storeflow.operators import etl as etl_ops
from storeflow.operators import fact as fact_ops
from storeflow.operators import filters as filter_ops
from storeflow.operators import kpis as kpi_ops
from storeflow.operators import marketing as marketing_ops
from storeflow.operators import orders as order_ops
from storeflow.operators import outlook as outlook_ops
from storeflow.operators import products as product_ops
from storeflow.operators import reviews as review_ops
from storeflow.operators import timeseries as ts_ops
from storeflow.operators import warehouses as warehouse_ops
from storeflow.operators.filters import FactFilters
from storeflow.operators.joins import heavy_hitters
from storeflow.schemas import CURATED_SCHEMAS, DECODED_ORDERS_SCHEMA
from storeflow.plans.etl_job import run_etl as run_job
from storeflow.plans.report import build_report as run_report
from storeflow.session import fresh_dir, shared_dir
from storeflow.sources import files as file_io
from storeflow.sources.catalog import load_catalog as load_curated_catalog
from storeflow.sources.catalog import read_first_available
from storeflow.sources.payloads import decode_order_payloads as decode_payloads
from storeflow.sources.raw import read_raw_tables, read_responses, table_glob
from storeflow.streaming import start_order_payload_stream


# ---------------------------------------------------------------- building blocks


def raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The raw export, typed and bound by name."""
    return read_raw_tables(spark, raw_dir)


def curated_tables(spark: SparkSession, raw_dir: str) -> etl_ops.CuratedTables:
    """The eight curated tables as lazy plans over the raw export."""
    return etl_ops.build_curated(raw_tables(spark, raw_dir))


def fact_of(c: etl_ops.CuratedTables) -> DataFrame:
    """The fact over curated tables; hot sellers are counted on the raw lines' seller column."""
    sellers = c.raw["order_lines"].select(F.col("seller_id").alias("warehouse_id"))
    return fact_ops.build_fact(
        c["orders"], c["order_items"], c["products"], c["warehouses"],
        hot_warehouses=heavy_hitters(sellers, "warehouse_id"),
    )


def build_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order-line profitability fact over the curated tables."""
    return fact_of(curated_tables(spark, raw_dir))


def filtered_fact(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """The fact restricted by the dashboard filters (none by default)."""
    return filter_ops.filter_fact(build_fact(spark, raw_dir), filters)


# ---------------------------------------------------------------- ETL tables


def etl_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated users: person id, first-purchase date, city and state, one row per distinct combination."""
    r = raw_tables(spark, raw_dir)
    return etl_ops.build_users(r["customers"], r["purchases"])


def etl_warehouses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated warehouses: every seller, named by the first eight characters of its id."""
    return etl_ops.build_warehouses(raw_tables(spark, raw_dir)["sellers"])


def etl_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated products: translated category, exact median sold price, 70% cost and SKU."""
    r = raw_tables(spark, raw_dir)
    return etl_ops.build_products(r["products"], r["order_lines"], r["category_names"])


def approx_product_prices(spark: SparkSession, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Curated products with a sketch-based median price, for very hot products."""
    r = raw_tables(spark, raw_dir)
    return etl_ops.build_products(
        r["products"], r["order_lines"], r["category_names"], approximate=True, accuracy=accuracy
    )


def etl_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated orders: person, purchase time, main seller, freight total and discount implied by payments."""
    r = raw_tables(spark, raw_dir)
    return etl_ops.build_orders(r["purchases"], r["customers"], r["order_lines"], r["payments"])


def etl_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated order items: every raw line with quantity one and its price, repeats kept."""
    return etl_ops.build_order_items(raw_tables(spark, raw_dir)["order_lines"])


def etl_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated reviews: renamed, dated to the day, with the product of the order's first line."""
    r = raw_tables(spark, raw_dir)
    return etl_ops.build_reviews(r["reviews"], r["order_lines"])


def etl_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated returns: cancelled or unavailable orders with their purchase date and amount paid."""
    r = raw_tables(spark, raw_dir)
    return etl_ops.build_returns(r["purchases"], r["payments"])


def etl_marketing_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated marketing spend: monthly ads budget scaled to order volume, and social at 40% of it."""
    return etl_ops.build_marketing_spend(raw_tables(spark, raw_dir)["purchases"])


def run_etl(spark: SparkSession, raw_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run the ETL job into ``out_dir`` (a new shared folder by default); row counts."""
    return run_job(spark, raw_dir, out_dir or fresh_dir(spark, "curated"), fmt)


# ---------------------------------------------------------------- fact variants


def fact_from_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fact straight from raw purchases, lines and products (file fallback)."""
    r = raw_tables(spark, raw_dir)
    return fact_ops.fact_from_raw(r["purchases"], r["order_lines"], r["products"])


def export_fact(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, filters: FactFilters | None = None
) -> DataFrame:
    """Write the filtered fact as header CSV and return it read back."""
    return file_io.export_fact(filtered_fact(spark, raw_dir, filters), out_dir or fresh_dir(spark, "fact-export"))


# ---------------------------------------------------------------- sources


def decode_order_payloads(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order rows from the landed API responses."""
    return decode_payloads(read_responses(spark, raw_dir))


def stream_order_payloads(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the landed responses with the incremental (streaming) job, then read its output.

    One available-now run over the responses table appends the decoded rows
    to ``out_dir`` (a new shared folder by default); running it again with
    the same checkpoint would add only responses that landed since.
    """
    out = out_dir or fresh_dir(spark, "payload-stream-out")
    start_order_payload_stream(spark, table_glob(raw_dir, "responses"), out).awaitTermination()
    return spark.read.schema(DECODED_ORDERS_SCHEMA).parquet(out)


def read_first_available_source(spark: SparkSession, raw_dir: str, files_dir: str | None = None) -> DataFrame:
    """Curated orders from the first source with data: API responses, then files.

    The database source needs a reachable JDBC URL and is left out here; a
    caller with one adds :func:`storeflow.sources.jdbc.read_jdbc_table` to
    the list. Without ``files_dir`` the files source is the ETL over the raw
    export.
    """
    def from_api() -> DataFrame:
        return decode_payloads(read_responses(spark, raw_dir))

    def from_files() -> DataFrame:
        if files_dir:
            orders = load_curated_catalog(spark, files_dir, tables=["orders"])["orders"]
        else:
            orders = etl_orders(spark, raw_dir)
        return orders.select(F.lit(None).cast("bigint").alias("response_id"), *orders.columns)

    return read_first_available([from_api, from_files], DECODED_ORDERS_SCHEMA, spark)


def load_catalog(spark: SparkSession, raw_dir: str, curated_dir: str | None = None) -> DataFrame:
    """Row counts of every curated table loaded from ``curated_dir``.

    Without ``curated_dir`` the ETL job first writes the tables to a new
    shared folder. A table that fails to load counts 0 rows.
    """
    if curated_dir is None:
        curated_dir = fresh_dir(spark, "catalog")
        run_job(spark, raw_dir, curated_dir)
    catalog = load_curated_catalog(spark, curated_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows")
        )
        for name, df in catalog.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_optional_csv(spark: SparkSession, raw_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Curated reviews read back from CSV by header name, dates parsed tolerantly.

    Without ``csv_dir`` the curated reviews are first written as CSV to a new
    shared folder, so the scan exercises quoting, line breaks and dates.
    """
    if csv_dir is None:
        csv_dir = fresh_dir(spark, "reviews-csv")
        file_io.write_table(etl_reviews(spark, raw_dir), csv_dir, "csv")
    return file_io.read_csv_optional(spark, csv_dir, CURATED_SCHEMAS["reviews"], date_columns=("review_date",))


# ---------------------------------------------------------------- filters and header


def order_date_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earliest and latest order date, the default range of the date filter."""
    return filter_ops.order_date_bounds(etl_orders(spark, raw_dir))


def filter_options(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sorted choices of every dimension filter, with their position."""
    c = curated_tables(spark, raw_dir)
    fact = fact_of(c)
    return filter_ops.filter_options(c["orders"], c["warehouses"], fact)


def reviews_in_rating_range(spark: SparkSession, raw_dir: str, lo: int = 0, hi: int = 5) -> DataFrame:
    """Curated reviews with a rating in the inclusive range ``lo``..``hi``."""
    return filter_ops.filter_rating(etl_reviews(spark, raw_dir), lo, hi)


def kpi_summary(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Header figures over the filtered fact: revenue, gross profit, orders, AOV and margin."""
    return kpi_ops.kpi_summary(filtered_fact(spark, raw_dir, filters))


def return_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of all curated orders that were cancelled or unavailable (ignores the filters)."""
    return kpi_ops.return_rate(etl_orders(spark, raw_dir))


def kpi_header_labels(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """The header figures as display text: money, percentages and counts."""
    return kpi_ops.kpi_header_labels(kpi_summary(spark, raw_dir, filters), return_rate(spark, raw_dir))


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyers, buyers with more than one order, and their share."""
    return kpi_ops.repeat_purchase_rate(etl_orders(spark, raw_dir))


def order_economics(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Per filtered order: revenue, shipping and discount over its remaining lines."""
    return kpi_ops.order_economics(filtered_fact(spark, raw_dir, filters))


def orders_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated orders per status, largest first, with a rank."""
    return kpi_ops.orders_by_status(etl_orders(spark, raw_dir))


def orders_by_customer_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated orders per state of the buying person."""
    c = curated_tables(spark, raw_dir)
    return kpi_ops.orders_by_customer_state(c["orders"], c["users"])


def revenue_by_channel(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Filtered revenue per sales channel."""
    return kpi_ops.revenue_by_channel(filtered_fact(spark, raw_dir, filters))


# ---------------------------------------------------------------- marketing


def marketing_spend_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend rows with the month normalised to year-month text."""
    return marketing_ops.marketing_spend_monthly(etl_marketing_spend(spark, raw_dir))


def spend_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total marketing spend per channel."""
    return marketing_ops.spend_by_channel(etl_marketing_spend(spark, raw_dir))


def monthly_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Total marketing spend per month across channels."""
    return marketing_ops.monthly_spend(etl_marketing_spend(spark, raw_dir))


def cpa_by_channel(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Monthly spend per channel over the filtered orders of that month and channel."""
    return marketing_ops.cpa_by_channel(etl_marketing_spend(spark, raw_dir), filtered_fact(spark, raw_dir, filters))


# ---------------------------------------------------------------- products


def table_preview(spark: SparkSession, raw_dir: str, n: int = 50) -> DataFrame:
    """The product table view: first distinct catalog rows by SKU, as text."""
    return product_ops.table_preview(
        etl_products(spark, raw_dir),
        ["product_id", "sku", "category", "unit_price", "unit_cost"],
        ["sku", "product_id"],
        n,
    )


def product_profitability(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Per product: filtered revenue, gross profit, quantity and mean line margin."""
    return product_ops.product_profitability(filtered_fact(spark, raw_dir, filters))


def product_popularity(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Per product: quantity sold and mean gross profit per line."""
    return product_ops.product_popularity(filtered_fact(spark, raw_dir, filters))


def category_profitability(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Per category: filtered revenue and gross profit, ranked by profit."""
    return product_ops.category_profitability(filtered_fact(spark, raw_dir, filters))


def quantity_vs_revenue(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Quantity against revenue per SKU and per category."""
    return product_ops.quantity_vs_revenue(filtered_fact(spark, raw_dir, filters))


def category_revenue_share(
    spark: SparkSession, raw_dir: str, n: int | None = 15, filters: FactFilters | None = None
) -> DataFrame:
    """Each top category's share of the top categories' revenue."""
    return product_ops.category_revenue_share(filtered_fact(spark, raw_dir, filters), n)


def top_products(spark: SparkSession, raw_dir: str, n: int = 15, filters: FactFilters | None = None) -> DataFrame:
    """Top products by filtered revenue."""
    return product_ops.top_products(filtered_fact(spark, raw_dir, filters), n)


def top_products_by_profit(
    spark: SparkSession, raw_dir: str, n: int = 15, filters: FactFilters | None = None
) -> DataFrame:
    """Top products by filtered gross profit."""
    return product_ops.top_products_by_profit(filtered_fact(spark, raw_dir, filters), n)


def loss_making_products(
    spark: SparkSession, raw_dir: str, n: int = 20, filters: FactFilters | None = None
) -> DataFrame:
    """Products with negative filtered gross profit, worst first."""
    return product_ops.loss_making_products(filtered_fact(spark, raw_dir, filters), n)


def top_categories(spark: SparkSession, raw_dir: str, n: int = 15, filters: FactFilters | None = None) -> DataFrame:
    """Top categories by revenue, falling back to line counts or catalog counts."""
    c = curated_tables(spark, raw_dir)
    f = filter_ops.filter_fact(
        fact_of(c), filters
    )
    return product_ops.top_categories(f, c["products"], n)


def price_cost_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalog price against unit cost per product."""
    return product_ops.price_cost_points(etl_products(spark, raw_dir))


# ---------------------------------------------------------------- customers


def customer_value(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Per buyer: filtered revenue and distinct orders."""
    return customer_ops.customer_value(filtered_fact(spark, raw_dir, filters))


def customer_order_span(
    spark: SparkSession, raw_dir: str, key: str = "user_id", filters: FactFilters | None = None
) -> DataFrame:
    """Per buyer (or other key): whole days between first and last order date."""
    return customer_ops.customer_order_span(filtered_fact(spark, raw_dir, filters), key)


def top_customers(spark: SparkSession, raw_dir: str, n: int = 20, filters: FactFilters | None = None) -> DataFrame:
    """Top buyers by filtered revenue with order count and city."""
    c = curated_tables(spark, raw_dir)
    f = filter_ops.filter_fact(
        fact_of(c), filters
    )
    return customer_ops.top_customers(f, c["users"], n)


def top_user_locations(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """Cities and states with the most curated user rows."""
    return customer_ops.top_user_locations(etl_users(spark, raw_dir), n)


def new_users_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct new users per month of first purchase."""
    return customer_ops.new_users_per_month(etl_users(spark, raw_dir))


# ---------------------------------------------------------------- warehouses


def warehouse_scorecard(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Per warehouse id and name: revenue, profit, orders, shipping and quantity."""
    return warehouse_ops.warehouse_scorecard(filtered_fact(spark, raw_dir, filters))


def warehouse_month_revenue(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Filtered revenue per month and warehouse name, long form."""
    return warehouse_ops.warehouse_month_revenue(filtered_fact(spark, raw_dir, filters))


def top_warehouses(spark: SparkSession, raw_dir: str, n: int = 20, filters: FactFilters | None = None) -> DataFrame:
    """Top warehouse names by revenue, by profit and by quantity."""
    return warehouse_ops.top_warehouses(filtered_fact(spark, raw_dir, filters), n)


def top_warehouse_regions(
    spark: SparkSession, raw_dir: str, n: int = 20, filters: FactFilters | None = None
) -> DataFrame:
    """Top warehouse cities and states by filtered revenue."""
    return warehouse_ops.top_warehouse_regions(filtered_fact(spark, raw_dir, filters), n)


def warehouse_leaderboard(
    spark: SparkSession, raw_dir: str, n: int = 100, filters: FactFilters | None = None
) -> DataFrame:
    """Warehouses by filtered revenue with order counts, keyed by name, city and state."""
    return warehouse_ops.warehouse_leaderboard(filtered_fact(spark, raw_dir, filters), n)


# ---------------------------------------------------------------- reviews


def rating_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Curated review rows per rating."""
    return review_ops.rating_distribution(etl_reviews(spark, raw_dir))


def return_rate_by_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per rating: share of reviewed orders that were cancelled or unavailable."""
    c = curated_tables(spark, raw_dir)
    return review_ops.return_rate_by_rating(c["reviews"], c["orders"])


def reviews_with_sku(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every curated review with the SKU of its product."""
    c = curated_tables(spark, raw_dir)
    return review_ops.reviews_with_sku(c["reviews"], c["products"])


def low_rated_skus(spark: SparkSession, raw_dir: str, max_rating: int = 2, n: int = 20) -> DataFrame:
    """SKUs with the most reviews rated ``max_rating`` or lower."""
    c = curated_tables(spark, raw_dir)
    return review_ops.low_rated_skus(c["reviews"], c["products"], max_rating, n)


def most_reviewed_products(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """Products with the most curated review rows."""
    return review_ops.most_reviewed_products(etl_reviews(spark, raw_dir), n)


def reviews_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct review ids per month of review date."""
    return review_ops.reviews_per_month(etl_reviews(spark, raw_dir))


def review_order_revenue(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Each curated review with its order's filtered revenue (null when no line remains)."""
    c = curated_tables(spark, raw_dir)
    f = filter_ops.filter_fact(
        fact_of(c), filters
    )
    return review_ops.review_order_revenue(c["reviews"], f)


def sample_reviews(spark: SparkSession, raw_dir: str, n: int = 50, seed: int = 0) -> DataFrame:
    """A reproducible sample of ``n`` curated reviews without replacement."""
    return review_ops.sample_reviews(etl_reviews(spark, raw_dir), n, seed)


# ---------------------------------------------------------------- time series


def weekly_revenue(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Filtered revenue per Monday-to-Sunday week, labelled by its Sunday, gaps as 0."""
    return ts_ops.weekly_revenue(filtered_fact(spark, raw_dir, filters))


def daily_revenue(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Filtered revenue per calendar day, from the first to the last dated day, gaps as 0."""
    return ts_ops.daily_revenue(filtered_fact(spark, raw_dir, filters))


def cumulative_revenue(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Running total of zero-filled daily filtered revenue."""
    return ts_ops.cumulative_revenue(filtered_fact(spark, raw_dir, filters))


def rolling_revenue_7d(
    spark: SparkSession, raw_dir: str, days: int = 7, filters: FactFilters | None = None
) -> DataFrame:
    """Trailing ``days``-day mean of zero-filled daily filtered revenue."""
    return ts_ops.rolling_revenue(filtered_fact(spark, raw_dir, filters), days)


def monthly_revenue_profit(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Filtered revenue and gross profit per month present."""
    return ts_ops.monthly_revenue_profit(filtered_fact(spark, raw_dir, filters))


def trailing_months_long(
    spark: SparkSession, raw_dir: str, n: int = 12, filters: FactFilters | None = None
) -> DataFrame:
    """Revenue and gross profit of the last ``n`` months present, in long form."""
    return ts_ops.trailing_months_long(filtered_fact(spark, raw_dir, filters), n)


def monthly_aov(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Average order value per month."""
    return ts_ops.monthly_aov(filtered_fact(spark, raw_dir, filters))


def orders_per_month(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """Distinct filtered orders per month."""
    return ts_ops.orders_per_month(filtered_fact(spark, raw_dir, filters))


def monthly_return_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month: orders, returned orders and their ratio."""
    return ts_ops.monthly_return_rate(etl_orders(spark, raw_dir))


def revenue_pareto(spark: SparkSession, raw_dir: str, filters: FactFilters | None = None) -> DataFrame:
    """SKUs by descending revenue with rank and cumulative share of the total."""
    return ts_ops.revenue_pareto(filtered_fact(spark, raw_dir, filters))


# ---------------------------------------------------------------- distributions


def order_revenue_histogram(
    spark: SparkSession, raw_dir: str, bins: int = 60, filters: FactFilters | None = None
) -> DataFrame:
    """Equal-width histogram of per-order filtered revenue."""
    return dist_ops.order_revenue_histogram(filtered_fact(spark, raw_dir, filters), bins)


def line_histogram(
    spark: SparkSession,
    raw_dir: str,
    measure: str = "qty",
    bins: int | None = None,
    filters: FactFilters | None = None,
) -> DataFrame:
    """Equal-width histogram of a per-line measure of the filtered fact."""
    return dist_ops.line_histogram(filtered_fact(spark, raw_dir, filters), measure, bins)


def attribute_histogram(
    spark: SparkSession, raw_dir: str, source: str = "unit_price", bins: int | None = None
) -> DataFrame:
    """Histogram of product price or cost, monthly spend, or review rating."""
    if source in ("unit_price", "unit_cost"):
        table = etl_products(spark, raw_dir)
    elif source == "spend":
        table = etl_marketing_spend(spark, raw_dir)
    elif source == "rating":
        table = etl_reviews(spark, raw_dir)
    else:
        raise ValueError(f"unknown attribute {source!r}")
    return dist_ops.attribute_histogram(table, source, bins)


def rollup_histogram(
    spark: SparkSession,
    raw_dir: str,
    metric: str = "orders_per_user",
    bins: int | None = None,
    filters: FactFilters | None = None,
) -> DataFrame:
    """Equal-width histogram of orders per buyer, date span per buyer or shipping per warehouse."""
    return dist_ops.rollup_histogram(filtered_fact(spark, raw_dir, filters), metric, bins)


def box_stats(
    spark: SparkSession,
    raw_dir: str,
    by: str = "sku",
    measure: str = "margin_pct",
    filters: FactFilters | None = None,
) -> DataFrame:
    """Exact box-plot statistics of a line measure per group."""
    return dist_ops.box_stats(filtered_fact(spark, raw_dir, filters), by, measure)


def approx_box_stats(
    spark: SparkSession,
    raw_dir: str,
    by: str = "sku",
    measure: str = "margin_pct",
    filters: FactFilters | None = None,
) -> DataFrame:
    """Box-plot statistics per group from bounded-memory quantile sketches."""
    return dist_ops.approx_box_stats(filtered_fact(spark, raw_dir, filters), by, measure)


# ---------------------------------------------------------------- report job


def build_report(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, filters: FactFilters | None = None
) -> DataFrame:
    """Run the dashboard report job; ``(section, dataset, rows)`` per written dataset."""
    return run_report(spark, raw_dir, out_dir or fresh_dir(spark, "report"), filters)


# ---------------------------------------------------------------- whole orders


def reconcile_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each order was billed against what was paid."""
    r = raw_tables(spark, raw_dir)
    return order_ops.reconcile_payments(r["purchases"], r["order_lines"], r["payments"])


def delivery_lanes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery times and lateness by warehouse state and customer state."""
    r = raw_tables(spark, raw_dir)
    return order_ops.delivery_lanes(r["purchases"], r["customers"], r["order_lines"], r["sellers"])


def customer_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohorts of buyers: who orders again, and for how much."""
    c = curated_tables(spark, raw_dir)
    return order_ops.customer_retention(c["orders"], fact_of(c))


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    return order_ops.products_bought_together(raw_tables(spark, raw_dir)["order_lines"])


# ---------------------------------------------------------------- outlook


def open_orders_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open and overdue orders at the end of each day, by stage."""
    return outlook_ops.open_orders_per_day(raw_tables(spark, raw_dir)["purchases"])


def complaint_terms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words that set complaints apart from other reviews."""
    return outlook_ops.complaint_terms(raw_tables(spark, raw_dir)["reviews"])


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly demand per category: the last four weeks as forecast and as sold, and the next four."""
    return outlook_ops.demand_forecast(build_fact(spark, raw_dir))


def late_delivery_risk(spark: SparkSession, raw_dir: str, since: dt.date = dt.date(2018, 6, 1)) -> DataFrame:
    """The risk of a late delivery for each order placed from ``since`` on, learned from those delivered before."""
    r = raw_tables(spark, raw_dir)
    shared_dir(spark)
    return outlook_ops.late_delivery_risk(r["purchases"], r["customers"], r["order_lines"], r["sellers"], since)
