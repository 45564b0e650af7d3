"""Figures that must agree with each other, and results that must not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storeflow.plans import queries


def _total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_series_agree_with_the_header(spark, odd_dir):
    fact = queries.build_fact(spark, odd_dir)
    dated = fact.where("order_date IS NOT NULL").agg(F.sum("net_line_revenue")).first()[0]
    weekly = _total(queries.weekly_revenue(spark, odd_dir), "revenue")
    monthly = _total(queries.monthly_revenue_profit(spark, odd_dir), "revenue")
    daily = _total(queries.daily_revenue(spark, odd_dir), "revenue")
    last_cum = queries.cumulative_revenue(spark, odd_dir).orderBy(F.col("day").desc()).first().cum_revenue
    for value in (weekly, monthly, daily, last_cum):
        assert value == pytest.approx(dated, rel=1e-12)
    kpi = queries.kpi_summary(spark, odd_dir).first()
    assert kpi.revenue == pytest.approx(_total(queries.order_economics(spark, odd_dir), "revenue"), rel=1e-12)
    pareto_total = _total(queries.revenue_pareto(spark, odd_dir), "revenue")
    with_sku = fact.where("sku IS NOT NULL").agg(F.sum("net_line_revenue")).first()[0]
    assert pareto_total == pytest.approx(with_sku, rel=1e-12)


def test_line_counts_are_kept(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet").count()
    assert queries.build_fact(spark, odd_dir).count() == lines
    assert queries.etl_order_items(spark, odd_dir).count() == lines
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet").count()
    assert queries.etl_orders(spark, odd_dir).count() == purchases


@pytest.mark.parametrize("name", ["kpi_summary", "revenue_pareto", "top_products", "monthly_revenue_profit", "box_stats"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in getattr(queries, name)(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
