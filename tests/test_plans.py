"""Queries over the fact read and shuffle only what they need, with dimensions too large to broadcast."""

from __future__ import annotations

import re

import pytest

from storeflow.operators.filters import FactFilters
from storeflow.plans import queries

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture()
def large_dimensions(spark):
    before = {k: spark.conf.get(k, None) for k in NO_BROADCAST}
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unused_dimensions_are_not_scanned(spark, small_dir, large_dimensions):
    plan = plan_of(queries.revenue_by_channel(spark, small_dir))
    assert "purchases.parquet" in plan
    assert "customers.parquet" not in plan and "sellers.parquet" not in plan


def test_order_totals_reuse_the_partitioning_of_the_allocation(spark, small_dir, large_dimensions):
    plan = plan_of(queries.kpi_summary(spark, small_dir))
    above_the_window = plan[: plan.index("Window")]
    assert "HashAggregate(keys=[order_id" in above_the_window
    assert "hashpartitioning" not in above_the_window


@pytest.mark.parametrize(
    "name", ["weekly_revenue", "cumulative_revenue", "rolling_revenue_7d", "top_warehouses", "top_warehouse_regions", "top_categories"]
)
def test_the_fact_is_computed_once(spark, small_dir, large_dimensions, name):
    plan = plan_of(getattr(queries, name)(spark, small_dir))
    # The allocation of order amounts is the only window over order ids.
    assert len(re.findall(r"Window \[.*\], \[order_id", plan)) == 1


def test_a_date_filter_reaches_the_scan(spark, small_dir, large_dimensions):
    import datetime as dt

    plan = plan_of(queries.revenue_by_channel(spark, small_dir, filters=FactFilters(start=dt.date(2018, 1, 1))))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_purchase_timestamp", plan)
