"""The profitability fact, filters and header KPIs on a hand-built order book.

Products p1 (price 80, cost 56) and p2 (price 50, cost 35); orders o1-o5
with their shipping and discount; lines covering allocation, a price
fallback, a zero-total order, an unknown product and an unknown order.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storeflow.operators import fact as fact_ops
from storeflow.operators import filters as filter_ops
from storeflow.operators import kpis
from storeflow.schemas import CURATED_SCHEMAS, FACT_COLUMNS

D = dt.datetime(2018, 1, 10, 12, 0)


@pytest.fixture()
def book(spark):
    products = spark.createDataFrame(
        [("p1", "p1", "toys", 56.0, 80.0), ("p2", "p2", "books", 35.0, 50.0)],
        CURATED_SCHEMAS["products"],
    )
    orders = spark.createDataFrame(
        [
            ("o1", "u1", D, "w1", "online", "delivered", 20.0, 10.0),
            ("o2", "u1", D, "w1", "online", "delivered", 8.0, 0.0),
            ("o3", "u2", D, "w2", "online", "canceled", 5.0, 0.0),
            ("o4", "u2", D, "w2", "online", "delivered", None, None),
            ("o5", "u3", D, "w1", "online", "delivered", 0.0, 0.0),
        ],
        CURATED_SCHEMAS["orders"],
    )
    items = spark.createDataFrame(
        [
            ("o1", "p1", 1, 100.0),
            ("o1", "p2", 2, 50.0),
            ("o2", "p1", 1, None),
            ("o3", "p2", 1, 0.0),
            ("o4", "p9", 3, 10.0),
            ("o9", "p1", 1, 40.0),
        ],
        CURATED_SCHEMAS["order_items"],
    )
    warehouses = spark.createDataFrame(
        [("w1", "w1", "Recife", "PE"), ("w2", "w2", "Natal", "RN")], CURATED_SCHEMAS["warehouses"]
    )
    return orders, items, products, warehouses


EXPECTED = {
    # (order, product): line_total, discount_share, net, ship_share, cogs, gross_profit, margin
    ("o1", "p1"): (100, 5, 95, 10, 56, 29, 29 / 95),
    ("o1", "p2"): (100, 5, 95, 10, 70, 15, 15 / 95),
    ("o2", "p1"): (80, 0, 80, 8, 56, 16, 0.2),
    ("o3", "p2"): (0, None, 0, None, 35, None, 0),
    ("o4", "p9"): (30, 0, 30, 0, 21, 9, 0.3),
    ("o9", "p1"): (40, 0, 40, 0, 56, -16, -0.4),
}


def test_fact_rows(book):
    fact = fact_ops.build_fact(*book)
    assert tuple(fact.columns) == FACT_COLUMNS
    rows = {(r.order_id, r.product_id): r for r in fact.collect()}
    assert set(rows) == set(EXPECTED)
    for key, want in EXPECTED.items():
        r = rows[key]
        got = (r.line_total, r.discount_share, r.net_line_revenue, r.ship_share, r.cogs, r.gross_profit, r.margin_pct)
        for g, w in zip(got, want):
            assert (g is None) == (w is None), (key, got, want)
            if w is not None:
                assert g == pytest.approx(w), (key, got, want)
    assert rows[("o4", "p9")].category == "unknown"
    assert rows[("o9", "p1")].warehouse_name is None
    assert rows[("o1", "p1")].warehouse_city == "Recife"


def test_kpis_of_the_book(book):
    row = kpis.kpi_summary(fact_ops.build_fact(*book)).first()
    assert row.revenue == pytest.approx(340)
    assert row.profit == pytest.approx(53)
    assert row.orders == 5
    assert row.aov == pytest.approx(68)
    assert row.margin == pytest.approx(53 / 340)


def test_shares_add_up_to_order_amounts(book):
    fact = fact_ops.build_fact(*book)
    per_order = {r.order_id: r for r in kpis.order_economics(fact).collect()}
    assert per_order["o1"].discount == pytest.approx(10)
    assert per_order["o1"].shipping == pytest.approx(20)
    assert per_order["o2"].shipping == pytest.approx(8)


def test_revenue_filter_uses_remaining_lines(book):
    fact = fact_ops.build_fact(*book)
    only_p1 = filter_ops.FactFilters(product_pattern="^P1$", rev_lo=100)
    assert filter_ops.filter_fact(fact, only_p1).count() == 0
    kept = filter_ops.filter_fact(fact, filter_ops.FactFilters(product_pattern="p1", rev_lo=90))
    assert sorted(r.order_id for r in kept.collect()) == ["o1"]
    # shares stay relative to the whole order
    assert kept.first().discount_share == pytest.approx(5)


def test_end_date_covers_the_whole_day(spark, book):
    orders, items, products, warehouses = book
    late = orders.where("order_id = 'o1'").selectExpr(
        "order_id", "user_id", "timestamp_ntz'2018-01-31 15:00:00' AS order_date", "warehouse_id", "channel",
        "status", "shipping_cost", "discount_amount",
    )
    fact = fact_ops.build_fact(late, items, products, warehouses)
    by_date = filter_ops.FactFilters(start=dt.date(2018, 1, 31), end=dt.date(2018, 1, 31))
    assert filter_ops.filter_fact(fact, by_date).count() == 2
    exact = filter_ops.FactFilters(end=dt.datetime(2018, 1, 31, 14, 0))
    assert filter_ops.filter_fact(fact, exact).count() == 0


def test_dimension_and_quantity_filters(book):
    fact = fact_ops.build_fact(*book)
    assert filter_ops.filter_fact(fact, filter_ops.FactFilters(category="books")).count() == 2
    assert filter_ops.filter_fact(fact, filter_ops.FactFilters(warehouse_state="RN")).count() == 2
    assert filter_ops.filter_fact(fact, filter_ops.FactFilters(qty_lo=2)).count() == 2
    assert filter_ops.filter_fact(fact, filter_ops.FactFilters(qty_hi=1, qty_lo=0)).count() == 4
    assert filter_ops.filter_fact(fact, filter_ops.FactFilters(sku_pattern="P")).count() == 5


def test_date_filter_reaches_the_purchases_scan(spark, small_dir, capsys):
    from storeflow.plans import queries

    f = queries.filtered_fact(spark, small_dir, filter_ops.FactFilters(start=dt.date(2017, 1, 1)))
    f.explain(mode="formatted")
    plan = capsys.readouterr().out
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "purchases.parquet" in block]
    assert scans, plan
    pushed = [line for block in scans for line in block.splitlines() if line.startswith("PushedFilters")]
    assert any("order_purchase_timestamp" in line for line in pushed), pushed


def test_fact_plan_has_no_python_and_no_global_window(spark, small_dir, capsys):
    from storeflow.plans import queries

    queries.build_fact(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = [block for block in plan.split("\n\n") if block.split("\n")[0].strip().endswith("Window")]
    assert windows and all("[order_id" in block.split("Arguments:")[1] for block in windows if "Arguments:" in block)
    assert "SinglePartition" not in plan


def test_category_cleaning(spark):
    from pyspark.sql import functions as F

    from storeflow.functions import clean_category

    # made-up category values, including the placeholders the export uses
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("nan",), ("None",), ("\ttoys\t",), ("NaN",)], "c string")
    got = [r.c for r in df.select(clean_category(F.col("c")).alias("c")).collect()]
    assert got == ["unknown"] * 5 + ["toys", "NaN"]


def test_fact_from_raw_has_no_warehouse_table(spark, small_dir):
    from storeflow.plans import queries

    fact = queries.fact_from_raw(spark, small_dir)
    rows = fact.where("warehouse_id IS NOT NULL").limit(5).collect()
    assert rows and all(r.warehouse_name == r.warehouse_id and r.warehouse_city is None for r in rows)
    assert fact.where("discount_share <> 0").count() == 0


def test_absent_columns_come_from_raw_ones(spark):
    orders = spark.createDataFrame(
        [("o1", dt.datetime(2018, 1, 2), 25.0), ("o2", None, None), ("o3", dt.datetime(2018, 1, 3), 99.0)],
        "order_id string, order_purchase_timestamp timestamp_ntz, payment_value double",
    )
    items = spark.createDataFrame(
        [("o1", 2, "p1", "s2", 20.0, 1.0), ("o1", 1, "p1", "s1", 10.0, None), ("o2", 1, "p2", None, 5.0, 2.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double",
    )
    got = {r["order_id"]: r for r in fact_ops.conform_orders(orders, items).collect()}
    assert [got["o1"][c] for c in ("order_date", "warehouse_id", "shipping_cost", "discount_amount", "channel")] == [dt.datetime(2018, 1, 2), "s1", 1.0, 6.0, "online"]
    assert [got["o2"][c] for c in ("warehouse_id", "shipping_cost", "discount_amount")] == [None, 2.0, 0.0]
    assert [got["o3"][c] for c in ("warehouse_id", "shipping_cost", "discount_amount")] == [None, 0.0, 0.0]

    products = spark.createDataFrame([("p1-and-more", "toys"), ("p1", None)], "product_id string, product_category_name string")
    rows = {r["product_id"]: r.asDict() for r in fact_ops.conform_products(products, items).collect()}
    assert rows["p1"] == {"product_id": "p1", "sku": "p1", "category": None, "unit_cost": 0.7 * 15.0, "unit_price_prod": 15.0}
    assert rows["p1-and-more"]["sku"] == "p1-and-m" and rows["p1-and-more"]["unit_cost"] is None
    assert {r["product_id"] for r in fact_ops.conform_products(None, items).collect()} == {"p1", "p2"}
