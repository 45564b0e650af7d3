"""The raw-to-curated builders on small hand-made tables, and the ETL job's files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from storeflow.operators import etl
from storeflow.plans.etl_job import run_etl
from storeflow.schemas import RAW_SCHEMAS

T1 = dt.datetime(2018, 1, 1, 10, 0)
T2 = dt.datetime(2018, 2, 3, 9, 30)


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_users_one_person_two_ids(spark):
    customers = raw(spark, "customers", [("c1", "u1", 1, "recife", "PE"), ("c2", "u1", 1, "recife", "PE")])
    purchases = raw(
        spark, "purchases",
        [("o1", "c1", "delivered", T1, None, None, None, T1), ("o2", "c2", "delivered", T2, None, None, None, T2)],
    )
    users = etl.build_users(customers, purchases).collect()
    assert sorted(u.created_at for u in users) == [T1.date(), T2.date()]
    assert {u.user_id for u in users} == {"u1"}


def test_products_median_cost_and_category(spark):
    products = raw(spark, "products", [("pa", "brinquedos"), ("pb", "livros"), ("pc", None)])
    names = raw(spark, "category_names", [("brinquedos", "toys")])
    lines = raw(
        spark, "order_lines",
        [("o", i, "pa", "s", T1, p, 1.0) for i, p in enumerate([1.0, 2.0, 3.0, 10.0])] + [("o", 9, "pz", "s", T1, 5.0, 1.0)],
    )
    got = {r.product_id: r for r in etl.build_products(products, lines, names).collect()}
    assert set(got) == {"pa", "pb", "pc"}
    assert got["pa"].unit_price == 2.5 and got["pa"].unit_cost == 1.75 and got["pa"].category == "toys"
    assert got["pb"].unit_price is None and got["pb"].unit_cost is None and got["pb"].category == "livros"
    assert got["pc"].category == "unknown"


def test_orders_discount_from_payments(spark):
    purchases = raw(
        spark, "purchases",
        [(o, "c1", "delivered", T1, None, None, None, T1) for o in ("a", "b", "c", "d")],
    )
    customers = raw(spark, "customers", [("c1", "u1", 1, "x", "SP")])
    lines = raw(
        spark, "order_lines",
        [(o, 1, "p", "s2", T1, 100.0, 10.0) for o in ("a", "b", "c")] + [("a", 2, "p", None, T1, None, None)],
    )
    payments = raw(
        spark, "payments",
        [("a", 1, "boleto", 1, 60.0), ("a", 2, "voucher", 1, 40.0), ("b", 1, "boleto", 1, 120.0), ("d", 1, "x", 1, None)],
    )
    got = {r.order_id: r for r in etl.build_orders(purchases, customers, lines, payments).collect()}
    assert got["a"].discount_amount == 10.0
    assert got["b"].discount_amount == 0.0
    assert got["c"].discount_amount == 0.0
    assert got["d"].discount_amount == 0.0 and got["d"].shipping_cost == 0.0
    assert got["a"].warehouse_id == "s2" and got["a"].user_id == "u1"


def test_returns_refund_null_without_payments(spark):
    purchases = raw(
        spark, "purchases",
        [("a", "c", "canceled", T1, None, None, None, T1), ("b", "c", "CANCELED", T1, None, None, None, T1),
         ("c", "c", "unavailable", None, None, None, None, T1)],
    )
    payments = raw(spark, "payments", [("c", 1, "x", 1, None)])
    got = {r.order_id: r for r in etl.build_returns(purchases, payments).collect()}
    assert set(got) == {"a", "c"}
    assert got["a"].refund_amount is None and got["a"].return_id == "RT_a"
    assert got["c"].refund_amount == 0.0 and got["c"].processed_date is None


def test_marketing_spend_peak_and_social(spark):
    purchases = raw(
        spark, "purchases",
        [(f"o{i}", "c", "delivered", T1, None, None, None, T1) for i in range(4)]
        + [("p", "c", "delivered", T2, None, None, None, T2), ("q", "c", "delivered", None, None, None, None, T2)],
    )
    got = {(r.month, r.channel): r.spend for r in etl.build_marketing_spend(purchases).collect()}
    assert got == {
        ("2018-01", "ads"): 50000.0, ("2018-01", "social"): 20000.0,
        ("2018-02", "ads"): 12500.0, ("2018-02", "social"): 5000.0,
    }


def test_reviews_take_first_line_product(spark):
    reviews = raw(spark, "reviews", [("r1", "o1", 5, None, "ok\r\n", T1, None), ("r2", "o2", None, None, None, T2, None)])
    lines = raw(spark, "order_lines", [("o1", 2, "pb", "s", T1, 1.0, 1.0), ("o1", 1, "pz", "s", T1, 1.0, 1.0)])
    got = {r.review_id: r for r in etl.build_reviews(reviews, lines).collect()}
    assert got["r1"].product_id == "pz" and got["r1"].review_text == "ok\r\n"
    assert got["r2"].product_id is None and got["r2"].rating is None


def test_run_etl_writes_csv_and_keeps_text(spark, small_dir, scratch):
    counts = {r.table_name: r.rows for r in run_etl(spark, small_dir, scratch, fmt="csv").collect()}
    assert set(counts) == {"users", "warehouses", "products", "orders", "order_items", "reviews", "returns", "marketing_spend"}
    assert counts["order_items"] == spark.read.parquet(os.path.join(small_dir, "order_lines.parquet")).count()
    from storeflow.schemas import CURATED_SCHEMAS
    from storeflow.sources.files import current_set, read_written

    back = read_written(spark, os.path.join(current_set(spark, scratch), "reviews"), CURATED_SCHEMAS["reviews"], "csv")
    texts = {r.review_text for r in back.collect() if r.review_text}
    src = {r.review_comment_message for r in spark.read.parquet(os.path.join(small_dir, "reviews.parquet")).collect() if r.review_comment_message}
    assert texts == src


def test_run_etl_fails_on_missing_table(spark, scratch):
    with pytest.raises(Exception):
        run_etl(spark, scratch, os.path.join(scratch, "out"))


def test_exact_medians_of_unequal_groups(spark):
    from storeflow.operators.quantiles import exact_percentiles

    # made-up prices: one product with many lines, others with few
    rows = [("hot", float(v)) for v in (5, 1, 9, 3, 7, 2, 8, 4)] + [("a", 1.0), ("a", 2.0), ("b", None)]
    df = spark.createDataFrame(rows, "product_id string, price double")
    medians = exact_percentiles(df, "product_id", "price", (0.5,), ("unit_price",))
    assert {r.product_id: r.unit_price for r in medians.collect()} == {"hot": 4.5, "a": 1.5}
