"""Inputs on which a result could lose detail: microseconds, missing columns, trailing text, repeated keys, accents and daylight saving."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeflow.functions import number_label
from storeflow.operators.customers import customer_order_span
from storeflow.operators.filters import filter_text
from storeflow.operators.orders import products_bought_together
from storeflow.schemas import RAW_SCHEMAS
from storeflow.sources.files import CSV_WRITE_OPTIONS
from storeflow.sources.payloads import decode_order_payloads
from storeflow.sources.raw import read_table


def test_csv_keeps_microseconds(spark, scratch):
    at = dt.datetime(2018, 1, 2, 2, 3, 4, 123456)
    rows = spark.createDataFrame([(at,)], "order_date timestamp_ntz")
    rows.write.options(**CSV_WRITE_OPTIONS).csv(f"{scratch}/t")
    assert spark.read.option("header", True).csv(f"{scratch}/t").select(F.col("order_date").cast("timestamp_ntz")).first()[0] == at


def test_missing_raw_column_is_an_error(spark, scratch):
    spark.createDataFrame([("o", 1)], "order_id string, order_item_id int").write.parquet(f"{scratch}/order_lines.parquet")
    with pytest.raises(ValueError, match="price"):
        read_table(spark, scratch, "order_lines", RAW_SCHEMAS["order_lines"])


def test_bodies_with_trailing_text_are_no_json(spark):
    bodies = ['[{"order_id":"a"}] trailing', '{"order_id":"b"}<html>', '{"order_id":"c","order_date":"2018-01-02 03:04:05\\n"}', ' [{"order_id":"d"}] ']
    rows = [(str(i), 200, body) for i, body in enumerate(bodies)]
    got = decode_order_payloads(spark.createDataFrame(rows, "response_id string, status_code int, body string")).collect()
    assert sorted((r["order_id"], r["order_date"]) for r in got) == [("c", None), ("d", None)]


def test_order_span_ignores_daylight_saving(spark):
    days = [(("u"), dt.datetime(2017, 10, 15, 0, 30)), ("u", dt.datetime(2017, 10, 20, 0, 45))]
    orders = spark.createDataFrame(days, "user_id string, order_date timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert customer_order_span(orders).first()["span_days"] == 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_key_named_twice_keeps_its_last_value_and_costs_no_other_order(spark):
    body = '[{"order_id":"a","status":"old","status":"new"},{"order_id":"b"}]'
    got = decode_order_payloads(spark.createDataFrame([("1", 200, body)], "response_id string, status_code int, body string")).collect()
    assert sorted((r["order_id"], r["status"]) for r in got) == [("a", "new"), ("b", None)]


def test_numbers_are_written_with_the_fewest_digits(spark):
    values = [0.0, 10.0, 0.0005, 12345678.9, 1e7, 0.0001, 0.00012345678901234567, 9.99e15, 1e16, 1.5e16, 1e-5, -2.5e-7, 1e100, 0.1 + 0.2, -3.0]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double").orderBy("i")
    assert [r[0] for r in rows.select(number_label(F.col("x"))).collect()] == [repr(v) for v in values]


def test_text_search_ignores_the_case_of_accented_letters(spark):
    rows = spark.createDataFrame([("\u00c9T\u00c9-1", "p")], "sku string, product_id string")
    assert filter_text(rows, sku_pattern="\u00e9t\u00e9").count() == 1


def test_large_baskets_are_paired_in_blocks(spark):
    lines = spark.createDataFrame([("o", f"p{i:02}") for i in range(40)] + [("q", "p01"), ("q", "p02")], "order_id string, product_id string")
    whole, cut = (sorted(map(tuple, products_bought_together(lines, block).collect())) for block in (1000, 7))
    assert whole == cut and len(cut) == 40 * 39 // 2 and cut[40 - 1][:3] == ("p01", "p02", 2)
