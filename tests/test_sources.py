"""Sources: API payload decoding, tolerant CSV, catalog and first-available source."""

from __future__ import annotations

import datetime as dt
import os

from storeflow.schemas import CURATED_SCHEMAS, RESPONSES_SCHEMA
from storeflow.sources.catalog import load_catalog, read_first_available
from storeflow.sources.files import read_csv_optional, write_table
from storeflow.sources.payloads import decode_order_payloads

NOW = dt.datetime(2018, 10, 20)

# Made-up API responses: good pages, an error object, scalars, HTML and failures.
BODIES = [
    (1, 200, '[{"order_id": "a", "user_id": "u", "order_date": "2018-01-02T03:04:05", "shipping_cost": 1.5,'
             ' "discount_amount": "2", "extra": 1}, {"order_id": 7, "order_date": "2018-01-02 03:04:05",'
             ' "shipping_cost": 3}]'),
    (2, 200, '{"order_id": "b", "channel": "online"}'),
    (11, 200, '{"order_id": "f", "status": "shipped"}'),
    (3, 200, "[]"),
    (4, 200, '{"message": "x"}'),
    (5, 200, "7"),
    (6, 200, "<html>bad gateway</html>"),
    (7, 500, '[{"order_id": "c"}]'),
    (8, 200, '[{"order_id": "d"}'),
    (9, 204, None),
    (10, 200, '[1, "two", {"order_id": "e", "order_date": "2018-13-45 00:00:00"}]'),
]


def test_decode_order_payloads(spark):
    responses = spark.createDataFrame(
        [(rid, "/orders?page=1", NOW, status, body) for rid, status, body in BODIES], RESPONSES_SCHEMA
    )
    rows = decode_order_payloads(responses).collect()
    per_response = {}
    for r in rows:
        per_response[r.response_id] = per_response.get(r.response_id, 0) + 1
    assert per_response == {1: 2, 2: 1, 10: 1}
    first = [r for r in rows if r.order_id == "a"][0]
    assert first.order_date == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert first.shipping_cost == 1.5 and first.discount_amount is None
    numeric_id = [r for r in rows if r.response_id == 1 and r.order_id is None][0]
    assert numeric_id.shipping_cost == 3.0 and numeric_id.order_date == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert [r.order_date for r in rows if r.order_id == "e"] == [None]


def test_read_csv_optional(spark, scratch):
    schema = CURATED_SCHEMAS["reviews"]
    missing = read_csv_optional(spark, os.path.join(scratch, "nope"), schema)
    assert missing.count() == 0 and missing.schema == schema
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # made-up review rows: reordered header, a bad date, quotes and a line break
        fh.write('review_date,rating,review_id,review_text\n')
        fh.write('2018-01-05,5,r1,"said ""great""\r\nthanks "\n')
        fh.write('not-a-date,x,r2,\n')
    got = {r.review_id: r for r in read_csv_optional(spark, path, schema).collect()}
    assert got["r1"].review_text == 'said "great"\r\nthanks ' and got["r1"].rating == 5
    assert got["r1"].review_date == dt.date(2018, 1, 5)
    assert got["r2"].review_date is None and got["r2"].rating is None and got["r2"].order_id is None


def test_load_catalog_tolerates_missing_tables(spark, scratch):
    orders = spark.createDataFrame([("o1", "u", NOW, "w", "online", "delivered", 1.0, 0.0)], CURATED_SCHEMAS["orders"])
    write_table(orders, os.path.join(scratch, "orders"))
    catalog = load_catalog(spark, scratch)
    assert catalog["orders"].count() == 1
    assert catalog["users"].count() == 0 and catalog["users"].schema == CURATED_SCHEMAS["users"]


def test_read_first_available_skips_empty_and_failing(spark):
    schema = CURATED_SCHEMAS["warehouses"]
    empty = spark.createDataFrame([], schema)
    full = spark.createDataFrame([("w", "w", "c", "s")], schema)

    def broken():
        raise RuntimeError("source down")

    assert read_first_available([lambda: empty, broken, lambda: full], schema, spark).count() == 1
    assert read_first_available([lambda: empty], schema, spark).count() == 0


def test_export_fact_round_trip(spark, small_dir, scratch):
    from storeflow.plans import queries
    from storeflow.testing import normalised_rows

    fact = queries.build_fact(spark, small_dir)
    back = queries.export_fact(spark, small_dir, os.path.join(scratch, "export"))
    assert [(c.name, c.dataType) for c in back.schema] == [(c.name, c.dataType) for c in fact.schema]
    assert normalised_rows(back.collect()) == normalised_rows(fact.collect())
    again = queries.export_fact(spark, small_dir, os.path.join(scratch, "export"))
    assert again.count() == fact.count()


def test_jdbc_read_falls_back_to_empty(spark):
    from storeflow.sources.jdbc import read_jdbc_table

    # made-up URL of a database that does not exist: both names fail, the result is empty and typed
    df = read_jdbc_table(spark, "jdbc:nosuchdb://nowhere/db", "orders", CURATED_SCHEMAS["orders"])
    assert df.count() == 0 and df.schema == CURATED_SCHEMAS["orders"]


def test_date_filter_ignores_process_time_zone(spark):
    import time

    from storeflow.operators.filters import filter_date_range
    from storeflow.schemas import FACT_SCHEMA

    names = FACT_SCHEMA.fieldNames()
    row = tuple(dt.datetime(2018, 1, 31, 23, 30) if n == "order_date" else None for n in names)
    fact = spark.createDataFrame([row], FACT_SCHEMA)
    old = os.environ.get("TZ")
    os.environ["TZ"] = "America/Sao_Paulo"
    time.tzset()
    try:
        assert filter_date_range(fact, dt.date(2018, 1, 31), dt.date(2018, 1, 31)).count() == 1
        assert filter_date_range(fact, dt.datetime(2018, 1, 31, 23, 30), None).count() == 1
        assert filter_date_range(fact, None, dt.datetime(2018, 1, 31, 23, 29)).count() == 0
    finally:
        if old is None:
            os.environ.pop("TZ", None)
        else:
            os.environ["TZ"] = old
        time.tzset()
