"""Jobs that continue from earlier runs arrive at what one computation over everything gives."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storeflow.operators import buyers, history, refresh
from storeflow.plans import queries
from storeflow.plans.refresh_job import refresh_figures, store_figures
from storeflow.sources.raw import read_responses
from storeflow.streaming import figures, orders
from storeflow.testing import  normalised_rows


def landed_in_turn(spark, folder: str, landing: str, turns: list[int], run):
    """Land a third of the responses at a time, in the order of ``turns``, and run the job after each."""
    responses = read_responses(spark, folder)
    for at, part in enumerate(turns):
        responses.where(F.col("response_id") % 3 == part).write.parquet(f"{landing}/{at}")
        found = run()
    return normalised_rows(found.collect())


def test_a_corrected_run_replaces_its_versions(spark):
    def prices(*rows):
        return spark.createDataFrame(rows, "product_id string, unit_price double, unit_cost double")

    none = spark.createDataFrame([], "product_id string, valid_from date, valid_to date, unit_price double, unit_cost double")
    may, june = dt.date(2018, 5, 1), dt.date(2018, 6, 1)
    first = history.record_prices(none, prices(("a", 10.0, 7.0), ("b", None, None)), may)
    wrong = history.record_prices(first, prices(("a", 99.0, 70.0), ("b", 5.0, 3.5)), june)
    right = history.record_prices(wrong, prices(("a", 10.0005, 7.0), ("b", 6.0, 4.2)), june)
    assert sorted(map(tuple, wrong.collect()))[:2] == [("a", may, june, 10.0, 7.0), ("a", june, None, 99.0, 70.0)]
    assert sorted(map(tuple, right.collect())) == [("a", may, None, 10.0, 7.0), ("b", june, None, 6.0, 4.2)]


def test_figures_follow_inserts_changes_and_deletions(spark, small_dir, tmp_path):
    raw, products = queries.raw_tables(spark, small_dir), queries.etl_products(spark, small_dir)

    def some(k: int) -> dict:
        """Every order but a fifth; of another fifth, prices differ in each load, and lines are repeated."""
        part = F.pmod(F.xxhash64("order_id"), F.lit(5))
        lines = raw["order_lines"].where(part != k)
        return {
            "purchases": raw["purchases"].where(part != k),
            "order_lines": lines.withColumn("price", F.when(part == 4, F.col("price") + k).otherwise(F.col("price"))).unionAll(lines.where(part == k + 1)),
        }

    before, after, out = some(0), some(1), str(tmp_path / "figures")
    store_figures(before, products, out, 0)
    want = normalised_rows(store_figures(after, products, str(tmp_path / "anew"), 0).collect())
    for _ in range(2):
        assert normalised_rows(refresh_figures(before, after, products, out, 1).collect()) == want
    lines = [refresh.order_lines_of(x["purchases"], x["order_lines"]) for x in (before, after)]
    assert refresh.changed_orders(lines[0], lines[0]).isEmpty() and not refresh.changed_orders(*lines).isEmpty()


def test_waiting_buyers_count_until_the_end(spark):
    # made-up orders: a reorders after 2 days, b on the same day, c waits 3 days, d waits 1
    days = {"a": [1, 3, 4], "b": [2, 2], "c": [1], "d": [3]}
    rows = [(user, dt.datetime(2020, 1, day, 5)) for user, own in days.items() for day in own]
    found = buyers.time_to_second_order(spark.createDataFrame(rows, "user_id string, order_date timestamp_ntz")).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 4, 0.75), (2, 1, 2, 0.375)]
