"""Time series, rankings, distributions and review and marketing views on edge cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeflow.operators import distributions as dist
from storeflow.operators import marketing, products, reviews, timeseries
from storeflow.operators.customers import customer_value
from storeflow.operators.grouping import mark_orders
from storeflow.operators.ordering import ordered_positions
from storeflow.schemas import CURATED_SCHEMAS, FACT_SCHEMA


def fact_rows(spark, rows):
    """A fact with only the given columns set; the rest are null."""
    names = FACT_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_weekly_revenue_labels_and_gaps(spark):
    f = fact_rows(spark, [
        {"order_id": "a", "order_date": dt.datetime(2018, 1, 7, 23), "net_line_revenue": 1.0},
        {"order_id": "b", "order_date": dt.datetime(2018, 1, 8, 0), "net_line_revenue": 2.0},
        {"order_id": "c", "order_date": dt.datetime(2018, 1, 25), "net_line_revenue": 4.0},
        {"order_id": "d", "order_date": None, "net_line_revenue": 8.0},
    ])
    got = [(r.week_end, r.revenue) for r in timeseries.weekly_revenue(f).orderBy("week_end").collect()]
    assert got == [
        (dt.date(2018, 1, 7), 1.0), (dt.date(2018, 1, 14), 2.0), (dt.date(2018, 1, 21), 0.0), (dt.date(2018, 1, 28), 4.0)
    ]


def _days(spark, n):
    start = dt.datetime(2018, 3, 1, 10)
    return fact_rows(spark, [
        {"order_id": str(i), "order_date": start + dt.timedelta(days=i), "net_line_revenue": float(i + 1)} for i in range(n)
    ])


def test_rolling_needs_a_full_window(spark):
    assert timeseries.rolling_revenue(_days(spark, 6)).count() == 0
    rows = timeseries.rolling_revenue(_days(spark, 7)).collect()
    assert len(rows) == 1 and rows[0].mean_revenue == pytest.approx(4.0)


def test_cumulative_ends_at_total(spark):
    rows = timeseries.cumulative_revenue(_days(spark, 10)).orderBy("day").collect()
    assert rows[-1].cum_revenue == pytest.approx(55.0)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 10]] + [(None,)], "x double")
    rows = {r.bin: r for r in dist.histogram(df, "x", 5).collect()}
    assert rows[4]["count"] == 1 and rows[4].bin_hi == pytest.approx(10.0)
    assert sum(r["count"] for r in rows.values()) == 5
    const = dist.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 5).collect()
    assert [(r.bin, r["count"]) for r in const] == [(0, 2)]
    assert dist.histogram(spark.createDataFrame([(None,)], "x double"), "x", 5).count() == 0


def test_histograms_of_several_columns_keep_apart(spark):
    df = spark.createDataFrame([(0.0, 7, None), (10.0, 7, None), (None, None, None)], "a double, b int, c double")
    got = dist.histograms(df, {"a": (F.col("a"), 2), "b": (F.col("b"), 3), "c": (F.col("c"), 4)}).collect()
    assert sorted(map(tuple, got)) == [("a", 0, 0.0, 5.0, 1), ("a", 1, 5.0, 10.0, 1), ("b", 0, 7.0, 7.0, 2)]


def test_box_stats_quartiles_and_outliers(spark):
    f = fact_rows(spark, [{"sku": "s", "margin_pct": float(x)} for x in (1, 2, 3, 10)])
    r = dist.box_stats(f, "sku", "margin_pct").first()
    assert (r.q1, r.median, r.q3) == pytest.approx((1.75, 2.5, 4.75))
    assert (r.lower_whisker, r.upper_whisker, r.outliers, r.values) == (1.0, 3.0, 1, 4)


@pytest.mark.parametrize("k", [1, 2, 3, 7, 40, 41, 99, 150, 2000])
def test_approx_box_stats_pick_the_nearest_rank(spark, k):
    random.seed(k)
    values = [random.random() * 100 for _ in range(k)]
    f = fact_rows(spark, [{"sku": "s", "margin_pct": v} for v in values])
    r = dist.approx_box_stats(f, "sku", "margin_pct").first()
    ordered = sorted(values)
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        rank = ordered.index(q)
        assert abs(rank - p * (k - 1)) <= max(0.5, 0.01 * k), (p, rank)
    assert r.values == k
    lo, hi = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
    assert r.lower_whisker == min(v for v in values if v >= lo)
    assert r.outliers == sum(1 for v in values if v < lo or v > hi)


def test_ordered_positions_match_a_window_under_any_partitioning(spark):
    random.seed(3)
    rows = [(f"k{i:04d}", float(random.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, v double")
    order = [F.col("v").desc(), F.col("key").asc()]
    brute = {
        r.key: (r.pos, r.run)
        for r in df.select(
            "key",
            F.row_number().over(Window.orderBy(*order)).alias("pos"),
            F.sum("v").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        ).collect()
    }
    for parts in (1, 7):
        got = ordered_positions(df.repartition(parts), order, running_sum="v").collect()
        assert {r.key: (r.position, r.running_total) for r in got} == brute


def test_pareto_ends_at_one(spark, small_dir):
    from storeflow.plans import queries

    rows = queries.revenue_pareto(spark, small_dir).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1].cum_share == pytest.approx(1.0)


def test_top_categories_fallbacks(spark):
    catalog = spark.createDataFrame(
        [("p1", "p1", "toys", 1.0, 1.0), ("p2", "p2", " toys", 1.0, 1.0), ("p3", "p3", None, 1.0, 1.0)],
        CURATED_SCHEMAS["products"],
    )
    zero = fact_rows(spark, [
        {"order_id": "a", "category": "b", "net_line_revenue": 0.0},
        {"order_id": "a", "category": "b", "net_line_revenue": 0.0},
        {"order_id": "c", "category": "a", "net_line_revenue": 0.0},
    ])
    got = [(r.category, r.basis, r.value, r.rank) for r in products.top_categories(zero, catalog).orderBy("rank").collect()]
    assert got == [("b", "lines", 2.0, 1), ("a", "lines", 1.0, 2)]
    empty = zero.where("false")
    got = [(r.category, r.basis, r.value) for r in products.top_categories(empty, catalog).orderBy("rank").collect()]
    assert got == [("toys", "products", 2.0), ("unknown", "products", 1.0)]


def test_return_rate_by_rating_ignores_unknown_orders(spark):
    revs = spark.createDataFrame(
        [("r1", "o1", "p", 5, None, None), ("r2", "o2", "p", 5, None, None), ("r3", "zz", "p", 1, None, None)],
        CURATED_SCHEMAS["reviews"],
    )
    orders = spark.createDataFrame(
        [("o1", "u", None, None, "online", "canceled", 0.0, 0.0), ("o2", "u", None, None, "online", "delivered", 0.0, 0.0)],
        CURATED_SCHEMAS["orders"],
    )
    got = {r.rating: r.rate for r in reviews.return_rate_by_rating(revs, orders).collect()}
    assert got == {5: 0.5, 1: None}


def test_cpa_without_orders(spark):
    spend = spark.createDataFrame([("2018-01", "ads", 100.0), ("2018-01-15", "social", 40.0)], CURATED_SCHEMAS["marketing_spend"])
    f = fact_rows(spark, [{"order_id": "a", "month": "2018-01", "channel": "social"}])
    got = {r.channel: (r.month, r.orders, r.cpa) for r in marketing.cpa_by_channel(spend, f).collect()}
    assert got == {"ads": ("2018-01", 0, None), "social": ("2018-01", 1, 40.0)}


def test_sample_reviews_is_reproducible_and_without_replacement(spark, odd_dir):
    from collections import Counter

    from storeflow.plans import queries

    all_rows = Counter(tuple(r) for r in queries.etl_reviews(spark, odd_dir).collect())
    first = [tuple(r) for r in queries.sample_reviews(spark, odd_dir, n=40, seed=5).collect()]
    again = [tuple(r) for r in queries.sample_reviews(spark, odd_dir, n=40, seed=5).collect()]
    other = [tuple(r) for r in queries.sample_reviews(spark, odd_dir, n=40, seed=6).collect()]
    assert len(first) == 40 and Counter(first) == Counter(again) and Counter(first) != Counter(other)
    assert not (Counter(first) - all_rows)
    assert queries.sample_reviews(spark, odd_dir, n=10**7).count() == sum(all_rows.values())


def test_approx_product_prices_within_tolerance(spark, odd_dir):
    from storeflow.plans import queries

    exact = {r.product_id: r for r in queries.etl_products(spark, odd_dir).collect()}
    lines = {}
    for r in spark.read.parquet(f"{odd_dir}/order_lines.parquet").collect():
        if r.price is not None:
            lines.setdefault(r.product_id, []).append(r.price)
    for r in queries.approx_product_prices(spark, odd_dir).collect():
        assert (r.unit_price is None) == (exact[r.product_id].unit_price is None)
        if r.unit_price is not None:
            prices = sorted(lines[r.product_id])
            k = len(prices)
            ranks = [i for i, p in enumerate(prices) if p == r.unit_price]
            assert ranks and min(abs(i - 0.5 * (k - 1)) for i in ranks) <= 0.01 * k + 0.5


def test_header_labels(spark):
    from storeflow.functions import count_label, money_label, percent_label

    df = spark.createDataFrame([(1234567.5, -1234.4, 0.123449, 1234567)], "a double, b double, c double, n bigint")
    r = df.select(
        money_label(F.col("a")).alias("a"), money_label(F.col("b")).alias("b"),
        percent_label(F.col("c")).alias("c"), count_label(F.col("n")).alias("n"),
    ).first()
    assert (r.a, r.b, r.c, r.n) == ("R$1,234,568", "R$-1,234", "12.34%", "1,234,567")


def test_percentiles_of_a_group_that_mostly_repeats_one_value(spark):
    from storeflow.operators.quantiles import exact_percentiles

    # made-up values: 70% of the large group are equal
    large = [5.0] * 7000 + [float(v) for v in range(3000)]
    rows = [("large", v) for v in large] + [("small", 1.0), ("small", 2.0), ("small", None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    got = {r.g: tuple(r)[1:] for r in exact_percentiles(df, "g", "v", (0.1, 0.75, 0.9), ("a", "b", "c")).collect()}

    def linear(values, p):
        values, place = sorted(values), p * (len(values) - 1)
        low = int(place)
        return values[low] + (values[min(low + 1, len(values) - 1)] - values[low]) * (place - low)

    assert set(got) == {"large", "small"}
    for name, values in (("large", large), ("small", [1.0, 2.0])):
        assert got[name][:3] == pytest.approx([linear(values, p) for p in (0.1, 0.75, 0.9)])
        assert got[name][3] == len(values)


def test_small_and_large_groups_get_the_same_boxes(spark, monkeypatch):
    rows = [(f"g{i % 7}", float((i * 37) % 101) / 4 * (1 if i % 10 else 50)) for i in range(400)] + [("one", -0.0), ("g1", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    found = []
    for limit in (10000, 57, 0):  # all groups are small, some are, none is
        monkeypatch.setattr(dist, "SMALL_GROUP", limit)
        found.append(sorted(map(tuple, dist.box_stats(df, "g", "x").collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 8


def test_marked_orders_are_counted_without_a_shuffle_of_their_ids(spark):
    lines = [("a", "u", 1.0), ("a", "u", 2.0), ("b", "u", 1.0), ("c", "v", None), (None, "v", 1.0)]
    f = spark.createDataFrame(lines, "order_id string, user_id string, net_line_revenue double")
    marked = mark_orders(f).localCheckpoint()
    found, plain = customer_value(marked), customer_value(f)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect())) == [("u", 4.0, 2), ("v", 1.0, 1)]
    assert "order_id" in plain._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    assert "keys=[user_id" in found._jdf.queryExecution().executedPlan().toString() and "distinct" not in found._jdf.queryExecution().optimizedPlan().toString()
