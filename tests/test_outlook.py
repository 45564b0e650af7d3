"""Forecasts and risks hold up on weeks and orders that they have not seen."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storeflow.plans import queries

from conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_as_good_as_a_long_mean(spark, folder):
    path = os.path.join(data_root(), folder)
    fact = queries.build_fact(spark, path).where("order_date is not null").select("category", F.date_trunc("week", "order_date").cast("date").alias("week"), "qty")
    sold = {(r["category"], r["week"]): r["qty"] for r in fact.groupBy("category", "week").agg(F.sum("qty").alias("qty")).collect()}
    rows = queries.demand_forecast(spark, path).collect()
    known = [r for r in rows if r["actual"] is not None]
    assert len(rows) == 2 * len(known) == 8 * len({c for c, _ in sold})
    first = min(r["week_start"] for r in known)
    weeks = sorted({w for _, w in sold if w < first})[-8:]
    assert all(r["actual"] == sold.get((r["category"], r["week_start"]), 0) and r["forecast"] >= 0 for r in known)
    missed = sum(abs(r["forecast"] - r["actual"]) for r in known)
    plain = sum(abs(sum(sold.get((r["category"], w), 0) for w in weeks) / 8 - r["actual"]) for r in known)
    assert missed <= 1.1 * plain


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_risk_ranks_late_orders_first(spark, folder):
    path = os.path.join(data_root(), folder)
    orders = queries.raw_tables(spark, path)["purchases"]
    came = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    promised = F.date_diff("order_estimated_delivery_date", "order_purchase_timestamp")
    risk = queries.late_delivery_risk(spark, path)
    assert risk.count() == orders.where("order_purchase_timestamp >= timestamp_ntz '2018-06-01'").count()
    rows = risk.join(orders, "order_id").where("order_delivered_customer_date is not null").select("late_risk", (-promised).alias("plain"), came.alias("late")).collect()
    late, punctual = ([r for r in rows if r["late"] is x] for x in (True, False))

    def share(measure: str) -> float:
        pairs = ((a[measure] > b[measure]) + 0.5 * (a[measure] == b[measure]) for a in late for b in punctual[:2000])
        return sum(pairs) / (len(late) * len(punctual[:2000]))

    assert share("late_risk") >= share("plain") - 0.02
    assert abs(sum(r["late_risk"] for r in rows) / len(rows) - len(late) / len(rows)) <= 0.05
