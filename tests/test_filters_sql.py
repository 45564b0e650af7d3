"""Dashboard filters against their SQL restatement on the dirty tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from storeflow.operators.filters import FactFilters
from storeflow.plans import queries
from storeflow.plans.queries_sql import filtered_fact_sql
from storeflow.testing import compare_with_sql, duckdb_over_folder

from conftest import data_root

CASES = [
    (FactFilters(start=dt.date(2017, 6, 1), end=dt.date(2017, 12, 31)), dict(start="2017-06-01", end_exclusive="2018-01-01")),
    (FactFilters(end=dt.datetime(2017, 3, 1, 12, 0)), None),
    (FactFilters(category="unknown"), dict(category="unknown")),
    (FactFilters(warehouse_state="QI", qty_lo=1, qty_hi=1), dict(warehouse_state="QI", qty_lo=1, qty_hi=1)),
    (FactFilters(sku_pattern="^A", product_pattern="b"), dict(sku_pattern="^A", product_pattern="b")),
    (FactFilters(rev_lo=100, rev_hi=400), dict(rev_lo=100, rev_hi=400)),
    (FactFilters(category="unknown", rev_lo=50), dict(category="unknown", rev_lo=50)),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_filtered_fact_matches_sql(spark, case):
    filters, sql_args = CASES[case]
    folder = os.path.join(data_root(), "odd")
    got = queries.filtered_fact(spark, folder, filters)
    if sql_args is None:
        assert got.where("order_date > timestamp_ntz'2017-03-01 12:00:00'").count() == 0
        assert got.count() > 0
        return
    assert got.count() > 0
    problems = compare_with_sql(got, duckdb_over_folder(folder), filtered_fact_sql(**sql_args))
    assert not problems, "\n".join(problems)
