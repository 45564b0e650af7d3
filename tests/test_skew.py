"""Hot keys: one seller and one product holding a large share of all lines.

The tables are a copy of the small sample in which, made up for this test,
about 40% of order lines are moved to one seller and 30% to one product.
Joins are forced to sort-merge with adaptive skew splitting on, so the
skew handling actually runs; results must not change.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from storeflow.plans import queries
from storeflow.plans.queries_sql import SQL_BY_QUERY
from storeflow.schemas import RAW_SCHEMAS
from storeflow.sources.raw import read_raw_tables, read_responses
from storeflow.testing import compare_with_sql, duckdb_over_folder

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path_factory.mktemp("skewed"))
    raw = read_raw_tables(spark, src)
    hot_seller = raw["sellers"].agg(F.min("seller_id")).first()[0]
    hot_product = raw["products"].agg(F.min("product_id")).first()[0]
    bucket = F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(10))
    lines = raw["order_lines"].withColumns(
        {
            "seller_id": F.when(bucket < 4, F.lit(hot_seller)).otherwise(F.col("seller_id")),
            "product_id": F.when(bucket >= 7, F.lit(hot_product)).otherwise(F.col("product_id")),
        }
    )
    for name in RAW_SCHEMAS:
        table = lines if name == "order_lines" else raw[name]
        table.repartition(4).write.parquet(os.path.join(out, f"{name}.parquet"))
    read_responses(spark, src).write.parquet(os.path.join(out, "responses.parquet"))
    return out


@pytest.fixture()
def skew_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize(
    "name", ["build_fact", "etl_products", "warehouse_scorecard", "product_profitability", "reviews_with_sku", "top_warehouses"]
)
def test_hot_keys_do_not_change_results(spark, skewed_dir, skew_settings, name):
    con = duckdb_over_folder(skewed_dir)
    problems = compare_with_sql(getattr(queries, name)(spark, skewed_dir), con, SQL_BY_QUERY[name])
    assert not problems, "\n".join(problems)


def _quantile(sorted_values, p):
    pos = p * (len(sorted_values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return sorted_values[lo] + (sorted_values[hi] - sorted_values[lo]) * (pos - lo)


def test_box_stats_of_a_hot_warehouse(spark, skewed_dir, skew_settings):
    fact = queries.build_fact(spark, skewed_dir)
    groups: dict[str, list[float]] = {}
    for r in fact.select("warehouse_name", "net_line_revenue").collect():
        if r.warehouse_name is not None and r.net_line_revenue is not None:
            groups.setdefault(r.warehouse_name, []).append(r.net_line_revenue)
    got = {r.group_value: r for r in queries.box_stats(spark, skewed_dir, "warehouse_name", "net_line_revenue").collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        v = sorted(values)
        q1, q3 = _quantile(v, 0.25), _quantile(v, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[name]
        assert r.q1 == pytest.approx(q1) and r.q3 == pytest.approx(q3) and r.median == pytest.approx(_quantile(v, 0.5))
        assert r.lower_whisker == min(x for x in v if x >= lo) and r.upper_whisker == max(x for x in v if x <= hi)
        assert r.outliers == sum(1 for x in v if x < lo or x > hi) and r.values == len(v)
