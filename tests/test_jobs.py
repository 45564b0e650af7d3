"""The ETL and report jobs end to end on the small sample."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storeflow.operators.filters import FactFilters
from storeflow.plans import report
from storeflow.plans.etl_job import run_etl
from storeflow.sources.catalog import load_catalog
from storeflow.sources.files import current_set, write_curated
from storeflow.testing import normalised_rows


def test_catalog_reads_back_csv_and_parquet_alike(spark, small_dir, scratch):
    run_etl(spark, small_dir, os.path.join(scratch, "pq"))
    run_etl(spark, small_dir, os.path.join(scratch, "csv"), fmt="csv")
    pq = load_catalog(spark, os.path.join(scratch, "pq"))
    csv = load_catalog(spark, os.path.join(scratch, "csv"), fmt="csv")
    for name in pq:
        assert [(f.name, f.dataType) for f in pq[name].schema] == [(f.name, f.dataType) for f in csv[name].schema]
        assert normalised_rows(pq[name].collect()) == normalised_rows(csv[name].collect()), name


def test_a_stopped_run_leaves_the_earlier_set_in_use(spark, scratch):
    # made-up tables: the second run writes one table and fails at the next
    first = {"users": spark.range(3), "orders": spark.range(4)}
    before = write_curated(spark, first, scratch)
    failing = spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_curated(spark, {"users": spark.range(9), "orders": failing}, scratch)
    assert current_set(spark, scratch) == before
    assert [spark.read.parquet(f"{before}/{name}").count() for name in first] == [3, 4]
    after = write_curated(spark, {"users": spark.range(9), "orders": spark.range(8)}, scratch)
    assert current_set(spark, scratch) == after != before
