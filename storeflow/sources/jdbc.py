"""Parallel reads of curated tables from the dashboard's relational database."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storeflow.sources.files import empty_table
from storeflow.sources.raw import bind_columns

log = logging.getLogger(__name__)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    db_schema: str = "public",
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Full scan of ``"<db_schema>"."<table>"``, retrying the bare name, else empty.

    With ``partition_column`` and bounds, Spark splits the scan into
    ``num_partitions`` range queries that run in parallel on the executors;
    without them the scan is one query. Columns are bound by name to
    ``schema``, and a table that cannot be read under either name gives an
    empty table with the schema.
    """
    options = dict(properties or {})
    if partition_column is not None:
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions or spark.sparkContext.defaultParallelism),
        )
    for name in (f'"{db_schema}"."{table}"', table):
        try:
            df = spark.read.format("jdbc").option("url", url).option("dbtable", name).options(**options).load()
            return bind_columns(df, schema, tolerant=True)
        except Exception as err:  # any driver or catalog error means "try the next name"
            log.warning("could not read %s from the database: %s", name, err)
    return empty_table(spark, schema)
