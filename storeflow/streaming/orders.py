"""Keep the curated orders table current from landed API responses.

A run reads the responses that have landed since the last one as a stream.
Every batch leaves the latest version of its orders in a change log under
its number, so a batch that is repeated after a stop replaces itself. Then
the changes that the orders table doesn't have yet are merged into it, and
the result is published as a new version of the table. The table keeps how
new each row is. A response that arrives late or again therefore changes nothing that is newer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators.versions import AGE, ORDER_COLUMNS, latest_versions, merge_orders
from storeflow.schemas import RESPONSES_SCHEMA
from storeflow.sources.payloads import decode_versions
from storeflow.sources.versions import versions, write_version


def landed_versions(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """The order records of the responses under ``landing_dir`` as a stream, ``max_files`` files a batch."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return decode_versions(reader.parquet(landing_dir))


def sync_orders(spark: SparkSession, landing_dir: str, orders: DataFrame, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Merge what has landed into the orders table in ``out_dir`` and return the table.

    ``orders`` are the curated orders that the table starts with; they are read in the first run only.
    Returns their columns and ``response_id``, the response that a row came from, or null.
    """
    changes_dir, table_dir = f"{out_dir}/changes", f"{out_dir}/orders"

    def keep(batch: DataFrame, number: int) -> None:
        write_version(latest_versions(batch), changes_dir, number)

    stream = landed_versions(spark, landing_dir, max_files).writeStream.foreachBatch(keep)
    stream.option("checkpointLocation", f"{out_dir}/stream").trigger(availableNow=True).start().awaitTermination()
    return merge_changes(spark, orders, changes_dir, table_dir).select(*ORDER_COLUMNS, "response_id")


def merge_changes(spark: SparkSession, orders: DataFrame, changes_dir: str, table_dir: str) -> DataFrame:
    """Bring the table up to date with the change log. A version's number is one more than the last batch that it has."""
    tables, changes = versions(spark, table_dir), versions(spark, changes_dir)
    done = max(tables, default=-1)
    if tables:
        table = spark.read.parquet(tables[done])
    else:
        blank = {"fetched_at": "timestamp_ntz", "response_id": "long", "place": "int"}
        table = orders.select(*ORDER_COLUMNS, *(F.lit(None).cast(blank[c]).alias(c) for c in AGE))
    new = [spark.read.parquet(path) for number, path in changes.items() if number >= done]
    if tables and not new:
        return table
    if new:
        table = merge_orders(table, latest_versions(reduce(DataFrame.unionByName, new)))
    return write_version(table, table_dir, max(changes, default=-1) + 1)
