"""Orders that arrive in several versions, of which the latest counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.schemas import CURATED_SCHEMAS

#: What orders the versions of an order: later responses first, then higher ids, then later places in the body.
AGE = ("fetched_at", "response_id", "place")
ORDER_COLUMNS = CURATED_SCHEMAS["orders"].names


def latest_versions(records: DataFrame) -> DataFrame:
    """The latest record of each order, whole. Records without an ``order_id`` are left out.

    An order that is repeated very often is reduced in each task before the shuffle.
    """
    rest = [c for c in records.columns if c not in ("order_id", *AGE)]
    newest = F.max_by(F.struct(*rest), F.struct(*AGE)).alias("row")
    latest = records.where("order_id is not null").groupBy("order_id").agg(F.max(F.struct(*AGE)).alias("age"), newest)
    return latest.select("order_id", "age.*", "row.*").select(*records.columns)


def merge_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders`` with each row replaced by its order's latest version in ``changes``, and new orders added.

    Both have the columns of curated orders and those in :data:`AGE`, which are null in rows that came
    from no response; any response is newer than those. ``changes`` has one row per
    order. If it is small, the orders stay where they are: it is sent to them, and so are
    the ids that they have in common.
    """
    new = changes.select(F.col("order_id").alias("_id"), F.struct(*changes.columns).alias("_new"))
    both = orders.join(new, orders["order_id"] == F.col("_id"), "left")
    older = F.struct(*AGE) < F.struct(*(F.col(f"_new.{c}") for c in AGE))
    replaced = F.col("_new").isNotNull() & (F.col("response_id").isNull() | older)
    merged = both.select(*(F.when(replaced, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in orders.columns))
    common = orders.select("order_id").join(changes.select(F.col("order_id").alias("_id")), F.col("order_id") == F.col("_id")).select("_id")
    added = changes.join(common, changes["order_id"] == common["_id"], "left_anti")
    return merged.unionByName(added)
