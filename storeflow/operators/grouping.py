"""Several groupings of one input in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import as_exact


#: True in one row of each order, in tables that :func:`mark_orders` returned.
ORDER_MARK = "first_of_order"


def mark_orders(rows: DataFrame) -> DataFrame:
    """``rows`` with one of each order marked, for :func:`count_orders`. No shuffle if they are partitioned by order already, as the fact is."""
    place = F.row_number().over(Window.partitionBy("order_id").orderBy(F.lit(0)))
    return rows.withColumn(ORDER_MARK, F.col("order_id").isNotNull() & (place == 1))


def count_orders(rows: DataFrame, condition: Column | None = None) -> Column:
    """The number of distinct orders in a group, or of those that meet ``condition``.

    In a table with marks, it counts these, and no order id is shuffled. The groups and the condition
    must depend on the order alone, such as its buyer, warehouse or month, and order ids must not repeat among the orders.
    """
    if ORDER_MARK in rows.columns:
        return F.count_if(F.col(ORDER_MARK) if condition is None else F.col(ORDER_MARK) & condition)
    return F.count_distinct("order_id" if condition is None else F.when(condition, F.col("order_id")))


def line_sums(f: DataFrame, keys: Sequence[str | Column], measures: Sequence[str]) -> DataFrame:
    """The lines of ``f`` added up by ``keys``, under the names that they have in ``f``.

    What only adds up these measures by some of the keys gives the same result over the sums as over the lines,
    as they are exact decimals. It may not count lines, average them or look at single ones.
    """
    return f.groupBy(*keys).agg(*(F.sum(as_exact(m)).cast("decimal(38,18)").alias(m) for m in measures))


def two_groupings(f: DataFrame, first: str, second: str, *aggs) -> DataFrame:
    """``aggs`` per value of ``first`` and per value of ``second`` in one pass over ``f``.

    Grouping sets aggregate both groupings from a single scan of the input,
    so an expensive input (the fact) is computed once. Rows are tagged with
    ``dim`` (the column name) and ``value``; null keys are left out.
    """
    grouped = f.groupingSets([[first], [second]], first, second).agg(F.grouping_id().alias("_set"), *aggs)
    by_first = F.col("_set") == F.lit(1)
    tagged = grouped.select(
        F.when(by_first, F.lit(first)).otherwise(F.lit(second)).alias("dim"),
        F.when(by_first, F.col(first)).otherwise(F.col(second)).cast("string").alias("value"),
        *[c for c in grouped.columns if c not in (first, second, "_set")],
    )
    return tagged.where(F.col("value").isNotNull())
