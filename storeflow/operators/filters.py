"""Dashboard filters over the fact, and the date bounds and choices that seed them.

Filters apply after allocation, so each line keeps its share of the whole
order. Unset filters are left out of the plan entirely. The date filter
refers only to ``order_date``, a partition column of the allocation window,
so Catalyst pushes it below the window and into the purchases scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import exact_sum_over
from storeflow.operators.ordering import ordered_positions

# Default range of the date filter when no order has a date.
DEFAULT_MIN_DATE = dt.date(2000, 1, 1)
DEFAULT_MAX_DATE = dt.date(2100, 1, 1)

DIMENSION_FILTERS = (
    "channel",
    "warehouse_id",
    "warehouse_name",
    "warehouse_city",
    "warehouse_state",
    "category",
)


@dataclass(frozen=True)
class FactFilters:
    """The dashboard's filter settings; ``None`` (or 0 for bounds) switches one off.

    ``start``/``end`` given as dates cover whole days (``end`` includes its
    whole day); given as datetimes they are exact bounds. Patterns are
    case-insensitive regular expressions found anywhere in the value.
    """

    start: dt.date | dt.datetime | None = None
    end: dt.date | dt.datetime | None = None
    channel: str | None = None
    warehouse_id: str | None = None
    warehouse_name: str | None = None
    warehouse_city: str | None = None
    warehouse_state: str | None = None
    category: str | None = None
    sku_pattern: str | None = None
    product_pattern: str | None = None
    qty_lo: float = 0
    qty_hi: float = 0
    rev_lo: float = 0
    rev_hi: float = 0


def _lower_bound(value: dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.combine(value, dt.time.min)


def _naive(value: dt.datetime):
    """A ``timestamp_ntz`` literal of a wall-clock time.

    Built from text, because a Python datetime literal would be converted
    through the local time zone of the Python process.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def filter_date_range(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Lines whose ``order_date`` lies in the range; null dates never pass.

    A date ``end`` covers its whole day (strictly before the next midnight);
    a datetime ``end`` is an inclusive, exact bound.
    """
    out = fact
    if start is not None:
        out = out.where(F.col("order_date") >= _naive(_lower_bound(start)))
    if end is not None:
        if isinstance(end, dt.datetime):
            out = out.where(F.col("order_date") <= _naive(end))
        else:
            next_day = dt.datetime.combine(end + dt.timedelta(days=1), dt.time.min)
            out = out.where(F.col("order_date") < _naive(next_day))
    return out


def filter_dimensions(fact: DataFrame, **equals: str | None) -> DataFrame:
    """Exact, case-sensitive equality on each dimension given; nulls never match."""
    out = fact
    for name, value in equals.items():
        if name not in DIMENSION_FILTERS:
            raise ValueError(f"unknown dimension filter {name!r}")
        if value is not None:
            out = out.where(F.col(name) == F.lit(value))
    return out


def filter_text(fact: DataFrame, sku_pattern: str | None = None, product_pattern: str | None = None) -> DataFrame:
    """Case-insensitive regular-expression search in ``sku`` and ``product_id``."""
    out = fact
    if sku_pattern:
        out = out.where(F.col("sku").rlike("(?iu)" + sku_pattern))
    if product_pattern:
        out = out.where(F.col("product_id").rlike("(?iu)" + product_pattern))
    return out


def filter_quantity(fact: DataFrame, lo: float = 0, hi: float = 0) -> DataFrame:
    """Inclusive bounds on line quantity; a bound of 0 or less is off."""
    out = fact
    if lo and lo > 0:
        out = out.where(F.col("qty") >= F.lit(float(lo)))
    if hi and hi > 0:
        out = out.where(F.col("qty") <= F.lit(float(hi)))
    return out


def filter_order_revenue(fact: DataFrame, lo: float = 0, hi: float = 0) -> DataFrame:
    """Lines of orders whose remaining revenue lies in the inclusive range.

    The order's revenue is the sum of ``net_line_revenue`` over the lines
    that survived the earlier filters. A window over ``order_id`` computes it
    without a second join; the fact is already partitioned by that key.
    """
    lo_on = bool(lo) and lo > 0
    hi_on = bool(hi) and hi > 0
    if not (lo_on or hi_on):
        return fact
    order_revenue = F.coalesce(exact_sum_over("net_line_revenue", Window.partitionBy("order_id")), F.lit(0.0))
    out = fact.withColumn("_order_revenue", order_revenue)
    if lo_on:
        out = out.where(F.col("_order_revenue") >= F.lit(float(lo)))
    if hi_on:
        out = out.where(F.col("_order_revenue") <= F.lit(float(hi)))
    return out.drop("_order_revenue")


def filter_fact(fact: DataFrame, filters: FactFilters | None = None) -> DataFrame:
    """Apply every filter that is set, in the dashboard's order."""
    if filters is None:
        return fact
    out = filter_date_range(fact, filters.start, filters.end)
    out = filter_dimensions(out, **{name: getattr(filters, name) for name in DIMENSION_FILTERS})
    out = filter_text(out, filters.sku_pattern, filters.product_pattern)
    out = filter_quantity(out, filters.qty_lo, filters.qty_hi)
    return filter_order_revenue(out, filters.rev_lo, filters.rev_hi)


def filter_rating(reviews: DataFrame, lo: int = 0, hi: int = 5) -> DataFrame:
    """Reviews whose rating lies in the inclusive range; null ratings are dropped."""
    return reviews.where(F.col("rating").between(lo, hi))


def order_date_bounds(orders: DataFrame) -> DataFrame:
    """One row: the earliest and latest order date, with fixed defaults when none."""
    return orders.agg(
        F.coalesce(F.to_date(F.min("order_date")), F.lit(DEFAULT_MIN_DATE)).alias("min_date"),
        F.coalesce(F.to_date(F.max("order_date")), F.lit(DEFAULT_MAX_DATE)).alias("max_date"),
    )


def filter_options(orders: DataFrame, warehouses: DataFrame, fact: DataFrame) -> DataFrame:
    """The sorted choices of each dimension filter: ``(dimension, value, rank)``.

    Channels come from orders, warehouse ids, names, cities and states from
    the warehouse table (falling back to the orders' warehouse ids when that
    table is empty; a one-row probe decides), and categories from the fact
    after cleaning. ``rank``
    is the 1-based position in code-point order within the dimension.
    """
    def values(df: DataFrame, column: str, dimension: str) -> DataFrame:
        return df.select(F.lit(dimension).alias("dimension"), F.col(column).cast("string").alias("value"))

    parts = [values(orders, "channel", "channel"), values(fact, "category", "category")]
    if warehouses.isEmpty():
        parts += [
            values(orders, "warehouse_id", "warehouse_id"),
            values(orders, "warehouse_id", "warehouse_name"),
        ]
    else:
        parts += [
            values(warehouses, "warehouse_id", "warehouse_id"),
            values(warehouses, "name", "warehouse_name"),
            values(warehouses, "city", "warehouse_city"),
            values(warehouses, "state", "warehouse_state"),
        ]
    options = parts[0]
    for part in parts[1:]:
        options = options.unionByName(part)
    distinct = options.where(F.col("value").isNotNull()).distinct()
    ranked = ordered_positions(distinct, [F.col("value").asc()], partition_by=["dimension"])
    return ranked.select("dimension", "value", F.col("position").cast("int").alias("rank"))
