"""How many people buy in a period, and how long they take to buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import month_label

#: A summary has 2 to the power of this many cells. Its estimates are off by about 0.6 %, and by next to nothing for a few hundred buyers.
SKETCH_SIZE = 15


def _dated(orders: DataFrame) -> DataFrame:
    """Buyer and day of the orders that have both."""
    return orders.where("user_id is not null and order_date is not null").select("user_id", F.to_date("order_date").alias("day"))


def daily_buyers(orders: DataFrame) -> DataFrame:
    """A small summary of each ``day``'s buyers. Summaries of any days can be combined without counting anyone twice."""
    return _dated(orders).groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("buyers"))


def buyers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """About how many people bought from ``first`` to ``last``, both included: one row, ``buyers``."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("long").alias("buyers"))


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """About how many people bought from each month to the same or a later one, for all months with buyers."""
    months = summaries.groupBy(month_label(F.col("day")).alias("month")).agg(F.hll_union_agg("buyers").alias("buyers"))
    # The windows hold a row per month, or per pair of months.
    earlier = F.collect_list("month").over(Window.orderBy("month"))
    periods = months.withColumn("earlier", earlier).withColumn("first_month", F.explode("earlier"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far)).alias("buyers")
    return periods.select("first_month", F.col("month").alias("last_month"), buyers)


def time_to_second_order(orders: DataFrame) -> DataFrame:
    """The share of buyers who haven't ordered again, by days since their first order (Kaplan-Meier estimate).

    Buyers with one order are still waiting: they count until the latest order
    date of all and say nothing about the time after. One row per number of ``days``
    after which anyone reordered.
    """
    visits = _dated(orders).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("user_id").orderBy("day")  # a row per day at most
    last = F.max("day").over(Window.partitionBy("user_id")).alias("last")
    visits = visits.select("day", "n", F.row_number().over(by_day).alias("at"), F.lead("day").over(by_day).alias("next"), last)
    first = visits.where("at = 1").withColumn("again", F.when(F.col("n") > 1, F.col("day")).otherwise(F.col("next")))
    # A row per day of the calendar and wait at most, so the unpartitioned windows are small.
    groups = first.groupBy("day", F.date_diff("again", "day").alias("wait")).agg(F.count(F.lit(1)).alias("buyers"), F.max("last").alias("last"))
    groups = groups.withColumn("end", F.max("last").over(Window.partitionBy()))
    waits = groups.groupBy(F.coalesce("wait", F.date_diff("end", "day")).alias("days")).agg(
        F.sum(F.when(F.col("wait").isNotNull(), F.col("buyers")).otherwise(0)).alias("reordered"), F.sum("buyers").alias("buyers")
    )
    longer = Window.orderBy(F.desc("days"))
    risk = waits.withColumn("at_risk", F.sum("buyers").over(longer)).where("reordered > 0")
    left = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return risk.select(F.col("days").cast("int").alias("days"), "reordered", "at_risk", left.alias("not_reordered"))
