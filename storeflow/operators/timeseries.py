"""Time series over the filtered fact and the curated orders.

Daily and weekly series are zero-filled from the per-period sums alone: each
period looks at the next one that has data and adds the empty ones between
them, so the fact is read once. This and the running and rolling figures are
windows over the calendar, whose size is bounded by the number of days in the
data's span (a few thousand rows), not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import day_of, exact_mean_over, exact_sum, exact_sum_over, month_label, safe_div, sum_or_zero, week_ending_sunday
from storeflow.operators.grouping import count_orders
from storeflow.operators.kpis import is_return
from storeflow.operators.ordering import ordered_positions


def _dated(f: DataFrame) -> DataFrame:
    return f.where(F.col("order_date").isNotNull())


def _zero_filled(sums: DataFrame, key: str, days: int) -> DataFrame:
    """``sums`` (one row per ``key`` date, ``days`` apart or more) with the missing dates as 0."""
    following = F.lead(key).over(Window.orderBy(key))
    last_empty = F.coalesce(F.date_sub(following, days), F.col(key))
    filled = sums.withColumn("_end", last_empty).select(
        F.col(key).alias("_start"), "revenue", F.explode(F.sequence(key, "_end", F.expr(f"INTERVAL {days} DAYS"))).alias(key)
    )
    return filled.select(key, F.when(F.col(key) == F.col("_start"), F.col("revenue")).otherwise(F.lit(0.0)).alias("revenue"))


def weekly_revenue(f: DataFrame) -> DataFrame:
    """Revenue per Monday-to-Sunday week, labelled by its Sunday; empty weeks are 0."""
    weekly = _dated(f).groupBy(week_ending_sunday(F.col("order_date")).alias("week_end")).agg(
        sum_or_zero("net_line_revenue").alias("revenue")
    )
    return _zero_filled(weekly, "week_end", 7)


def daily_revenue(f: DataFrame) -> DataFrame:
    """Revenue per calendar day from the first to the last dated day, gaps as 0."""
    daily = _dated(f).groupBy(day_of(F.col("order_date")).alias("day")).agg(
        sum_or_zero("net_line_revenue").alias("revenue")
    )
    return _zero_filled(daily, "day", 1)


def cumulative_revenue(f: DataFrame) -> DataFrame:
    """Daily revenue with its running total."""
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_revenue(f).withColumn("cum_revenue", exact_sum_over("revenue", upto))


def rolling_revenue(f: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of zero-filled daily revenue.

    Only days with a full window are kept, so the first ``days - 1`` days
    have no row.
    """
    frame = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    rolled = daily_revenue(f).select(
        "day", exact_mean_over("revenue", frame).alias("mean_revenue"), F.count(F.lit(1)).over(frame).alias("_n")
    )
    return rolled.where(F.col("_n") == days).select("day", "mean_revenue")


def monthly_revenue_profit(f: DataFrame) -> DataFrame:
    """Revenue and profit per month present; no gap filling."""
    return (
        f.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(sum_or_zero("net_line_revenue").alias("revenue"), sum_or_zero("gross_profit").alias("profit"))
    )


def trailing_months_long(f: DataFrame, n: int = 12) -> DataFrame:
    """The last ``n`` months present, as ``(month, metric, value)`` rows."""
    last = monthly_revenue_profit(f).orderBy(F.col("month").desc()).limit(int(n))
    return last.select(
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value")),
                F.struct(F.lit("gross_profit").alias("metric"), F.col("profit").alias("value")),
            )
        ),
    )


def monthly_aov(f: DataFrame) -> DataFrame:
    """Average order value per month: revenue over distinct orders.

    Each order has one date, so this equals the mean of per-order revenue.
    """
    per_month = (
        f.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(sum_or_zero("net_line_revenue").alias("revenue"), count_orders(f).alias("orders"))
    )
    return per_month.select("month", safe_div(F.col("revenue"), F.col("orders").cast("double")).alias("aov"))


def orders_per_month(f: DataFrame) -> DataFrame:
    """Distinct orders per month."""
    return (
        f.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(count_orders(f).alias("orders"))
    )


def monthly_return_rate(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, cancelled or unavailable orders, and their ratio."""
    per_month = (
        _dated(orders)
        .groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(
            count_orders(orders).alias("orders"),
            count_orders(orders, is_return(F.col("status"))).alias("returned"),
        )
    )
    return per_month.select(
        "month", "orders", "returned", safe_div(F.col("returned"), F.col("orders").cast("double")).alias("rate")
    )


def revenue_pareto(f: DataFrame) -> DataFrame:
    """SKUs by descending revenue with rank and cumulative share of the total.

    The ranking and running sum are computed distributed (see
    :func:`storeflow.operators.ordering.ordered_positions`), since SKUs grow
    with the catalog. The total is a scalar aggregate of the SKU sums.
    """
    per_sku = (
        f.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(sum_or_zero("net_line_revenue").alias("revenue"))
    )
    ranked = ordered_positions(
        per_sku,
        [F.col("revenue").desc(), F.col("sku").asc()],
        running_sum="revenue",
        position_col="rank",
        running_col="cum_revenue",
    )
    total = ranked.agg(exact_sum("revenue")).first()[0]
    share = safe_div(F.col("cum_revenue"), F.lit(total).cast("double"))
    return ranked.select("sku", "revenue", F.col("rank").cast("bigint").alias("rank"), share.alias("cum_share"))
