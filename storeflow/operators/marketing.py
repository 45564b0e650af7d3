"""Marketing views: spend by month and channel, and cost per acquired order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions import safe_div, sum_or_zero
from storeflow.operators.grouping import count_orders


def normalise_month(month: Column) -> Column:
    """``yyyy-MM`` of text holding a year-month or a date; unreadable text is null."""
    parsed = F.coalesce(
        F.try_to_date(month, "yyyy-MM-dd"),
        F.try_to_date(month, "yyyy-MM"),
    )
    return F.date_format(parsed, "yyyy-MM")


def marketing_spend_monthly(spend: DataFrame) -> DataFrame:
    """Spend rows with the month normalised to ``yyyy-MM``; no aggregation."""
    return spend.select(normalise_month(F.col("month")).alias("month"), "channel", "spend")


def spend_by_channel(spend: DataFrame) -> DataFrame:
    """Total spend per non-null channel."""
    return spend.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        sum_or_zero("spend").alias("spend")
    )


def monthly_spend(spend: DataFrame) -> DataFrame:
    """Total spend per normalised month across channels."""
    monthly = marketing_spend_monthly(spend)
    return monthly.where(F.col("month").isNotNull()).groupBy("month").agg(
        sum_or_zero("spend").alias("spend")
    )


def cpa_by_channel(spend: DataFrame, f: DataFrame) -> DataFrame:
    """Spend per (month, channel) over the filtered orders of that month and channel.

    Spend rows are kept one for one; a row without orders gets 0 orders and
    a null cost per order.
    """
    orders = (
        f.where(F.col("month").isNotNull() & F.col("channel").isNotNull())
        .groupBy("month", "channel")
        .agg(count_orders(f).alias("orders"))
    )
    monthly = marketing_spend_monthly(spend)
    joined = monthly.join(orders, ["month", "channel"], "left")
    count = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return joined.select(
        "month",
        "channel",
        "spend",
        count.alias("orders"),
        safe_div(F.col("spend"), count.cast("double")).alias("cpa"),
    )
