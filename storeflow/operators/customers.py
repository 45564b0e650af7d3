"""Buyer views: value, order span, top buyers, locations and new users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions import month_label, sum_or_zero
from storeflow.operators.grouping import count_orders, two_groupings
from storeflow.operators.ordering import top_n, top_n_per_level


def _row_order() -> Column:
    """Orders users rows by ``(created_at, city, state)``; the null flags put nulls after every value."""
    return F.struct(
        F.col("created_at").isNull().alias("a"), F.col("created_at").alias("created_at"),
        F.col("city").isNull().alias("b"), F.col("city").alias("city"),
        F.col("state").isNull().alias("c"), F.col("state").alias("state"),
    )


def one_user_row(users: DataFrame) -> DataFrame:
    """One users row per person: the lowest ``(created_at, city, state)``, nulls last.

    A person with several customer ids has several curated rows; lookups by
    person use this one so that they never multiply rows.
    """
    first = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(_row_order()).alias("k"))
    return first.select(
        "user_id",
        F.col("k.created_at").alias("created_at"),
        F.col("k.city").alias("city"),
        F.col("k.state").alias("state"),
    )


def customer_value(f: DataFrame) -> DataFrame:
    """Per buyer: filtered revenue and distinct orders."""
    return (
        f.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(sum_or_zero("net_line_revenue").alias("revenue"), count_orders(f).alias("orders"))
    )


def customer_order_span(f: DataFrame, key: str = "user_id") -> DataFrame:
    """Whole days between a group's first and last order date (0 for one day).

    Null when the group has no dated row. Only complete 24-hour periods count.
    """
    spans = (
        f.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("group_value"))
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    return spans.select(
        "group_value",
        # Subtracting naive times doesn't depend on the session's time zone.
        F.extract(F.lit("DAY"), F.col("last") - F.col("first")).cast("bigint").alias("span_days"),
    )


def top_customers(f: DataFrame, users: DataFrame, n: int = 20, values: DataFrame | None = None) -> DataFrame:
    """Top buyers by revenue with their order count and city. ``values`` is :func:`customer_value` of ``f`` if the caller has it.

    The city lookup happens after the limit, so only the kept buyers' users
    rows are compared. Each buyer gets the city of :func:`one_user_row`.
    """
    top = top_n(customer_value(f) if values is None else values, n, [F.col("revenue").desc(), F.col("user_id").asc()])
    rows = top.join(users.select("user_id", _row_order().alias("_row")), "user_id", "left")
    located = rows.groupBy(*top.columns).agg(F.min("_row").getField("city").alias("city"))
    return located.select("user_id", "revenue", "orders", "city", "rank")


def top_user_locations(users: DataFrame, n: int = 20) -> DataFrame:
    """Cities and states with the most users rows (each row counted)."""
    places = two_groupings(users, "city", "state", F.count(F.lit(1)).alias("users")).select(
        F.col("dim").alias("level"), F.col("value").alias("place"), "users"
    )
    ranked = top_n_per_level(places, n, [F.col("users").desc(), F.col("place").asc()])
    return ranked.select("level", "place", "users", F.col("rank").cast("int").alias("rank"))


def new_users_per_month(users: DataFrame) -> DataFrame:
    """Distinct users per month of their first purchase."""
    return (
        users.where(F.col("created_at").isNotNull())
        .groupBy(month_label(F.col("created_at")).alias("month"))
        .agg(F.count_distinct("user_id").alias("new_users"))
    )
