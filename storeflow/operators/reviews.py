"""Review views: ratings, returns by rating, SKUs, volume and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions import month_label
from storeflow.operators.joins import heavy_hitters, left_join_split_hot
from storeflow.operators.kpis import is_return, order_economics
from storeflow.operators.ordering import top_n


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Review rows per non-null rating."""
    return (
        reviews.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def return_rate_by_rating(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per rating: the share of reviewed orders that were cancelled or unavailable.

    Reviews of unknown orders have no flag and stay out of the mean, but
    their rating still gets a row (with a null rate if it has no flagged
    review). Orders are reduced to ``(order_id, flag)`` before the join.
    """
    flags = orders.select("order_id", is_return(F.col("status")).cast("int").alias("flag"))
    flags = flags.select("order_id", F.coalesce(F.col("flag"), F.lit(0)).alias("flag"))
    rated = reviews.where(F.col("rating").isNotNull()).select("order_id", "rating")
    return rated.join(flags, "order_id", "left").groupBy("rating").agg(
        F.avg("flag").alias("rate")
    )


def reviews_with_sku(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each review with the SKU of its product (null when unknown); much-reviewed products are split over all tasks."""
    skus = products.select("product_id", "sku")
    hot = heavy_hitters(reviews, "product_id")
    return left_join_split_hot(reviews, skus, "product_id", hot, spread_by=["review_id", "order_id"])


def low_rated_skus(reviews: DataFrame, products: DataFrame, max_rating: int = 2, n: int = 20) -> DataFrame:
    """SKUs with the most reviews rated ``max_rating`` or lower, counted per product before the SKU lookup."""
    low = reviews.where(F.col("rating") <= max_rating).groupBy("product_id").agg(F.count(F.lit(1)).alias("_low"))
    counted = (
        low.join(products.select("product_id", "sku"), "product_id")
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.sum("_low").alias("low_reviews"))
    )
    ranked = top_n(counted, n, [F.col("low_reviews").desc(), F.col("sku").asc()])
    return ranked.select("sku", "low_reviews", F.col("rank").cast("int").alias("rank"))


def most_reviewed_products(reviews: DataFrame, n: int = 20) -> DataFrame:
    """Products with the most review rows."""
    counted = (
        reviews.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    ranked = top_n(counted, n, [F.col("reviews").desc(), F.col("product_id").asc()])
    return ranked.select("product_id", "reviews", F.col("rank").cast("int").alias("rank"))


def reviews_per_month(reviews: DataFrame) -> DataFrame:
    """Distinct review ids per month of review date."""
    return (
        reviews.where(F.col("review_date").isNotNull())
        .groupBy(month_label(F.col("review_date")).alias("month"))
        .agg(F.count_distinct("review_id").alias("reviews"))
    )


def sample_reviews(reviews: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """``min(n, N)`` reviews drawn without replacement, reproducibly for a seed.

    Each row gets a seeded 64-bit hash of its values and the ``n`` lowest
    hashes are kept (a distributed top-k; ties fall back to the values).
    Equal input rows are separate candidates, so a repeated row can be drawn
    as often as it occurs, and never more.
    """
    cols = reviews.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    order = [key.asc(), *[F.col(c).asc() for c in cols]]
    return reviews.orderBy(*order).limit(int(n))


def review_order_revenue(reviews: DataFrame, f: DataFrame, economics: DataFrame | None = None) -> DataFrame:
    """Each review with its order's filtered revenue (null when no line survived). ``economics`` is :func:`order_economics` of ``f`` if the caller has it."""
    per_order = (order_economics(f) if economics is None else economics).select("order_id", F.col("revenue").alias("order_revenue"))
    return reviews.join(per_order, "order_id", "left")
