"""Daily order figures that stay right while orders are repeated and corrected.

Every batch leaves the orders that it changed in a log: the newer version of
each, with the one that it replaces. The new versions are added to the figures
and the old ones taken away, and the result is published under the batch's number. There is no time
limit, so no order is too late, and a batch that is repeated after a stop starts from the same log and figures again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions import as_exact, round2
from storeflow.operators.etl import RETURN_STATUSES
from storeflow.operators.versions import AGE, latest_versions
from storeflow.session import shared_dir
from storeflow.sources.versions import versions, write_version
from storeflow.streaming.orders import landed_versions

#: What the figures need of an order's version.
COUNTED = ("day", "channel", "returned", "shipping_cost", "discount_amount")
FIGURES = ("orders", "returned", "shipping_cost", "discount_amount")


def newer_versions(latest: DataFrame, known: DataFrame | None) -> DataFrame:
    """The rows of ``latest`` that are newer than their order's latest version in ``known``, with that one as ``old``, or null.

    ``latest`` has one row per order and is materialised. Of ``known``, only the versions of these orders are compared.
    """
    if known is None:
        return latest.withColumn("old", F.lit(None).cast(latest.schema))
    met = latest_versions(known.join(latest.select("order_id"), "order_id", "left_semi").select(*latest.columns))
    old = met.select(F.col("order_id").alias("_id"), F.struct(*latest.columns).alias("old"))
    newer = F.col("old").isNull() | (F.struct(*AGE) > F.struct(*(F.col(f"old.{c}") for c in AGE)))
    return latest.join(old, latest["order_id"] == old["_id"], "left").where(newer).drop("_id")


def replacements(changed: DataFrame) -> DataFrame:
    """Each new version with ``sign`` 1, and the one that it replaces with -1."""
    old = changed.where("old is not null").select("old.*")
    return changed.select(F.lit(1).alias("sign"), *COUNTED).unionByName(old.select(F.lit(-1).alias("sign"), *COUNTED))


def changed_figures(signed_versions: DataFrame) -> DataFrame:
    """What signed versions change in the figures, by day and channel. Orders without a date don't count."""

    def signed(amount: Column) -> Column:
        return F.sum(as_exact(F.coalesce(amount, F.lit(0.0))) * F.col("sign")).cast("decimal(38,18)")

    return signed_versions.where("day is not null").groupBy("day", "channel").agg(
        F.sum("sign").cast("long").alias("orders"),
        F.sum(F.when(F.col("returned"), F.col("sign")).otherwise(0)).cast("long").alias("returned"),
        signed(F.col("shipping_cost")).alias("shipping_cost"),
        signed(F.col("discount_amount")).alias("discount_amount"),
    )


def update_figures(spark: SparkSession, landing_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Count what has landed since the last run into the figures in ``out_dir`` and return them.

    One row per ``day`` and ``channel`` (null is one, too) with ``orders``, ``returned`` and the
    sums ``shipping_cost`` and ``discount_amount`` in cents.
    """
    shared_dir(spark)
    records = landed_versions(spark, landing_dir, max_files).where("order_id is not null")
    returned = F.coalesce(F.col("status").isin(*RETURN_STATUSES), F.lit(False)).alias("returned")
    records = records.select("order_id", *AGE, F.to_date("order_date").alias("day"), "channel", returned, "shipping_cost", "discount_amount")
    log_dir, figures_dir = f"{out_dir}/changes", f"{out_dir}/figures"

    def add(batch: DataFrame, number: int) -> None:
        logged = [path for n, path in versions(spark, log_dir).items() if n < number]
        known = spark.read.parquet(*logged) if logged else None
        changed = write_version(newer_versions(latest_versions(batch).checkpoint(), known), log_dir, number)
        figures = changed_figures(replacements(changed))
        before = [path for n, path in versions(spark, figures_dir).items() if n < number]
        if before:
            sums = [F.sum(c).cast(figures.schema[c].dataType).alias(c) for c in FIGURES]
            figures = figures.unionByName(spark.read.parquet(before[-1])).groupBy("day", "channel").agg(*sums)
        write_version(figures.where("orders > 0"), figures_dir, number)

    stream = records.writeStream.foreachBatch(add)
    stream.option("checkpointLocation", f"{out_dir}/stream").trigger(availableNow=True).start().awaitTermination()
    written = versions(spark, figures_dir)
    if not written:
        return spark.createDataFrame([], "day date, channel string, orders long, returned long, shipping_cost double, discount_amount double")
    return spark.read.parquet(written[max(written)]).select(
        "day", "channel", "orders", "returned", *(round2(F.col(c).cast("double")).alias(c) for c in ("shipping_cost", "discount_amount"))
    )
