"""A left join to a dimension that stays balanced when a few keys are hot.

One product or seller can hold a large share of all order lines. In a
shuffle join every row of a key goes to the same task, so that task would
do a large share of all the work. Adaptive execution can split such a
partition only when both join inputs are fresh shuffles and nothing after
the join needs the key's partitioning, which a dimension built by another
join does not satisfy.

So the split is done explicitly:

1. The ``limit`` most frequent keys of the fact side are found with a
   partial count and a distributed top-k.
2. The dimension rows of those keys (at most ``limit`` rows, as the
   dimension has one row per key) are broadcast and joined without a
   shuffle.
3. All other rows go through a shuffle join. Rows of hot keys, and rows
   without a key, get a join key that matches nothing and is spread
   evenly (a hash of the row), so no partition collects them.

The result equals ``left.join(right, key, "left")`` for a dimension with
one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Least number of keys handled by broadcast; larger clusters split off one per shuffle partition.
HOT_KEY_LIMIT = 256
SPREAD_SEED = 29
# Prefix of the join key given to hot or missing keys; real keys never start with it.
SPREAD_PREFIX = "\u0000spread:"


def hot_key_limit(spark: SparkSession) -> int:
    """How many keys to split off by default: as many as shuffle partitions, and at least 256."""
    return max(HOT_KEY_LIMIT, int(spark.conf.get("spark.sql.shuffle.partitions")))


def heavy_hitters(df: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """The ``limit`` most frequent non-null values of ``key`` (ties by key).

    By default there are as many as shuffle partitions, and at least 256. A key
    that is left out then holds less than an average partition's rows.
    """
    if limit is None:
        limit = hot_key_limit(df.sparkSession)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.orderBy(F.col("_rows").desc(), F.col(key).asc()).limit(limit).select(key)


def left_join_split_hot(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_keys: DataFrame,
    spread: int = 1 << 20,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """``left`` left-joined to dimension ``right`` (one row per ``key``), hot keys split off.

    ``hot_keys`` holds at most a bounded number of ``key`` values (see
    :func:`heavy_hitters`); it and their dimension rows are broadcast.
    ``spread_by`` names the columns whose hash deals out the hot rows (default:
    all of them); naming a few lets Spark drop the others before the join.
    """
    values = [c for c in right.columns if c != key]
    hot = hot_keys.select(F.col(key).alias("_hot_key")).withColumn("_is_hot", F.lit(True))
    right_hot = right.join(F.broadcast(hot), F.col(key) == F.col("_hot_key")).select(
        F.col(key).alias("_hot_match"), *[F.col(c).alias(f"_hot_{c}") for c in values]
    )
    right_cold = right.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left_anti").select(
        F.col(key).cast("string").alias("_join_key"), *[F.col(c).alias(f"_cold_{c}") for c in values]
    )
    marked = left.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").drop("_hot_key")
    with_hot = marked.join(F.broadcast(right_hot), F.col(key) == F.col("_hot_match"), "left").drop("_hot_match")
    # A hash of the row, not a random number: the key stays deterministic, so
    # Catalyst still pushes filters (such as the date range) through this
    # step down to the scans, and a retried task recomputes the same keys.
    row_hash = F.xxhash64(F.lit(SPREAD_SEED), *[F.col(c) for c in spread_by or left.columns])
    spread_key = F.concat(F.lit(SPREAD_PREFIX), F.pmod(row_hash, F.lit(spread)).cast("string"))
    keyed = with_hot.withColumn(
        "_join_key",
        F.when(F.col("_is_hot").isNotNull() | F.col(key).isNull(), spread_key).otherwise(F.col(key).cast("string")),
    )
    joined = keyed.join(right_cold, "_join_key", "left")
    return joined.select(
        *left.columns,
        *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in values],
    )
