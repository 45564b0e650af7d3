"""Ranks, running totals and top-n lists that stay distributed.

A window with ``orderBy`` and no partition moves every row into one task.
That is fine for a calendar (one row per day or month) but not for keys
that grow with the data, such as SKUs or warehouse ids. Here a global order
is computed the way Spark sorts: range-partition and sort, then add the
row counts (and sums) of all earlier partitions, which form a table of one
row per partition, to each row's position inside its partition.

Top-n lists use ``orderBy().limit()``, which Spark plans as a distributed
top-k (``TakeOrderedAndProject``); only the ``n`` kept rows are then
numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions import as_exact
from storeflow.session import shared_dir

_PART = "_range_part"


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    running_sum: str | None = None,
    position_col: str = "position",
    running_col: str = "running_total",
    broadcast_offsets: bool = True,
    total_col: str | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order_by`` order and optionally a running sum.

    ``partition_by`` restarts the numbering per value. ``total_col`` adds the
    final value of the running sum to every row. The offset table has
    one row per range partition and group; it is broadcast when the groups
    are few (such as filter dimensions) and shuffle-joined otherwise
    (``broadcast_offsets=False``). ``order_by`` must make the order total
    (end with a unique key), or ties must be interchangeable, for positions
    to be reproducible.

    The sorted rows are checkpointed to the session's shared checkpoint
    folder before their partition index is used twice (for the local
    numbering and for the offsets), so both see the same partitioning, and a
    lost executor recomputes nothing upstream.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(c).asc() for c in partition_by] + list(order_by)
    ranged = df.orderBy(*keys).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)

    in_part = Window.partitionBy(*partition_by, _PART).orderBy(*order_by)
    local = ranged.withColumn("_local_pos", F.row_number().over(in_part))
    stats_aggs = [F.count(F.lit(1)).alias("_rows")]
    if running_sum is not None:
        upto = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_local_sum", F.sum(as_exact(running_sum)).over(upto))
        stats_aggs.append(F.sum(as_exact(running_sum)).alias("_sum"))

    stats = ranged.groupBy(*partition_by, _PART).agg(*stats_aggs)
    before = Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before")]
    if running_sum is not None:
        offset_cols.append(F.coalesce(F.sum("_sum").over(before), as_exact(F.lit(0.0))).alias("_sum_before"))
        if total_col is not None:
            whole = F.sum("_sum").over(Window.partitionBy(*partition_by))
            offset_cols.append(whole.cast("double").alias(total_col))
    # One row per (group, range partition): bounded by the partition count
    # plus the number of groups, so it is safe to broadcast.
    offsets = stats.select(*partition_by, _PART, *offset_cols)

    out = local.join(F.broadcast(offsets) if broadcast_offsets else offsets, [*partition_by, _PART])
    out = out.withColumn(position_col, F.col("_rows_before") + F.col("_local_pos"))
    drop = [_PART, "_local_pos", "_rows_before"]
    if running_sum is not None:
        out = out.withColumn(
            running_col, (F.col("_sum_before") + F.coalesce(F.col("_local_sum"), as_exact(F.lit(0.0)))).cast("double")
        )
        drop += ["_local_sum", "_sum_before"]
    return out.drop(*drop)


def top_n(
    df: DataFrame,
    n: int | None,
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with a 1-based rank.

    ``n=None`` ranks every row with :func:`ordered_positions`. Otherwise the
    limit is a distributed top-k and the numbering runs over the ``n`` kept
    rows only.
    """
    if n is None:
        return ordered_positions(df, order_by, position_col=rank_col)
    kept = df.orderBy(*order_by).limit(int(n))
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_level(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column],
    level_col: str = "level",
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each ``level_col`` in ``order_by`` order, in one pass over ``df``.

    There are only a few levels, so rows are first ranked within many slices
    of each level. At most ``n`` rows per slice then meet in one task.
    """
    slices = 4 * df.sparkSession.sparkContext.defaultParallelism
    names = df.columns
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*names), F.lit(slices)))
    within = Window.partitionBy(level_col, "_slice").orderBy(*order_by)
    kept = sliced.withColumn(rank_col, F.row_number().over(within)).where(F.col(rank_col) <= int(n)).select(*names)
    ranked = kept.withColumn(rank_col, F.row_number().over(Window.partitionBy(level_col).orderBy(*order_by)))
    return ranked.where(F.col(rank_col) <= int(n))
