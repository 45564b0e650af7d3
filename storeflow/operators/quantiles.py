"""Exact per-group percentiles that never hold a huge group in one task.

Rows are first counted per (group, value), so a value that repeats often
becomes one row. The counts are range-sorted by (group, value) with a running
total per group, which tells the ranks that each value covers. The values at
the two ranks around ``p * (k - 1)`` then come from an ordinary aggregate, and
are interpolated linearly. Groups of every size take this path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.operators.ordering import ordered_positions


def between_ranks(place: Column, lower: Column, upper: Column) -> Column:
    """The linear percentile at the rank ``place``, from the values at the whole ranks around it."""
    between = (F.ceil(place) - place) * lower + (place - F.floor(place)) * upper
    return F.when(F.floor(place) == F.ceil(place), lower).otherwise(between)


def exact_percentiles(
    values: DataFrame, key: str, x: str, probabilities: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per ``key``: the linear percentiles of the non-null ``x`` as ``names``, and ``_k`` values.

    Groups without a non-null value have no row.
    """
    present = values.where(F.col(x).isNotNull() & F.col(key).isNotNull())
    counted = present.groupBy(key, x).agg(F.count(F.lit(1)).alias("_n"))
    ranked = ordered_positions(
        counted,
        [F.col(x).asc()],
        partition_by=[key],
        running_sum="_n",
        running_col="_upto",
        total_col="_k",
        broadcast_offsets=False,
    )

    def value_at(rank):
        return F.min(F.when(F.col("_upto") > rank, F.col(x)))

    places = {name: F.lit(p) * (F.col("_k") - F.lit(1.0)) for p, name in zip(probabilities, names)}
    found = ranked.groupBy(key, "_k").agg(
        *[value_at(F.floor(place)).alias(f"_lower_{name}") for name, place in places.items()],
        *[value_at(F.ceil(place)).alias(f"_upper_{name}") for name, place in places.items()],
    )
    columns = []
    for name, place in places.items():
        columns.append(between_ranks(place, F.col(f"_lower_{name}"), F.col(f"_upper_{name}")).alias(name))
    return found.select(key, *columns, F.col("_k").cast("bigint").alias("_k"))
