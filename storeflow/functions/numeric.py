"""Numeric rules: half-even rounding, guarded division, null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to two places the way the curated tables are priced.

    ``x * 100`` in double arithmetic, rounded to the nearest integer with ties
    to even, then divided by 100. ``rint`` gives ties-to-even on the scaled
    double, which ``bround`` (decimal based) does not always match.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def round0(x: Column) -> Column:
    """Round to a whole number, ties to even."""
    return F.rint(x)


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Division that gives null instead of failing when the denominator is 0."""
    return F.try_divide(numerator, denominator)


# Money and ratios are summed as decimals: each double enters as its
# shortest decimal text (so 100.1 + 150.58 equals 250.68 exactly) and the
# sum is exact, hence independent of partitioning and summation order. Ties
# in rankings and running totals then do not depend on how Spark split the
# data. 20 integer digits leave room for any realistic total.
EXACT_SUM_TYPE = "decimal(38,18)"


def as_exact(x: Column | str) -> Column:
    """The value as an exact decimal, for summing."""
    c = F.col(x) if isinstance(x, str) else x
    return c.cast(EXACT_SUM_TYPE)


def exact_sum(x: Column | str) -> Column:
    """Exact sum of a double column, as a double; null over no values."""
    return F.sum(as_exact(x)).cast("double")


def sum_or_zero(x: Column | str) -> Column:
    """Exact sum that skips nulls and gives 0 over no values."""
    return F.coalesce(exact_sum(x), F.lit(0.0))


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-null values from an exact sum; null over no values."""
    c = F.col(x) if isinstance(x, str) else x
    return F.try_divide(F.sum(as_exact(c)).cast("double"), F.count(c).cast("double"))


def exact_sum_over(x: Column | str, window: WindowSpec) -> Column:
    """Exact windowed sum of a double column, as a double."""
    return F.sum(as_exact(x)).over(window).cast("double")


def exact_mean_over(x: Column | str, window: WindowSpec) -> Column:
    """Windowed mean of the non-null values from an exact sum."""
    c = F.col(x) if isinstance(x, str) else x
    return F.try_divide(exact_sum_over(c, window), F.count(c).over(window).cast("double"))
