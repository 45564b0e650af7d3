"""Display text for header figures: money, percentages and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_PREFIX = "R$"


def money_label(x: Column) -> Column:
    """``R$`` and the value rounded half-even to a whole number, comma grouped.

    A negative value keeps its minus after the prefix (``R$-1,234``). Adding
    0.0 after rounding turns a negative zero into zero so it never prints as
    ``-0``.
    """
    whole = F.rint(x) + F.lit(0.0)
    return F.concat(F.lit(CURRENCY_PREFIX), F.format_number(whole, 0))


def percent_label(fraction: Column) -> Column:
    """The fraction times 100 with exactly two decimals (ties to even) and ``%``."""
    hundredths = F.rint(fraction * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)
    return F.concat(F.format_string("%.2f", hundredths), F.lit("%"))


def number_label(x: Column) -> Column:
    """A double with the fewest digits that read back to it.

    Sizes from 0.0001 to below 1e16, and 0, are written out with a decimal
    point; others get an exponent of two digits or more, as in ``1e-05``.
    """
    short, size = x.cast("string"), F.abs(x)
    # 17 digits before the point, and after it as many as a double can need.
    plain = F.regexp_replace(short.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+$", "$1")
    digits = F.regexp_replace(F.substring_index(short, "E", 1), r"\.0$", "")
    power = F.substring_index(short, "E", -1).try_cast("int")
    sign = F.when(power < 0, "e-").otherwise("e+")
    exponent = F.concat(digits, sign, F.when(F.abs(power) < 10, "0").otherwise(""), F.abs(power).cast("string"))
    return F.when((size == 0) | (size >= 1e-4) & (size < 1e16), plain).when(size < float("inf"), exponent).otherwise(short)


def count_label(n: Column) -> Column:
    """A count with comma thousands separators."""
    return F.format_number(n.cast("double"), 0)
