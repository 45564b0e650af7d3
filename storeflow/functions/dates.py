"""Calendar keys: day, Monday-to-Sunday week and month labels of naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(ts: Column) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(ts)


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp or date; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def week_ending_sunday(ts: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``ts``.

    ``next_day`` is strictly after its argument, so starting from the day
    before maps a Sunday to itself and Monday to Saturday to the next Sunday.
    """
    return F.next_day(F.date_sub(F.to_date(ts), 1), "Sun")
