"""Text cleaning for category names and other free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (Unicode aware); Spark's trim
# only removes spaces, while tab-wrapped values occur in the data.
OUTER_SPACE = r"(?U)^\s+|\s+$"

# Category values that mean "no category" once stripped; the match is case-sensitive.
MISSING_CATEGORY_TOKENS = ("", "nan", "None")

UNKNOWN_CATEGORY = "unknown"


def strip_outer(c: Column) -> Column:
    """Remove outer white space; null stays null."""
    return F.regexp_replace(c, OUTER_SPACE, "")


def clean_category(c: Column) -> Column:
    """Stripped category, with null and placeholder values replaced by ``unknown``."""
    stripped = strip_outer(c)
    return F.when(
        stripped.isNull() | stripped.isin(*MISSING_CATEGORY_TOKENS), F.lit(UNKNOWN_CATEGORY)
    ).otherwise(stripped)
