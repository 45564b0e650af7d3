"""Column expressions shared by every job.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from storeflow.functions.dates import day_of, month_label, week_ending_sunday
from storeflow.functions.labels import count_label, money_label, number_label, percent_label
from storeflow.functions.numeric import (
    EXACT_SUM_TYPE,
    as_exact,
    exact_mean,
    exact_mean_over,
    exact_sum,
    exact_sum_over,
    round0,
    round2,
    safe_div,
    sum_or_zero,
)
from storeflow.functions.text import (
    MISSING_CATEGORY_TOKENS,
    UNKNOWN_CATEGORY,
    clean_category,
    strip_outer,
)

__all__ = [
    "EXACT_SUM_TYPE",
    "as_exact",
    "exact_mean",
    "exact_mean_over",
    "exact_sum",
    "exact_sum_over",
    "MISSING_CATEGORY_TOKENS",
    "UNKNOWN_CATEGORY",
    "clean_category",
    "count_label",
    "day_of",
    "money_label",
    "month_label",
    "number_label",
    "percent_label",
    "round0",
    "round2",
    "safe_div",
    "strip_outer",
    "sum_or_zero",
    "week_ending_sunday",
]
