"""The job that keeps stored sales figures current without reading unchanged orders twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeflow.functions import round2
from storeflow.operators.refresh import FIGURES, KEYS, order_lines_of, sales_figures, updated_figures
from storeflow.session import shared_dir
from storeflow.sources.versions import versions, write_version

#: A load: its ``purchases`` and ``order_lines``.
Load = dict[str, DataFrame]


def store_figures(load: Load, products: DataFrame, out_dir: str, number: int) -> DataFrame:
    """Compute the figures of a whole load and store them as version ``number``."""
    lines = order_lines_of(load["purchases"], load["order_lines"])
    return shown(write_version(sales_figures(lines, products), out_dir, number))


def refresh_figures(before: Load, after: Load, products: DataFrame, out_dir: str, number: int) -> DataFrame:
    """Store version ``number``: the figures of the load ``after``, made from those of ``before`` and the orders that differ.

    The version below ``number`` must be that of ``before``. A repeated update starts from it again, so it changes nothing.
    """
    spark = products.sparkSession
    shared_dir(spark)
    stored = {n: path for n, path in versions(spark, out_dir).items() if n < number}
    if not stored:
        raise ValueError(f"{out_dir} has no figures below version {number}")
    # They are read for the comparison and again for the figures.
    lines = [order_lines_of(load["purchases"], load["order_lines"]).checkpoint() for load in (before, after)]
    return shown(write_version(updated_figures(spark.read.parquet(stored[max(stored)]), *lines, products), out_dir, number))


def shown(figures: DataFrame) -> DataFrame:
    """Stored figures with amounts in cents."""
    amounts = [round2(figures[c].cast("double")).alias(c) for c in FIGURES[2:]]
    return figures.select(*KEYS, *FIGURES[:2], *amounts)
