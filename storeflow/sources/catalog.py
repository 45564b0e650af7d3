"""Loading the curated catalog and choosing the first source that has data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storeflow.schemas import CURATED_SCHEMAS
from storeflow.sources.files import current_set, empty_table, read_csv_optional
from storeflow.sources.raw import bind_columns

log = logging.getLogger(__name__)


def load_catalog(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    tables: Iterable[str] | None = None,
    register_views: bool = False,
) -> dict[str, DataFrame]:
    """All curated tables as named, typed DataFrames.

    Each table is read from the current set under ``root`` (or ``<root>/<name>``
    without one) and bound by column name to its declared schema. A table that fails to load becomes an empty table with
    its schema, without failing the others. With ``register_views`` each is
    also available to SQL under its name.
    """
    catalog: dict[str, DataFrame] = {}
    root = current_set(spark, root)
    for name in tables or CURATED_SCHEMAS:
        schema = CURATED_SCHEMAS[name]
        path = f"{root}/{name}"
        if fmt == "csv":
            catalog[name] = read_csv_optional(spark, path, schema)
        else:
            try:
                catalog[name] = bind_columns(spark.read.format(fmt).load(path), schema, tolerant=True)
            except Exception as err:  # a broken table must not fail the catalog
                log.warning("curated table %s is unavailable: %s", name, err)
                catalog[name] = empty_table(spark, schema)
        if register_views:
            catalog[name].createOrReplaceTempView(name)
    return catalog


def read_first_available(
    sources: Iterable[Callable[[], DataFrame]],
    schema: T.StructType,
    spark: SparkSession,
    limit: int | None = None,
) -> DataFrame:
    """The first source, in priority order, that loads and has at least one row.

    Sources are callables so that a later source is not even opened when an
    earlier one has data. A failing source is skipped. Emptiness is tested
    with ``isEmpty`` (a one-row probe), never by counting. Without any
    non-empty source the result is an empty table with ``schema``.
    """
    for load in sources:
        try:
            df = load()
            if not df.isEmpty():
                return df.limit(limit) if limit is not None else df
        except Exception as err:  # an unreachable source falls through to the next
            log.warning("source unavailable, trying the next one: %s", err)
    return empty_table(spark, schema)
