"""Tolerant CSV scans and the writers for curated tables and fact snapshots."""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.sources.raw import bind_columns

log = logging.getLogger(__name__)

# Lists the complete sets of curated tables in an output folder.
SETS = "sets"

# CSV options that keep free text intact: quotes, embedded line breaks and
# outer white space survive a write and a read. Times are written to the
# microsecond; Spark's default would cut them to milliseconds.
CSV_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
# No null token when reading: an unquoted empty field is null and a quoted
# empty field ("") stays an empty string, as the writer produced them.
CSV_READ_NULL_OPTIONS = {"nullValue": None}


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame that still has the declared columns."""
    return spark.createDataFrame([], schema)


def read_csv_optional(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType,
    date_columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Tolerant CSV scan bound to ``schema`` by header name.

    A null, missing or unreadable path gives an empty table with the schema.
    Columns absent from the header are null. Every value is read as text and
    cast afterwards, so a bad date or number becomes null instead of failing
    the scan. ``date_columns`` limits which date/timestamp columns are parsed;
    others of those types are null.
    """
    if not path:
        return empty_table(spark, schema)
    try:
        raw = spark.read.options(**CSV_READ_OPTIONS, **CSV_READ_NULL_OPTIONS).csv(path)
        raw.columns  # resolves the header, so a missing path fails here
    except AnalysisException as err:
        log.warning("optional table at %s is unavailable: %s", path, err)
        return empty_table(spark, schema)
    if date_columns is not None:
        dated = (T.DateType, T.TimestampType, T.TimestampNTZType)
        keep = [
            c for c in raw.columns
            if c not in schema.fieldNames()
            or not isinstance(schema[c].dataType, dated)
            or c in date_columns
        ]
        raw = raw.select(*[F.col(f"`{c}`") for c in keep])
    return bind_columns(raw, schema, tolerant=True)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite one table at ``path``; CSV keeps text intact and has a header, and Parquet is compressed with zstd, which suits ids."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.options(**({"compression": "zstd"} if fmt == "parquet" else {})).format(fmt).save(path)


def write_curated(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> str:
    """Write the tables as one set and return its folder; readers find it by :func:`current_set`.

    Each call writes a new folder ``<out_dir>/set-<id>`` with one folder per
    table. A last row in ``<out_dir>/sets`` then makes the set current, so a
    run that stops before leaves the earlier set in use, whole. Earlier sets
    stay on disk until their owner deletes them.
    """
    name = f"set-{uuid.uuid4().hex[:12]}"
    for table, df in tables.items():
        write_table(df, f"{out_dir.rstrip('/')}/{name}/{table}", fmt)
    entry = spark.range(0, 1, 1, 1).select(F.lit(name).alias("name"), F.lit(time.time()).alias("written"))
    entry.write.mode("append").parquet(f"{out_dir.rstrip('/')}/{SETS}")
    return f"{out_dir.rstrip('/')}/{name}"


def current_set(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete set under ``root``, or ``root`` itself if it holds plain tables."""
    try:
        sets = spark.read.schema("name string, written double").parquet(f"{root.rstrip('/')}/{SETS}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return root.rstrip("/")
    newest = sets.agg(F.max_by("name", "written")).first()[0]
    return f"{root.rstrip('/')}/{newest}" if newest else root.rstrip("/")


def read_written(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    if fmt == "csv":
        raw = spark.read.options(**CSV_READ_OPTIONS, **CSV_READ_NULL_OPTIONS).csv(path)
        return bind_columns(raw, schema, tolerant=True)
    return bind_columns(spark.read.format(fmt).load(path), schema, tolerant=True)


def export_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the (filtered) fact as header CSV, replacing an earlier export.

    Returns the rows read back from the written files with the fact's types.
    The files stay distributed: one part per partition, no single-file merge
    through one task.
    """
    write_table(fact, path, "csv")
    return read_written(fact.sparkSession, path, fact.schema, "csv")
