"""The batch ETL job: raw export in, eight curated tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators.etl import build_curated
from storeflow.schemas import CURATED_SCHEMAS
from storeflow.sources.files import read_written, write_curated
from storeflow.sources.raw import read_raw_tables


def written_row_counts(spark: SparkSession, out_dir: str, tables, fmt: str = "parquet") -> DataFrame:
    """``(table_name, rows)`` for tables under ``out_dir``, counted from the written files.

    The counts form one lazy plan: a union of per-table global counts.
    """
    parts = [
        read_written(spark, f"{out_dir.rstrip('/')}/{name}", CURATED_SCHEMAS[name], fmt)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"))
        for name in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_etl(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    fmt: str = "parquet",
    raw_fmt: str = "parquet",
) -> DataFrame:
    """Read the eight raw tables, build and write the eight curated tables.

    All raw tables are opened (and their columns checked) before anything is
    written, so a missing table fails the run without touching the output.
    Every run writes all eight tables as a new set and makes it current at the
    end. Until then, and after a stop, readers see the earlier set. ``fmt`` is ``parquet`` (default) or ``csv``; CSV
    output keeps quotes, line breaks and outer white space in text.

    Returns ``(table_name, rows)`` counted from what was written.
    """
    raw = read_raw_tables(spark, raw_dir, raw_fmt)
    curated = build_curated(raw)
    written = write_curated(spark, {name: curated[name] for name in CURATED_SCHEMAS}, out_dir, fmt)
    return written_row_counts(spark, written, CURATED_SCHEMAS, fmt)
