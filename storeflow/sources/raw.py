"""Reading the raw marketplace export with declared schemas, bound by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeflow.schemas import RAW_SCHEMAS, RESPONSES_SCHEMA

# Text that the export uses for a missing value in CSV files.
MISSING_TEXT = ("", "NA", "null", "None", "n/a")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table: ``<root>/<name>.<fmt>`` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def table_glob(root: str, name: str, fmt: str = "parquet") -> str:
    """The table's location as a glob matching it whether it is one file or a folder of parts.

    Streaming file sources need a folder or a pattern; a one-character class
    on the last letter makes the path a pattern without matching anything
    else.
    """
    path = table_path(root, name, fmt)
    return f"{path[:-1]}[{path[-1]}]"


def bind_columns(df: DataFrame, schema: T.StructType, tolerant: bool = False) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types.

    A missing column raises, unless ``tolerant``, in which case it is null.
    Strings that do not parse as the declared type become null.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source = F.col(f"`{field.name}`")
            if isinstance(df.schema[field.name].dataType, T.StringType) and not isinstance(
                field.dataType, T.StringType
            ):
                source = F.when(~source.isin(*MISSING_TEXT), source)
                cols.append(source.try_cast(field.dataType).alias(field.name))
            else:
                cols.append(source.cast(field.dataType).alias(field.name))
        elif tolerant:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name!r} is missing from the input")
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table and bind it to ``schema`` by column name; a missing table raises."""
    path = table_path(root, name, fmt)
    if fmt == "csv":
        reader = spark.read.options(
            header=True, escape='"', multiLine=True, mode="PERMISSIVE", inferSchema=False
        )
        return bind_columns(reader.csv(path), schema)
    if fmt == "parquet":
        # The reader binds the declared schema to the file's columns by name
        # and would fill a missing one with nulls.
        present = {c.lower() for c in spark.read.parquet(path).columns}
        if missing := [c for c in schema.names if c.lower() not in present]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        return spark.read.schema(schema).parquet(path)
    return bind_columns(spark.read.format(fmt).load(path), schema)


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The eight raw tables of the export, typed and bound by column name.

    Timestamps are read as naive (``timestamp_ntz``). Only the declared
    columns are selected, so Parquet scans read nothing else.
    """
    return {name: read_table(spark, root, name, schema, fmt) for name, schema in RAW_SCHEMAS.items()}


def read_responses(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Landed responses of the paged orders API."""
    return read_table(spark, root, "responses", RESPONSES_SCHEMA, fmt)
