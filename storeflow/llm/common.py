"""Row keys, lineage cuts and size-checked broadcasts for the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.operators.joins import heavy_hitters, left_join_split_hot
from storeflow.session import shared_dir

#: Rows that may be broadcast after they have been counted. They hold a few
#: numbers each, so this is tens of megabytes.
BROADCAST_ROWS = 1_000_000

#: A word: what stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def materialised(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, values: Column | None = None) -> DataFrame:
    """Mark a materialised join side for broadcast if it has at most :data:`BROADCAST_ROWS` rows; else leave the join to Spark.

    If its rows hold arrays, ``values`` is how many numbers a row has, and their sum is limited to four times as many.
    """
    small = df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    if small and values is not None:
        small = (df.agg(F.sum(values.cast("long"))).first()[0] or 0) <= 4 * BROADCAST_ROWS
    return F.broadcast(df) if small else df


def lookup(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` with the columns of ``right``, which has one row for each ``key``, or nulls.

    A small ``right`` is broadcast. Otherwise the rows of the most frequent keys are dealt out evenly, so no task gets all of a key.
    """
    right = materialised(right)
    if right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return left.join(F.broadcast(right), key, "left")
    left = materialised(left)
    return left_join_split_hot(left, right, key, materialised(heavy_hitters(left, key)))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key made of a document's id and text.

    It is never null and the same in every scan, so rows with a missing or
    repeated id can still be told apart; fully repeated rows share it.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as two columns, ``key`` and the whole ``row``, so that no column name can clash with an operator's own."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in the column ``key`` of the materialised ``keys``."""
    return keyed(docs).join(small_side(keys), "key", "left_anti").select("row.*")
