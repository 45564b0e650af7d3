"""Centroid clustering of whole-number vectors with dictionaries of subvectors.

Dimensions are taken in blocks, and in a slice of the rows each block has few
different subvectors. They are written down once, and a row keeps only a code
for each block. In every round the distance from each different subvector to
each centroid is computed once; a row's distance is the sum over its codes.
The same codes, counted per cluster, give the new centroids. All numbers are
whole, so the result depends neither on the order nor on the partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import materialised

#: Dimensions in a block.
BLOCK = 2
#: Components in a slice of the rows that has dictionaries of its own, about.
SLICE = 1 << 21
#: Components of this size or more, after scaling, could overflow a distance.
LIMIT = 1 << 27


@dataclass(frozen=True)
class Clusters:
    """``rows``: ``vec_id``, ``cluster`` and ``distance``, all squared; ``centroids``: a row of whole numbers per cluster."""

    rows: DataFrame
    centroids: list[list[int]]


def scaled(vector: Column, scale: int) -> Column:
    """Whole components: the floor of ``scale`` times each, as doubles."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def _usable(vector: Column, dims: int, scale: int) -> Column:
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT / scale, F.lit(False)))
    return F.coalesce((F.size(vector) == dims) & small, F.lit(False))


def encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a matrix, and the place of each row among them."""
    codes = np.zeros(len(rows), dtype=np.int64)
    for column in rows.T:
        values, own = np.unique(column, return_inverse=True)
        _, first, codes = np.unique(codes * len(values) + own, return_index=True, return_inverse=True)
    return rows[first], codes


def _encoded(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """One row per slice: its ids, and for each block the different subvectors and the rows' codes."""
    step = max(1, SLICE // dims)
    for batch in batches:
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            vectors = part.column("vector").flatten().to_numpy().reshape(-1, dims)
            blocks = [encode(vectors[:, k : k + BLOCK]) for k in range(0, dims, BLOCK)]
            words = [words.astype("<i8").tobytes() for words, _ in blocks]
            codes = [codes.astype("<u4" if len(words) > 1 << 16 else "<u2").tobytes() for words, codes in blocks]
            ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("vec_id"))
            yield pa.RecordBatch.from_arrays([ids, pa.array([words], pa.list_(pa.binary())), pa.array([codes], pa.list_(pa.binary()))], ["ids", "words", "codes"])


def _read(batch: pa.RecordBatch, row: int, dims: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The blocks of a slice as (different subvectors, codes)."""
    blocks = []
    for k, (words, codes) in enumerate(zip(batch.column("words")[row].as_py(), batch.column("codes")[row].as_py(), strict=True)):
        table = np.frombuffer(words, dtype="<i8").reshape(-1, min(BLOCK, dims - k * BLOCK))
        blocks.append((table, np.frombuffer(codes, dtype="<u4" if len(table) > 1 << 16 else "<u2")))
    return blocks


def nearest_centroid(blocks: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (the first of equally near ones) and its squared distance."""
    total = 0
    for k, (words, codes) in enumerate(blocks):
        apart = words[:, None, :] - centroids[None, :, k * BLOCK : k * BLOCK + words.shape[1]]
        total = total + (apart**2).sum(axis=2)[codes]
    cluster = total.argmin(axis=1)
    return cluster, np.take_along_axis(total, cluster[:, None], axis=1)[:, 0]


def _sums(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per task and cluster: how many rows are nearest to it, and the sums of their components."""
    k, dims = centroids.shape
    n, sums = np.zeros(k, dtype=np.int64), np.zeros((k, dims), dtype=np.int64)
    for batch in batches:
        for row in range(len(batch)):
            blocks = _read(batch, row, dims)
            cluster, _ = nearest_centroid(blocks, centroids)
            n += np.bincount(cluster, minlength=k)
            for b, (words, codes) in enumerate(blocks):
                used = np.bincount(cluster * len(words) + codes, minlength=k * len(words)).reshape(k, -1)
                sums[:, b * BLOCK : b * BLOCK + words.shape[1]] += used @ words
    own = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(n[own]), pa.array(list(sums[own]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            cluster, distance = nearest_centroid(_read(batch, row, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1) -> Clusters:
    """Cluster ``embedding`` around ``k`` centroids, each the floor of its vectors' mean.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Components become the floor of ``scale`` times their value. Vectors of
    another length than ``dims``, or with a component that is null, not finite or as
    large as 2^27 after scaling, take no part and have no row. Repeated rows count each time.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; rows without an id come last. With fewer than ``k``
    vectors there are fewer centroids, and none for an empty table. A vector at equal distances goes to the
    centroid with the smallest number. A centroid without vectors stays where it is.
    """
    rows = vectors.where(_usable(F.col("embedding"), dims, scale)).select("vec_id", scaled(F.col("embedding"), scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    centroids = [r["vector"] for r in rows.orderBy(order, "vector").limit(k).collect()]
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    slices = rows.mapInArrow(lambda batches: _encoded(batches, dims), f"ids array<{id_type}>, words array<binary>, codes array<binary>")
    schema = f"vec_id {id_type}, cluster int, distance long"
    if not centroids:
        return Clusters(vectors.sparkSession.createDataFrame([], schema), [])
    slices = materialised(slices)
    for _ in range(rounds):
        now = np.array(centroids)
        sums = slices.mapInArrow(lambda batches, now=now: _sums(batches, now), "cluster long, n long, sums array<long>")
        sums = sums.select("cluster", "n", F.posexplode("sums").alias("dim", "sum"))
        means = sums.groupBy("cluster", "dim").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
        for r in means.collect():  # a number per centroid and dimension
            centroids[r["cluster"]][r["dim"]] = r["sum"] // r["n"]
    now = np.array(centroids)
    return Clusters(slices.mapInArrow(lambda batches: _assigned(batches, now), schema), centroids)
