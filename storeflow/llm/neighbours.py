"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is joined into a graph of near neighbours,
and the graph is cut into parts of equal size with few edges between them.
A small classifier learns in which parts a vector's neighbours lie. It puts
every vector into its most probable part and sends a query to as many parts
as the sample shows to be needed for the wanted recall. Inside those parts,
exact inner products decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.llm.common import materialised

#: Vectors that the partitions are learnt from, at most.
SAMPLE_ROWS = 8192
#: Parts for a small table. From about 16,000 vectors on they grow with the square root of the table, up to one for every 64 vectors of the sample.
PARTS = 32
RECALL = 0.97
#: Vectors, and queries, that one task compares at most.
BLOCK = 16_384


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int, skip_first: bool = False) -> np.ndarray:
    """Positions of the ``k`` largest inner products of each query; ``skip_first``: of a query among the vectors, without itself."""
    found = []
    for at in range(0, len(queries), 512):
        score = queries[at : at + 512] @ vectors.T
        if skip_first:
            score[np.arange(len(score)), at + np.arange(len(score))] = -np.inf
        found.append(np.argpartition(-score, min(k, score.shape[1]) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(near: np.ndarray, parts: int, passes: int = 8) -> np.ndarray:
    """Deal the nodes of a neighbour graph to equal parts so that neighbours stay together.

    Node by node, and again in each pass, a node goes where most of its neighbours are, unless that part is full.
    """
    n = len(near)
    part, room = np.arange(n) % parts, -(-n * 21 // (20 * parts))
    size = np.bincount(part, minlength=parts).astype(float)
    back: list[list[int]] = [[] for _ in range(n)]
    for i, row in enumerate(near.tolist()):
        for j in row:
            back[j].append(i)
    links = [np.array(row + back[i]) for i, row in enumerate(near.tolist())]
    for _ in range(passes):
        for i in range(n):
            size[part[i]] -= 1
            pull = np.bincount(part[links[i]], minlength=parts) * np.maximum(0, 1 - size / room)
            part[i] = int(np.argmax(pull - 1e-9 * size))
            size[part[i]] += 1
    return part


@dataclass(frozen=True)
class Partitioner:
    """A linear classifier from vectors to parts, and how many parts a query is sent to."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :count]


def learn(sample: np.ndarray, parts: int = PARTS, k: int = 20, recall: float = RECALL, seed: int = 5) -> Partitioner:
    """Partition a sample, train the classifier and count the parts that ``recall`` takes.

    The recall is measured with vectors that had no part in the training.
    """
    parts = max(1, min(parts, len(sample) // 64))
    if parts == 1:
        return Partitioner(np.zeros((sample.shape[1] if sample.ndim == 2 else 0, 1)), np.zeros(1), 1)
    rng = np.random.default_rng(seed)
    scale = np.sqrt((sample**2).sum(axis=1).mean())
    tests, known = np.split(sample, [len(sample) // 8])
    near = _nearest(known, known, min(k, len(known) - 1), skip_first=True)
    part = balanced_parts(near, parts)
    wanted = np.stack([np.bincount(row, minlength=parts) for row in part[near]]) / near.shape[1]
    x, w, b = known / scale, np.zeros((sample.shape[1], parts)), np.zeros(parts)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    for epoch in range(40):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            logits = x[rows] @ w + b
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong = (p / p.sum(axis=1, keepdims=True) - wanted[rows]) / len(rows)
            speed_w, speed_b = 0.9 * speed_w + x[rows].T @ wrong, 0.9 * speed_b + wrong.sum(axis=0)
            w -= 2.0 * 0.95**epoch * speed_w
            b -= 2.0 * 0.95**epoch * speed_b
    model = Partitioner(w / scale, b, parts)
    own, order = model.ranked(known, 1)[:, 0], model.ranked(tests, parts)
    place = np.argsort(order, axis=1)  # of each part in a query's order
    needed = np.take_along_axis(place, own[_nearest(tests, known, min(k, len(known)))], axis=1)
    reached = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Partitioner(model.weights, model.bias, int(np.argmax(reached >= recall)) + 1)


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite, and not all of them zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _compare(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query of another one."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        vectors = np.stack(rows["vector"].to_numpy()).astype(float)
        ids, asked = rows["ids"].tolist(), np.stack(queries["vector"].to_numpy()).astype(float)
        size, top = np.sqrt((vectors**2).sum(axis=1).max()), min(k + 1, len(vectors))  # one more, as a query may find itself
        for at in range(0, len(asked), 256):
            part = asked[at : at + 256]
            quick = part @ vectors.T
            # Quick products may be off in the last bits. All that could reach the last place are compared exactly, so ties are kept.
            least = np.partition(quick, -top, axis=1)[:, -top] - 1e-12 * size * np.sqrt((part**2).sum(axis=1))
            for query, vector, own, cut in zip(queries["query_id"].iloc[at : at + 256], part, quick, least, strict=True):
                near = np.flatnonzero(own >= cut)
                score = (vectors[near] * vector).sum(axis=1)
                found = sorted((-s, i) for s, j in zip(score.tolist(), near, strict=True) for i in ids[j] if i != query)[:k]
                out["query_id"] += [query] * len(found)
                out["vec_id"] += [i for _, i in found]
                out["score"] += [-s for s, _ in found]
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, parts: int | None = None, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds, without the row itself.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (arrays of one
    length). Unusable vectors (see :func:`usable`) and rows without an id
    take no part. Returns ``query_id``, ``rank`` (from 1; ties to the smaller
    id), ``vec_id`` and ``score``.

    Of equal vectors only the ``k + 1`` smallest ids can be among the
    nearest, so no more are compared. Large parts are cut into blocks.
    By default the number of ``parts`` grows with the table.
    """
    rows = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    known = np.stack(sample["vector"].to_numpy()).astype(float) if len(sample) else np.zeros((0, 1))
    model = learn(known, parts or max(PARTS, round(rows.count() ** 0.5 / 4)), k, recall)

    def routed(count: int) -> Column:
        @F.pandas_udf("array<int>")
        def of(batch: pd.Series) -> pd.Series:
            return pd.Series(list(model.ranked(np.stack(batch.to_numpy()).astype(float), count).astype(np.int32)))

        return of("vector")

    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = rows.select("vec_id", "vector", copy.alias("copy")).where(F.col("copy") <= k + 1)
    index = index.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    index = materialised(index.select("ids", F.col("vector").alias("vector"), F.explode(routed(1)).alias("part")))
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"), F.explode(routed(model.probes)).alias("part"))
    queries = materialised(queries)
    # A row per part, so it is small.
    blocks = index.groupBy("part").agg(F.ceil(F.count("ids") / BLOCK).cast("int").alias("row_blocks"))
    asked = queries.groupBy("part").agg(F.ceil(F.count("query_id") / BLOCK).cast("int").alias("query_blocks"))
    blocks = F.broadcast(blocks.join(asked, "part"))

    def dealt(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return df.join(blocks, "part").withColumn("mine", mine).withColumn("other", every).drop("row_blocks", "query_blocks")

    left = dealt(queries, "query_blocks", "row_blocks", "query_id").groupBy("part", "mine", "other")
    right = dealt(index, "row_blocks", "query_blocks", "ids").groupBy("part", "other", "mine")
    found = left.cogroup(right).applyInPandas(lambda q, r: _compare(q, r, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
