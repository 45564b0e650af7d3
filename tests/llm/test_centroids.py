"""Centroid clustering against the same rounds on one matrix."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from storeflow.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain_clusters(rows: dict[int, list[float]], k: int, rounds: int, scale: int) -> dict[int, tuple[int, int]]:
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    x = np.array([[math.floor(scale * float(np.float32(v))) for v in rows[i]] for i in ids])
    now = x[:k].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - now) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if step < rounds:
            for c in set(own.tolist()):
                now[c] = x[own == c].sum(axis=0) // (own == c).sum()
    return {i: (int(c), int(d)) for i, c, d in zip(ids, own, apart.min(axis=1), strict=True)}


@pytest.mark.parametrize(("dims", "cells"), [(6, 1 << 21), (5, 40)])
def test_clusters_equal_plain_rounds(spark, monkeypatch, dims, cells):
    monkeypatch.setattr(centroids, "SLICE", cells)
    rng = np.random.default_rng(3)
    rows = {i: (rng.normal(size=dims) / 2 + i % 4).tolist() for i in range(300)}
    rows |= {i: rows[0] for i in range(300, 400)}  # one vector many times
    table = [(i, v, 1) for i, v in rows.items()]
    table += [(900, None, 1), (901, [1.0] * (dims + 1), 1), (902, [None] * dims, 1), (903, [math.nan] * dims, 1), (904, [math.inf] * dims, 1), (905, [1e30] * dims, 1), (906, [], 1)]
    found = centroids.cluster_vectors(spark.createDataFrame(table, SCHEMA).repartition(5), k=7, rounds=3, dims=dims, scale=8)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.rows.collect()} == plain_clusters(rows, 7, 3, 8)


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 1), (None, [0.5, 0.5], 1), (2, [-1.0, 3.0], 1)], SCHEMA)
    found = centroids.cluster_vectors(table, k=16, dims=2)
    assert len(found.centroids) == 3 and sorted(r["distance"] for r in found.rows.collect()) == [0, 0, 0]
    none = centroids.cluster_vectors(table.limit(0), k=16, dims=2)
    assert none.centroids == [] and none.rows.columns == ["vec_id", "cluster", "distance"] and none.rows.count() == 0
