"""The hot-key split join gives exactly the rows of a plain left join."""

from __future__ import annotations

from collections import Counter

from storeflow.operators.joins import heavy_hitters, left_join_split_hot


def test_split_join_equals_left_join(spark):
    # made-up lines: key "a" is hot, "z" has no dimension row, some keys are null
    lines = spark.createDataFrame(
        [(i, "a" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 11}")) for i in range(300)] + [(999, "z")],
        "line int, key string",
    )
    dim = spark.createDataFrame([("a", "A", None)] + [(f"k{i}", f"K{i}", i) for i in range(11)], "key string, name string, size int")
    plain = Counter(tuple(r) for r in lines.join(dim, "key", "left").select("line", "key", "name", "size").collect())
    for limit in (1, 3, 50):
        split = left_join_split_hot(lines, dim, "key", heavy_hitters(lines, "key", limit))
        assert split.columns == ["line", "key", "name", "size"]
        assert Counter(tuple(r) for r in split.collect()) == plain


def test_heavy_hitters_are_the_most_frequent(spark):
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3 + [("c",)] * 3 + [(None,)] * 9, "key string")
    assert [r.key for r in heavy_hitters(df, "key", 2).collect()] == ["a", "b"]
