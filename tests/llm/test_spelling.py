"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from storeflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_all_pairs(spark):
    chance = random.Random(1)
    words = sorted({"".join(chance.choices("abcdéÿ", k=chance.randrange(1, 7))) for _ in range(400)} | {"x" * 300, "x" * 301})
    vocabulary = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long").checkpoint()
    got = sorted((r["word"], r["near"]) for r in spelling.near_words(vocabulary).collect())
    assert got == sorted((a, b) for a in words for b in words if one_edit(a, b)) and len(got) > 500


def test_edits_cover_every_change():
    symbols = np.array([[1, 1, 2, 8]], dtype=np.uint64)
    word, found = symbols[0].tolist(), set(spelling.edited(symbols)[0].tolist())
    near = [word] + [word[:i] + word[i + 1 :] for i in range(4)]
    near += [word[:i] + [s] + word[i + k :] for i in range(5) for s in range(1, 9) for k in (0, 1) if i + k <= 4]
    assert found == {int(spelling._hashed(np.array([w], dtype=np.uint64))[0]) for w in near}


def test_groups_lead_to_the_commonest_word(spark):
    said = {"colour": 40, "color": 20, "colors": 9, "colorse": 4, "kolour": 20, "other": 5, "others": 5, "rare": 9, "single": 2}
    texts = [" ".join(w.upper() if i % 2 else w for w, n in said.items() if i < n) for i in range(40)] + [None, "", "1 + 2"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == {
        "colour": (None, "colour", 40, 2, None),
        "color": ("colour", "colour", 20, 2, 40),
        "colors": ("color", "colour", 9, 2, 20),
        "colorse": ("colors", "colour", 4, 1, 9),
        "kolour": ("colour", "colour", 20, 1, 40),
        "other": (None, "other", 5, 1, None),
        "others": (None, "others", 5, 1, None),
    }
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("held", [1, 10**6])
def test_words_are_counted_in_parts(spark, monkeypatch, held):
    monkeypatch.setattr(spelling, "HELD_WORDS", held)
    docs = spark.createDataFrame([("Aa aa É é",), ("aa" * 50_000 + " aa",), (None,)], "text string")
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == {"aa": 3, "É": 1, "é": 1, "aa" * 50_000: 1}


def test_counting_many_words_takes_little_memory():
    texts = ["".join(f"{i:05d}{j:02d} ".translate(str.maketrans("0123456789", "abcdefghij")) for j in range(100)) for i in range(4_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    try:
        counted = sum(pc.sum(part.column("n")).as_py() for part in spelling._counted([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 400_000 and peak < 25_000_000
