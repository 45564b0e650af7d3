"""Groups of spelling variants: words that differ by one letter.

Letters are hashed to a few symbols, which makes the words of a vocabulary
shorter to vary: all words within one edit of a reduced word can be listed, while
with the whole alphabet there would be hundreds. The lists are joined with the
reduced vocabulary, and what meets is compared letter by letter. Listed words that no
reduced word equals are dropped before the join by a bitmap of fixed size.

Variants point to their commonest neighbour if it is much commoner, and on
from there to the root of the group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import materialised

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Symbols that letters are hashed to.
SYMBOLS = 8
#: Different words that a task counts before it hands them on, which Spark adds up before any are shuffled.
HELD_WORDS = 100_000
#: Texts that are lower-cased at once.
TEXTS = 500
#: Changes of words that are listed at once, about.
CHANGES = 1 << 18
#: Bits of the map of reduced words.
BITS = 1 << 27
#: Factor of the hash of a row of symbols, an odd number without a pattern.
BASE = np.uint64(0x9E3779B97F4A7C15)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words; a word may come up several times."""

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["word", "n"])

    words: Counter[str] = Counter()
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            for text in pc.ascii_lower(batch.column("text").slice(at, TEXTS)):
                words.update(WORD.findall(text.as_py() or ""))
                if len(words) > HELD_WORDS:
                    yield rows()
                    words.clear()
    yield rows()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``text``: runs of Latin letters, ASCII capitals as small letters. Null texts have none."""
    return docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: np.ndarray, length: int) -> np.ndarray:
    """A row of symbols, from 1, for each word of one length."""
    letters = words.astype(f"<U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)
    return (letters * BASE >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)


def _hashed(symbols: np.ndarray) -> np.ndarray:
    out = np.zeros(len(symbols), dtype=np.uint64)
    for column in symbols.T:
        out = out * BASE + column
    return out


def edited(symbols: np.ndarray) -> np.ndarray:
    """Hashes of the reduced words as they are and after every deletion, replacement and insertion of a symbol."""
    rows, n = symbols.shape
    before, after = np.zeros((2, n + 1, rows), dtype=np.uint64)  # hashes of the symbols up to a place, and from it on
    power = np.cumprod(np.array([1, *[BASE] * (n + 1)], dtype=np.uint64))
    for i in range(n):
        before[i + 1] = before[i] * BASE + symbols[:, i]
        after[n - i - 1] = after[n - i] + symbols[:, n - i - 1] * power[i]
    out = [before[n]]
    for i in range(n + 1):
        for s in map(np.uint64, range(1, SYMBOLS + 1)):
            start = before[i] * BASE + s
            out.append(start * power[n - i] + after[i])
            if i < n:
                out.append(start * power[n - i - 1] + after[i + 1])
        if i < n:
            out.append(before[i] * power[n - i - 1] + after[i + 1])
    return np.stack(out, axis=1)


def _keys(words: pa.Array, vary: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and the hashes of their reduced forms, with every one-edit change if ``vary``."""
    lengths = pc.utf8_length(words).to_numpy()
    texts = np.array(words.to_pylist(), dtype=object)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for at in range(0, len(own), step := max(1, CHANGES // (2 * SYMBOLS * (length + 1)))):
            part = own[at : at + step]
            symbols = _symbols(texts[part], length)
            if not vary:
                yield part, _hashed(symbols)
                continue
            keys = np.sort(edited(symbols), axis=1)
            row, column = np.nonzero(np.diff(keys, axis=1, prepend=~keys[:, :1]))
            yield part[row], keys[row, column]


def _reduced(batches: Iterable[pa.RecordBatch], vary: bool, known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of a vocabulary with ``key``: their reduced form, or each form within one edit of it that may be ``known``."""
    for batch in batches:
        for at, keys in _keys(batch.column("word"), vary) if len(batch) else ():
            if known is not None:
                bit = keys >> np.uint64(64 - BITS.bit_length() + 1)
                there = known[(bit >> np.uint64(3)).view(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
                at, keys = at[there], keys[there]
            yield batch.take(pa.array(at)).append_column("key", pa.array(keys.view(np.int64)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, each in both directions.

    ``vocabulary`` is materialised and has different words ``word``, none of them null or empty, with their counts ``n``.
    Returns ``word``, ``near`` and ``near_n``.
    """
    spark = vocabulary.sparkSession
    vocabulary = vocabulary.select("word", "n")
    reduced = vocabulary.mapInArrow(lambda batches: _reduced(batches, False), "word string, n long, key long")
    bit = F.shiftrightunsigned("key", 64 - BITS.bit_length() + 1) + 1  # from 1, as the first bucket is special
    maps = reduced.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    known = np.zeros(BITS >> 3, dtype=np.uint8)
    for r in maps.collect():  # 4 KB for each bucket, 16 MB in all
        start = (r["bucket"] - 1) << 12
        known[start : start + 4096] = np.frombuffer(r["bits"], dtype=np.uint8)
    known = spark.sparkContext.broadcast(known)
    varied = vocabulary.select("word", "n").mapInArrow(lambda batches: _reduced(batches, True, known.value), "word string, n long, key long")
    others = reduced.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = varied.select("key", "word").join(others, "key").where(F.levenshtein("word", "near", 1) == 1)
    return met.select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last one. Every step doubles the distance that is covered."""
    found = materialised(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        found = materialised(found.join(further, "root", "left"))
        if found.where("_next is not null").isEmpty():
            return found.select("word", "root")
        found = found.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """The words of ``text`` with their commonest variant and the root of their group.

    Words have at least ``min_length`` letters and ``min_count`` occurrences.
    Two are near if they differ by exactly one inserted, deleted or replaced
    letter. ``form`` is the near word with the largest count (ties: the first
    in code-point order) if that is at least ``ratio`` (more than 1) times the word's own,
    else null. ``root`` is the last word reached by following forms, or the
    word itself. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (near
    words) and ``form_n``. Null, empty and repeated texts need no care; other columns are ignored, and an
    empty table gives no rows.
    """
    words = word_counts(docs).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count))
    words = materialised(words)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    much = -F.col("best.n") >= ratio * F.col("n")
    words = words.join(near, "word", "left").select(
        "word", F.when(much, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(much, -F.col("best.n")).alias("form_n")
    )
    words = materialised(words)
    roots = _roots(words.where("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
