"""SimHash near-duplicates, found with tables of distances to reference fingerprints.

A fingerprint has 64 bits; two documents are linked if theirs differ in a few
bits at most. Candidates share some blocks of bits exactly: of ``max_bits +
spare`` blocks, at most ``max_bits`` can differ, so two linked fingerprints
agree in ``spare`` blocks and meet in the table made for these. Inside a
table's bucket, the distances of every fingerprint to fixed references are
computed once. Distances can't differ more between two fingerprints than the
fingerprints do themselves, so most pairs go without a look at their bits;
what is left is verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import keyed, lookup, materialised, row_key, small_side
from storeflow.llm.components import connected_components

SEED = 42
#: The reference fingerprints.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)], dtype=np.uint64)
#: Fingerprints of a bucket that one task compares with as many others. Larger buckets are cut into such blocks.
BLOCK = 4096


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """The 64-bit SimHash of all shingles of ``words`` words, repeats included; 0 without words.

    ASCII capitals count as small letters. A text of fewer words is one shingle.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words)), strict=False) if len(tokens) > words else [tokens]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(s), SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """:func:`fingerprint` of a text column, as the long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text.cast("binary"))


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give linked positions the same, smallest label."""
    while (label[i] != label[j]).any():
        a, b = label[i], label[j]
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while (label[label] != label).any():
            label = label[label]
    return label


def star_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each id to the smallest one of its group among these fingerprints; ids that are their own smallest are left out."""
    order = np.argsort(ids, kind="stable")
    prints, ids = prints[order], ids[order]
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    label = np.arange(len(prints))
    for at in range(0, len(prints), 256):
        own = table[at : at + 256]
        i, j = np.nonzero(np.abs(own[:, :1] - table[None, at:, 0]) <= max_bits)
        i, j = i[i < j], j[i < j]
        for k in range(1, len(PIVOTS)):
            near = np.abs(own[i, k] - table[at + j, k]) <= max_bits
            i, j = i[near], j[near]
        near = np.bitwise_count(prints[at + i] ^ prints[at + j]) <= max_bits
        label = _merge(label, at + i[near], at + j[near])
    linked = label != np.arange(len(prints))
    return ids[linked], ids[label[linked]]


def _linked_by_bucket(batches: Iterable[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Apply :func:`star_links` to each run of equal ``bucket`` values, also where a run spans batches."""
    rest = None
    for batch in _with_end(batches):
        rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
        if rows is None or not len(rows):
            continue
        bucket = rows["bucket"].to_numpy()
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        bounds = [0, *cuts.tolist(), len(rows)]
        if batch is not None:
            bounds.pop()
        prints, ids = rows["print"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        found = [star_links(prints[a:b], ids[a:b], max_bits) for a, b in zip(bounds, bounds[1:], strict=False) if b - a > 1]
        if found:
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})
        rest = rows.iloc[bounds[-1] :]


def _with_end(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _tables(count: int, max_bits: int) -> list[list[tuple[int, int]]]:
    """For each table, its blocks as (first bit, bits): as few tables as keep buckets of evenly spread fingerprints small."""
    for spare in range(1, 5):
        blocks = max_bits + spare
        if count >> (64 * spare // blocks) < BLOCK:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [[(edges[i], edges[i + 1] - edges[i]) for i in kept] for kept in combinations(range(blocks), spare)]


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between ids whose fingerprints differ in at most ``max_bits`` bits, enough to connect each group.

    ``prints`` is materialised and has the different fingerprints ``print``, each with an ``id``.
    """
    keys = [
        F.xxhash64(F.lit(k), *(F.shiftrightunsigned("print", at).bitwiseAND(F.lit((1 << bits) - 1)) for at, bits in table))
        for k, table in enumerate(_tables(prints.count(), max_bits))
    ]
    rows = prints.select("print", "id", F.explode(F.array(*keys)).alias("bucket"))
    large = materialised(rows.groupBy("bucket").count().where(F.col("count") > BLOCK))
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    rows = rows.join(small_side(large), "bucket", "left").select("print", "id", "bucket", blocks.alias("blocks"))
    own = F.pmod(F.hash("print"), F.col("blocks"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    rows = rows.select(pair.alias("bucket"), "print", "id").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInPandas(lambda batches: _linked_by_bucket(batches, max_bits), "a long, b long")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``key``, ``doc_id``, ``print`` and ``group`` of every row; a group is named by one of its fingerprints."""
    rows = materialised(docs.select(row_key().alias("key"), "doc_id", fingerprints(F.col("text"), words).alias("print")))
    prints = materialised(rows.select("print").distinct().withColumn("id", F.col("print")))
    groups = connected_components(near_links(prints, max_bits)).select(F.col("node").alias("print"), "root")
    return lookup(rows, groups, "print").select("key", "doc_id", "print", F.coalesce("root", "print").alias("group"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The fingerprint of every row of ``docs`` and the smallest ``doc_id`` that its links reach.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``key`` (see
    :func:`storeflow.llm.common.row_key`), ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.
    Texts without words, null ones included, have fingerprint zero and are
    linked like any other. Texts are linked by their fingerprints alone: different texts under one
    id stay apart, and rows without an id link others too. A group without any id has a null ``component_id``.
    """
    rows = materialised(_grouped(docs, words, max_bits))
    named = lookup(rows, rows.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group")
    return named.select("key", "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last, and rows with equal ids are ordered by a hash of id and text. Fully repeated rows are reduced to one as well.
    """
    rows = materialised(_grouped(docs, words, max_bits).groupBy("group", "key", "doc_id").count())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = materialised(rows.groupBy("group").agg(F.min_by(F.struct("key", "count"), order).alias("row")).select("row.*"))
    gone = materialised(rows.select("key").join(kept, "key", "left_anti"))
    found = keyed(docs).join(small_side(gone), "key", "left_anti")
    repeated = materialised(kept.where("count > 1").select("key"))
    if repeated.isEmpty():
        return found.select("row.*")
    repeated = small_side(repeated)
    return found.join(repeated, "key", "left_anti").union(found.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("row.*")
