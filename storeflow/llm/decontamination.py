"""Benchmark decontamination with spaced seeds.

A seed is a window of tokens of which a fixed mask keeps some and ignores
the rest, so a replaced word inside the window needn't break the match. The
hashes of all windows of the documents are joined with those of the
benchmark; a hit names a document, an item and how far one is shifted
against the other. The item is then laid over the document at each of these shifts and
compared token by token; the document is read once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import keyed, materialised, row_key, small_side

#: 1: the token counts; 0: it may differ.
MASKS = ("1101001011", "1011100101")
#: Points for an equal token are 1, for a different one minus this.
MISMATCH = 2
#: A stretch counts from this many points, or from this share of the item's tokens.
LEAST_POINTS, LEAST_SHARE = 12, 0.6


def token_hashes(text: str = "text") -> Column:
    """Hashes of the lower-cased runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(tokens: str) -> Column:
    """Hashes of all windows, first those of the first mask, then those of the second, and so on."""
    span, t = len(MASKS[0]), F.col(tokens)
    starts = F.when(F.size(t) >= span, F.sequence(F.lit(0), F.size(t) - span)).otherwise(F.array().cast("array<int>"))

    def hashed(k: int, mask: str) -> Column:
        places = [j for j, bit in enumerate(mask) if bit == "1"]
        return F.transform(starts, lambda i: F.xxhash64(F.lit(k), *(F.get(t, i + j) for j in places)))

    return F.concat(*(hashed(k, mask) for k, mask in enumerate(MASKS)))


def _placed(df: DataFrame, name: str) -> DataFrame:
    """A row for each window: its ``seed`` and the place ``<name>_at`` where it starts."""
    windows = F.size("tokens") - len(MASKS[0]) + 1
    return df.select("*", F.posexplode(_seeds("tokens")).alias("at", "seed")).select(
        *(c for c in df.columns if c != "tokens"), "seed", (F.col("at") % windows).alias(f"{name}_at")
    )


def _points(a: Column, b: Column) -> Column:
    """The best score of any stretch of two aligned arrays."""
    steps = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(-MISMATCH))
    zero = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"))

    def step(s: Column, x: Column) -> Column:
        now = F.greatest(s["now"] + x, F.lit(0))
        return F.struct(now.alias("now"), F.greatest(s["best"], now).alias("best"))

    return F.aggregate(steps, zero, step, lambda s: s["best"])


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, some words of which may be replaced.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Returns ``key`` (see
    :func:`storeflow.llm.common.row_key`), ``doc_id``, ``item_id`` and
    ``points``: equal tokens minus twice the different ones in the best
    stretch, of which it needs 12, or 60 % of the item's tokens. Null and empty texts
    and items shorter than a seed match nothing; repeated rows give one row.
    """
    items = materialised(benchmark.select("item_id", token_hashes().alias("tokens")).distinct())
    seeds = materialised(_placed(items, "item").distinct())
    texts = docs.select(row_key().alias("key"), token_hashes().alias("tokens"))
    met = _placed(texts, "doc").join(small_side(seeds), "seed").select("key", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
    hits = materialised(met.groupBy("key", "item_id").agg(F.collect_set("shift").alias("shifts")))
    rows = keyed(docs).join(small_side(hits, F.size("shifts")), "key")
    rows = rows.select("key", "row.doc_id", "item_id", "shifts", token_hashes("row.text").alias("doc_tokens"))
    both = rows.join(small_side(items, F.size("tokens")), rows["item_id"].eqNullSafe(items["item_id"])).drop(items["item_id"])

    def points(shift: Column) -> Column:
        """The score of the part of the item that lies over the document."""
        item_from, doc_from = F.greatest(-shift, F.lit(0)), F.greatest(shift, F.lit(0))
        length = F.greatest(F.least(F.size("tokens") - item_from, F.size("doc_tokens") - doc_from), F.lit(0))
        return _points(F.slice("tokens", item_from + 1, length), F.slice("doc_tokens", doc_from + 1, length))

    enough = F.least(F.lit(LEAST_POINTS), F.ceil(F.size("tokens") * LEAST_SHARE))
    scored = both.select("key", "doc_id", "item_id", F.array_max(F.transform("shifts", points)).alias("points"), enough.alias("enough"))
    return scored.where("points >= enough").groupBy("key", "doc_id", "item_id").agg(F.max("points").alias("points"))
