"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words. Dividing it by the source's size
gives the copies that every document of the source should have, such as
1.3. The whole part is certain; the fraction is rounded so that the source's
total stays put: two documents at a time, words move from one fraction to the
other in a random direction until one of them is a whole copy or none. That
document is decided and the other meets the next one. Groups of about
:data:`GROUP` documents are rounded side by side, and the one undecided
document that each leaves goes on to the next level of the tree. The last one
of a source takes the nearer whole number, so a source misses its target by
less than one document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import WORD, keyed, materialised, row_key, small_side
from storeflow.operators.ordering import ordered_positions

GROUP = 100


def cycled_weights(*weights: float) -> Column:
    """Weights dealt out in turn to the sources in code-point order."""
    return F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Add ``target``: ``total`` shared out by ``weight``, at most ``most`` times ``source_size``.

    What a full source can't take is shared again among the others by weight.
    Each pass raises the words per unit of weight until no more source fills up.
    """
    full = F.col("source_size") * F.lit(float(most))
    level = 0.0
    while True:
        share = F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum(F.when(full <= share, full)).alias("kept"), F.sum(F.when(full > share, F.col("weight"))).alias("open")
        ).first()
        raised = (total - (row["kept"] or 0.0)) / row["open"] if row["open"] else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(full, F.col("weight") * F.lit(level)).cast("double"))


def _uniform(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def _rounded(items: Column, seed: int) -> Column:
    """Fold an array of (mass, want, item) into ``done``, the decided items, and ``rest``, the one left over."""

    def with_want(x: Column, want: Column) -> Column:
        return F.struct(x["mass"].alias("mass"), want.alias("want"), x["item"].alias("item"))

    def decided(x: Column, copy: int) -> Column:
        return F.struct(x["item"].alias("item"), F.lit(copy).alias("copy"))

    def meet(state: Column, x: Column) -> Column:
        rest = state["rest"]
        room_rest, room_x = rest["mass"] - rest["want"], x["mass"] - x["want"]
        gain, loss = F.least(room_rest, x["want"]), F.least(rest["want"], room_x)
        luck = _uniform(F.lit(seed), rest["item"]["key"], x["item"]["key"])
        to_rest = luck * (gain + loss) < loss
        left = (
            F.when(to_rest & (room_rest <= x["want"]), with_want(x, x["want"] - gain))
            .when(to_rest, with_want(rest, rest["want"] + gain))
            .when(rest["want"] <= room_x, with_want(x, x["want"] + loss))
            .otherwise(with_want(rest, rest["want"] - loss))
        )
        done = (
            F.when(to_rest & (room_rest <= x["want"]), decided(rest, 1))
            .when(to_rest, decided(x, 0))
            .when(rest["want"] <= room_x, decided(rest, 0))
            .otherwise(decided(x, 1))
        )
        return F.struct(left.alias("rest"), F.concat(state["done"], F.array(done)).alias("done"))

    first = F.element_at(items, 1)
    none = F.filter(F.array(decided(first, 0)), lambda _: F.lit(False))
    return F.aggregate(F.slice(items, 2, F.size(items)), F.struct(first.alias("rest"), none.alias("done")), meet)


def mixing_plan(docs: DataFrame, weight: Column, share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weight`` is computed
    per source from ``source`` and ``position``, its place in code-point order
    (null last). The mix has ``share`` times the words of ``docs``, and no
    source more than ``most`` times its own.

    Returns one row per different row of ``docs``: ``key``, ``doc_id``,
    ``source``, ``rows`` (how often it is repeated), ``size`` (its words, 0
    for a null text), ``source_size``, ``target`` (its source's), ``copies``
    and ``more``: each repeat is taken ``copies`` times, and ``more`` of them
    once more. However often a row is repeated, chance decides about one
    repeat only. Wordless documents are rounded among themselves. An empty
    table gives no rows. Reruns agree, because chance comes from hashes of
    the keys.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = materialised(
        docs.select(row_key().alias("key"), "doc_id", "source", size.alias("size"))
        .groupBy("key", "doc_id", "source", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count(F.lit(1)).alias("units")
    )
    sources = ordered_positions(sources, [F.col("source").asc_nulls_last()])
    sources = materialised(sources.withColumn("weight", weight.cast("double")).drop("position"))
    whole = sources.agg(F.sum("source_size"), F.max("units")).first()
    sources = materialised(source_targets(sources, share * (whole[0] or 0), most))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    by_source = small_side(sources.select(F.col("source").alias("of"), "source_size", "target", "units", ratio.alias("ratio")))

    def with_source(df: DataFrame) -> DataFrame:
        return df.join(by_source, df["source"].eqNullSafe(by_source["of"])).drop("of")

    mass = F.greatest("size", F.lit(1)).cast("double")
    extra = F.col("rows") * (F.col("ratio") - F.floor("ratio"))  # repeats that are taken once more
    item = F.struct("key", "doc_id", "size", "rows")
    groups = F.ceil(F.col("units") / GROUP)
    level = with_source(units).select(
        "source",
        (F.col("size") == 0).alias("wordless"),
        F.pmod(F.xxhash64(F.lit(seed), "key"), groups).alias("slot"),
        F.struct(mass.alias("mass"), (mass * (extra - F.floor(extra))).alias("want"), item.alias("item")).alias("unit"),
    )
    done, slots = [], math.ceil((whole[1] or 0) / GROUP)
    while True:
        grouped = level.groupBy("source", "wordless", "slot").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        rounded = materialised(grouped.select("source", "wordless", "slot", _rounded(F.col("units"), seed).alias("r")))
        done.append(rounded.select("source", F.explode("r.done").alias("d")).select("source", "d.item", "d.copy"))
        if slots <= 1:
            break
        slots = math.ceil(slots / GROUP)
        level = rounded.select("source", "wordless", F.floor(F.col("slot") / GROUP).alias("slot"), F.col("r.rest").alias("unit"))
    last = (F.col("r.rest.want") * 2 >= F.col("r.rest.mass")).cast("int")
    out = rounded.select("source", "r.rest.item", last.alias("copy"))
    for part in done:
        out = out.unionByName(part)
    taken = with_source(out).select("item.*", "source", "source_size", "target", "ratio", "copy")
    taken = taken.withColumn("taken", F.floor("ratio") * F.col("rows") + F.floor(extra) + F.col("copy"))
    copies, more = F.floor(F.col("taken") / F.col("rows")).cast("int"), F.col("taken") % F.col("rows")
    return taken.drop("ratio", "copy").withColumns({"copies": copies, "more": more}).drop("taken")


def mixed_documents(docs: DataFrame, weight: Column, share: float = 1.5, most: int = 2) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mixing_plan` takes it, with the same columns.

    Where only some repeats of a row are taken once more, they are numbered to tell which. That is spread over many tasks.
    """
    taken = mixing_plan(docs, weight, share, most).where("copies > 0 or more > 0").select("key", "source", "copies", "more")
    taken = materialised(taken)
    both = (F.col("d.key") == F.col("p.key")) & F.col("d.row.source").eqNullSafe(F.col("p.source"))
    rows = keyed(docs).alias("d").join(small_side(taken).alias("p"), both).select("d.key", "d.row", "p.copies", "p.more")

    def repeated(rows: DataFrame) -> DataFrame:
        return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")

    if taken.where("more > 0").isEmpty():
        return repeated(rows)
    unit = F.xxhash64("key", F.col("row.source").isNull(), "row.source").alias("unit")
    some = materialised(rows.where("more > 0").select(unit, "row", "copies", "more", F.monotonically_increasing_id().alias("turn")))
    some = ordered_positions(some, [F.col("turn")], partition_by=["unit"], broadcast_offsets=False)
    some = some.withColumn("copies", F.col("copies") + (F.col("position") <= F.col("more")).cast("int"))
    return repeated(rows.where("more = 0")).unionByName(repeated(some))
