"""Chat conversations from reply trees.

A message answers another one, so a conversation may branch. Self-joins walk
from every leaf to the root, twice as far each time, which gives the branches
as paths. Branches are ranked by their score, and each chosen one is written
as a conversation with its turns marked.

A turn is written as ``<turn>role``, a line break, the text and ``</turn>``
with a line break. In roles and texts a backslash is doubled and one is put
inside ``<turn>`` and ``</turn>`` after the ``<``, so no text can end its turn
or start another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.llm.common import materialised

OPEN, CLOSE = "<turn>", "</turn>\n"
#: Control strings (a line break only in roles) and how they are written inside a turn.
ESCAPES = (("</turn>", "<\\/turn>"), ("<turn>", "<\\turn>"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "<\\n>"))


def _replaced(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escaped(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """A text without control strings; null counts as empty."""
    text = _replaced(F.coalesce(text, F.lit("")), "\\", "\\\\")
    for old, new in pairs:
        text = _replaced(text, old, new)
    return text


def unescaped(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """The text that :func:`escaped` was given."""
    for old, new in reversed(pairs):
        text = _replaced(text, new, old)
    return _replaced(text, "\\\\", "\\")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Plain conversations as reply trees: each row of ``conv_id``, ``turn``, ``role``, ``text`` answers the one before.

    Rows that share a turn are ordered by role, then text. Rows without a conversation are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.where("conv_id is not null").select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message_id"))
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.withColumn("parent_id", parent).withColumn("score", F.lit(0.0))


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: ``conv_id``, ``leaf_id``, ``message_id``, ``height`` (0 at the leaf).

    A parent that doesn't exist makes its reply a root. Replies in a circle reach no leaf and give no path.
    """
    nodes = materialised(messages.select("conv_id", "message_id", "parent_id").dropDuplicates(["conv_id", "message_id"]))
    known = nodes.select("conv_id", F.col("message_id").alias("up"))
    jumps = nodes.select("conv_id", "message_id", F.col("parent_id").alias("up")).join(known, ["conv_id", "up"], "left_semi")
    jumps = materialised(jumps.select("conv_id", "message_id", "up"))
    leaves = nodes.join(jumps.select("conv_id", F.col("up").alias("message_id")), ["conv_id", "message_id"], "left_anti")
    paths = leaves.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    paths, step = materialised(paths), 1
    # A path from a leaf is never longer than the jumps left, so circles, which no leaf belongs to, end with them.
    limit = 2 * (nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0)
    while step < limit:
        higher = paths.join(jumps, ["conv_id", "message_id"])
        higher = materialised(higher.select("conv_id", "leaf_id", F.col("up").alias("message_id"), (F.col("height") + step).alias("height")))
        if higher.isEmpty():
            break
        paths = paths.union(higher)
        onward = jumps.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("top"))
        jumps = materialised(jumps.join(onward, ["conv_id", "up"]).select("conv_id", "message_id", F.col("top").alias("up")))
        step *= 2
    return paths


def formatted_conversations(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The ``best`` branches of each conversation, each as one text.

    ``messages`` needs ``conv_id``, ``message_id``, ``parent_id`` (null at a
    root), ``role``, ``text`` and ``score``. A branch scores the mean of its
    messages' scores (null: 0); ties go to the smaller leaf. Returns ``conv_id``, ``rank``,
    ``leaf_id``, ``formatted`` and ``loss``: an array of (start, length) in
    code points, from 1, of the texts with the role ``learn_from``.
    """
    messages = messages.dropDuplicates(["conv_id", "message_id"])
    rows = branches(messages).join(messages, ["conv_id", "message_id"])
    turn = F.struct(
        (-F.col("height")).alias("place"),
        F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"),
        F.concat(F.lit(OPEN), escaped(F.col("role"), ROLE_ESCAPES), F.lit("\n")).alias("head"),
        escaped(F.col("text")).alias("body"),
    )
    paths = rows.groupBy("conv_id", "leaf_id").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("score"), F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf_id"))
    chosen = paths.withColumn("rank", rank).where(F.col("rank") <= best)

    spans = F.array().cast("array<struct<start:int,length:int>>")
    start = F.struct(F.lit(1).alias("at"), spans.alias("loss"))

    def placed(state: Column, t: Column) -> Column:
        body, length = state["at"] + F.char_length(t["head"]), F.char_length(t["body"])
        own = F.when(t["learn"], F.array(F.struct(body.alias("start"), length.alias("length")))).otherwise(spans)
        return F.struct((body + length + len(CLOSE)).alias("at"), F.concat(state["loss"], own).alias("loss"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
    return chosen.select(
        "conv_id", "rank", "leaf_id", text.alias("formatted"), F.aggregate("turns", start, placed, lambda s: s["loss"]).alias("loss")
    )


def parsed_turns(formatted: Column) -> Column:
    """Read a formatted conversation back as an array of (role, text)."""
    turns = F.filter(F.split(formatted, CLOSE), lambda t: t != "")
    cut = F.lit(len(OPEN) + 1)

    def turn(t: Column) -> Column:
        line = F.instr(t, "\n")
        role, text = F.substring(t, cut, line - cut), F.substring(t, line + 1, F.char_length(t))
        return F.struct(unescaped(role, ROLE_ESCAPES).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, turn)


def loss_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"], s["length"])))
