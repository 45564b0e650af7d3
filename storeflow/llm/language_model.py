"""Scoring text with a byte-level model: prediction by partial matching.

A byte is predicted from the longest context, up to six bytes, that the
training texts have; if it never followed there, an escape leads to the next
shorter one. Escapes are estimated from how many different bytes a context has
had, and bytes that a longer context knows are excluded from the shorter ones.

The model has every context of every training text, so it grows with the
corpus and is never in one place. Texts are put into blocks, and each block
lists the windows (a context and the byte behind it) that it has. The lists are
dealt out by the last three bytes of the context, which brings a context
together with its shorter ones; there the windows are counted over all blocks
and get their probabilities, which go back to the blocks that asked. The few
most frequent contexts, which would make large parts, are dealt out by one byte more. Only the
counts of shorter contexts and of these go to every task; they are few in any corpus.

A word-frequency score is computed alongside. Word counts grow with the
corpus: the commonest ones are sent to every task, all others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.llm.common import materialised

DEPTH = 6
#: Contexts up to this length are known to every task; longer ones are dealt out by one byte more.
SHORT = 2
#: Parts that the windows are dealt out to, and as many for those of frequent contexts.
PARTS = 1024
#: Contexts that count as frequent, and the bytes of each piece that they are counted in. They only decide where windows go.
FREQUENT, LOOKED_AT = 256, 1 << 16
#: Bytes of text in a block, and in a piece of it that is read at once, about.
BLOCK = 1 << 26
PIECE = 1 << 20
#: Groups of parts, of which one at a time is added up over the pieces of a block.
GROUPS = 16
#: The commonest words, looked up in memory.
COMMON_WORDS = 200_000
#: Different words that a task counts before it hands them on.
HELD_WORDS = 100_000
#: Stands behind every text, and so before the next one.
EDGE = b"\0"
#: The key of a text's end among the words, none of which is empty.
END = b""


class Level(NamedTuple):
    """What followed the contexts of one length. Windows and contexts are sorted."""

    windows: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    #: By context: how many bytes followed, and how many different ones.
    total: np.ndarray
    kinds: np.ndarray
    #: By context: how often the bytes that it knows followed the next shorter one.
    below: np.ndarray


def _joined(texts: list[bytes | None]) -> tuple[bytes, np.ndarray]:
    """Lower-cased texts, each with an edge behind it, and where each starts."""
    small = [(t or b"").lower() for t in texts]
    starts = np.cumsum([0, *(len(t) + 1 for t in small[:-1])])
    return EDGE.join([*small, b""]), starts


def windows(data: bytes) -> np.ndarray:
    """For each byte of joined texts a number: the bytes before it, the nearest one highest, then the byte itself.

    Nothing is remembered across an edge: what is before it counts as edges too.
    """
    held = EDGE * DEPTH + data + EDGE * 2
    before = np.ndarray(len(data), dtype="<i8", buffer=held, strides=(1,)) & ((1 << 8 * DEPTH) - 1)
    own = np.frombuffer(data, dtype=np.uint8)
    keys = before << 8 | own
    edges = np.flatnonzero(own == 0)
    for far in range(1, DEPTH):
        edges = edges[edges + far < len(data)]
        keys[edges + far] &= ~((1 << 8 * (DEPTH + 1 - far)) - 1) | 255
    return keys


def _summed(keys: Sequence[np.ndarray], n: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and the sum of each one's numbers."""
    keys, n = np.concatenate(keys), np.concatenate(n)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _packed(numbers: np.ndarray) -> bytes:
    """Small or slowly growing whole numbers in little space."""
    steps = np.diff(numbers.astype("<i8"), prepend=0)
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), dtype=np.uint8)
    return np.cumsum(np.ascontiguousarray(steps.reshape(8, -1).T).view("<i8").ravel())


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts joined to pieces, either of training texts or of held-out ones; pieces in a row make up a block."""
    block, room = None, 0
    for batch in batches:
        held = batch.column("held_out")
        for out in (False, True):
            own = batch.filter(pc.equal(held, out))
            sizes = pc.fill_null(pc.binary_length(own.column("text")), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(own)], strict=True):
                if a == b:
                    continue
                part = own.slice(a, b - a)
                data, starts = _joined(part.column("text").to_pylist())
                if room <= 0:
                    block, room = part.column("at")[0].as_py(), BLOCK
                room -= len(data)
                texts = pa.StructArray.from_arrays([part.column("at"), part.column("doc_id"), pa.array(starts)], ["at", "doc_id", "start"])
                texts = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), texts)
                columns = [pa.array([block]), pa.array([out]), texts, pa.array([len(data)]), pa.array([pa.compress(data, "zstd", asbytes=True)])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "held_out", "texts", "size", "data"])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, bytes, np.ndarray]]:
    """Each piece as its row, its data and where its texts start."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in ("block", "held_out", "texts")}
            data = pa.decompress(batch.column("data")[i].as_buffer(), batch.column("size")[i].as_py(), "zstd", asbytes=True)
            yield row, data, row["texts"].values.field("start").to_numpy()


def _counted_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words; a word may come up several times."""
    words: Counter[bytes] = Counter()
    for _, data, starts in _read(batches):
        words.update(data.replace(EDGE, b" ").split() if data.count(EDGE) == len(starts) else _words(data, starts))
        words[END] += len(starts)
        if len(words) > HELD_WORDS:
            yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], ["word", "n"])
            words.clear()
    yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())], ["word", "n"])


def _words(data: bytes, starts: np.ndarray) -> Iterator[bytes]:
    """The words of joined texts of which some hold the edge byte themselves."""
    for a, b in zip(starts, [*starts[1:], len(data)], strict=True):
        yield from data[a : b - 1].split()


def _seen_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each context of :data:`SHORT` + 1 bytes occurs near the start of each piece."""
    for _, data, _ in _read(batches):
        found, n = np.unique(windows(data[:LOOKED_AT]) >> 8 * (DEPTH - SHORT), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["context", "n"])


def _parts(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The part of each window. Those of frequent contexts go by one byte more, to parts of their own."""
    context = keys >> 8 * (DEPTH - SHORT)
    often = np.isin(context, frequent, kind="table")
    context = np.where(often, keys >> 8 * (DEPTH - SHORT - 1), context)
    return (context * 0x9E3779B1 >> 22 & (PARTS - 1)) + PARTS * often


def _listed(batches: Iterable[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The different windows of each block by part, and how often training texts have them.

    Those of each piece are kept packed until the block is complete.
    """

    def rows() -> Iterator[pa.RecordBatch]:
        for packed in filter(None, held):
            found, n = _summed(*zip(*((_unpacked(keys, size), _unpacked(counts, size)) for keys, counts, size in packed), strict=True))
            packed.clear()
            part = _parts(found, frequent).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            found, n = found[order], n[order]
            parts, starts = np.unique(part[order], return_index=True)
            spans = list(zip(starts, [*starts[1:], len(found)], strict=True))
            columns = [pa.array(parts.astype(np.int32)), pa.array([block] * len(parts), pa.int64()), pa.array([b - a for a, b in spans], pa.int32())]
            columns += [pa.array([_packed(x[a:b]) for a, b in spans], pa.binary()) for x in (found, n)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "block", "size", "windows", "n"])

    block, held = None, [[] for _ in range(GROUPS)]
    for row, data, _ in _read(batches):
        if row["block"].as_py() != block:
            yield from rows()
            block = row["block"].as_py()
        found, n = np.unique(windows(data), return_counts=True)
        n *= not row["held_out"].as_py()
        group = _parts(found, frequent) % GROUPS
        for own, packed in enumerate(held):
            at = np.flatnonzero(group == own)
            if len(at):
                packed.append((_packed(found[at]), _packed(n[at]), len(at)))
    yield from rows()


def _shorter(keys: np.ndarray) -> np.ndarray:
    """Windows without the farthest byte of their context."""
    return keys >> 16 << 8 | keys & 255


def _short_counts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Counts of windows with ``length`` bytes of context."""
    for batch in batches:
        found = []
        for row in (batch.slice(at, 1).to_pylist()[0] for at in range(len(batch))):
            keys = _unpacked(row["windows"], row["size"])
            found.append(_summed([keys >> 8 * (DEPTH + 1 - length) << 8 | keys & 255], [_unpacked(row["n"], row["size"])]))
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _summed(*zip(*found, strict=True)))), ["window", "n"])


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for those that aren't there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def levels(keys: np.ndarray, n: np.ndarray, longest: int, known: dict[int, Level]) -> dict[int, Level]:
    """The levels from the sorted windows of the longest one down to those that are ``known``, which are included."""
    out = dict(known)
    keys, n = keys[n > 0], n[n > 0]
    for k in range(longest, len(known) - 1, -1):
        contexts = keys >> 8
        first = np.flatnonzero(np.diff(contexts, prepend=-1))
        less, at = np.unique(_shorter(keys), return_inverse=True)
        if k - 1 in known:
            fewer = _find(known[k - 1].windows, known[k - 1].n, less)
        else:
            fewer = np.bincount(at, n, len(less)).astype(np.int64)
        total, below = (np.add.reduceat(x, first) if len(first) else x for x in (n, fewer[at]))
        out[k] = Level(keys, n, contexts[first], total, np.diff(first, append=len(keys)), below)
        keys, n = less, fewer
    return out


def probabilities(model: dict[int, Level], keys: np.ndarray) -> np.ndarray:
    """log10 probability of the byte of each window in its context."""
    out, escape = np.zeros(len(keys)), np.zeros(len(keys))
    left, below, fewer = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
    for k in range(DEPTH, -1, -1):
        level, own = model[k], keys[left]
        context = own >> 8 * (DEPTH + 1 - k)
        n = _find(level.windows, level.n, context << 8 | own & 255)
        kinds = _find(level.contexts, level.kinds, context)
        whole = np.maximum(_find(level.contexts, level.total, context) - below + kinds - fewer, 1)
        seen = n > 0
        out[left[seen]] = escape[seen] + np.log10(n[seen] / whole[seen])
        escape = escape + np.log10(np.where(kinds > fewer, (kinds - fewer) / whole, 1))
        below, fewer = _find(level.contexts, level.below, context), kinds
        left, escape, below, fewer = (x[~seen] for x in (left, escape, below, fewer))
    out[left] = escape - np.log10(np.maximum(256 - fewer, 1))
    return out


def _answered(short: dict[int, Level], part: pa.Table) -> pa.Table:
    """The probabilities of a part's windows, for each block that has them."""
    sizes = part.column("size").to_pylist()
    asked, n = ([_unpacked(x, size) for x, size in zip(part.column(c).to_pylist(), sizes, strict=True)] for c in ("windows", "n"))
    keys, n = _summed(asked, n)
    worth = probabilities(levels(keys, n, DEPTH, short), keys).astype("<f4")
    worth = [worth[np.searchsorted(keys, own)].tobytes() for own in asked]
    return part.select(["block", "size", "windows"]).append_column("worth", pa.array(worth, pa.binary()))


class Lookup:
    """Values by whole number for many numbers at once; all of them must be there, and each key only once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values, self.tables = keys, values, []
        left = np.arange(len(keys), dtype=np.int32)
        while len(left):  # keys that lose their slot to another go to the next table
            bits = len(left).bit_length() + 1
            factor = np.uint64((0x9E3779B97F4A7C15 * (2 * len(self.tables) + 1)) & (1 << 64) - 1)
            table, slots = np.zeros(1 << bits, dtype=np.int32), self._slots(keys[left], factor, bits)
            table[slots] = left
            self.tables.append((factor, bits, table))
            left = left[table[slots] != left]

    @staticmethod
    def _slots(keys: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
        return (keys.view(np.uint64) * factor >> np.uint64(64 - bits)).view(np.int64)

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        at, left = np.zeros(len(wanted), dtype=np.int32), np.arange(len(wanted))
        for factor, bits, table in self.tables:
            own = wanted[left]
            found = table[self._slots(own, factor, bits)]
            at[left] = found
            left = left[self.keys[found] != own]
        return self.values[at]


def _scored(common: dict[bytes, int], worth: Callable[[np.ndarray], np.ndarray], answers: pa.Table, pieces: pa.Table) -> pa.Table:
    """A row for each text of a block, and one for each of its words that isn't common."""
    asked = zip(*(answers.column(c).to_pylist() for c in ("windows", "size")), strict=True)
    keys = np.concatenate([np.zeros(0, dtype=np.int64), *(_unpacked(*x) for x in asked)])
    table = Lookup(keys, np.frombuffer(b"".join(answers.column("worth").to_pylist()), dtype="<f4"))
    out = []
    for row, data, starts in _read(pieces.to_batches()):
        texts = row["texts"].values
        at = texts.field("at").to_pylist()
        n_tokens, n_known, base, rare, of = [], [], [], [], []
        for uid, a, b in zip(at, starts, [*starts[1:], len(data)], strict=True):
            words = [*data[a : b - 1].split(), END]
            known = [common.get(w, 0) for w in words]
            unknown = [w for w, n in zip(words, known, strict=True) if not n]
            counts = np.array(known, dtype=np.int64)
            n_tokens.append(len(words))
            n_known.append(len(words) - len(unknown))
            base.append(float(worth(counts[counts > 0]).sum()))
            rare += unknown
            of += [uid] * len(unknown)
        score = np.add.reduceat(table[windows(data)], starts, dtype=np.float64)
        held_out = pa.array([row["held_out"].as_py()] * len(at))
        own = [texts.field("doc_id"), held_out, *map(pa.array, (n_tokens, n_known, base, score))]
        own = pa.StructArray.from_arrays(own, ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])
        # No word begins with a space, so these keys match none and spread the rows evenly.
        keys = pa.array([b" %d" % uid for uid in at] + rare, pa.binary())
        columns = [pa.array(at + of, pa.int64()), keys, pa.concat_arrays([own, pa.nulls(len(rare), own.type)])]
        out.append(pa.RecordBatch.from_arrays(columns, ["at", "word", "text"]))
    return pa.Table.from_batches(out)


def score_texts(docs: DataFrame, held_out: Column, common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every text with models trained on the rows where ``held_out`` is false.

    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty. ASCII
    capitals count as small letters. Tokens are the words between ASCII white
    space and one end per text. Returns a row per row of ``docs``: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    frequency) and ``score`` (log10 probability by the byte model).
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    fields = f"block long, held_out boolean, texts array<struct<at:bigint,doc_id:{id_type},start:bigint>>, size long, data binary"
    pieces = materialised(texts.withColumn("at", F.monotonically_increasing_id()).mapInArrow(_pieces, fields))

    words = pieces.where("not held_out").mapInArrow(_counted_words, "word binary, n long")
    words = materialised(words.groupBy("word").agg(F.sum("n").alias("n")))
    tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    common = words.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    common = spark.sparkContext.broadcast(dict(zip(common["word"].to_pylist(), common["n"].to_pylist(), strict=True)))
    whole = tokens + 0.5 * (different + 1)

    def worth(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / whole)

    frequent = pieces.mapInArrow(_seen_contexts, "context long, n long").groupBy("context").agg(F.sum("n").alias("n"))
    frequent = frequent.orderBy(F.desc("n"), "context").limit(FREQUENT).toArrow()["context"].to_numpy()
    listed = pieces.mapInArrow(lambda batches: _listed(batches, frequent), "part int, block long, size int, windows binary, n binary")
    listed = materialised(listed)

    def counted(rows: DataFrame, length: int, known: dict[int, Level]) -> dict[int, Level]:
        found = rows.select("size", "windows", "n").mapInArrow(lambda batches: _short_counts(batches, length), "window long, n long")
        found = found.groupBy("window").agg(F.sum("n").alias("n")).orderBy("window").toArrow()
        return levels(found["window"].to_numpy(), found["n"].to_numpy(), length, known)

    short = counted(listed, SHORT, {})
    longer = counted(listed.where(F.col("part") >= PARTS), SHORT + 1, short)
    known = spark.sparkContext.broadcast([{k: tuple(level) for k, level in x.items()} for x in (short, longer)])

    def answered(part: pa.Table) -> pa.Table:
        own = known.value[part.column("part")[0].as_py() >= PARTS]
        return _answered({k: Level(*level) for k, level in own.items()}, part)

    answers = listed.groupBy("part").applyInArrow(answered, "block long, size int, windows binary, worth binary")

    fields = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double"
    rows = answers.groupBy("block").cogroup(pieces.groupBy("block")).applyInArrow(
        lambda answers, pieces: _scored(common.value, worth, answers, pieces), f"at long, word binary, text struct<{fields}>"
    )
    rare = F.col("text").isNull()
    rows = rows.join(words, "word", "left").select(
        "at",
        "text",
        F.when(rare, F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(whole))).alias("base"),
        F.when(rare & F.col("n").isNotNull(), 1).alias("known"),
    )
    rows = rows.groupBy("at").agg(
        F.max("text").alias("text"), F.coalesce(F.sum("base"), F.lit(0.0)).alias("base"), F.count("known").alias("known")
    )
    return rows.select(
        "text.doc_id", "text.held_out", "text.n_tokens", (F.col("text.n_known") + F.col("known")).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), (F.col("text.base") + F.col("base")).alias("base_score"), "text.score",
    )
