"""Documents' lengths from flat token files that have no index.

Such a file is one token id after another, each document followed by an
end-of-document id. Files may have any size, so Spark reads each in blocks,
and a document may run on into the next block or file. The end-of-document
id is looked for with vector comparisons. A task doesn't know how far into
its file a block starts, so it can't tell where a token begins; it measures
the pieces between separators for each way that the tokens may lie. Two
prefix sums settle the rest: bytes before a block tell which way is right,
separators before it which pieces belong to the same document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.llm.common import materialised, small_side
from storeflow.operators.ordering import ordered_positions

#: Spark's line reader leaves these out at the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


class Pieces:
    """The bytes between separators in one block, for each offset (``phase``) that its first whole token may have."""

    def __init__(self, separator: bytes) -> None:
        self.separator, self.size = separator, 0
        self.ends, self.found = [0] * len(separator), [0] * len(separator)

    def add(self, content: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
        """Phase, place of the first piece and lengths of the pieces that end in ``content``. No separator may run on beyond it."""
        data, width = np.frombuffer(content, dtype=np.uint8), len(self.separator)
        last = len(data) - width + 1
        hits = np.flatnonzero(data[: max(0, last)] == self.separator[0])
        for k in range(1, width):
            hits = hits[data[hits + k] == self.separator[k]]
        hits = hits + self.size
        self.size += len(data)
        for phase in range(width):
            if len(own := hits[hits % width == phase]):
                yield phase, self.found[phase], own - np.concatenate([[self.ends[phase]], own[:-1] + width])
                self.ends[phase], self.found[phase] = int(own[-1]) + width, self.found[phase] + len(own)

    def rest(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """The same for what follows the last separator."""
        for phase, (end, found) in enumerate(zip(self.ends, self.found, strict=True)):
            yield phase, found, np.array([self.size - end])


def _pieces(batches: Iterable[pa.RecordBatch], separator: bytes, line_end: bytes) -> Iterator[pa.RecordBatch]:
    """Measure the blocks whose lines arrive one after another."""

    def rows(block: tuple[str, int], part: tuple[int, int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        phase, first, lengths = part
        for at in range(0, len(lengths), 1 << 16):
            own = lengths[at : at + (1 << 16)]
            places = np.arange(first + at, first + at + len(own))
            columns = [[block[0]] * len(own), np.full(len(own), block[1]), np.full(len(own), phase, dtype=np.int32), places, own]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["path", "block", "phase", "piece", "bytes"])

    block, pieces = None, Pieces(separator)
    for batch in batches:
        paths, starts = batch.column("path"), batch.column("block").to_numpy()
        changed = (starts[1:] != starts[:-1]) | (paths.slice(1).to_numpy(False) != paths.slice(0, max(0, len(paths) - 1)).to_numpy(False))
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            own = (paths[a].as_py(), int(starts[a]))
            if own != block:
                for part in pieces.rest() if block else ():
                    yield from rows(block, part)
                block, pieces = own, Pieces(separator)
            for part in pieces.add(line_end.join([*batch.column("value").slice(a, b - a).to_pylist(), b""])):
                yield from rows(block, part)
    for part in pieces.rest() if block else ():
        yield from rows(block, part)


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2") -> DataFrame:
    """Tokens of each document in the files of ``folder``, read in the order of their names.

    ``dtype`` is numpy's name for the tokens' type and byte order. Returns
    ``document`` (its place, from 1) and ``n_tokens``, the separator not
    counted. Documents without tokens count; what follows the last separator
    is a document only if it has tokens. An empty folder gives no rows.

    Files are cut into blocks at a byte that the separator doesn't have, so
    none is cut in two. Memory is bounded by the longest stretch without that byte.
    """
    mark = np.array([separator], dtype=dtype).tobytes()
    width, line_end = len(mark), next(bytes([b]) for b in range(10, 10 + len(mark) + 1) if b not in mark)
    lines = spark.read.option("lineSep", line_end.decode()).text(folder)
    lines = lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value")
    )
    schema = "path string, block long, phase int, piece long, bytes long"
    found = materialised(lines.mapInArrow(lambda batches: _pieces(batches, mark, line_end), schema))

    # One row for each block and phase.
    blocks = found.groupBy("path", "block", "phase").agg(F.max("piece").alias("separators"), F.sum("bytes").alias("bytes"))
    blocks = blocks.withColumn("bytes", F.col("bytes") + width * F.col("separators"))
    sizes = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_path").alias("path"), "length")
    one_file = Window.partitionBy("path", "phase")
    in_order = one_file.orderBy("block")
    # Every line counts with its end, which a file's last one may lack.
    surplus = F.sum("bytes").over(one_file) - F.col("length")
    lead = F.when(surplus < 0, len(BYTE_ORDER_MARK)).otherwise(0)
    blocks = blocks.join(sizes, "path").select(
        "*",
        (F.sum("bytes").over(in_order) - F.col("bytes") + lead).alias("start"),
        F.when(F.row_number().over(in_order) == 1, lead).otherwise(0).alias("more"),
        F.when(F.lead("block").over(in_order).isNull(), surplus + lead).otherwise(0).alias("less"),
    )
    blocks = materialised(blocks.where(F.col("phase") == F.pmod(-F.col("start"), F.lit(width))).withColumn("separators", F.col("separators").cast("double")))
    if mark[0] in BYTE_ORDER_MARK and not blocks.where("more > 0").isEmpty():
        raise ValueError(f"separator {separator} can't be told from the byte order mark that a file in {folder} starts with")

    before = ordered_positions(blocks, [F.col("path"), F.col("block")], running_sum="separators")
    before = materialised(before.withColumn("before", (F.col("running_total") - F.col("separators")).cast("long")))
    placed = found.join(small_side(before.drop("bytes")), ["path", "block", "phase"])
    own = F.col("bytes") + F.when(F.col("piece") == 0, F.col("more")).otherwise(0)
    own = own - F.when(F.col("piece") == F.col("separators"), F.col("less")).otherwise(0)
    placed = placed.select((F.col("before") + F.col("piece") + 1).alias("document"), own.alias("bytes"))
    whole = placed.groupBy("document").agg((F.sum("bytes") / width).cast("long").alias("n_tokens"))
    total = before.agg(F.max(F.col("before") + F.col("separators"))).first()[0]
    return whole.where((F.col("document") <= int(total or 0)) | (F.col("n_tokens") > 0))
