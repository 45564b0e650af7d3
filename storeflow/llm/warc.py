"""WARC archives as a Spark data source, and web pages stored in them without repeats.

``spark.read.format("warc")`` plans a partition for every archive, or for
several small ones. A record's headers are read first. Conditions on them, such as the record
type, are pushed down, and the payload of a record that fails them is skipped without being decoded.

``df.write.format("warc")`` writes archives of limited size. A list of the
files that a finished job has written goes last, so what a stopped or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from storeflow.llm.common import lookup

#: Columns that come from a record's own headers, and their names there.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
COLUMNS = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"
#: Says that a revisit has the same payload as the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A list of written archives has this prefix.
LISTED = "_archives-"
#: An archive is closed when it has so many bytes. Smaller ones are read together up to this size.
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 26
#: Bytes of payloads that are handed to Spark at once, about.
BATCH_BYTES = 1 << 24
NOT_IN_HEADERS = re.compile(r"[\x00-\x20\x7f]")


@dataclass
class Archives(InputPartition):
    paths: tuple[str, ...]


@dataclass
class Written(WriterCommitMessage):
    paths: tuple[str, ...]


def _digest_from_header(value: str | None) -> str | None:
    """A SHA-1 digest in base 32 as hex digits; other digests stay as they are."""
    kind, _, digits = (value or "").partition(":")
    return base64.b32decode(digits).hex() if kind.lower() == "sha1" and len(digits) == 32 else value


def _header_block(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields by lower-cased name up to the empty line, and how many bytes they took."""
    fields, last, size = {}, None, 0
    while line := stream.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and last:
            fields[last] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        last = name.strip().lower()
        fields[last] = value.strip()
    return fields, size


def read_records(stream: io.BufferedIOBase, wanted: Sequence[tuple[str, frozenset]] = (), payloads: bool = True) -> Iterator[tuple]:
    """The records of an archive whose header columns have ``wanted`` values, as in :data:`COLUMNS`."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, _ = _header_block(stream)
        left = int(fields.get("content-length", 0))
        row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = _digest_from_header(row["payload_digest"])
        if any(row[column] not in values for column, values in wanted):
            stream.seek(left, 1)
            continue
        size = None
        if fields.get("content-type", "").startswith("application/http"):
            http, taken = _header_block(stream)
            left -= taken
            if row["record_type"] == "revisit" and http.get("content-length", "").isdecimal():
                size = int(http["content-length"])
        payload = None
        if payloads and row["record_type"] != "revisit":
            payload = stream.read(left)
            if len(payload) < left:
                raise ValueError(f"the archive ends inside the record {row['record_id']}")
        else:
            stream.seek(left, 1)
        yield (*row.values(), left if size is None else size, payload)


class WarcReader(DataSourceReader):
    """Options: ``path``, and ``payloads`` (``false`` leaves all payloads null and unread)."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() != "false"
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], frozenset(f.value if isinstance(f, In) else [f.value])))
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = {f.path: f.size for f in store.get_file_info(fs.FileSelector(root)) if f.is_file}
        lists = [path for path in found if path.rpartition("/")[2].startswith(LISTED)]
        if lists:
            names = sorted(name for path in lists for name in store.open_input_stream(path).read().decode().split())
        else:
            names = sorted(path.rpartition("/")[2] for path in found if path.endswith((".warc", ".warc.gz")))
        out, room = [[]], READ_BYTES
        for name in names:
            size = found[path := f"{root.rstrip('/')}/{name}"]
            if out[-1] and size > room:
                out.append([])
                room = READ_BYTES
            out[-1].append(path)
            room -= size
        return [Archives(tuple(paths)) for paths in out]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        names = [*HEADERS, "payload_length", "payload"]
        types = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        schema, rows, held = pa.schema(list(zip(names, types, strict=True))), [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                for row in read_records(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, self.wanted, self.payloads):
                    rows.append(row)
                    held += 500 + len(row[-1] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema=schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], schema=schema)


def record_bytes(row: dict, date: str) -> bytes:
    """A record of a page that was fetched, or of one that repeats another's payload."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    size = len(payload) if row["payload_length"] is None else row["payload_length"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    fields = {name: row[column] for column, name in HEADERS.items()}
    fields["WARC-Date"] = row["date"] or date
    for name in ("WARC-Record-ID", "WARC-Refers-To"):
        fields[name] = fields[name] and f"<{fields[name]}>"
    if row["payload_digest"]:
        fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    if revisit:
        fields["WARC-Profile"] = SAME_PAYLOAD
    block = http if revisit else http + payload
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{name}: {NOT_IN_HEADERS.sub(lambda m: f'%{ord(m[0]):02X}', value)}\r\n" for name, value in fields.items() if value]
    return b"".join([b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"])


class WarcWriter(DataSourceArrowWriter):
    """Options: ``path``, and ``compression`` (``gzip`` packs each record on its own, ``none`` lets readers jump over payloads)."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.gzip = options["path"], options.get("compression", "none") == "gzip"
        self.date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        names, file, size = [], None, 0
        try:
            for batch in iterator:
                for i in range(len(batch)):
                    if file is None:
                        names.append(f"{uuid.uuid4().hex}.warc{'.gz' * self.gzip}")
                        file, size = store.open_output_stream(f"{root.rstrip('/')}/{names[-1]}", compression=None, buffer_size=1 << 20), 0
                    data = record_bytes({name: batch.column(name)[i].as_py() for name in batch.schema.names}, self.date)
                    size += file.write(gzip.compress(data, 1) if self.gzip else data)
                    if size > ARCHIVE_BYTES:
                        file = file.close()
        finally:
            if file is not None:
                file.close()
        return Written(tuple(names))

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root.rstrip('/')}/{LISTED}{uuid.uuid4().hex}", compression=None) as file:
            file.write("\n".join(name for m in messages if m for name in m.paths).encode())


class WarcDataSource(DataSource):
    """Archives in a folder of any file system that Arrow can open (local, HDFS, S3, GCS)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added: use the mode 'append'")
        return WarcWriter(dict(self.options))


def use_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with conditions pushed down to it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``; see :data:`COLUMNS`. Without ``payloads`` only headers are read."""
    use_warc(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)


def archive_records(pages: DataFrame, least: int = 1000) -> DataFrame:
    """A record for each page, in which a payload of ``least`` bytes or more is stored once.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored, and a null ``html`` is
    an empty payload. Of equal payloads, the page with the largest id is the ``response``, and the others
    are ``revisit`` records that refer to it; rows that share that id, or a payload without any id, are all responses. Smaller payloads are always stored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").alias("id"), F.col("url"), payload.alias("payload"))
    pages = pages.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    large = pages.where(F.col("size") >= least)
    repeated = large.groupBy("digest").agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n"))
    found = lookup(pages, repeated.where("n > 1 and stored is not null").select("digest", "stored"), "digest")
    revisit = (F.col("size") >= least) & ~F.col("stored").eqNullSafe(F.col("id")) & F.col("stored").isNotNull()

    def name(column: str):
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    return found.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name("id").alias("record_id"),
        F.lit(None).cast("string").alias("date"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name("stored")).alias("refers_to"),
        F.col("digest").alias("payload_digest"),
        F.col("size").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_archives(records: DataFrame, folder: str, compression: str = "none") -> None:
    """Add ``records`` to the archives in ``folder``."""
    use_warc(records.sparkSession)
    records.write.format("warc").option("compression", compression).mode("append").save(folder)
