"""Web archives: what is written comes back, repeats are stored once, and conditions on headers reach the reader."""

from __future__ import annotations

import gzip
import io

import pytest
from pyspark.sql import functions as F

from storeflow.llm import warc

SCHEMA = "page_id long, url string, html string, digest int"
LONG, OTHER = "é" * 600, "<p>WARC/1.1\r\n\r\n" + "x" * 2000


def pages(spark):
    """Pages with equal, short, empty and missing payloads, an address that would break a header, a missing id and a repeated row."""
    rows = [(1, "http://a/1", LONG), (2, "http://a/2\r\nX: y", LONG), (9, None, LONG), (3, "u", OTHER), (4, "u", "short"), (5, "u", "short")]
    rows += [(6, "u", ""), (7, "u", None), (8, "u", OTHER), (8, "u", OTHER), (None, "u", LONG)]
    return spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_return_what_they_got(spark, tmp_path, compression):
    records = warc.archive_records(pages(spark))
    warc.write_archives(records, str(tmp_path), compression)
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    got = {(r["record_id"], r["record_type"], r["refers_to"], r["payload_length"], None if r["payload"] is None else bytes(r["payload"]).decode()) for r in rows}
    page = "urn:page:{}".format
    want = {(page(i), "revisit", page(9), 1200, None) for i in (1, 2)} | {(None, "revisit", page(9), 1200, None), (page(9), "response", None, 1200, LONG)}
    want |= {(page(3), "revisit", page(8), len(OTHER), None), (page(8), "response", None, len(OTHER), OTHER)}
    want |= {(page(i), "response", None, len(t), t) for i, t in ((4, "short"), (5, "short"), (6, ""), (7, ""))}
    assert got == want and len(rows) == 11
    assert {r["payload_digest"] for r in rows} == {r["payload_digest"] for r in records.collect()}
    assert {r["target_uri"] for r in rows if r["record_id"] == page(2)} == {"http://a/2%0D%0AX:%20y"}


def test_conditions_on_headers_are_pushed_down(spark, tmp_path):
    warc.write_archives(warc.archive_records(pages(spark)), str(tmp_path))
    records = warc.read_archives(spark, str(tmp_path), payloads=False)
    revisits = records.where((F.col("record_type") == "revisit") & F.col("record_id").isin("urn:page:1", "urn:page:3"))
    assert revisits.count() == 2 and records.where("payload is not null").isEmpty() and records.where("payload_length = 1200").count() == 4
    reader = warc.WarcReader({"path": str(tmp_path)})
    kept = list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_length",), 3)]))
    assert kept == [warc.EqualTo(("payload_length",), 3)] and reader.wanted == [("record_type", frozenset(["revisit"]))]


def test_unwanted_payloads_are_not_read():
    rows = [{"record_type": t, "record_id": t, "date": None, "target_uri": None, "refers_to": None, "payload_digest": None, "payload_length": None, "payload": b"x" * 5000} for t in ("request", "response")]
    data = b"".join(warc.record_bytes(r, "2020-01-01T00:00:00Z") for r in rows)

    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            out = super().read(size)
            self.taken += len(out)
            return out

    stream = Counted(data)
    assert [r[0] for r in warc.read_records(stream, [("record_type", frozenset(["response"]))])] == ["response"] and stream.taken == 5000
    packed = gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(data[: len(data) // 2]) + gzip.compress(data[len(data) // 2 :])))
    assert [r[0] for r in warc.read_records(packed)] == ["request", "response"]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(data[:-600])))


def test_unlisted_archives_are_ignored_and_an_empty_table_has_none(spark, tmp_path):
    warc.write_archives(warc.archive_records(pages(spark).limit(0)), str(tmp_path))
    (tmp_path / "left-by-a-stopped-task.warc").write_bytes(b"WARC/1.1\r\n")
    assert warc.read_archives(spark, str(tmp_path)).count() == 0
