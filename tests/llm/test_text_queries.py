"""The text queries and the corpus pipeline on whole small tables: digests, odd rows and rows that must stay."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeflow.llm import pii, queries


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[str]:
    """Personal data by the patterns alone."""
    out = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    cards = ((m, re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text))
    out += [("card", m) for m, d in cards if 16 <= len(d) <= 19 and luhn(d)]
    phones = ((m, re.sub("[^0-9]", "", m[0])) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text))
    out += [("phone", m) for m, d in phones if 8 <= len(d) <= 15]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in out]


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return {r["doc_id"]: r["text"] or "" for r in queries.table(spark, odd_dir, "documents").collect()}


def test_personal_data_digests(spark, odd_dir, documents):
    rows = queries.personal_data(spark, odd_dir).collect()
    assert len(rows) == len(documents)
    for r in rows:
        spans = plain_spans(documents[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert Counter(s.split(":")[0] for s in spans) == Counter({k: r[f"n_{k}"] for k in pii.KINDS})
        assert set(spans) <= set(r["spans"].split(","))


def test_mix_of_the_table(spark, odd_dir, documents):
    rows = queries.mixed_sources(spark, odd_dir).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in documents.items()}
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)


def test_quality_of_held_out_documents(spark, odd_dir, documents):
    rows = {r["doc_id"]: r for r in queries.quality_scores(spark, odd_dir).collect()}
    assert rows.keys() == documents.keys()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for i, r in rows.items())
    labels = {r["doc_id"]: r["quality"] for r in queries.table(spark, odd_dir, "labels").collect()}
    good, bad = ([rows[i]["score"] for i, y in labels.items() if i in rows and rows[i]["held_out"] and y == k] for k in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad) > 0


def test_archived_and_clustered_tables(spark, odd_dir):
    pages = queries.archived_pages(spark, odd_dir).collect()
    html = {r["page_id"]: (r["html"] or "").encode() for r in queries.table(spark, odd_dir, "pages").collect()}
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in pages} == {i: (len(h), hashlib.sha1(h).hexdigest()) for i, h in html.items()}
    rows = queries.vector_clusters(spark, odd_dir).collect()
    assert sum(r["distance"] for r in rows) == rows[0]["inertia"] == sum({r["cluster"]: r["cluster_inertia"] for r in rows}.values())


def test_pipeline_keeps_what_each_stage_should(spark, odd_dir):
    docs = queries.table(spark, odd_dir, "documents")
    columns, item = docs.columns, queries.table(spark, odd_dir, "benchmark").first()["text"]
    clean = docs.where("text is not null").orderBy(F.desc(F.length("text"))).first().asDict()
    text = clean["text"]
    # Made-up rows: a copy, a text that holds a benchmark passage, one with an address, and two different texts under one id.
    made = [(10**9, text), (10**9 + 1, " ".join(reversed(text.split()))[:4000] + " " + item), (10**9 + 2, "write to jo@example.com " + text[200:5000]), (10**9 + 2, text[5000:9000])]
    more = spark.createDataFrame([tuple({**clean, "doc_id": i, "text": t}[c] for c in columns) for i, t in made], docs.schema)
    stages = dict(corpus_pipeline.STAGES)
    both = docs.unionByName(more).checkpoint()
    once = stages["near-duplicates"](spark, both, odd_dir).checkpoint()
    assert once.columns == columns and once.where(F.col("doc_id") == 10**9).isEmpty() and once.where(F.col("doc_id") == 10**9 + 2).count() == 2
    free = stages["benchmark decontamination"](spark, once, odd_dir)
    assert free.columns == columns and free.where(F.col("doc_id") == 10**9 + 1).isEmpty() and free.count() > 0.8 * once.count()
    redacted = stages["personal data"](spark, once, odd_dir)
    assert redacted.count() == once.count() and redacted.where("text like 'write to [EMAIL] %'").count() == 1
    good = stages["quality classifier"](spark, both.withColumn("_quality_score", F.lit("kept")), odd_dir)
    assert good.columns == [*columns, "_quality_score"] and good.where("_quality_score = 'kept'").count() == good.count() > 0.5 * both.count()
    for stage in stages.values():
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_pipeline_runs_whole(spark, small_dir):
    mixed = corpus_pipeline.run(spark, small_dir)
    docs = queries.table(spark, small_dir, "documents")
    assert mixed.columns[: len(docs.columns)] == docs.columns and mixed.join(docs, "doc_id", "left_anti").isEmpty() and mixed.count() > 0
