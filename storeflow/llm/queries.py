"""The text operators applied to whole tables.

Each function takes a session and the folder that holds the Parquet tables
(``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``) and returns one
result row per input row unless it says otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import centroids, decontamination, html_text, language_model, mixing, neighbours, pii, quality, reply_trees, simhash, warc
from storeflow.llm.common import materialised
from storeflow.session import fresh_dir

#: Documents that score less are rejected.
GOOD_ENOUGH = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix takes of each document: weights 3, 1, 2 by source, half as many words again as there are, no document more than twice."""
    plan = mixing.mixing_plan(table(spark, sf_dir, "documents"), mixing.cycled_weights(3, 1, 2), share=1.5, most=2)
    copies = F.col("copies") + (F.col("row") <= F.col("more")).cast("int")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).withColumn("copies", copies).select(
        "doc_id", "size", F.col("source_size").cast("long"), "target", taken, "source", "copies"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the plainly written spans, and all spans."""
    found = pii.with_personal_data(table(spark, sf_dir, "documents").select("doc_id", "text"), "found")

    def written(all_spans: bool) -> Column:
        spans = F.filter("found", lambda s: ~s["disguised"]) if not all_spans else F.col("found")
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: (s["kind"] == kind) & ~s["disguised"])).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(written(False), 256).alias("base_sha256"), written(True).alias("spans")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability of good quality, learnt from labelled documents outside the held-out fifth."""
    docs = table(spark, sf_dir, "documents")
    model = quality.train(docs, table(spark, sf_dir, "labels"))
    scored = quality.with_quality(docs.select("doc_id", quality.held_out().alias("held_out"), "text"), model, "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage; clean documents have no row."""
    found = decontamination.leaked_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(F.max("points").alias("points"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), words=4, max_bits=4).drop("key")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of each document by word frequency and by the byte model, learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(table(spark, sf_dir, "documents"), held_out)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_text.with_main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"), "text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), read them back and digest what was read."""
    written = reply_trees.formatted_conversations(reply_trees.linear_replies(turns))
    read = written.select(
        "conv_id",
        reply_trees.parsed_turns(F.col("formatted")).alias("turns"),
        F.array_join(reply_trees.loss_texts(F.col("formatted"), F.col("loss")), "").alias("learnt"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def archived_pages(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every page to WARC archives in ``out_dir`` (a new shared folder by default) and read them back: size, digest and kind of each record.

    The figures of stored payloads are taken from what was read, those of repeats from their headers.
    """
    folder = out_dir or fresh_dir(spark, "archives")
    warc.write_archives(warc.archive_records(table(spark, sf_dir, "pages")), folder)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    stored = F.col("record_type") == "response"
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every vector of 64 components, with the squared distances of its cluster and of all."""
    found = centroids.cluster_vectors(table(spark, sf_dir, "embeddings"), k=16, rounds=3, dims=64, scale=64, seed=1)
    rows = materialised(found.rows)
    sums = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    of_cluster = spark.createDataFrame([(k, n, sum(sums.values()), digests[k]) for k, n in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
