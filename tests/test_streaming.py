"""The streaming decoder appends exactly the new responses on each run."""

from __future__ import annotations

import os

from storeflow.plans import queries
from storeflow.sources.raw import read_responses
from storeflow.streaming import start_order_payload_stream
from storeflow.testing import normalised_rows


def test_stream_matches_batch_and_resumes(spark, small_dir, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "decoded")
    ckpt = os.path.join(scratch, "ckpt")
    read_responses(spark, small_dir).write.parquet(os.path.join(landing, "batch1"))
    start_order_payload_stream(spark, landing + "/*", out, ckpt).awaitTermination()
    first = spark.read.parquet(out).collect()
    assert normalised_rows(first) == normalised_rows(queries.decode_order_payloads(spark, small_dir).collect())

    read_responses(spark, odd_dir).write.parquet(os.path.join(landing, "batch2"))
    start_order_payload_stream(spark, landing + "/*", out, ckpt).awaitTermination()
    both = spark.read.parquet(out).collect()
    expected = queries.decode_order_payloads(spark, small_dir).collect() + queries.decode_order_payloads(spark, odd_dir).collect()
    assert normalised_rows(both) == normalised_rows(expected)
