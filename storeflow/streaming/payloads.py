"""Decode API responses incrementally as new response files land.

The batch decoder in :mod:`storeflow.sources.payloads` is stateless (a
filter, a parse and an explode per response row), so the same expressions
run unchanged on a streaming source. Each trigger reads only the response
files that arrived since the last one and appends their decoded order rows
to a Parquet folder. The checkpoint records which files were processed, so a
restarted job neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from storeflow.schemas import RESPONSES_SCHEMA
from storeflow.session import fresh_dir
from storeflow.sources.payloads import decode_order_payloads


def start_order_payload_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start decoding the response files under ``landing_dir`` into ``output_dir``.

    ``available_now`` processes everything that has landed and then stops,
    which suits a scheduled job; otherwise the query keeps running and picks
    up new files as they arrive. The checkpoint defaults to a new folder under
    the session's shared checkpoint folder; pass a fixed one to resume.
    """
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    decoded = decode_order_payloads(reader.parquet(landing_dir))
    writer = (
        decoded.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir or fresh_dir(spark, "payload-stream"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
