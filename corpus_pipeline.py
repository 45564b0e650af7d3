"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the one before has kept and
the folder of the other tables. Run it as
``python corpus_pipeline.py <tables> <output>``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm import decontamination, mixing, pii, quality, simhash
from storeflow.llm.common import materialised, without
from storeflow.llm.queries import GOOD_ENOUGH, table
from storeflow.session import build_session, fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores under 0.3. Null and empty texts are scored, too."""
    model = quality.train(docs, table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))  # no column name can clash with the score's
    return quality.with_quality(rows, model, "score").where(F.col("score") >= GOOD_ENOUGH).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Texts without words are copies of each other."""
    return simhash.one_per_group(docs, words=4, max_bits=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null and empty texts hold none."""
    leaks = decontamination.leaked_passages(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, materialised(leaks.select("key").distinct()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind. Null texts stay null."""
    return pii.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares of the mix. Texts without words have no share to fill."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(3, 1, 2), share=1.5, most=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed documents of ``sf_dir``. Each stage's result is written to the shared folder and read again by the next."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
