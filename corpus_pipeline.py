"""Prepare a folder's documents for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the same columns.  The last one adds each document's place in
the shuffled shards.  Between stages the documents are written as Parquet, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapsync.llm.contamination import drop_leaks
from snapsync.llm.languages import in_known_languages, learn_languages
from snapsync.llm.mixing import sample_mixture
from snapsync.llm.near_duplicates import keep_one_of_each
from snapsync.llm.sharding import shard_documents
from snapsync.session import new_workspace


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that labelled documents have."""
    return in_known_languages(docs, learn_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its runs of five words."""
    return keep_one_of_each(docs, words=5, percent=80)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out what large sources, languages and topics have too much of."""
    return sample_mixture(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("languages", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("mixture", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = new_workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
