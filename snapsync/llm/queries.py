"""Ready-made jobs over a folder of tables: each applies one operator to all of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.llm import exact_duplicates as exact
from snapsync.llm import contamination, languages, licenses, mixing, sharding
from snapsync.llm import near_duplicates as near
from snapsync.llm import nearest_vectors as nearest
from snapsync.llm import personal_data as pii
from snapsync.llm import repeated_passages as passages
from snapsync.llm import token_alignment as alignment
from snapsync.llm import token_counts as tokens


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 2048."""
    return tokens.token_counts(_documents(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each document stays, comparing whole texts without regard to the case of A-Z."""
    return exact.exact_duplicates(_documents(spark, tables_dir))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in 24 shuffled shards, and its shard if there were one more."""
    placed = sharding.shard_documents(_documents(spark, tables_dir))
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    return placed.select("doc_id", "size", checksum, "law", "shard", F.col("slot"), "grown_shard")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = _documents(spark, tables_dir)
    return languages.identify_languages(docs, languages.learn_languages(docs))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, also with changed numbers, names or units."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return contamination.find_leaks(_documents(spark, tables_dir), items)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and keep probability of every document for a mixture less dominated by large sources."""
    return mixing.mix_to_targets(_documents(spark, tables_dir))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = _documents(spark, tables_dir)
    return licenses.find_licences(docs, licenses.learn_notices(docs))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their runs of three words."""
    return near.near_duplicates(_documents(spark, tables_dir), words=3, percent=90)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that also start elsewhere."""
    cut = passages.repeated_passages(_documents(spark, tables_dir))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        length.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the well-formed spans, and the list of all."""
    docs = _documents(spark, tables_dir)
    found = pii.find_personal_data(docs, pii.learn_personal_data(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("spans", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(listed(sure), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    aligned = alignment.align_tokens(_documents(spark, tables_dir))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest.nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
