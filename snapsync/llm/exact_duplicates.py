"""Find documents whose whole text is the same but for the case of A-Z.

Digests are counted first, on short rows.  Only documents whose digest occurs
more than once have their contents compared, in three stages: equal contents
are merged inside each task, then per salted digest group, and the winners of
the salts are combined.  The content is part of every grouping key, so two
different texts with one digest stay apart, and a text that a third of all
documents share never gathers in one task.

NULL text counts as empty, and empty texts are equal to each other.  Rows that
repeat a document are counted as copies of it.  Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsync.session import new_workspace


def normalised(text: str) -> Column:
    """The text with only A-Z lower-cased; NULL becomes empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32) -> DataFrame:
    """One row per document with the copy that stays: the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    stored = new_workspace(spark, "digests")
    texts.select("doc_id", F.unhex(F.sha2(normalised("text"), 256)).alias("digest")).write.parquet(stored)
    digests = spark.read.parquet(stored)

    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    repeated = (
        digests.groupBy("digest", salt).agg(F.count("*").alias("n"))
        .groupBy("digest").agg(F.sum("n").alias("n"))
        .where("n > 1").select("digest")
    )
    alone = digests.join(repeated, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )

    suspects = digests.join(repeated, "digest", "left_semi").select(F.col("doc_id").alias("suspect"))
    compared = (
        texts.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
        .select("doc_id", normalised("text").alias("content"))
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
    )
    groups = (
        compared.groupBy("digest", "content", salt)
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    copies = (
        compared.join(groups, ["digest", "content"])
        .where("group_size > 1")
        .select("doc_id", "keep_id", "group_size", "digest")
    )
    return alone.unionByName(copies).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
