"""Connected components of a table of links, by alternating star contractions.

Each round links every node to the smallest node it knows of, so a component
shrinks to a star around its smallest member in a few rounds.  Rounds are
written to the shared folder, which keeps the plans short; minima combine
before the shuffle, so a node with very many links does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.session import new_workspace


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every ``id`` that has a link; ``links`` has columns a and b."""
    spark, folder = links.sparkSession, new_workspace(links.sparkSession, "components")
    state, stored = None, None
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for round_no in range(10_000):
        pairs.write.parquet(f"{folder}/{round_no}")
        stored = spark.read.parquet(f"{folder}/{round_no}")
        before, state = state, stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        both = stored.unionByName(stored.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (
            large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .distinct()
        )
    lone = stored.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stored.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(lone)
