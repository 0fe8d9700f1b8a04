"""Deal documents into shards in random order, with a two-pass external shuffle.

First pass: seeded hashes of the document id choose a shard and scatter its
records uniformly over buckets small enough for memory.  Second pass: each
bucket is shuffled (Fisher-Yates) and its records take consecutive slots.

The shard is decided by the id and the number of shards alone: of all shards,
the one whose hash with the id is highest.  One more shard therefore takes
records only into itself, and no record moves between the old ones.

NULL text has no bytes.  Columns of the input called like an output column are
replaced.  Records that repeat an id go to the same shard.

Places depend on the records and the seed alone: each bucket is shuffled in a
partition whose number and order of buckets no setting of the session changes.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECORD_OVERHEAD = 8
MOST_PARTITIONS = 50_000  # beyond, a partition holds several buckets
MOST_BROADCAST = 1_000_000  # buckets whose first slots are sent to every task, at some 24 bytes each
OUTPUTS = ("size", "law", "shard", "slot", "grown_shard")


def key_shard(key: Column, shards: int, seed: int) -> Column:
    """The shard whose hash with the key is highest."""
    drawn = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda i: F.struct(F.xxhash64(F.lit(seed), key, i).alias("draw"), i.alias("shard")),
    )
    return F.array_max(drawn)["shard"]


def shard_documents(
    docs: DataFrame,
    shards: int = 24,
    seed: int = 17,
    bucket_bytes: int = 16 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All documents with ``size``, ``law``, ``shard``, ``slot`` (gapless per shard) and ``grown_shard``.

    ``grown_shard`` is the shard each document would have with one shard more.
    """
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + RECORD_OVERHEAD).cast("long")
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, ceil(total / shards / bucket_bytes))

    place = [
        key_shard(F.col(id_col), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(buckets)).alias("bucket"),
    ]
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first_slot = (
        docs.select(*place).groupBy("shard", "bucket").count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    )
    if shards * buckets <= MOST_BROADCAST:
        first_slot = F.broadcast(first_slot)
    record = F.struct(F.col(id_col).alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    shuffled = (
        docs.select(*place, record.alias("record"))
        .repartition(min(shards * buckets, MOST_PARTITIONS), "shard", "bucket")
        .sortWithinPartitions("shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .select("shard", "bucket", F.shuffle("records", seed).alias("records"))
        .join(first_slot, ["shard", "bucket"])
        .select("shard", "first_slot", F.posexplode("records").alias("pos", "record"))
    )
    kept = [F.col("record.row")[c].alias(c) for c in docs.columns if c not in OUTPUTS]
    out = shuffled.select(
        *kept,
        F.lit("key").alias("law"),
        "shard",
        (F.col("first_slot") + F.col("pos")).cast("long").alias("slot"),
    )
    return out.withColumns({"size": size, "grown_shard": key_shard(F.col(id_col), shards + 1, seed)})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; within a file, records stand in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
