"""Count what conversations share from their first turn on, as a trie of turns.

A node stands for one sequence of turns (role and text) that at least one
conversation starts with; the root stands for the empty one.

1.  Turns are numbered within their conversation, and each prefix gets a name: a
    128-bit digest that combines the digests of its turns and their places.  No
    step needs a whole conversation in one task.
2.  Prefixes with the same name are one node.
3.  Sums over subtrees roll up in bands of a fixed number of depths.  Each node
    sends its values only to its ancestors within its band.  The band's top nodes
    form a smaller trie, which is summed up in the same way, and the completed sums
    of its nodes then go to the ancestors in the band above.  A trie of depth d
    takes log(d) such rounds.

A conversation's turns are ordered by turn (NULL first), then role and text.  A
NULL role or text counts as empty.  Repeated rows are turns of their own.  Rows
without a conv_id are left out.  Without any conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm.frequent_keys import MOST_KEYS, join_counted
from snapsync.session import new_workspace

BAND = 16  # depths of a band
IDS_PER_PIECE = 12  # ids that agree but for so many low bits are listed together
NODE = ["depth", "x1", "x2"]


def number_turns(turns: DataFrame, folder: str) -> DataFrame:
    """The rows of ``turns`` with ``place``, counted from 1 within each conv_id.

    Rows are sorted across tasks, so a conversation may span several of them; a
    task's first conversation is the only one that goes on from earlier tasks, so
    what these hold of it is one small row per task.
    """
    text = F.coalesce("text", F.lit(""))
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.coalesce("role", F.lit("")), F.substring(text, 1, 100), F.xxhash64(text)]
    keys = [f"_k{i}" for i in range(3)]
    rows = turns.where("conv_id IS NOT NULL").withColumns(dict(zip(keys, order[2:])))
    by = [*order[:2], *keys]
    in_order = rows.repartitionByRange(*by).sortWithinPartitions(*by).drop(*keys)
    in_order.withColumn("_at", F.monotonically_increasing_id()).write.parquet(f"{folder}/in-order")
    stored = turns.sparkSession.read.parquet(f"{folder}/in-order").withColumn("_task", F.shiftright("_at", 33))
    parts = stored.groupBy("conv_id", "_task").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("conv_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.withColumn("_earlier", F.sum("_size").over(before)).where("_earlier > 0").drop("_size")
    place = F.row_number().over(Window.partitionBy("conv_id", "_task").orderBy("_at")) + F.coalesce("_earlier", F.lit(0))
    return stored.join(F.broadcast(earlier), ["conv_id", "_task"], "left").withColumn("place", place).drop("_at", "_earlier")


def _prefixes(turns: DataFrame, folder: str) -> DataFrame:
    """One row per conversation and depth from 1 on: the prefix's name, its parent's, and the size of its last text."""
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = number_turns(turns.select("conv_id", "turn", "role", "text"), f"{folder}/turns").select(
        "conv_id", "_task", F.col("place").cast("long").alias("depth"), F.octet_length(text).cast("long").alias("size"),
        *[F.xxhash64(F.lit(k), role, text, F.col("place").cast("long")).alias(f"t{k}") for k in (1, 2)],
    )
    up_to_here = Window.partitionBy("conv_id", "_task").orderBy("depth")
    own.select("*", *[F.bit_xor(f"t{k}").over(up_to_here).alias(f"x{k}") for k in (1, 2)]).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")
    parts = own.groupBy("conv_id", "_task").agg(*[F.bit_xor(f"t{k}").alias(f"t{k}") for k in (1, 2)])
    before = Window.partitionBy("conv_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("conv_id", "_task", *[F.bit_xor(f"t{k}").over(before).alias(f"e{k}") for k in (1, 2)]).where("e1 IS NOT NULL")
    x = [F.col(f"x{k}").bitwiseXOR(F.coalesce(f"e{k}", F.lit(0))) for k in (1, 2)]
    return own.join(F.broadcast(earlier), ["conv_id", "_task"], "left").select(
        "conv_id", "depth", "size", x[0].alias("x1"), x[1].alias("x2"),
        x[0].bitwiseXOR(F.col("t1")).alias("p1"), x[1].bitwiseXOR(F.col("t2")).alias("p2"),
    )


def _added(column: str, items: Column) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, item: total + item[column]).alias(column)


def subtree_sums(prefixes: DataFrame, nodes: DataFrame, values: list[str], band: int, folder: str) -> DataFrame:
    """Sums of ``values`` over each node's subtree.

    ``prefixes`` has a row (conv_id, depth, x1, x2) for every depth of a
    conversation, the root's 0 included; ``nodes`` has (depth, x1, x2), the values,
    and a conversation that runs through the node.
    """
    spark = nodes.sparkSession
    key = ["conv_id", "band"]
    in_band = F.floor(F.col("depth") / band).alias("band")
    paths = prefixes.groupBy("conv_id", in_band).agg(F.collect_list(F.struct(*NODE)).alias("path"))
    held = nodes.groupBy("conv_id", in_band).agg(F.collect_list(F.struct("depth", *values)).alias("held"))
    up = held.join(paths, key).select(F.explode("path").alias("node"), "held")
    below = F.filter("held", lambda v: v["depth"] >= F.col("node.depth"))
    total = [F.sum(v).alias(v) for v in values]
    sums = up.select("node.*", *[_added(v, below) for v in values]).groupBy(*NODE).agg(*total)
    sums.write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    if not sums.where(F.col("depth") >= band).take(1):
        return sums

    is_top, smaller = F.col("depth") % band == 0, F.floor(F.col("depth") / band).alias("depth")
    tops = sums.join(nodes.select(*NODE, "conv_id"), NODE).where(is_top)
    complete = subtree_sums(
        prefixes.where(is_top).select("conv_id", smaller, "x1", "x2"),
        tops.select("conv_id", smaller, "x1", "x2", *values),
        values, band, f"{folder}/above",
    )
    complete = complete.where("depth > 0").withColumn("depth", F.col("depth") * band)
    sent = complete.join(nodes.select(*NODE, "conv_id"), NODE).select("conv_id", (in_band - 1).alias("band"), *values)
    from_below = sent.join(paths, key).select(F.explode("path").alias("node"), *values).select("node.*", *values)
    sums.unionByName(from_below).groupBy(*NODE).agg(*total).write.parquet(f"{folder}/totals")
    return spark.read.parquet(f"{folder}/totals")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's list of ids, from pieces that come in order."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])

    for batch in batches:
        ended = []
        for *at, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if at == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                ended.append(done())
            node, digest = at, hashlib.sha256(ids.encode())
        yield from ended
    if node is not None:
        yield done()


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND, most_keys: int = MOST_KEYS
) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further ones (conv_id) that have no turn.  A node is
    known by its ``depth`` and its smallest ``conv_id``; ``parent_conv_id`` is the
    parent's.  ``n_convs`` conversations start with it, it has ``n_children``, and
    ``n_leaves`` nodes of its subtree, itself included, have none.  ``saved_bytes``
    is how much text its subtree would save if each node were stored once.
    ``ends_sha256`` is the digest of the ascending ids, joined by commas, of the
    conversations that end there.
    """
    spark, folder = turns.sparkSession, new_workspace(turns.sparkSession, "trie")
    _prefixes(turns, folder).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    root = {c: F.lit(0).cast("long") for c in (*NODE, "size", "p1", "p2")}
    roots = everyone.where("conv_id IS NOT NULL").distinct().withColumns(root)
    roots.write.parquet(f"{folder}/roots")
    roots = spark.read.parquet(f"{folder}/roots")
    prefixes = prefixes.unionByName(roots)

    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    found = prefixes.groupBy(*NODE).agg(*members, *[F.min(c).alias(c) for c in ("size", "p1", "p2")])
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("x1"), F.col("p2").alias("x2")]
    children = found.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    found.join(children, NODE, "left").fillna(0, ["n_children"]).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("size")
    sums = subtree_sums(
        prefixes.select("conv_id", *NODE),
        nodes.select("conv_id", *NODE, leaf.alias("n_leaves"), saved.alias("saved_bytes")),
        ["n_leaves", "saved_bytes"], band, f"{folder}/sums",
    )

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("node"))
    pieces = (
        last.groupBy("node", F.shiftright("conv_id", IDS_PER_PIECE).alias("piece"))
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
        .select("node.*", "piece", "ids")
    )
    ends = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").drop("piece")
    ends = ends.mapInArrow(_listed, "depth long, x1 long, x2 long, ends_sha256 string")

    parents = nodes.where("n_children > 0").select(
        F.col("depth").alias("p0"), F.col("x1").alias("p1"), F.col("x2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    inner = nodes.where("depth > 0").withColumn("p0", F.col("depth") - 1)
    above = join_counted(inner.select(*NODE, "p0", "p1", "p2"), parents, ["p0", "p1", "p2"], "n_children", most_keys)
    return (
        nodes.join(sums, NODE).join(above.select(*NODE, "parent_conv_id"), NODE, "left").join(ends, NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
