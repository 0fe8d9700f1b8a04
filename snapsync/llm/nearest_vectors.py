"""Find the nearest vectors of a set of queries, leaving most candidates after a few dimensions.

1.  Equal vectors form one class; only the ids that can be among the nearest are
    kept of each, so a vector that a third of all rows share costs one.
2.  Classes are dealt to lists by their nearest centre.  The centres are learned
    from a bounded sample; every vector is in one list.
3.  A query looks through the lists whose centres are nearest.  There, vectors are
    turned by a random rotation, which spreads what they differ in evenly over all
    dimensions, and compared in blocks of columns.  After each block a test asks
    whether the distance so far could still belong to one of the nearest; most
    candidates fail it early.  Those that remain get their exact distance.

Long lists, and lists that many queries look through, are cut into tiles, so no task
holds more than ``TILE`` vectors.  Vectors that are NULL or zero, or hold a NULL or
non-finite number, take no part, nor do those whose length isn't the most frequent
one.  Of rows that repeat an id, the smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm.frequent_keys import join_counted
from snapsync.session import new_workspace

MOST_LISTS = 4096
SAMPLE_PER_LIST = 48  # vectors from which a list's centre is learned
TILE = 4096
AT_ONCE = 64  # queries compared in one step
COLUMNS = 16  # of a block
CERTAINTY = 2.1  # how far a partial distance may exceed its share before a candidate is left


def usable(vector: Column) -> Column:
    """Whether a vector has a place in space and isn't its origin."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_centres(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centres of ``lists`` groups of near vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        group = nearest_centres(sample, centres, 1)[:, 0]
        size = np.bincount(group, minlength=len(centres))
        order = np.argsort(group, kind="stable")
        held = np.flatnonzero(size)
        starts = (np.cumsum(size) - size)[held]
        centres[held] = np.add.reduceat(sample[order], starts) / size[held, None]
        centres[size == 0] = sample[rng.choice(len(sample), (size == 0).sum())]
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the ``n`` nearest centres of each vector."""
    out = np.empty((len(vectors), n), np.int32)
    for start in range(0, len(vectors), 1024):
        part = vectors[start : start + 1024]
        distance = (centres**2).sum(1) - 2 * part @ centres.T
        out[start : start + 1024] = np.argpartition(distance, n - 1, axis=1)[:, :n] if n < len(centres) else np.arange(n)
    return out


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float, queries: int = 256) -> int:
    """In how many of the nearest lists the given share of near neighbours lies, as measured within the sample."""
    asked = sample[:queries]
    distance = (sample**2).sum(1) - 2 * asked @ sample.T
    distance[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    near = np.argpartition(distance, min(k, len(sample)) - 1, axis=1)[:, :k]
    home = nearest_centres(sample, centres, 1)[:, 0]
    order = np.argsort((centres**2).sum(1) - 2 * asked @ centres.T, axis=1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(len(centres))[None], 1)
    needed = np.sort(np.take_along_axis(place, home[near], 1), axis=None)
    return int(needed[ceil(recall * len(needed)) - 1]) + 1


def rotation(size: int, seed: int = 9) -> np.ndarray:
    """A random rotation, the same for every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def scan(queries: np.ndarray, vectors: np.ndarray, turned: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query, the ``k`` nearest of the vectors: query, vector and distance.

    ``turned`` are the vectors after the rotation ``turn``.
    """
    size, near = vectors.shape[1], min(k, len(vectors))
    q = queries @ turn
    first = slice(0, COLUMNS)
    partial = (q[:, first] ** 2).sum(1)[:, None] + (turned[:, first] ** 2).sum(1) - 2 * q[:, first] @ turned[:, first].T
    likely = np.argpartition(partial, min(2 * near, len(vectors)) - 1, axis=1)[:, : 2 * near]
    reach = np.partition(((queries[:, None] - vectors[likely]) ** 2).sum(2), near - 1, axis=1)[:, near - 1] * (1 + 1e-9)
    allowed = lambda seen: reach * min(1.0, seen / size * (1 + CERTAINTY / sqrt(seen)) ** 2) if seen < size else reach
    alive, seen = partial <= allowed(min(COLUMNS, size))[:, None] + 1e-9, COLUMNS
    while seen < size and np.count_nonzero(alive) > alive.size / 10:  # many left: compare whole blocks at once
        block = slice(seen, seen + COLUMNS)
        partial += (q[:, block] ** 2).sum(1)[:, None] + (turned[:, block] ** 2).sum(1) - 2 * q[:, block] @ turned[:, block].T
        seen += COLUMNS
        alive &= partial <= allowed(min(seen, size))[:, None] + 1e-9
    who, what = np.nonzero(alive)
    so_far = partial[who, what]
    for start in range(seen, size, COLUMNS):
        block = slice(start, start + COLUMNS)
        so_far = so_far + ((q[who, block] - turned[what, block]) ** 2).sum(1)
        stay = so_far <= allowed(min(start + COLUMNS, size))[who] + 1e-9
        who, what, so_far = who[stay], what[stay], so_far[stay]
    distance = np.sqrt(((queries[who] - vectors[what]) ** 2).sum(1))
    order = np.lexsort((what, distance, who))
    who, what, distance = who[order], what[order], distance[order]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    return who[place < k], what[place < k], distance[place < k]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _scan_tiles(rows: DataFrame, size: int, k: int) -> DataFrame:
    """Scan each tile's vectors for its queries; ``rows`` has (tile, is_query, id, vector)."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn, tile, ids, vectors, turned = rotation(size), None, [], [], None
        for batch in batches:
            tiles, is_query = batch.column("tile").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            all_ids, matrix = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tiles)]):
                if a == b:
                    continue
                if tiles[a] != tile:
                    tile, ids, vectors, turned = tiles[a], [], [], None
                if not is_query[a]:
                    ids.append(all_ids[a:b])
                    vectors.append(matrix[a:b])
                    continue
                if not len(vectors):
                    continue
                if turned is None:
                    # in id order, so that ties between vectors go to the smaller id
                    ids, vectors = np.concatenate(ids), np.concatenate(vectors)
                    order = np.argsort(ids)
                    ids, vectors = ids[order], vectors[order]
                    turned = vectors @ turn
                for start in range(a, b, AT_ONCE):
                    end = min(start + AT_ONCE, b)
                    who, what, distance = scan(matrix[start:end], vectors, turned, turn, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(all_ids[start:end][who]), pa.array(ids[what]), pa.array(distance)], ["query", "found", "score"]
                    )

    dealt = rows.repartition("tile").sortWithinPartitions("tile", "is_query")
    return dealt.mapInArrow(scanned, "query long, found long, score double")


def nearest_vectors(
    table: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lists: int | None = None,
    recall: float = 0.98,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest vectors.

    Queries are the rows for which ``is_query`` holds; a query's own row isn't a
    candidate.  Ties go to the smaller id.  By default there are as many ``lists`` as
    the square root of the number of vectors, 4096 at most.  A query looks through so
    many of them that ``recall`` of the neighbours within the sample are found.
    """
    spark, folder = table.sparkSession, new_workspace(table.sparkSession, "nearest-vectors")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")}).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = lengths["size"]
    rows = rows.where(F.size("vector") == size)

    # A query may be one of its own nearest, so a class keeps one id more than asked for.
    same = Window.partitionBy("h1", "h2").orderBy("id")
    kept = rows.select("h1", "h2", "id").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    kept = kept.groupBy("h1", "h2").agg(F.min("id").alias("class"), F.array_sort(F.collect_list("id")).alias("ids"))
    asked = rows.groupBy("h1", "h2").agg(F.sum(F.col("is_query").cast("long")).alias("queries"))
    kept.join(asked, ["h1", "h2"]).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    vectors = rows.join(classes.select(F.col("class").alias("id"), "queries"), "id").select("id", "vector", "queries")

    n = classes.count()
    lists = lists or min(MOST_LISTS, ceil(sqrt(n)))
    share = min(1.0, SAMPLE_PER_LIST * lists / n)
    drawn = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    sample = np.array(drawn.select("vector").toPandas()["vector"].tolist(), np.float64).reshape(-1, size)
    if not len(sample):  # a few vectors only, none of them drawn
        sample = np.array([vectors.first()["vector"]], np.float64)
    learned = learn_centres(sample, lists)
    probes = probes_needed(sample, learned, k, recall)
    centres = spark.sparkContext.broadcast(learned)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix, asks = _matrix(batch.column("vector")), batch.column("queries").to_numpy() > 0
            home = pa.array(nearest_centres(matrix, centres.value, 1)[:, 0])
            offsets = pa.array(np.r_[0, np.cumsum(asks * probes)].astype(np.int32))
            near = pa.ListArray.from_arrays(offsets, pa.array(nearest_centres(matrix[asks], centres.value, probes).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, home, near], [*batch.schema.names, "home", "near"])

    kind = vectors.schema["vector"].dataType.simpleString()
    vectors.mapInArrow(assigned, f"id long, vector {kind}, queries long, home int, near array<int>").write.parquet(f"{folder}/lists")
    dealt = spark.read.parquet(f"{folder}/lists")

    held = dealt.groupBy(F.col("home").alias("list")).agg(F.count("*").alias("held"))
    asking = dealt.where("queries > 0").select("id", "vector", F.explode("near").alias("list"))
    wanted = asking.groupBy("list").agg(F.count("*").alias("wanted"))
    tiles = F.broadcast(  # one row per list
        held.join(wanted, "list").select("list", F.ceil(F.col("held") / TILE).alias("rows"), F.ceil(F.col("wanted") / TILE).alias("columns"))
    )
    part = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    tile = F.xxhash64("list", "row", "column").alias("tile")
    stored = dealt.select("id", "vector", F.col("home").alias("list")).join(tiles, "list")
    stored = stored.withColumn("row", part(F.col("rows"))).withColumn("column", every("columns"))
    asking = asking.join(tiles, "list").withColumn("column", part(F.col("columns"))).withColumn("row", every("rows"))
    both = [df.select(tile, F.lit(q).alias("is_query"), "id", "vector") for df, q in ((stored, False), (asking, True))]
    found = _scan_tiles(both[0].unionByName(both[1]), size, k + 1)

    best = Window.partitionBy("query").orderBy("score", "found")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ids = found.join(classes.select(F.col("class").alias("found"), "ids"), "found").select("query", "score", F.explode("ids").alias("id"))
    near = ids.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "id"))), 1, k + 1).alias("near"))
    answers = near.join(classes.select(F.col("class").alias("query"), "h1", "h2", "queries"), "query").select("h1", "h2", "queries", "near")
    answers.write.parquet(f"{folder}/answers")  # read several times below
    answers = spark.read.parquet(f"{folder}/answers")

    queries = rows.where("is_query").select(F.col("id").alias("query_id"), "h1", "h2")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (
        join_counted(queries, answers, ["h1", "h2"], "queries")
        .select("query_id", F.posexplode(others).alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), F.col("hit.score").alias("score"))
    )
