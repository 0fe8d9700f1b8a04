"""Join documents whose sets of word n-grams are similar (Jaccard), without missing any link.

1.  Documents with the same set are one class; one of them stands for it.
2.  Two sets within the wanted similarity differ in few elements.  Each set is
    cut into more segments, by hash value, than two such sets can have
    differences, so some segments are the same in both.  As there are more of
    these than needed, each set leaves out those of its segments that most
    other sets have, such as parts of well-known passages.  Of sets that still
    share a segment, those are gathered into families whose bitmaps of hashed
    elements allow a link.  All links lie within families.
3.  A family is compared in tiles.  Its sets are banded by size, since similar
    sets have similar sizes, and only equal or neighbouring bands meet.  Within
    a tile, the bits that differ bound the overlap of two sets from above; where
    the bound allows a link, the sorted arrays are intersected exactly.  Sets
    already joined through others aren't compared again.

Words are runs of bytes other than white space, with A-Z lower-cased.  A text of
fewer words than an n-gram has its whole sequence as its one element.  NULL and
empty texts have no element and no links.  Rows that repeat an id belong
together.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm import text_arrays as ta
from snapsync.llm.components import connected_components
from snapsync.llm.row_keys import ROW, with_row_key
from snapsync.session import new_workspace

LEVEL_GROWTH = 1.5
SPARE_SEGMENTS = 1.25
TILE_DOCS = 1000
TILE_ELEMENTS = 1_000_000
BITS = 1024
KEY_BITS = np.uint64((1 << 48) - 1)  # a chance match of keys costs one more comparison, no link


@lru_cache
def _levels(percent: int) -> list[tuple[float, int, int]]:
    """Largest set size, possible differences and number of segments of each level of sizes."""
    out, size = [], 4.0
    while size < 1e12:
        differences = int(2 * size * (100 - percent) / (100 + percent) + 1e-9)
        out.append((size, differences, ceil(SPARE_SEGMENTS * (differences + 1)) if differences else 1))
        size *= LEVEL_GROWTH
    return out


def segment_keys(elements: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a sorted set such that any two different sets within the similarity share one, and each key's spare.

    A pair is compared on the level of its larger set, so a set that may be the
    smaller one of a pair on the next level has keys there too.  A level's spare
    is how many more keys than one the set shares there with every similar set.
    If each set leaves out its spare number of keys, the last ones in an order
    that holds for all sets, similar sets still share the first one in common.
    """
    keys, spares = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    if not len(elements):
        return keys[0], spares[0]
    levels = _levels(percent)
    level = next(i for i, (size, _, _) in enumerate(levels) if len(elements) <= size)
    last = level + (len(elements) * 100 / percent > levels[level][0])
    for at in range(level, last + 1):
        _, differences, segments = levels[at]
        if not differences:
            continue  # only equal sets are similar, and those are one class
        segment = (elements >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        content, place = np.add.reduceat(ta.mix(elements), starts), segment[starts]
        spare = len(starts) - differences - 1
        if spare < 0:  # the segment in common may be an empty one
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place)
            content, place = np.r_[content, np.zeros(len(empty), np.uint64)], np.r_[place, empty]
        keys.append(ta.mix(content + ta.mix(place + np.uint64(at << 40))))
        spares.append(np.full(len(content), max(spare, 0), np.int32))
    return np.concatenate(keys), np.concatenate(spares)


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which hash values modulo the number of bits its elements have."""
    bits = np.zeros((len(sets), BITS), bool)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    if len(owner):
        bits[owner, (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def may_link(a: int, others: np.ndarray, bitmap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Those of the other sets whose largest possible overlap with set ``a`` is enough.

    Each bit that differs stands for at least one element that only one of two sets has.
    """
    differ = np.bitwise_count(bitmap[others] ^ bitmap[a]).sum(1, dtype=np.int64)
    common = (sizes[a] + sizes[others] - differ) // 2
    return others[100 * common >= percent * (sizes[a] + sizes[others] - common)]


def link_tile(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a tile (a spanning forest of them)."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    bounds = np.r_[0, np.cumsum(sizes)]
    flat, number = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bitmap = bitmaps([sets[i] for i in order])
    component, marked, links = np.arange(len(sets)), np.zeros(len(flat), bool), []
    enough = lambda common, i, j: 100 * common >= percent * (sizes[i] + sizes[j] - common)
    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = i + 1 + np.flatnonzero(component[i + 1 : last] != component[i])
        others = may_link(i, others, bitmap, sizes, percent)
        if not len(others):
            continue
        mine = number[bounds[i] : bounds[i + 1]]
        marked[mine] = True
        spans = sizes[others]
        at = np.arange(spans.sum()) + np.repeat(bounds[others] - np.r_[0, np.cumsum(spans)[:-1]], spans)
        common = np.add.reduceat(marked[number[at]].astype(np.int64), np.r_[0, np.cumsum(spans)[:-1]])
        marked[mine] = False
        for j in others[enough(common, i, others)].tolist():
            if component[i] != component[j]:
                component[component == component[j]] = component[i]
                links.append((int(order[i]), int(order[j])))
    return links


def gather(sizes: np.ndarray, bitmap: np.ndarray, family: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that join all sets between which the bitmaps allow a link, and which aren't in one family yet."""
    order = np.argsort(sizes, kind="stable")
    sizes, bitmap = sizes[order], bitmap[order]
    family, pairs = np.unique(family[order], return_inverse=True)[1], []
    for i in range(len(sizes) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = i + 1 + np.flatnonzero(family[i + 1 : last] != family[i])
        for j in may_link(i, others, bitmap, sizes, percent).tolist() if len(others) else ():
            if family[i] != family[j]:
                family[family == family[j]] = family[i]
                pairs.append((int(order[i]), int(order[j])))
    return pairs


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    whole = lambda: held[0] if len(held) == 1 else pa.concat_batches(held)
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and b > a and held[0].column(key)[0].as_py() != keys[a]:
                yield whole()
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield whole()


def _pairs(group: pa.RecordBatch, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = group.column("doc_id")
    return pa.RecordBatch.from_arrays([ids.take(pa.array([p[k] for p in pairs], pa.int64())) for k in (0, 1)], ["a", "b"])


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Size, digest and bitmap of every document's set."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in ta.pieces(batch, "text")):
            sets = ta.shingle_sets(piece.column("text"), words)
            digests = [[int(ta.mix(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64())]
                + [pa.array(d, pa.int64()) for d in digests]
                + [pa.array(list(bitmaps(sets).view(np.int64)), pa.list_(pa.int64()))],
                ["doc_id", "n", "d1", "d2", "bits"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(described, f"doc_id {kind}, n long, d1 long, d2 long, bits array<long>")


def _keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """One row (doc_id, key, spare) per segment key of every document's set; they are never stored as a whole."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in ta.pieces(batch, "text")):
            keys, spares = zip(*[segment_keys(s, percent) for s in ta.shingle_sets(piece.column("text"), words)])
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            short = (np.concatenate(keys) & KEY_BITS).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(owner)), pa.array(short), pa.array(np.concatenate(spares))],
                ["doc_id", "key", "spare"],
            )

    return docs.mapInArrow(keyed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, spare int")


def _telling_keys(keys: DataFrame, folder: str) -> DataFrame:
    """Keys that several documents share, without each document's most frequent ones as far as it can spare them."""
    owners = F.count("*").over(Window.partitionBy("key")).alias("owners")
    keys.select("key", "doc_id", "spare", owners).where("owners > 1").write.parquet(f"{folder}/shared")
    place = F.row_number().over(Window.partitionBy("doc_id", "spare").orderBy(F.desc("owners"), F.desc("key")))
    shared = keys.sparkSession.read.parquet(f"{folder}/shared")
    return shared.withColumn("place", place).where("place > spare").select("key", "doc_id")


def _tiles(members: DataFrame, percent: int, elements: float = TILE_ELEMENTS) -> DataFrame:
    """Assign every family member (doc_id, family, n) to the tiles in which it is compared."""
    ratio = log(100 / percent) * (1 + 1e-9)
    members = members.withColumn("band", F.floor(F.log("n") / ratio))
    blocks = lambda rows, size: F.greatest(F.ceil(rows / TILE_DOCS), F.ceil(size / F.lit(elements)))
    bands = members.groupBy("family", "band").agg(F.count("*").alias("rows"), F.sum("n").alias("size"))
    whole = bands.groupBy("family").agg(blocks(F.sum("rows"), F.sum("size")).alias("all_blocks"))
    near = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band")
    around = bands.select("family", F.col("band").alias("with"), blocks(F.col("rows"), F.col("size")).alias("blocks"), near)
    small = members.join(whole.where("all_blocks = 1"), "family").select(
        "doc_id", F.struct("family", *[F.lit(0).cast("long").alias(c) for c in ("b1", "i1", "b2", "i2")]).alias("tile")
    )
    own = bands.select("family", "band", blocks(F.col("rows"), F.col("size")).alias("own"))
    placed = (
        members.join(whole.where("all_blocks > 1"), "family")
        .join(own, ["family", "band"])
        .withColumn("i", F.pmod(F.xxhash64("doc_id"), "own"))
        .join(around, ["family", "band"])
        .withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    mine, other = F.struct(F.col("band").alias("b"), F.col("i").alias("i")), F.struct(F.col("with").alias("b"), F.col("j").alias("i"))
    low, high = F.least(mine, other), F.greatest(mine, other)
    tile = F.struct("family", low["b"].alias("b1"), low["i"].alias("i1"), high["b"].alias("b2"), high["i"].alias("i2"))
    return small.unionByName(placed.select("doc_id", tile.alias("tile")))


def _links(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the documents (doc_id, text) of each tile."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            if tile.num_rows > 1:
                sets = [s for piece in ta.pieces(tile, "text") for s in ta.shingle_sets(piece.column("text"), words)]
                yield _pairs(tile, link_tile(sets, percent))

    kind = rows.schema["doc_id"].dataType.simpleString()
    keyed = rows.select(F.xxhash64("tile").alias("tile"), "doc_id", "text")
    return keyed.repartition("tile").sortWithinPartitions("tile").mapInArrow(compared, f"a {kind}, b {kind}")


def _family_tiles(rows: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Rows (key, doc_id, family) in which all sets of different families that share a key meet under one key.

    Sets of one family needn't meet.  Where most sets of a key are in one family, that
    family is dealt over tiles and only the other sets come into each of them.
    """
    few = rows.where(F.col("owners") <= TILE_DOCS)
    many = rows.where(F.col("owners") > TILE_DOCS)
    largest = many.groupBy("key", "family").count().groupBy("key").agg(F.max(F.struct("count", "family")).alias("largest"))
    many = many.join(largest, "key").withColumn("others", F.col("owners") - F.col("largest.count"))
    tiles = F.ceil(F.col("largest.count") / TILE_DOCS)
    own = F.array(F.pmod(F.xxhash64("doc_id"), tiles))
    every = F.sequence(F.lit(0).cast("long"), tiles - 1)
    dealt = many.where(F.col("others") <= TILE_DOCS).withColumn(
        "tile", F.explode(F.when(F.col("family") == F.col("largest.family"), own).otherwise(every))
    )
    mixed = many.where(F.col("others") > TILE_DOCS)
    sized = mixed.select("doc_id", F.col("key").alias("family")).join(sizes, "doc_id")
    banded = _tiles(sized, percent, elements=float("inf")).select(F.xxhash64("tile").alias("key"), "doc_id")
    return (
        few.select("key", "doc_id", "family")
        .unionByName(dealt.select(F.xxhash64("key", "tile").alias("key"), "doc_id", "family"))
        .unionByName(banded.join(mixed.select("doc_id", "family").distinct(), "doc_id").select("key", "doc_id", "family"))
    )


def _families(sets: DataFrame, keys: DataFrame, percent: int, folder: str) -> DataFrame:
    """Smallest id (``component``) of each family with more than one set.

    First, every set is paired with one other set of each segment it shares.
    That settles most segments; only those whose sets are still in several
    families are then looked at pair by pair, those with many sets in tiles.  Of
    segments that the same sets share, such as those of one passage, one is enough.
    """
    spark = sets.sparkSession
    same = Window.partitionBy("key")
    ends = _telling_keys(keys, folder).select("key", "doc_id", F.min("doc_id").over(same).alias("a"), F.max("doc_id").over(same).alias("b"))
    ends.where("a <> b").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    side = lambda name: sets.select(*[F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "n", "bits")])
    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, k: t + k)
    common = F.floor((F.col("n_a") + F.col("n_b") - differ) / 2)
    first = (
        members.select("a", F.col("doc_id").alias("b")).where("a <> b").distinct()
        .join(side("a"), F.col("a") == F.col("doc_id_a")).join(side("b"), F.col("b") == F.col("doc_id_b"))
        .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
        .select("a", "b")
    )
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    settled = connected_components(first).withColumnRenamed("id", "doc_id")
    labelled = members.join(settled, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("family"))
    owners = [F.bit_xor(F.xxhash64(F.lit(k), "doc_id")).alias(f"owners_{k}") for k in (1, 2)]
    spread = labelled.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count("*").alias("owners"), *owners)
    open_keys = spread.where("low <> high").groupBy("owners", "owners_1", "owners_2").agg(F.min("key").alias("key"))
    labelled.join(open_keys.select("key", "owners"), "key").write.parquet(f"{folder}/open")
    unsettled = _family_tiles(spark.read.parquet(f"{folder}/open"), sets.select("doc_id", "n"), percent)
    rows = unsettled.join(sets.select("doc_id", "n", "bits"), "doc_id")

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "key"):
            bitmap = group.column("bits").flatten().to_numpy().view(np.uint64).reshape(group.num_rows, -1)
            family = group.column("family").dictionary_encode().indices.to_numpy()
            pairs = gather(group.column("n").to_numpy(), bitmap, family, percent)
            if pairs:
                yield _pairs(group, pairs)

    kind = sets.schema["doc_id"].dataType.simpleString()
    second = rows.repartition("key").sortWithinPartitions("key").mapInArrow(gathered, f"a {kind}, b {kind}")
    return connected_components(first.unionByName(second))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of every document."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    folder = new_workspace(spark, "near-duplicates")
    _sets(texts, words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    full = sets.where("n > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("rep"))
    reps = classes.select(F.col("rep").alias("doc_id"))
    distinct = full.join(reps, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keys = _keys(texts.join(reps, "doc_id", "left_semi"), words, percent)
    families = _families(distinct, keys, percent, folder)

    members = full.select("doc_id", "n").distinct().join(families.withColumnsRenamed({"id": "doc_id", "component": "family"}), "doc_id")
    _tiles(members, percent).write.parquet(f"{folder}/tiles")
    compared = texts.join(spark.read.parquet(f"{folder}/tiles"), "doc_id")
    components = connected_components(_links(compared, words, percent))

    found = classes.join(components, classes["rep"] == components["id"], "left").select(
        "n", "d1", "d2", F.coalesce("component", "rep").alias("component_id")
    )
    return sets.join(found, ["n", "d1", "d2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without the near duplicates: one of each group stays, whatever ids its documents have."""
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed, id_col=ROW, **options)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(ROW))
    return keyed.join(dropped, ROW, "left_anti").select(*docs.columns)
