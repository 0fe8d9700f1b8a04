"""Remove every passage of a given number of bytes that also starts somewhere else.

This is the test a suffix array answers by comparing neighbours, done with a
difference cover: of every 133 positions, 12 are sampled so that any two
positions reach, by one and the same shift, two sampled ones.

1.  Texts are packed into blocks and kept in a bucketed table, so that answers
    can be joined to the blocks without moving any text again.
2.  The short strings at sampled positions get names (fingerprints), which are
    sorted together; names that occur once drop out.  Two equal passages always
    share a sampled string, so all other passages start where none can repeat.
3.  The remaining passages get full-length names, which are sorted and compared
    with their neighbours.  Of texts that occur as a whole more than once, only
    one takes part; all of them are known to repeat.

A block sends each name once, so a passage that a third of all texts share sends
one name per block.  Names are 56 bits beside the bucket they are compared in.
NULL and empty texts have nothing to remove.  Passages never cross texts, and
overlapping ones count, within one text too.  Rows that repeat an id are
separate texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapsync.llm import text_arrays as ta
from snapsync.llm.near_duplicates import groups
from snapsync.session import new_database_name, new_workspace

# Every difference modulo 133 occurs between two of these.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
SAMPLE_NAME, FULL_NAME = 4, 7  # bytes of a name that travel
FIRST_COPY, OTHER_COPY = 1, 2


class Block:
    """The texts of one block, with the names of their substrings."""

    def __init__(self, text: bytes, lengths: np.ndarray, copies: list[dict] | None):
        self.data = np.frombuffer(text, np.uint8)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.end = np.repeat(self.ends, lengths)  # of the text, for each byte
        self.role = np.zeros(len(lengths), np.int8)
        for copy in copies or ():
            self.role[copy["at"]] = copy["role"]

    def names(self, at: np.ndarray, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Bucket and name of the strings at the given positions."""
        both = []
        for kind in (0, 1):
            sums = ta.running_sums(self.data, kind)
            both.append(ta.mix((sums[at + length] - sums[at]) * ta.powers(kind, True, len(sums))[at]))
        return ((both[0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64), both[1]

    def sampled(self, width: int) -> np.ndarray:
        """Sampled positions whose string fits into the text."""
        at = np.arange(len(self.data))
        at -= np.repeat(self.starts, self.ends - self.starts)
        chosen = np.zeros(PERIOD, bool)
        chosen[list(COVER)] = True
        fits = np.arange(len(self.data)) + (width - PERIOD + 1) <= self.end
        return np.flatnonzero(chosen[at % PERIOD] & fits)

    def candidates(self, repeated: np.ndarray, width: int) -> np.ndarray:
        """Positions of full-length passages that reach a repeated sampled string, but for further copies of a text."""
        seen = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        seen[repeated + 1] = 1
        seen = np.cumsum(seen)
        size = len(self.data)
        near = seen[PERIOD : PERIOD + size] > seen[:size]
        near &= np.arange(size) + width <= self.end
        near &= np.repeat(self.role != OTHER_COPY, self.ends - self.starts)
        return np.flatnonzero(near)


def sorted_names(bucket: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (bucket, name) in order, how often each occurs, and which one each position has."""
    name = name & np.uint64((1 << 8 * size) - 1)
    order = np.argsort(name)
    narrow = bucket.astype(np.min_scalar_type(int(bucket.max(initial=0))))  # numpy sorts short numbers by radix
    order = order[np.argsort(narrow[order], kind="stable")]
    bucket, name = bucket[order], name[order]
    new = np.ones(len(order), bool)
    new[1:] = (name[1:] != name[:-1]) | (bucket[1:] != bucket[:-1])
    first = np.flatnonzero(new)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return bucket[first], name[first], np.diff(np.r_[first, len(order)]), which


def _packed(block: int, bucket: np.ndarray, name: np.ndarray, size: int) -> pa.RecordBatch:
    """One row per bucket with the block's names for it."""
    ids, starts = np.unique(bucket, return_index=True)
    raw = np.ascontiguousarray(name.view(np.uint8).reshape(-1, 8)[:, :size])
    parts = [p.tobytes() for p in np.split(raw, starts[1:])] if len(ids) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([block] * len(ids), pa.int64()), pa.array(parts, pa.binary())],
        ["bucket", "block", "names"],
    )


def _repeated(names: DataFrame, size: int) -> DataFrame:
    """For every block, a bit for each of its names: whether another block has it too."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket"):
            parts = [np.frombuffer(p, np.uint8).reshape(-1, size) for p in group.column("names").to_pylist()]
            wide = np.zeros((sum(map(len, parts)), 8), np.uint8)
            wide[:, :size] = np.concatenate(parts)
            name = wide.view(np.uint64)[:, 0]
            order = np.argsort(name)
            same = name[order[1:]] == name[order[:-1]]
            shared = np.zeros(len(name), bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            bits = [np.packbits(b).tobytes() for b in np.split(shared, np.cumsum([len(p) for p in parts])[:-1])]
            yield pa.RecordBatch.from_arrays(
                [group.column("block"), group.column("bucket"), pa.array([len(p) for p in parts], pa.int64()), pa.array(bits, pa.binary())],
                ["block", "bucket", "n", "bits"],
            )

    answers = names.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        compared, "block long, bucket long, n long, bits binary"
    )
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "bits"))).alias("answers"))


def _answered(answers: list[dict] | None) -> np.ndarray:
    """The bits of a block's names, in the order in which it sent them."""
    bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in answers or ()]
    return np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)


def _pack(docs: DataFrame, buckets: int) -> DataFrame:
    """Store texts in blocks, one row each, with a digest per text."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for piece in (p for batch in batches for p in ta.pieces(batch, "text", BLOCK_BYTES)):
            data, offsets = ta.text_bytes(piece.column("text"))
            digests = []
            for kind in (0, 1):
                sums = ta.running_sums(data, kind)
                own = (sums[offsets[1:]] - sums[offsets[:-1]]) * ta.powers(kind, True, len(sums))[offsets[:-1]]
                digests.append(ta.mix(own + np.diff(offsets).astype(np.uint64)).view(np.int64))
            columns = [piece.column("doc_id"), np.diff(offsets), *digests]
            lists = [pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), pa.array(c)) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int64()), *lists, pa.array([data.tobytes()], pa.binary())],
                ["block", "ids", "lengths", "d1", "d2", "text"],
            )
            block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(packed, f"block long, ids array<{kind}>, lengths array<long>, d1 array<long>, d2 array<long>, text binary")
    spark, database = docs.sparkSession, new_database_name("passages")
    spark.sql(f"CREATE DATABASE {database}")
    rows.write.option("compression", "zstd").bucketBy(buckets, "block").saveAsTable(f"{database}.blocks")
    return spark.table(f"{database}.blocks")


def repeated_passages(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` (byte positions, end exclusive) and the bytes ``kept`` of every text."""
    if width < PERIOD + 16:
        raise ValueError(f"passages must have at least {PERIOD + 16} bytes")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, ceil(total / BUCKET_BYTES))
    blocks = _pack(texts, buckets)

    whole = blocks.select("block", F.posexplode(F.arrays_zip("lengths", "d1", "d2")).alias("at", "t")).select(
        "block", "at", "t.d1", "t.d2", F.struct("block", "at").alias("place")
    ).where(F.col("t.lengths") >= width)
    first = whole.groupBy("d1", "d2").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    role = F.when(F.col("place") == F.col("first"), FIRST_COPY).otherwise(OTHER_COPY)
    copies = whole.join(first, ["d1", "d2"]).groupBy("block").agg(F.collect_list(F.struct("at", role.alias("role"))).alias("copies"))

    copies = _stored(copies)

    def sample(row: dict) -> tuple[Block, np.ndarray, tuple]:
        block = Block(row["text"], np.array(row["lengths"], np.int64), row.get("copies"))
        at = block.sampled(width)
        return block, at, sorted_names(*block.names(at, width - PERIOD + 1, buckets), SAMPLE_NAME)

    def passages(row: dict) -> tuple[Block, np.ndarray, tuple]:
        block, at, (_, _, times, which) = sample(row)
        repeated = at[((times > 1) | _answered(row["answers"]))[which]]
        at = block.candidates(repeated, width)
        return block, at, sorted_names(*block.names(at, width, buckets), FULL_NAME)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}

    def send_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            bucket, name, _, _ = sample(row)[2]
            yield _packed(row["block"], bucket, name, SAMPLE_NAME)

    def send_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            bucket, name, _, _ = passages(row)[2]
            yield _packed(row["block"], bucket, name, FULL_NAME)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block, at, (_, _, times, which) = passages(row)
            covered = np.zeros(len(block.data) + 1, np.int32)
            start = at[((times > 1) | _answered(row["more"]))[which]]
            covered[start] += 1
            np.subtract.at(covered, start + width, 1)
            removed = np.cumsum(covered[:-1]) > 0
            removed |= np.repeat(block.role > 0, block.ends - block.starts)
            spans, kept = [], []
            for a, b in zip(block.starts.tolist(), block.ends.tolist()):
                own = removed[a:b]
                edges = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8))).tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])])
                kept.append(block.data[a:b][~own].tobytes() if edges else row["text"][a:b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], id_type), pa.array(row["lengths"], pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    id_type = to_arrow_type(texts.schema["doc_id"].dataType)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    sent = "bucket long, block long, names binary"
    lean = blocks.select("block", "lengths", "text")
    answers = _stored(_repeated(lean.mapInArrow(send_samples, sent), SAMPLE_NAME))
    known = lean.join(copies.hint("shuffle_hash"), "block", "left").join(answers.hint("shuffle_hash"), "block", "left")
    more = _stored(_repeated(known.mapInArrow(send_passages, sent), FULL_NAME).withColumnRenamed("answers", "more"))
    full = (
        blocks.select("block", "ids", "lengths", "text")
        .join(copies.hint("shuffle_hash"), "block", "left")
        .join(answers.hint("shuffle_hash"), "block", "left")
        .join(more.hint("shuffle_hash"), "block", "left")
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    return full.mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_workspace(rows.sparkSession, "passages")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
