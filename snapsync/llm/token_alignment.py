"""Align the tokens that two vocabularies give the same texts, and count which ids stand for each other.

Both tokenizers cut a text's bytes.  Where a token of each ends at the same
byte, a group ends; all tokens of A in a group are linked with all of B.

``align_tokens`` splits texts before spaces, where no token of either vocabulary
continues, so each distinct piece of text is tokenized and aligned once per
worker.  Most groups hold one token of A and the one of B with the same bytes.
``count_links`` counts those in vectors as long as A's vocabulary; only the other
links, from irregular groups, enter a shuffle of pairs.

Texts are encoded behind one space, without special tokens, whose strings count
as plain text.  Texts that are NULL or empty, or that B does not reproduce byte for
byte, have no tokens.  Rows that repeat an id are texts of their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapsync.llm import text_arrays as ta
from snapsync.llm.frequent_keys import MOST_KEYS, join_counted
from snapsync.llm.token_counts import byte_symbols
from snapsync.session import new_workspace

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
CUT = re.compile(r"(?<=\S)(?= )")
SPACE_AFTER_SPACE = re.compile(r"\s ")
NOT_LATIN = re.compile("[^\x00-\u024f]")
# How the byte-level vocabulary splits texts before it merges bytes.
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MANY_LINKS = 10_000  # within one group: then equal ids are counted before they are paired
PIECE_BYTES = 1 << 20
KNOWN_PARTS = 100_000  # parts of texts remembered by a worker before it starts afresh
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of runs that begin at ``starts``, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _tallied(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, in group order, with how often each occurs there."""
    width = int(ids.max(initial=0)) + 1
    keys, count = np.unique(group * width + ids, return_counts=True)
    return keys // width, keys % width, count


class Aligner:
    """Both tokenizers, and the alignment of every part of a text met so far."""

    def __init__(self, byte_rules: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_rules)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            a_bytes[i] = bytes(byte_of[c] for c in token if c in byte_of)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the piece vocabulary has pieces that go on behind a space")
        # Merges have the order of their ids, which a faster encoder can use.  It is asked for
        # Latin text only, as the two know different versions of all other scripts.
        special = {t["content"] for t in json.loads(byte_rules)["added_tokens"]}
        ranks = {a_bytes[i]: i for token, i in self.a.get_vocab().items() if token not in special}
        self.latin = Encoding("latin", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_size, self.b_size = np.array(list(map(len, a_bytes))), np.array(list(map(len, self.b_bytes)))
        id_of = {}
        for i, piece in enumerate(self.b_bytes):
            if not self.b.is_byte(i) or piece not in id_of:
                id_of[piece] = i
        self.same = np.array([id_of.get(t, -1) for t in a_bytes], np.int64)
        self.lone_space = self.b.piece_to_id(SPACE)
        marked = lambda size, marks: [f"{i}{mark}" for mark in marks for i in range(size)]
        self.written = marked(len(self.a_size), ",|") + marked(len(self.b_size), ",;")
        self.known: dict[str, int] = {}
        self.listed: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.whole = np.zeros(0, bool)
        self.uses = np.zeros(0, np.int64)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pair, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep only the parts used most, at most half of what a worker may remember."""
        kept = np.argsort(-self.uses, kind="stable")[: KNOWN_PARTS // 2]
        kept = np.sort(kept[self.uses[kept] > 1])
        place = dict(zip(kept.tolist(), range(len(kept))))
        self.known = {part: place[row] for part, row in self.known.items() if row in place}
        self.listed = [self.listed[row] for row in kept.tolist()]
        links = ragged(self.first[kept], self.size[kept])
        self.pair, self.times = self.pair[links], self.times[links]
        self.counts, self.whole, self.uses, self.size = self.counts[kept], self.whole[kept], self.uses[kept] // 2, self.size[kept]
        self.first = np.cumsum(self.size) - self.size

    def parts(self, text: str) -> list[str]:
        """A text's parts, each without the space it begins with."""
        if text[:1] == " " or SPACE_AFTER_SPACE.search(text):
            return [part[1:] for part in CUT.split(" " + text)]
        return text.split(" ")

    def _byte_tokens(self, texts: list[str]) -> list[list[int]]:
        found = [self.latin(t) if t.isascii() or not NOT_LATIN.search(t) else None for t in texts]
        others = [i for i, ids in enumerate(found) if ids is None]
        for i, tokens in zip(others, self.a.encode_batch_fast([texts[i] for i in others], add_special_tokens=False)):
            found[i] = tokens.ids
        return found

    def learn(self, parts: list[str]) -> None:
        """Tokenize and align new parts."""
        texts = [" " + p for p in parts]
        b = [ids if p else [self.lone_space] for p, ids in zip(parts, self.b.encode(parts, num_threads=1))]
        whole = np.ones(len(parts), bool)
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(b))) != "".join(texts).encode():
            whole = np.array([b"".join(map(self.b_bytes.__getitem__, ids)) == t.encode() for ids, t in zip(b, texts)])
        a, b = ([ids if ok else [] for ids, ok in zip(side, whole)] for side in (self._byte_tokens(texts), b))

        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(parts)) for side in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in ((a, n_a), (b, n_b)))
        end_a, end_b = np.cumsum(self.a_size[ids_a]), np.cumsum(self.b_size[ids_b])
        ends = end_b[np.isin(end_b, end_a, assume_unique=True, kind="table")]
        in_a, in_b = np.searchsorted(ends, end_a), np.searchsorted(ends, end_b)
        owner = np.zeros(len(ends), np.int64)  # the part of each group
        owner[in_a] = np.repeat(np.arange(len(parts)), n_a)
        written = self._written(ids_a, ids_b, in_a, in_b, n_a + n_b)

        times_a, times_b = np.ones(len(ids_a), np.int64), np.ones(len(ids_b), np.int64)
        others = np.bincount(in_b, minlength=len(ends))  # ids of B in each group
        if len(ends) and (others * np.bincount(in_a, minlength=len(ends))).max() > MANY_LINKS:
            (in_a, ids_a, times_a), (in_b, ids_b, times_b) = _tallied(in_a, ids_a), _tallied(in_b, ids_b)
            others = np.bincount(in_b, minlength=len(ends))
        row_a = np.repeat(np.arange(len(in_a)), others[in_a])
        row_b = ragged((np.cumsum(others) - others)[in_a], others[in_a])
        times, part = times_a[row_a] * times_b[row_b], owner[in_a[row_a]]
        links = np.bincount(part, minlength=len(parts))
        n_links = np.zeros(len(parts), np.int64)
        np.add.at(n_links, part, times)

        self.known.update(zip(parts, range(len(self.listed), len(self.listed) + len(parts))))
        self.listed += written
        n_groups = np.bincount(owner, minlength=len(parts))
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links], 1)])
        self.whole = np.concatenate([self.whole, whole])
        self.uses = np.concatenate([self.uses, np.zeros(len(parts), np.int64)])
        self.first = np.concatenate([self.first, len(self.pair) + np.cumsum(links) - links])
        self.size = np.concatenate([self.size, links])
        self.pair = np.concatenate([self.pair, ids_a[row_a] * len(self.b_size) + ids_b[row_b]])
        self.times = np.concatenate([self.times, times])

    def _written(self, ids_a, ids_b, in_a, in_b, sizes) -> list[str]:
        """The groups of each part as text: ids of A, a bar, ids of B, a semicolon."""
        side = np.concatenate([2 * in_a, 2 * in_b + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        last = np.ones(len(side), bool)
        last[:-1] = side[1:] != side[:-1]
        first_b = 2 * len(self.a_size)
        text = np.concatenate([ids_a, first_b + ids_b])[order]
        text += last * np.where(text < first_b, len(self.a_size), len(self.b_size))
        tokens = list(map(self.written.__getitem__, text.tolist()))
        bounds = [0, *np.cumsum(sizes).tolist()]
        return ["".join(tokens[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Counts, groups and links of each text."""
        parts = [self.parts(t) if t else [] for t in texts]
        new = set(chain.from_iterable(parts)).difference(self.known)
        if len(self.known) + len(new) > KNOWN_PARTS:
            self._forget()
            new = set(chain.from_iterable(parts)).difference(self.known)
        if new:
            self.learn(list(new))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        self.uses += np.bincount(rows, minlength=len(self.uses))
        doc = np.repeat(np.arange(len(texts)), sizes)
        broken = np.bincount(doc[~self.whole[rows]], minlength=len(texts)) > 0
        rows, doc = rows[~broken[doc]], doc[~broken[doc]]
        counts = np.zeros((len(texts), 4), np.int64)
        np.add.at(counts, doc, self.counts[rows])
        out = {name: pa.array(counts[:, i]) for i, name in enumerate(COUNTS)}
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
        rows_list = rows.tolist()
        out["groups"] = pa.array(
            ["".join(map(self.listed.__getitem__, rows_list[i:j]))[:-1] for i, j in zip(bounds[:-1], bounds[1:])], pa.string()
        )

        at = ragged(self.first[rows], self.size[rows])
        width = len(self.a_size) * len(self.b_size)
        key = np.repeat(doc, self.size[rows]) * width + self.pair[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        times = np.add.reduceat(self.times[at][order], starts) if len(key) else np.zeros(0, np.int64)
        doc, pair = key[starts] // width, key[starts] % width
        a, b = pair // len(self.b_size), pair % len(self.b_size)
        same = self.same[a] == b

        def lists(values: np.ndarray, chosen: np.ndarray, kind: pa.DataType) -> pa.Array:
            offsets = np.searchsorted(doc[chosen], np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[chosen], kind))

        out["same_ids"], out["same_times"] = lists(a, same, pa.int32()), lists(times, same, pa.int64())
        out["pairs"], out["pair_times"] = lists(a << 32 | b, ~same, pa.int64()), lists(times, ~same, pa.int64())
        return out


@lru_cache(maxsize=1)
def _aligner(byte_rules: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_rules, piece_model)


def align_tokens(
    docs: DataFrame,
    byte_vocabulary: str | None = None,
    piece_vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of A (byte-level) and B (pieces) of every document, in groups that end at the same byte.

    ``groups`` lists them as ``a1,a2|b1;a3|b2``.  ``same_ids`` are the ids of A linked
    with the id of B that has the same bytes, ``pairs`` all other linked pairs (A's id
    in the upper 32 bits); each comes with how often it is linked in the document.
    The vocabularies are paths on the machine that starts the job, by default in the
    folder that ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
        rules = file.read()
    with open(piece_vocabulary or os.path.join(folder, PIECE_VOCABULARY), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((rules, file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for piece in (p for batch in batches for p in ta.pieces(batch, "text", PIECE_BYTES)):
            columns = aligner.align(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns.values()], ["doc_id", *columns])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    links = "same_ids array<int>, same_times array<long>, pairs array<long>, pair_times array<long>"
    numbers = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(aligned, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {numbers}, groups string, {links}")


def _vector(rows: DataFrame) -> np.ndarray:
    """A vector from rows (id, value), of which there are no more than a vocabulary has ids."""
    table = rows.toPandas()
    out = np.zeros(int(table.iloc[:, 0].max()) + 1 if len(table) else 1, np.int64)
    out[table.iloc[:, 0].to_numpy(np.int64)] = table.iloc[:, 1]
    return out


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each id of A is linked with its like."""
    total = np.zeros(1, np.int64)
    for batch in batches:
        seen = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
        seen[: len(total)] += total
        total = seen
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], ["a", "docs"])


def count_links(aligned: DataFrame, most_keys: int = MOST_KEYS) -> DataFrame:
    """The rows of ``align_tokens`` with ``n_best`` and ``count_sum`` instead of their links.

    A pair of ids counts as many times as there are documents in which it is
    linked.  ``count_sum`` adds this up over all links of a document, and ``n_best``
    is how many of them no other pair with the same id of A exceeds.
    """
    spark, folder = aligned.sparkSession, new_workspace(aligned.sparkSession, "token-alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/links")
    stored = spark.read.parquet(f"{folder}/links")
    pairs = stored.select("_row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("p")).select(
        "_row", F.col("p.pairs").alias("pair"), F.col("p.pair_times").alias("times")
    )
    pairs.groupBy("pair").agg(F.count("*").alias("docs")).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs").withColumn("a", F.shiftright("pair", 32).cast("int"))

    same = _vector(stored.select("same_ids").mapInArrow(_tally, "a int, docs long").groupBy("a").agg(F.sum("docs")))
    best = _vector(counted.groupBy("a").agg(F.max("docs")))
    size = max(len(same), len(best))
    same, best = (np.pad(v, (0, size - len(v))) for v in (same, best))
    best = np.maximum(same, best)
    shared = spark.sparkContext.broadcast((same, best))

    kept = [f for f in stored.schema.fields if f.name not in ("same_ids", "same_times", "pairs", "pair_times")]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, highest = shared.value
        for batch in batches:
            ids, times = batch.column("same_ids"), batch.column("same_times").flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), ids.value_lengths().fill_null(0).to_numpy())
            ids = ids.flatten().to_numpy()
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row, np.where(count[ids] == highest[ids], times, 0))
            np.add.at(sums[1], row, times * count[ids])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in kept], pa.array(sums[0]), pa.array(sums[1])],
                [*[f.name for f in kept], "n_best", "count_sum"],
            )

    sums = [StructField("n_best", LongType()), StructField("count_sum", LongType())]
    regular = stored.drop("pairs", "pair_times").mapInArrow(added, StructType([*kept, *sums]))
    highest = spark.createDataFrame(list(enumerate(best.tolist())), "a int, highest long")
    counted = counted.join(F.broadcast(highest), "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("is_best"))
    irregular = (
        join_counted(pairs, counted, ["pair"], "docs", most_keys)
        .groupBy("_row")
        .agg(F.sum(F.when(F.col("is_best"), F.col("times"))).alias("_best"), F.sum(F.col("times") * F.col("docs")).alias("_sum"))
    )
    more = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return regular.join(irregular, "_row", "left").select(
        *[f.name for f in kept if f.name != "_row"], more("n_best", "_best"), more("count_sum", "_sum")
    )
