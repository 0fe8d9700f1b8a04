"""Count the tokens that a byte-pair vocabulary with word ends gives each text.

Texts are split into pre-tokens (runs of letters, single digits, runs of other
signs).  Pre-tokens not met before are held as one ragged numpy array; in each
round every sequence merges all places of its lowest-ranked pair at once, until
no sequence has a pair left.  What remains are the tokens, so only their number
is kept, and a text's count is a sum over its pre-tokens.

NULL and empty texts have no tokens.  The strings of the vocabulary's special
tokens inside a text count as one token each.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 400_000  # pre-tokens remembered by a worker before it starts afresh
NO_RANK = np.iinfo(np.int64).max

# The split into pre-tokens for any text, and the same for lower-case text of plain Latin
# letters, which the standard library finds faster.
SHORT_FORMS = "'s|'t|'re|'ve|'m|'ll|'d"
ANY_WORDS = regex.compile(rf"{SHORT_FORMS}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+")
LATIN = "a-zªµºß-öø-ſ"
LATIN_WORDS = re.compile(rf"[{LATIN}]+|[0-9]|{SHORT_FORMS}|[^\s{LATIN}0-9]+")
NOT_LATIN = re.compile("[^\x00-ſ]|[\x1c-\x1f¹²³¼½¾]")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


class PairMerger:
    """Token counts of pre-tokens under one vocabulary's merge rules."""

    def __init__(self, rules: dict):
        vocabulary = rules["model"]["vocab"]
        self.first = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        self.last = np.array([vocabulary[s + WORD_END] for s in byte_symbols()], np.int64)
        pairs = {}
        for rank, (a, b) in enumerate(rules["model"]["merges"]):
            pairs[vocabulary[a] << 32 | vocabulary[b]] = (rank, vocabulary[a + b])
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p][0] for p in self.pairs.tolist()], np.int64)
        self.merged = np.array([pairs[p][1] for p in self.pairs.tolist()], np.int64)
        special = [regex.escape(t["content"]) for t in rules["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def split(self, text: str) -> tuple[list[str], int]:
        """A text's pre-tokens, and how many special strings stand between them."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        lowered = (unicodedata.normalize("NFC", p).replace("Σ", "σ").lower() for p in parts)
        found = ((ANY_WORDS if NOT_LATIN.search(p) else LATIN_WORDS).findall(p) for p in lowered)
        return list(chain.from_iterable(found)), len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        split = [self.split(t) for t in texts]
        new = set()
        for words, _ in split:
            new.update(words)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
        new = list(new.difference(self.known))
        self.known.update(zip(new, self.merge(new).tolist()))
        return [sum(map(self.known.__getitem__, words)) + extra for words, extra in split]

    def merge(self, words: list[str]) -> np.ndarray:
        """How many symbols are left of each word once no pair can be merged."""
        left = np.zeros(len(words), np.int64)
        if not words:
            return left
        encoded = [w.encode() for w in words]
        lengths = np.array([len(e) for e in encoded])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols, word = self.first[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        while len(symbols):
            rank, merged = self._lookup(symbols, word)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            left[word[starts[done]]] = sizes[done]
            hit = (rank == np.repeat(lowest, sizes)) & (rank != NO_RANK)
            hit = _leftmost(hit)
            symbols = np.where(hit, merged, symbols)
            keep = np.repeat(~done, sizes)
            keep[1:] &= ~hit[:-1]
            symbols, word = symbols[keep], word[keep]
        return left

    def _lookup(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the pair that starts at each symbol; pairs never cross words."""
        pair = np.full(len(symbols), -1, np.int64)
        pair[:-1] = np.where(word[1:] == word[:-1], symbols[:-1] << 32 | symbols[1:], -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = self.pairs[at] == pair
        return np.where(found, self.ranks[at], NO_RANK), self.merged[at]


def _leftmost(hit: np.ndarray) -> np.ndarray:
    """Of overlapping pairs (the same symbol three times or more), every second one from the left."""
    index = np.arange(len(hit))
    run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], index, 0))
    return hit & ((index - run_start) % 2 == 0)


@lru_cache(maxsize=2)
def _merger(rules: str) -> PairMerger:
    return PairMerger(json.loads(rules))


def token_counts(
    docs: DataFrame,
    vocabulary: str | None = None,
    limit: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    ``vocabulary`` is the path of the vocabulary file on the machine that
    starts the job; by default the one in the folder ``TOKENIZER_DIR`` names.
    Its rules travel to the executors with a broadcast.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        rules = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(rules.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                tokens = pa.array(merger.count(texts), pa.int64())
                size = pa.array([len(t.encode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, tokens], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counts = rows.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
