"""Find documents that contain benchmark items, also with other numbers, names or units.

Benchmark items and documents are rewritten as templates: numbers, names
(capitalised words inside a sentence, but for text all in capitals) and units after a number become typed
placeholders.  A number with its separators is one placeholder, and so are
neighbouring capitalised words, so that other values don't move the words after
them.  Texts are also compared with names as the words they are, since in a text
all in capitals no name can be told.  Windows of eight template words are looked up by hash.  Where a
document and an item share enough windows, their placeholders are compared: one
value of the item must always stand for one value of the document, and the
other way round.  Equal values throughout make a ``verbatim`` leak, consistent
other values a ``changed`` one.  So do inconsistent values, if enough of the
windows are the same word for word; otherwise they are no leak.

The benchmark is a set of queries: it is applied to all documents in blocks of
bounded size, so it may be of any length.  Windows that more than a few different
items share, such as those of a common instruction, only count where half of an
item's windows are found.  Items without a window, being short or made of numbers,
are looked up whole and word for word; those of fewer than four words and NULL or
empty texts match nothing.  Repeated items each get their own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapsync.llm import text_arrays as ta
from snapsync.llm.row_keys import ROW, with_row_key

WINDOW = 8
LEAST_WINDOWS = 5  # shared windows that make a leak, or all of a shorter item
LEAST_WORDS = 4  # words of a window that are no placeholders
LEAST_WORDS_OF_ITEM = 4  # shorter items can't be told from ordinary text
MOST_OWNERS = 3  # different items that a window may belong to and still tell of one of them
BLOCK_BYTES = 16 << 20
UNITS = "mm cm m km g kg mg l ml s min h hours minutes seconds days weeks years miles feet inches pounds dollars euros percent degrees"
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))

_IN_WORD = ta.outside_of(b for b in range(128) if not chr(b).isalnum())
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class Templates:
    """Template words of many texts, the words they stand for, and each text's first word."""

    def __init__(self, texts: pa.Array, names: bool = True):
        data, offsets = ta.text_bytes(texts)
        starts, ends, first = ta.word_spans(data, offsets, _IN_WORD)
        lowered = ta.text_bytes(pc.utf8_lower(texts))  # the same words, perhaps of other lengths
        self.words = ta.word_values(lowered[0], *ta.word_spans(*lowered, _IN_WORD)[:2])
        kinds = np.zeros(len(starts), np.uint64)
        if len(starts):
            initial = data[starts]
            breaks = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
            inner = np.r_[False, breaks[starts[1:]] == breaks[ends[:-1]]]
            inner[first[:-1][first[:-1] < len(starts)]] = False
            number = (initial >= ord("0")) & (initial <= ord("9"))
            small = np.concatenate([[0], np.cumsum((data >= ord("a")) & (data <= ord("z")))])
            capitalised = (initial >= ord("A")) & (initial <= ord("Z")) & (small[ends] > small[starts])
            if names:
                kinds[inner & capitalised] = NAME
            kinds[inner & np.r_[False, number[:-1]] & np.isin(self.words, _unit_values())] = UNIT
            kinds[number] = NUMBER
            parts = np.r_[False, starts[1:] == ends[:-1] + 1]
            parts[first[:-1][first[:-1] < len(starts)]] = False
            between, before = data[np.maximum(starts - 1, 0)], np.r_[0, np.arange(len(starts) - 1)]
            if names:  # a sentence's first word may belong to the name after it
                of_name = parts & (between == ord(" ")) & (kinds == NAME) & capitalised[before] & (kinds[before] != UNIT)
                kinds[before[of_name]] = NAME
                of_number = parts & np.isin(between, list(b".,")) & number & number[before]
                self._join(of_name | of_number, kinds, first)
                return
        self._join(np.zeros(len(starts), bool), kinds, first)

    def _join(self, joined: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> None:
        """Make one word of each word and the joined ones after it."""
        heads = np.flatnonzero(~joined)
        if len(heads) < len(joined):
            place = (np.arange(len(joined)) - heads[np.cumsum(~joined) - 1]).astype(np.uint64)
            self.words = np.add.reduceat(np.where(joined, ta.mix(self.words + place), self.words), heads)
            kinds, first = kinds[heads], np.searchsorted(heads, first)
        self.slots = kinds > 0
        self.template = np.where(self.slots, kinds, self.words)
        self.first = first

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Value, first word and text of every window with enough words that are no placeholders."""
        values, bounds = ta.shingles(self.template, self.first, WINDOW)
        counts = np.diff(self.first)
        text = np.repeat(np.arange(len(counts)), np.diff(bounds))
        at = np.arange(len(values)) - bounds[text] + self.first[text]
        plain = np.concatenate([[0], np.cumsum(~self.slots)])
        good = counts[text] >= WINDOW
        good[good] = plain[at[good] + WINDOW] - plain[at[good]] >= LEAST_WORDS
        return values[good], at[good], text[good]


def _unit_values() -> np.ndarray:
    data, offsets = ta.text_bytes(pa.array([UNITS]))
    return ta.word_values(data, *ta.word_spans(data, offsets)[:2])


class Benchmark:
    """One block of benchmark items, as templates with and without placeholders for names."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.views = [View(pa.array(texts, pa.string()), names) for names in (True, False)]

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str]]:
        """Text, item, number of shared windows and kind of every leak."""
        found, plain = (view.leaks(texts) for view in self.views)
        for pair, (shared, kind) in plain.items():
            if pair not in found or kind == found[pair][1] and shared > found[pair][0]:
                found[pair] = (shared, kind)
        for (doc, item), (shared, kind) in found.items():
            yield doc, item, shared, kind


class View:
    """Templates of benchmark items, with their windows sorted by value."""

    def __init__(self, texts: pa.Array, names: bool):
        self.names, self.items = names, Templates(texts, names)
        values, at, item = self.items.windows()
        self.sizes = np.bincount(item, minlength=len(texts))
        order = np.lexsort((item, at, values))
        self.values, self.at, self.item = values[order], at[order], item[order]
        # Windows of a few different items only; others belong to instructions and the like.
        same_text = texts.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        pairs = np.unique(np.stack([self.values, same_text[self.item].astype(np.uint64)]), axis=1)[0]
        owners = np.searchsorted(pairs, self.values, "right") - np.searchsorted(pairs, self.values)
        self.own = owners <= MOST_OWNERS
        self.short = {} if names else self._short_items()

    def _short_items(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """The items without any window: for each number of words, their sorted values and their numbers."""
        sizes, out = np.where(self.sizes == 0, np.diff(self.items.first), 0), {}
        for n in np.unique(sizes[sizes >= LEAST_WORDS_OF_ITEM]).tolist():
            chosen = np.flatnonzero(sizes == n)
            values, bounds = ta.shingles(self.items.words, self.items.first, n)
            values = values[bounds[chosen]]
            order = np.argsort(values)
            out[n] = values[order], chosen[order]
        return out

    def _short_leaks(self, docs: Templates) -> Iterator[tuple[int, int]]:
        """Text and item for every short item that a text holds word for word."""
        for n, (known, items) in self.short.items():
            values, bounds = ta.shingles(docs.words, docs.first, n)
            low, high = np.searchsorted(known, values), np.searchsorted(known, values, "right")
            for at in np.flatnonzero(high > low).tolist():
                text = int(np.searchsorted(bounds, at, "right")) - 1
                yield from ((text, int(item)) for item in items[low[at] : high[at]])

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, str]]:
        """Number of shared windows and kind for every text and item it contains."""
        docs = Templates(texts, self.names)
        short = {pair: (1, "verbatim") for pair in self._short_leaks(docs)}
        return short | self._long_leaks(docs)

    def _long_leaks(self, docs: Templates) -> dict[tuple[int, int], tuple[int, str]]:
        """Leaks of items that have windows: enough own ones are shared, or half of all."""
        values, at, text = docs.windows()
        low = np.searchsorted(self.values, values)
        met = np.flatnonzero(low < len(self.values))
        met = met[self.values[low[met]] == values[met]]
        if not len(met):
            return {}
        low, high = low[met], np.searchsorted(self.values, values[met], "right")
        times = high - low
        here = np.repeat(met, times)
        there = np.arange(len(here)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        pair = np.stack([text[here], self.item[there], at[here] - self.at[there]])
        order = np.lexsort(pair[::-1])
        pair, own, here, there = pair[:, order], self.own[there[order]], at[here[order]], self.at[there[order]]
        cuts = np.flatnonzero(np.r_[True, (pair[:, 1:] != pair[:, :-1]).any(0)])
        ends, sizes = np.r_[cuts[1:], pair.shape[1]], self.sizes[pair[1, cuts]]
        least, shared = np.minimum(LEAST_WINDOWS, sizes), ends - cuts
        enough = (np.add.reduceat(own.astype(np.int64), cuts) >= least) | (shared >= least) & (2 * shared >= sizes)
        found: dict[tuple[int, int], tuple[int, str]] = {}
        for a, b in zip(cuts[enough].tolist(), ends[enough].tolist()):
            doc, item = int(pair[0, a]), int(pair[1, a])
            kind = self._compare(docs, here[a:b], there[a:b])
            if kind and (doc, item) not in found or kind and found[doc, item][0] < b - a:
                found[doc, item] = (int(b - a), kind)
        return found

    def _compare(self, docs: Templates, here: np.ndarray, there: np.ndarray) -> str | None:
        """Compare what the placeholders of aligned windows stand for."""
        span = np.unique(here[:, None] + np.arange(WINDOW))
        slots = span[docs.slots[span]]
        ours, theirs = docs.words[slots], self.items.words[slots + (there[0] - here[0])]
        if (ours == theirs).all():
            return "verbatim"
        pairs = len(np.unique(np.stack([ours, theirs]), axis=1).T)
        if pairs == len(np.unique(ours)) == len(np.unique(theirs)):
            return "changed"
        places = np.arange(WINDOW)
        same = (docs.words[here[:, None] + places] == self.items.words[there[:, None] + places]).all(1).sum()
        return "changed" if same >= min(LEAST_WINDOWS, self.sizes[self.item_of(there[0])]) else None

    def item_of(self, word: int) -> int:
        """The item in which a word stands."""
        return int(np.searchsorted(self.items.first, word, "right")) - 1


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item it contains: both ids, ``shared_windows`` and ``kind``."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / BLOCK_BYTES))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    key, item_kind = rows.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = f"doc_id {key.simpleString()}, item_id {item_kind.simpleString()}, shared_windows int, kind string"

    def against(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        known = docs.sparkSession.sparkContext.broadcast(Benchmark([r[0] for r in part], [r[1] for r in part]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in (p for batch in batches for p in ta.pieces(batch, "text")):
                found = list(known.value.leaks(piece.column("text")))
                doc, item, shared, kind = zip(*found) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id").take(pa.array(doc, pa.int64())),
                        pa.array([known.value.ids[i] for i in item], to_arrow_type(item_kind)),
                        pa.array(shared, pa.int32()),
                        pa.array(kind, pa.string()),
                    ],
                    ["doc_id", "item_id", "shared_windows", "kind"],
                )

        return rows.mapInArrow(scan, schema)

    return reduce(DataFrame.unionByName, map(against, range(blocks)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, whatever ids they have."""
    keyed = with_row_key(docs)
    leaking = find_leaks(keyed, benchmark, ROW).select(F.col("doc_id").alias(ROW))
    return keyed.join(leaking, ROW, "left_anti").select(*docs.columns)
