"""Name each document's language from its words, and unseen words from their letters.

The model is learned from labelled documents: how often each language uses
each word, and each run of one to five letters within words.  A known word is
scored by its log frequency per language.  An unseen word falls back to its
runs of five letters; if none of them is known, to runs of four, and so on.  A
document's score sums over all its words.

The labelled documents are a bounded sample (``training_docs`` per language,
``vocabulary`` words and letter runs per language and length); every document
is scored, with its whole text.  The model is put together in a task, so the driver
only passes it on.  Documents whose id falls in the held-out fifth
are never learned from.  A text without letters, or NULL, is ``und`` with score
0, as is every text when no labelled document is given.  Ties go to the
language that sorts first.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsync.llm import text_arrays as ta

UNDETERMINED = "und"
LONGEST_RUN = 5
PIECE_BYTES = 1 << 19
REMEMBERED = 300_000  # scored words a worker keeps before it starts afresh
WORD = re.compile(r"[^\W\d_]+")
LATIN_LETTER = re.compile("[a-zß-öø-ÿ]")


def held_out(id_col: str) -> Column:
    """Whether a document belongs to the fifth that is kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


class LanguageModel:
    """Log frequencies per language of words (length 0) and of letter runs (lengths 1 to 5)."""

    def __init__(self, counts: list[tuple[str, int, str, int]]):
        self.languages = sorted({c[0] for c in counts})
        column = {name: i for i, name in enumerate(self.languages)}
        self.tables: list[dict[str, int]] = [{} for _ in range(LONGEST_RUN + 1)]
        rows = [self.tables[n].setdefault(text, len(self.tables[n])) for _, n, text, _ in counts]
        self.scores = []
        for n, table in enumerate(self.tables):
            seen = np.full((len(table), len(self.languages)), 0.1)
            for (lang, length, _, count), row in zip(counts, rows):
                if length == n:
                    seen[row, column[lang]] += count
            if n == 0:
                self.common = seen > 0.5  # whether a language has a word
            self.scores.append(np.log(seen / seen.sum(0)) if len(table) else seen)
        self._forget()

    def _forget(self) -> None:
        self.known = dict(self.tables[0])
        self.words = self.scores[0]

    def familiar(self, texts: list[str | None], names: list[str]) -> np.ndarray:
        """The share of each text's words that its language is known to have (1 without words)."""
        out, column = np.ones(len(texts)), {name: i for i, name in enumerate(self.languages)}
        for i, (text, name) in enumerate(zip(texts, names)):
            words = WORD.findall((text or "").lower()) if name in column else []
            if words:
                rows = np.array([self.tables[0].get(w, -1) for w in words])
                out[i] = self.common[rows[rows >= 0], column[name]].sum() / len(rows)
        return out

    def unseen(self, word: str) -> np.ndarray:
        """Mean score of the longest letter runs of the word that are known."""
        for n in range(min(LONGEST_RUN, len(word)), 0, -1):
            table = self.tables[n]
            rows = [table[r] for i in range(len(word) - n + 1) if (r := word[i : i + n]) in table]
            if rows:
                return self.scores[n][rows].mean(0)
        return np.zeros(len(self.languages))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and posterior probability of each text."""
        lowered = [(t or "").lower() for t in texts]
        words = [WORD.findall(t) if LATIN_LETTER.search(t) or any(map(str.isalpha, t)) else [] for t in lowered]
        sizes = np.array([len(w) for w in words], np.int64)
        if not self.languages or not sizes.sum():
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED + len(self.tables[0]):
            self._forget()
            new = set().union(*words).difference(self.known)
        if new:
            self.known.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.words = np.concatenate([self.words, [self.unseen(w) for w in new]])
        rows = np.fromiter((self.known[w] for doc in words for w in doc), np.int64, sizes.sum())
        some = np.flatnonzero(sizes)
        total = np.add.reduceat(self.words[rows], (np.cumsum(sizes) - sizes)[some])
        best = total.argmax(1)
        chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for i, b in zip(some.tolist(), best.tolist()):
            names[i] = self.languages[b]
        scores[some] = chance
        return names, scores


class LearnedLanguages:
    """A language model as it travels to the tasks; it is unpacked where it is used."""

    def __init__(self, packed: bytes):
        self.packed = packed

    def __getstate__(self) -> dict:
        return {"packed": self.packed}

    def __getattr__(self, name: str):
        if name == "packed":  # asked for while an instance is being unpacked
            raise AttributeError(name)
        if name != "model":
            return getattr(self.model, name)
        self.model = pickle.loads(self.packed)
        return self.model


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all rows (lang, n, run, count)."""
    columns = [[], [], [], []]
    for batch in batches:
        for held, column in zip(columns, batch.columns):
            held += column.to_pylist()
    model = pickle.dumps(LanguageModel(list(zip(*columns))), protocol=5)
    yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])


def learn_languages(
    docs: DataFrame,
    training_docs: int = 1500,
    vocabulary: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LearnedLanguages:
    """Count words and letter runs of at most about ``training_docs`` labelled documents per language."""
    labelled = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where(~held_out("doc_id") & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LearnedLanguages(pickle.dumps(LanguageModel([])))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, training_docs / n))])
    draw = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1_000_000)) / 1_000_000
    words = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word").count()
    )
    lengths = F.explode(F.sequence(F.lit(0), F.least(F.length("word"), F.lit(LONGEST_RUN)))).alias("n")
    runs = F.when(F.col("n") == 0, F.array("word")).otherwise(
        F.transform(F.sequence(F.lit(1), F.length("word") - F.col("n") + 1), lambda i: F.substring("word", i, F.col("n")))
    )
    frequent = Window.partitionBy("lang", "n").orderBy(F.desc("count"), "run")
    counts = (
        words.select("lang", "word", "count", lengths)
        .select("lang", "n", F.explode(runs).alias("run"), "count")
        .groupBy("lang", "n", "run").agg(F.sum("count").alias("count"))
        .withColumn("place", F.row_number().over(frequent))
        .where(F.col("place") <= vocabulary)
        .select("lang", "n", "run", "count")
    )
    return LearnedLanguages(bytes(counts.coalesce(1).mapInArrow(_packed, "model binary").first()["model"]))


def identify_languages(
    docs: DataFrame, model: LearnedLanguages, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.pieces(batch, "text", PIECE_BYTES):
                names, scores = shared.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                    ["doc_id", "held_out", "lang_pred", "score"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(named, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def in_known_languages(
    docs: DataFrame, model: LearnedLanguages, least_familiar: float = 0.2, least_words: int = 20, text_col: str = "text"
) -> DataFrame:
    """The documents written in one of the learned languages, with their own columns.

    Documents without letters go, and so do those of at least ``least_words`` words of
    which the nearest language knows less than the share ``least_familiar``.  Each row is
    judged for itself, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.pieces(batch, text_col, PIECE_BYTES):
                texts = part.column(text_col).to_pylist()
                names, scores = shared.value.predict(texts)
                strange = shared.value.familiar(texts, names) < least_familiar
                short = np.array([len((t or "").split(None, least_words)) < least_words for t in texts])
                named = np.array([n != UNDETERMINED for n in names])
                yield part.filter(pa.array(named & (scores >= 0.5) & (short | ~strange)))

    return docs.mapInArrow(kept, docs.schema)
