"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find the well-formed ones.  A character tagger (bidirectional
LSTM with a CRF) finds those written in other ways, such as ``name @ host.org``
or a phone number without its plus sign.  It is trained on spans that the
patterns find in a bounded sample of the corpus, also rewritten in such ways.
The sample has pieces of texts with each kind and with none, however rare they are.

Every one of these kinds has a digit, an @ or a word for it in brackets, so the
tagger reads the stretches around those.  Long stretches are read in overlapping
windows.  Their scores are joined, those from the middle of a window counting
most, and each stretch is decoded once as a whole.  A tagged span counts if it
passes the check of its kind and touches none of the patterns' spans.

Positions are code points, end exclusive.  NULL and empty texts have no spans.
Each row is read on its own, so repeated rows have the same spans.
Without any span in the sample, the patterns work alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.llm import text_arrays as ta
from snapsync.llm.tagger import PADDING, Tagger, character_classes
from snapsync.session import new_workspace

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, CONTEXT = 64, 32, 24
PIECE = 4_000  # characters of the pieces from which the tagger learns
MAILBOX, DOMAIN = re.compile(r"[A-Za-z0-9._%+-]"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
AT, DOT = r"( ?@ ?| ?[\[(]at[\])] ?)", r"( ?\. ?| ?[\[(]dot[\])] ?)"
SPELT_EMAIL = re.compile(rf"[A-Za-z0-9._%+-]+{AT}[A-Za-z0-9-]+({DOT}[A-Za-z0-9-]+)+")
TRIGGER = re.compile(r"[0-9@]|[\[(](?:at|dot)[\])]")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the digits pass the check that card numbers carry."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """The check that a span of each kind has to pass."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return True


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans, by kind and then by start."""
    spans: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:  # from each @ outwards, since searching for the mailbox first is slow in long words
        start = at
        while start > end and MAILBOX.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def rewritten(kind: str, found: str, way: int) -> str:
    """A span in a form that the patterns miss."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        name, host = found.split("@")
        return (f"{name} @ {host}", f"{name} @{host}", f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name}(at){host}")[way % 4]
    if kind == "ip":
        return found.replace(".", " . ") if way % 2 else found.replace(".", "-")
    if kind == "card":
        groups = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return (".", "/", " - ")[way % 3].join(groups)
    if way % 4 == 3:
        return "00" + found[1:]
    return (found.lstrip("+"), f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}")[way % 4]


def _windows(text: str, tags: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, character classes and tags of windows over all stretches around digits and @."""
    hits = np.array([m.start() for m in TRIGGER.finditer(text)])
    if not len(hits):
        return np.zeros(0, np.int64), np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    cuts = np.flatnonzero(np.diff(hits) > 2 * CONTEXT)
    starts = np.maximum(hits[np.r_[0, cuts + 1]] - CONTEXT, 0)
    ends = hits[np.r_[cuts, len(hits) - 1]] + CONTEXT
    first = np.concatenate([np.arange(a, max(b - WINDOW + STRIDE, a + 1), STRIDE) for a, b in zip(starts, ends)])
    at = first[:, None] + np.arange(WINDOW)
    inside = at < len(text)
    at = np.minimum(at, len(text) - 1)
    classes = np.where(inside, character_classes(text)[at], PADDING)
    return first, classes, np.where(inside, tags[at], 0) if tags is not None else classes


def train_tagger(texts: list[str], most: int = 3000, seed: int = 3) -> Tagger | None:
    """A tagger that knows the patterns' spans in these texts, as they are and rewritten."""
    random, x, y = np.random.default_rng(seed), [], []
    for text in texts:
        spans = sorted(pattern_spans(text), key=lambda s: s[1])
        spans = [s for i, s in enumerate(spans) if not i or s[1] >= spans[i - 1][2]]
        for way in range(6) if spans else (0,):
            parts, tags, done = [], [], 0
            for kind, start, end in spans:
                form = text[start:end] if way == 0 else rewritten(kind, text[start:end], int(random.integers(12)))
                tag = 1 + 2 * KINDS.index(kind)
                parts += [text[done:start], form]
                tags += [0] * (start - done) + [tag] + [tag + 1] * (len(form) - 1)
                done = end
            tags += [0] * (len(text) - done)
            _, classes, wanted = _windows("".join([*parts, text[done:]]), np.array(tags, np.int64))
            x.append(classes)
            y.append(wanted)
    x, y = (np.concatenate(v) if v else np.zeros((0, WINDOW), np.int64) for v in (x, y))
    if not y.any():
        return None
    # half of the windows hold spans, of each kind as many; rare ones are repeated
    held = [np.flatnonzero(((y == 1 + 2 * k) | (y == 2 + 2 * k)).any(1)) for k in range(len(KINDS))]
    held, bare = [h for h in held if len(h)], np.flatnonzero(~y.any(1))
    shares = [(h, most // 2 // len(held)) for h in held] + [(bare, most // 2)] * (len(bare) > 0)
    chosen = random.permutation(np.concatenate([np.resize(random.permutation(h), n) for h, n in shares]))
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(x[chosen], y[chosen])
    return tagger


def _joined_scores(texts: list[str], tagger: Tagger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters that windows cover, their scores over all windows, and where each text's characters start."""
    base = np.cumsum([0, *(len(t) + 1 for t in texts)])  # a gap after each text
    windows = [_windows(t)[:2] for t in texts]
    classes = np.concatenate([c for _, c in windows])
    at = np.concatenate([first + start for (first, _), start in zip(windows, base)])[:, None] + np.arange(WINDOW)
    inside = classes != PADDING
    places = np.unique(at[inside])
    scores, weights = np.zeros((len(places), tagger.tags), np.float32), np.zeros((len(places), 1), np.float32)
    middle = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    for start in range(0, len(classes), 4096):
        part = slice(start, start + 4096)
        emit, held = tagger.emissions(classes[part])[0], inside[part]
        where, weight = np.searchsorted(places, at[part][held]), np.broadcast_to(middle, held.shape)[held]
        low, n = where.min(), np.ptp(where) + 1
        weights[low : low + n, 0] += np.bincount(where - low, weight)
        for tag in range(tagger.tags):
            scores[low : low + n, tag] += np.bincount(where - low, weight * emit[..., tag][held])
    return places, scores / weights, base


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text."""
    spans: list[list[Span]] = [[] for _ in texts]
    if not any(map(TRIGGER.search, texts)):
        return spans
    places, scores, base = _joined_scores(texts, tagger)
    tags = tagger.decode(scores, np.r_[0, np.flatnonzero(np.diff(places) > 1) + 1, len(places)])
    marked = np.flatnonzero(tags)
    text = np.searchsorted(base, places[marked], "right") - 1
    for t, place, tag in zip(text.tolist(), (places[marked] - base[text]).tolist(), tags[marked].tolist()):
        kind, own = KINDS[(tag - 1) // 2], spans[t]
        if tag % 2 == 0 and own and own[-1][2] == place and own[-1][0] == kind:
            own[-1] = (kind, own[-1][1], place + 1)
        else:
            own.append((kind, place, place + 1))
    return spans


def _plausible(kind: str, found: str) -> bool:
    """A tagged span must look whole: pass its kind's check and, for addresses and phones, have their signs."""
    if kind == "email":
        return bool(SPELT_EMAIL.fullmatch(found))
    if kind == "phone":
        return len(re.findall("[0-9]+", found)) >= 3 and valid(kind, found)
    return valid(kind, found)


def learn_personal_data(docs: DataFrame, training_pieces: int = 500, text_col: str = "text") -> Tagger | None:
    """Train on at most ``training_pieces`` pieces of texts: equal shares for each kind the patterns find, and for none.

    Whole texts are cut into pieces of 4,000 characters.  Of each share, those
    pieces are taken whose digest is smallest.  Every task keeps only its own
    smallest ones, so no more than these pieces reach the driver.
    """
    spark, share = docs.sparkSession, max(1, training_pieces // (len(KINDS) + 1))

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen: dict[str, dict[str, str]] = {kind: {} for kind in (*KINDS, "")}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for piece in (text[i : i + PIECE] for i in range(0, len(text), PIECE)):
                    digest = blake2b(piece.encode(), digest_size=8).hexdigest()
                    for kind in {s[0] for s in pattern_spans(piece)} or {""} if TRIGGER.search(piece) else ():
                        chosen[kind][digest] = piece
            chosen = {kind: dict(sorted(found.items())[:share]) for kind, found in chosen.items()}
        rows = [(kind, digest, piece) for kind, found in chosen.items() for digest, piece in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (zip(*rows) if rows else ([], [], []))], ["kind", "digest", "piece"])

    folder = new_workspace(spark, "personal-data")
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("@|[0-9]{2}"))
    texts.mapInArrow(smallest, "kind string, digest string, piece string").write.parquet(folder)
    known = spark.read.parquet(folder).distinct()
    sample = {
        r["digest"]: r["piece"]
        for kind in (*KINDS, "")
        for r in known.where(F.col("kind") == kind).orderBy("digest").limit(share).collect()
    }
    return train_tagger([sample[digest] for digest in sorted(sample)])


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end, text, pattern: found by a pattern), by kind and start."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string()), ("pattern", pa.bool_())]

    def spans_of(texts: list[str]) -> list[list[dict]]:
        sure = [pattern_spans(t) for t in texts]
        more = tagged_spans(texts, shared.value) if shared.value else [[] for _ in texts]
        out = []
        for text, known, seen in zip(texts, sure, more):
            free = [s for s in seen if _plausible(s[0], text[s[1] : s[2]]) and not any(s[1] < e and b < s[2] for _, b, e in known)]
            rows = [(k, a, b, text[a:b], True) for k, a, b in known] + [(k, a, b, text[a:b], False) for k, a, b in free]
            rows.sort(key=lambda r: (KINDS.index(r[0]), r[1]))
            out.append([dict(zip((n for n, _ in fields), r)) for r in rows])
        return out

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in ta.pieces(batch, "text", 1 << 20)):
            spans = spans_of([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(pa.struct(fields)))], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        found, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, text: string, pattern: boolean>>"
    )
