"""Texts of an Arrow batch as numpy arrays: words, shingles and substring fingerprints.

Everything works on the bytes of many texts at once, so that no Python code
runs per word.  Fingerprints are 64-bit polynomials over the text's bytes with
a random value per byte; the fingerprint of any substring follows from two
running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that each has an inverse modulo 2**64
PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes, to bound the arrays' memory."""
    offsets = text_bytes(batch.column(text))[1]
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more offset at the end); NULL is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def _byte_values(kind: int, fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(7 + kind).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=8)
def _powers(kind: int, inverse: bool, size: int) -> np.ndarray:
    base = _BASE[kind] if not inverse else pow(_BASE[kind], -1, 2**64)
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:  # doubling
        more = min(done, size - done)
        np.multiply(out[:more], np.uint64(pow(base, done, 2**64)), out=out[done : done + more])
        done += more
    return out


def powers(kind: int, inverse: bool, size: int) -> np.ndarray:
    """Powers of the fingerprint's base; arrays are shared between pieces of similar size."""
    return _powers(kind, inverse, 1 << max(12, int(size).bit_length()))[:size]


def running_sums(data: np.ndarray, kind: int = 0, fold_case: bool = False) -> np.ndarray:
    """Sums over all prefixes of the data; two of them give the fingerprint of what lies between."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(kind, fold_case)[data] * powers(kind, False, len(data)), out=out[1:])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def outside_of(separators) -> np.ndarray:
    """For each byte, whether it belongs to words that the given bytes separate."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


def word_spans(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = outside_of(WHITE_SPACE)
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    word = inside[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a text's first byte never continues a word of the text before
    start = word.copy()
    start[1:] &= ~word[:-1] | first[1:-1]
    end = word.copy()
    end[:-1] &= ~word[1:] | first[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_values(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for each word, the same for words that differ only in the case of A-Z."""
    sums = running_sums(data, fold_case=True)
    return mix((sums[ends] - sums[starts]) * powers(0, True, len(data) + 1)[starts])


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of all runs of ``n`` words in each text, and where each text's runs start.

    A text of fewer words has its whole sequence as one run; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    room = np.repeat(first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        inside = at + k < room
        value = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = (out + np.where(inside, value, np.uint64(k + 1))) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return mix(out), bounds


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct shingles as a sorted array."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    values, bounds = shingles(word_values(data, starts, ends), first, n)
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
