"""Whole UTF-8 texts as flat NumPy arrays, for use on Arrow batches inside tasks.

Spark partitions and shuffles the documents; these helpers only spare a
task the creation of one Python string per word. A word is a maximal run of
bytes other than the ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return), with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[str, np.ndarray] = {}


class Texts(NamedTuple):
    """Consecutive documents: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of some texts, in order: byte range, text number and 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]


def texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column, lower-cased, in chunks of bounded size.

    NULL counts as an empty text. A chunk holds whole texts, so one longer
    than ``chunk_bytes`` makes a chunk of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + chunk_bytes, "right")) - 1)
        hi = min(hi, n)
        yield Texts(lo, _LOWER[data[offsets[lo] : offsets[hi]]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running polynomial over the data."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words(t: Texts) -> Words:
    """The words of the texts with their hashes."""
    inside = _IS_WORD[t.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = t.offsets[(t.offsets > 0) & (t.offsets < len(t.data))]
    starts[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(start, t.offsets)
    text = np.repeat(np.arange(len(t.offsets) - 1), np.diff(bounds))
    return Words(start, end, text, range_hashes(t.data, start, end), bounds)


def distinct_words(t: Texts, w: Words) -> tuple[Texts, Words, np.ndarray]:
    """Each different word once, as one small text, and the place there of every word."""
    value, first, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
    start, size = w.start[first], (w.end - w.start)[first]
    end = np.cumsum(size + 1) - 1
    data = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    shift = np.repeat(end - size, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    data[shift] = t.data[shift - np.repeat(end - size - start, size)]
    text = Texts(0, data, np.array([0, len(data)]))
    return text, Words(end - size, end, np.zeros(len(end), np.int64), value, np.array([0, len(end)])), inverse


def shingles(w: Words, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as the only run; one
    without words has none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(w.hash)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs[: max(n - k, 0)] += w.hash[k:] * weights[k]
    runs = mix(runs)
    out = []
    for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = (w.hash[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
