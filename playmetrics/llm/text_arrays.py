"""Whole Arrow string columns as numpy arrays: words, hashes and windows.

Texts are read as UTF-8 bytes. A word is a run of bytes other than space and
``\\t \\n \\v \\f \\r``. All work is done on slices of a few MB of text at a time,
so that memory stays bounded for any batch size; one text is never split.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def worker_state() -> dict:
    """A dictionary that outlives a task for as long as Spark reuses its Python worker."""
    name = "_playmetrics_worker_state"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, for at least ``n`` positions."""
    state = worker_state()
    if len(state.get("powers", ((),))[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 1))
        made = []
        for step in (_STEP, _UNSTEP):
            out = np.full(size, step, np.uint64)
            out[0] = 1
            made.append(np.multiply.accumulate(out))
        state["powers"] = tuple(made)
    return state["powers"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """Some consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, a few MB at a time. Nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        lo, hi = offsets[first], offsets[last]
        yield Texts(first, data[lo:hi], offsets[first:last + 1] - lo)
        first = last


@dataclass
class Words:
    """Words in text order: byte range, number of their text in the slice, 64-bit hash."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # of each text, the number of its first word; one more entry at the end


class SpanHasher:
    """Hashes of ``codes[start:end]`` for many ranges at once, equal for equal content."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _powers(len(codes) + 1)
        self._total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._down[starts]
                   + (ends - starts).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` codes."""
        return mix((self._total[size:] - self._total[:-size]) * self._down[:len(self._total) - size])


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHasher(codes)(starts, ends)


def byte_codes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    return (_BYTE_CODES[LOWER] if lower else _BYTE_CODES)[data]


def per_text(texts: Texts, marked: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    total = np.concatenate(([0], np.cumsum(marked)))
    return np.diff(total[texts.offsets])


def find_words(texts: Texts, lower: bool = False, gaps: np.ndarray = IS_SPACE) -> Words:
    """All words of the texts; ``lower`` hashes A-Z as a-z; ``gaps`` tells the bytes between words."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~gaps[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][offsets[:-1] < n]  # a word never runs on into the next text
    begins[edges] = inside[1:-1][edges]
    edges = edges[edges > 0] - 1
    stops[edges] = inside[1:-1][edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(starts, ends, rows, span_hashes(byte_codes(data, lower), starts, ends), first)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` words in a row within one text, and the number of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.rows[:n] == words.rows[size - 1:])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _STEP + words.hashes[at + k]
    return mix(total), at


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct value, and for every value the number of its distinct value."""
    order = np.argsort(values)
    sorted_values = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=new[1:])
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return order[new], inverse


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def order_within(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions sorted by row and then by value; much faster than ``np.lexsort`` for few rows."""
    order = np.argsort(values)
    rows = rows[order]
    if len(rows) and rows.max() < 1 << 16:
        rows = rows.astype(np.uint16)  # 16-bit numbers get a radix sort
    return order[np.argsort(rows, kind="stable")]
