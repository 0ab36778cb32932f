"""Words of text columns: one definition for SQL expressions and Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Inside Python tasks words are not built as
strings: each is hashed to 64 bits straight from the batch's UTF-8 buffer with
prefix sums, a few nanoseconds per byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20   # text handled at once; a longer document is handled alone
_SPAN = 1 << 20         # bytes per prefix sum; a longer word is hashed by blake2b

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.frombuffer(hashlib.shake_256(b"byte values").digest(2048), _U).copy()
_BYTE_VALUES_LOWER = _BYTE_VALUES.copy()
_BYTE_VALUES_LOWER[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_fold(id_col: Column, fold: int, folds: int = 5) -> Column:
    """Whether crc32 of the id written as text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds == fold


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_table(base: int) -> np.ndarray:
    if base not in _powers:
        p = np.full(_SPAN + 1, base, _U)
        p[0] = 1
        _powers[base] = np.multiply.accumulate(p)
    return _powers[base]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each text starts and ends; null texts are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    if data is None or not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes of text, in order, covering every row."""
    if not len(texts):
        return
    _, offsets = utf8(texts)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield lo, hi
        lo = hi


class Words(NamedTuple):
    """All words of some texts: their hashes, where each text's words start, and their bytes' places."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spelled(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode()


def find_words(texts: pa.Array, lower: bool = True) -> Words:
    """The words of a string array, hashed to 64 bits.

    Text ``i`` has the words ``bounds[i]:bounds[i + 1]``. With ``lower`` the
    letters A-Z count as a-z. A word's hash depends on the word alone.
    """
    data, offsets = utf8(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64), data, none, none)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    change = np.diff(inside)
    starts_here = change[:-1] > 0
    ends_here = change[1:] < 0
    # A text that starts right after the last word of the one before it.
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[(inside[cut] > 0) & (inside[cut + 1] > 0)]
    starts_here[cut] = True
    ends_here[cut - 1] = True
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1
    values = _BYTE_VALUES_LOWER if lower else _BYTE_VALUES
    power, inverse = _power_table(_BASE), _power_table(_INVERSE)
    out = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(ends, starts[i] + _SPAN, "right"))
        if j <= i:
            word = data[starts[i]:ends[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
            i += 1
            continue
        a, b = starts[i], ends[j - 1]
        total = np.zeros(b - a + 1, _U)
        np.cumsum(values[data[a:b]] * power[:b - a], out=total[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = mix((total[e] - total[s]) * inverse[s])
        i = j
    return Words(out, np.searchsorted(starts, offsets), data, starts, ends)


def hashed_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Only the hashes of all words and where each text's words start."""
    return find_words(texts, lower)[:2]


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words; a shorter text is one run of all its words.

    Returns the hashes and where each text's shingles start. Texts without
    words have none. Repeats inside a text are kept.
    """
    n = np.diff(bounds)
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    rolled = np.zeros(len(hashes), _U)
    full = max(len(hashes) - size + 1, 0)
    for k in range(size):
        rolled[:full] = mix(rolled[:full] + hashes[k:k + full] + _U(k + 1))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    out = rolled[np.arange(out_bounds[-1]) + first]
    for i in np.flatnonzero((n > 0) & (n < size)):
        h = np.zeros(1, _U)
        for k, word in enumerate(hashes[bounds[i]:bounds[i + 1]]):
            h = mix(h + word + _U(k + 1))
        out[out_bounds[i]] = h[0]
    return out, out_bounds
