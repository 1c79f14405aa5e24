"""Words and word sequences of whole Arrow batches as 64-bit fingerprints.

A word is a run of characters other than the space and U+0009 to U+000D. All
six are single bytes in UTF-8, so words are found on the raw bytes of a batch.
Fingerprints are polynomials modulo 2^64 with an odd base: the value of any
slice follows from two running sums, whatever the slice's length.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: The characters between words, for regular expressions in SQL and Python.
SPACES = r"\x20\x09-\x0D"

_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 19


class Words(NamedTuple):
    """Words of a batch in order: byte spans, the row each stands in, and first word of every row (and the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of ``values[start:end]`` for ascending starts, by blocks of bounded memory."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _BLOCK, "right")))
        part = values[at : ends[j - 1]]
        size = 1 << int(max(len(part), _BLOCK) - 1).bit_length()
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _powers(_BASE, size)[: len(part)], out=sums[1:])
        a, b = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mixed((sums[b] - sums[a]) * _powers(_INVERSE, size)[a] + (b - a).astype(np.uint64))
        i = j
    return out


def find_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _IS_SPACE) -> Words:
    """Words of a string array; null counts as empty. ``lower`` maps A-Z to a-z.

    ``between`` tells for each of the 256 bytes whether it stands between words, and may hold ASCII only."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    n, space = len(data), between[data]
    first, last = np.ones(n, bool), np.ones(n, bool)
    first[1:] = space[:-1]
    last[:-1] = space[1:]
    first[at[:-1][at[:-1] < n]] = True
    last[at[1:][at[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(first & ~space), np.flatnonzero(last & ~space) + 1
    firsts = np.searchsorted(starts, at)
    rows = np.repeat(np.arange(len(texts)), np.diff(firsts))
    return Words(_LOWER[data] if lower else data, starts, ends, rows, firsts)


def word_prints(words: Words) -> np.ndarray:
    return slices(words.data, words.starts, words.ends)


def window_prints(prints: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of every ``width`` consecutive words of the batch, row borders ignored."""
    n = len(prints) - width + 1
    return slices(prints, np.arange(max(n, 0)), np.arange(max(n, 0)) + width)


#: Functions that clear what a process keeps for later tasks of the same kind.
KEPT: list[Callable[[], None]] = []


def forget_kept() -> None:
    """Make room for a task of another kind: Spark's Python workers live for many tasks."""
    for clear in KEPT:
        clear()


def give_back_memory() -> None:
    """Return to the system what earlier tasks in this process have freed: Spark's Python workers live for many tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep memory and have this
    if trim is not None:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], text: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold at most ``limit`` bytes, or one row."""
    give_back_memory()
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        at, total = 0, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        while at < len(sizes):
            end = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    give_back_memory()
