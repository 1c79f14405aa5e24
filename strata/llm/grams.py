"""Runs of words of a batch, interned in an open-addressed NumPy table.

A table's keys are the xxhash64 values of the runs' bytes. Runs that meet in a
slot are compared byte by byte, so different runs never share one. What a run
needs only once, such as its hash bucket, is then stored per slot, and its
occurrences fetch it by their slot numbers.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from strata.llm.words import find_words

#: Bytes between words: ASCII other than letters and digits.
_MARKS = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])
_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
#: Runs of fewer bytes are hashed and compared together, longer ones one by one.
_SHORT = 32


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _unaligned(data: np.ndarray, kind: str) -> np.ndarray:
    """The little-endian number that begins at each byte; ``data`` ends in 8 spare bytes."""
    return np.ndarray(len(data) - 8, kind, data, strides=(1,))


def xxhash64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The xxhash64 (seed 0) of every ``data[start:end]``; ``data`` ends in 8 spare bytes."""
    sizes = ends - starts
    out = _P5 + sizes.astype(np.uint64)
    at = starts.copy()
    for width, kind in ((8, "<u8"), (8, "<u8"), (8, "<u8"), (4, "<u4"), (1, "u1"), (1, "u1"), (1, "u1")):
        has = np.flatnonzero((ends - at >= width) & (sizes < _SHORT))
        x, h = _unaligned(data, kind)[at[has]].astype(np.uint64), out[has]
        if width == 8:
            h = _turned(h ^ _turned(x * _P2, 31) * _P1, 27) * _P1 + _P4
        elif width == 4:
            h = _turned(h ^ x * _P1, 23) * _P2 + _P3
        else:
            h = _turned(h ^ x * _P5, 11) * _P1
        out[has] = h
        at[has] += width
    out = (out ^ out >> np.uint64(33)) * _P2
    out = (out ^ out >> np.uint64(29)) * _P3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(sizes >= _SHORT).tolist():
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return out


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the ``sizes`` bytes from ``a`` equal those from ``b``."""
    same, lanes = a == b, _unaligned(data, "<u8")
    left = np.flatnonzero(~same & (sizes < _SHORT))
    same[left] = True
    for k in range(0, _SHORT, 8):
        left = left[sizes[left] > k]
        spare = np.uint64(8) * np.maximum(0, 8 - (sizes[left] - k)).astype(np.uint64)
        equal = (lanes[a[left] + k] ^ lanes[b[left] + k]) << spare == 0
        same[left[~equal]] = False
        left = left[equal]
    for i in np.flatnonzero(~same & (sizes >= _SHORT)).tolist():
        same[i] = np.array_equal(data[a[i] : a[i] + sizes[i]], data[b[i] : b[i] + sizes[i]])
    return same


def _intern(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every run, and the run that each slot belongs to, or -1. At most half of the slots fill up."""
    keys, sizes = xxhash64(data, starts, ends), ends - starts
    owner = np.full(1 << (2 * len(starts)).bit_length(), -1, np.int64)
    last = np.uint64(len(owner) - 1)
    slots = (keys & last).astype(np.int64)
    left = np.arange(len(starts))
    while len(left):
        at = slots[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]  # of several that ask for a slot, one gets it
        held = owner[at]
        alike = (keys[held] == keys[left]) & (sizes[held] == sizes[left])
        alike[alike] = _same_bytes(data, starts[held[alike]], starts[left[alike]], sizes[left[alike]])
        left = left[~alike]
        slots[left] = slots[left] + 1 & int(last)
    return slots, owner


@dataclass
class GramTable:
    """Runs of words of a batch: the slot of every occurrence, and ``bucket`` and ``count`` of every slot.

    Occurrences are ordered by row; those of row ``i`` are ``firsts[i]`` to ``firsts[i + 1]``. ``words`` has each row's words.
    """

    slots: np.ndarray
    bucket: np.ndarray
    count: np.ndarray
    firsts: np.ndarray
    words: np.ndarray


def gram_table(texts: pa.Array, buckets: int, shortest: int = 1, longest: int = 1) -> GramTable:
    """Intern all runs of ``shortest`` to ``longest`` words of each text, joined by one space.

    Words are ASCII letters and digits and all characters beyond ASCII; A-Z count as a-z. A run's bucket is
    the CRC-32 of its UTF-8 bytes modulo ``buckets``. Null counts as empty.
    """
    found = find_words(texts, lower=True, between=_MARKS)
    # All words again, each with one space behind it, so that every run is one piece.
    sizes = found.ends - found.starts + 1
    ends = np.cumsum(sizes)
    starts = ends - sizes
    data = np.zeros((int(ends[-1]) if len(ends) else 0) + 8, np.uint8)
    taken = np.repeat(found.starts - starts, sizes) + np.arange(len(data) - 8)
    data[:-8] = found.data[np.minimum(taken, len(found.data) - 1)] if len(taken) else 0
    ends -= 1
    data[ends] = 32
    words = np.diff(found.firsts)
    last = np.repeat(found.firsts[1:], words)  # where each word's row ends
    runs = [np.flatnonzero(np.arange(len(starts)) + n <= last) for n in range(shortest, longest + 1)]
    first = np.concatenate(runs)
    behind = first + np.repeat(np.arange(shortest, longest + 1), [len(x) for x in runs]) - 1
    if longest > shortest:
        order = np.argsort(found.rows[first], kind="stable")
        first, behind = first[order], behind[order]
    starts, ends = starts[first], ends[behind]
    slots, owner = _intern(data, starts, ends)
    bucket, used = np.zeros(len(owner), np.int64), np.flatnonzero(owner >= 0)
    content = data.tobytes()
    of = zip(starts[owner[used]].tolist(), ends[owner[used]].tolist())
    bucket[used] = np.fromiter((zlib.crc32(content[a:b]) for a, b in of), np.int64, len(used)) % buckets
    firsts = np.searchsorted(found.rows[first], np.arange(len(texts) + 1))
    return GramTable(slots, bucket, np.bincount(slots, minlength=len(owner)), firsts, words)
