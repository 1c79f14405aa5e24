"""Adaptive context-mixing range coder for token ids.

A block of ids is cut into up to ``LANES`` equal lanes that are coded in step,
each by its own range coder; all share one model, so numpy works on whole
steps. The model predicts the next id from the last two ids (order 2), from the
last one (order 1) and from the frequencies so far (order 0). Each prediction
gets a share of the range that follows how often predictions of that confidence
have been right; what is left goes to the order-0 frequencies. Encoder and
decoder learn from the same ids after every step. Every block starts with an
empty model and carries the CRC-32 of its ids, so blocks are read independently
and damage is noticed.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
#: Bits of the split between the predictions, and of the order-0 frequencies.
_MIX, _FREQ = 12, 18
_MAGIC = b"TIDS"
_HEAD = struct.Struct("<4sIIII")
_TABLE_BITS = 20
_CONFIDENT = 7
_U = np.uint64


class CorruptBlock(ValueError):
    """The block is cut short or its ids don't match its checksum."""


class _Model:
    """Predictions for all lanes at once; ``learn`` takes the ids that followed."""

    def __init__(self, lanes: int, vocabulary: int):
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # An entry of a table holds a predicted id and, above it, how often it was right of late.
        self.tables = np.zeros(1 << _TABLE_BITS, np.int64), np.zeros(vocabulary, np.int64)
        self.right = np.tile(np.array([[1], [3]]), (2, 1, _CONFIDENT + 1)).astype(np.int64)  # order, right or wrong, confidence
        self.counts = np.zeros(vocabulary, np.int64)
        self.recent: list[tuple] = []
        self.waiting, self.seen = 0, 0
        self._refresh()

    def _refresh(self) -> None:
        """Turn what was learnt since the last time into frequencies and shares."""
        for ids, missed, *orders in self.recent:
            self.counts += np.bincount(ids[missed], minlength=len(self.counts))
            for k, (sure, hit) in enumerate(orders):
                both = np.bincount(sure * 2 + hit, minlength=2 * _CONFIDENT + 2)
                self.right[k, 0] += both[1::2]
                self.right[k, 1] += both[::2]
        self.recent, self.waiting = [], 0
        share = self.right[:, 0] / self.right.sum(1)
        self.order2 = 1 + (share[0] * ((1 << _MIX) - 64)).astype(np.int64)
        self.order1 = share[1]
        n = len(self.counts)
        spare = (1 << _FREQ) - n
        self.freq = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        self.freq[int(self.counts.argmax())] += (1 << _FREQ) - int(self.freq.sum())
        self.start = np.cumsum(self.freq) - self.freq
        self.symbol = None

    def predict(self) -> None:
        self.at = ((self.before * 0x2F0B4C47 + self.last * 0x9E3779B1) >> 7) & ((1 << _TABLE_BITS) - 1)
        second, first = self.tables[0][self.at], self.tables[1][self.last]
        self.id2, self.sure2, self.id1, self.sure1 = second >> 3, second & 7, first >> 3, first & 7
        self.width2 = self.order2[self.sure2]
        self.width1 = (1 + ((1 << _MIX) - 33 - self.width2) * self.order1[self.sure1]).astype(np.int64) * (self.id1 != self.id2)

    def learn(self, ids: np.ndarray) -> None:
        hit2, hit1 = ids == self.id2, ids == self.id1
        missed = ~(hit2 | hit1)
        for table, at, old, sure, hit in ((self.tables[0], self.at, self.id2, self.sure2, hit2), (self.tables[1], self.last, self.id1, self.sure1, hit1)):
            keep = hit | (sure > 1)
            table[at] = np.where(keep, old, ids) << 3 | np.where(hit, np.minimum(sure + 1, _CONFIDENT), sure >> 1)
        # Order 1 is only asked where order 2 is wrong.
        asked = ~hit2
        self.recent.append((ids, missed, (self.sure2, hit2), (self.sure1[asked], hit1[asked])))
        self.before, self.last = self.last, ids
        self.waiting += len(ids)
        self.seen += len(ids)
        if self.waiting * 4 >= self.seen:
            self._refresh()


def encode(ids: np.ndarray) -> bytes:
    """One block: a header, the length of each lane in words, then the lanes."""
    n = len(ids)
    lanes = max(1, min(LANES, n // 64))
    steps = -(-n // lanes)
    vocabulary = int(ids.max()) + 1 if n else 1
    if vocabulary > 1 << (_FREQ - 1):
        raise ValueError(f"token id {vocabulary - 1} is too large for this format")
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = grid.reshape(lanes, steps).T.copy()
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    out, used, all_lanes = np.zeros((steps + 2, lanes), np.uint32), np.zeros(lanes, np.int64), np.arange(lanes)
    for row in grid:
        model.predict()
        in2 = row == model.id2
        in1 = (row == model.id1) & ~in2
        unit = width >> _U(_MIX)
        low += unit * np.where(in2, 0, np.where(in1, model.width2, model.width2 + model.width1)).astype(_U)
        width = unit * np.where(in2, model.width2, np.where(in1, model.width1, (1 << _MIX) - model.width2 - model.width1)).astype(_U)
        miss = np.flatnonzero(~(in2 | in1))
        unit = width[miss] >> _U(_FREQ)
        low[miss] += unit * model.start[row[miss]].astype(_U)
        width[miss] = unit * model.freq[row[miss]].astype(_U)
        full = np.flatnonzero(width < _U(1 << 32))
        if len(full):
            out[used[full], full] = _shift(low, width, full)
            used[full] += 1
        model.learn(row)
    for shift in (32, 0):
        out[used, all_lanes] = (low >> _U(shift)).astype(np.uint32)
        used += 1
    words = out.T[np.arange(steps + 2) < used[:, None]]
    head = _HEAD.pack(_MAGIC, n, lanes, vocabulary, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + used.astype("<u4").tobytes() + words.astype("<u4").tobytes()


def _shift(low: np.ndarray, width: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Move out the top 32 bits of the lanes ``full``; a range across their border is cut at it first."""
    at, wide = low[full], width[full]
    border = _U(1 << 32) - (at & _U(0xFFFFFFFF))
    top = (at >> _U(32)).astype(np.uint32)
    low[full] = at << _U(32)
    width[full] = np.minimum(wide, border) << _U(32)
    return top


def decode(block: bytes) -> np.ndarray:
    """The ids of one block; raises ``CorruptBlock`` if they are not those that were encoded."""
    try:
        magic, n, lanes, vocabulary, crc = _HEAD.unpack_from(block)
        used = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
        words = np.frombuffer(block, "<u4", int(used.sum()), _HEAD.size + 4 * lanes).astype(_U)
    except (struct.error, ValueError) as error:
        raise CorruptBlock("the block is cut short") from error
    if magic != _MAGIC or not 1 <= lanes <= LANES or not vocabulary <= 1 << (_FREQ - 1):
        raise CorruptBlock("not a block of token ids")
    words = np.concatenate([words, np.zeros(2, _U)])
    at, final = np.cumsum(used) - used, len(words) - 1
    steps = -(-n // lanes)
    grid = np.zeros((steps, lanes), np.int64)
    model = _Model(lanes, vocabulary)
    # ``code`` is the distance of the coded number from the low end of the range.
    code, low, width = words[at] << _U(32) | words[np.minimum(at + 1, final)], np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    at += 2
    for row in grid:
        model.predict()
        unit = width >> _U(_MIX)
        value = np.minimum(code // unit, _U((1 << _MIX) - 1)).astype(np.int64)
        both = model.width2 + model.width1
        in2 = value < model.width2
        in1 = (value < both) & ~in2
        row[:] = np.where(in2, model.id2, model.id1)
        skipped = unit * np.where(in2, 0, np.where(in1, model.width2, both)).astype(_U)
        width = unit * np.where(in2, model.width2, np.where(in1, model.width1, (1 << _MIX) - both)).astype(_U)
        miss = np.flatnonzero(value >= both)
        unit = width[miss] >> _U(_FREQ)
        if model.symbol is None:
            model.symbol = np.repeat(np.arange(vocabulary), model.freq)
        ids = model.symbol[np.minimum((code[miss] - skipped[miss]) // np.maximum(unit, _U(1)), _U((1 << _FREQ) - 1)).astype(np.int64)]
        row[miss] = ids
        skipped[miss] += unit * model.start[ids].astype(_U)
        width[miss] = unit * model.freq[ids].astype(_U)
        code -= skipped
        low += skipped
        full = np.flatnonzero(width < _U(1 << 32))
        if len(full):
            _shift(low, width, full)
            code[full] = code[full] << _U(32) | words[np.minimum(at[full], final)]
            at[full] += 1
        model.learn(row.copy())
    ids = grid.T.reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
        raise CorruptBlock("the ids don't match the block's checksum")
    return ids
