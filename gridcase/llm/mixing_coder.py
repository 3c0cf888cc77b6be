"""Compressed blocks of token ids: an arithmetic coder driven by mixed id predictions.

One block codes the ids of many streams ("lanes") side by side, so that numpy handles one
id of every lane at once.  All lanes share one adaptive model, which starts empty in every
block.  For the next id it mixes

- order 0: how often each id has occurred in the block,
- order 1 and 2: the id that last followed the previous one or two ids,

and the weights of the three are learned from how often predictions with the same record
of success were right.  Encoder and decoder run the same model, so no table is stored.

Layout, little-endian: magic ``b"MIX1"``, crc32 of the rest, number of ids, of lanes and of
32-bit words (unsigned 32-bit each), words per lane, then the words lane by lane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"MIX1"
VOCABULARY = 1 << 16  # ids are below this
LANE_IDS = 256        # ids per lane in large blocks; small blocks have short lanes
ID_BITS, WEIGHT_BITS = 20, 10
TABLE_BITS = 20
TRUST = 8             # levels of the record of success of a prediction

_U = np.uint64
_LOW = _U(0xFFFFFFFF)
_HEAD = struct.Struct("<4sIIII")


class _Model:
    """Mixed predictions for one id of every lane at a time."""

    def __init__(self, lanes: int, decoding: bool = False):
        self.decoding = decoding
        self.counts = np.zeros(VOCABULARY, np.int64)
        self.seen = 0
        self.hits = np.full((TRUST * TRUST, 3), 0.4)
        self.after1 = np.zeros(VOCABULARY, np.int64)
        self.trust1 = np.zeros(VOCABULARY, np.int64)
        self.after2 = np.zeros(1 << TABLE_BITS, np.int64)
        self.trust2 = np.zeros(1 << TABLE_BITS, np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.slot = np.zeros(lanes, np.int64)
        self.due = 0

    def prepare(self) -> None:
        """Predictions for the next id of each lane, and the current order-0 table."""
        if self.seen >= self.due:  # the table follows the counts while they still move
            spare = (1 << ID_BITS) - VOCABULARY
            share = self.counts * spare // max(self.seen, 1) + 1
            self.floor = np.zeros(VOCABULARY + 1, np.int64)
            np.cumsum(share, out=self.floor[1:])
            self.floor[-1] = 1 << ID_BITS
            self.due = self.seen + max(self.last.size, self.seen // 8)
            if self.decoding:
                self.owner = np.repeat(np.arange(VOCABULARY, dtype=np.int32), np.diff(self.floor))
        weights = self.hits / self.hits.sum(axis=1, keepdims=True)
        weights = (weights[:, :2] * ((1 << WEIGHT_BITS) - 8)).astype(np.int64) + 1
        self.one, self.two = self.after1[self.last], self.after2[self.slot]
        self.record = self.trust1[self.last] * TRUST + self.trust2[self.slot]
        self.weight1, self.weight2 = weights[self.record].T
        self.weight0 = (1 << WEIGHT_BITS) - self.weight1 - self.weight2

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids in the mixed distribution."""
        low = self.floor[ids]
        start = low * self.weight0 + ((self.weight1 * (self.one < ids)
                                       + self.weight2 * (self.two < ids)) << ID_BITS)
        width = (self.floor[ids + 1] - low) * self.weight0 + (
            (self.weight1 * (self.one == ids) + self.weight2 * (self.two == ids)) << ID_BITS)
        return start, width

    def lookup(self, value: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the values."""
        swap = self.one > self.two
        first = np.where(swap, self.two, self.one)
        second = np.where(swap, self.one, self.two)
        jump1 = np.where(swap, self.weight2, self.weight1) << ID_BITS
        jump2 = np.where(swap, self.weight1, self.weight2) << ID_BITS
        end1 = self.floor[first + 1] * self.weight0 + jump1
        end2 = self.floor[second + 1] * self.weight0 + jump1 + jump2
        start1 = self.floor[first] * self.weight0
        start2 = self.floor[second] * self.weight0 + jump1
        plain = value - jump1 * (value >= end1) - jump2 * (value >= end2)
        ids = self.owner.take(plain // self.weight0, mode="clip").astype(np.int64)
        ids = np.where((value >= start2) & (value < end2), second, ids)
        return np.where((value >= start1) & (value < end1), first, ids)

    def update(self, ids: np.ndarray) -> None:
        good1, good2 = self.one == ids, self.two == ids
        outcome = np.where(good2, 1, np.where(good1, 0, 2))
        self.hits += np.bincount(self.record * 3 + outcome,
                                 minlength=self.hits.size).reshape(self.hits.shape)
        self.counts += np.bincount(ids, minlength=VOCABULARY)
        self.seen += ids.size
        for after, trust, at, good in ((self.after1, self.trust1, self.last, good1),
                                       (self.after2, self.trust2, self.slot, good2)):
            level = trust[at]
            after[at] = np.where(good | (level > 1), after[at], ids)
            trust[at] = np.where(good, np.minimum(level + 1, TRUST - 1), level >> 1)
        self.slot = (self.last * 40503 + ids * 30011) & ((1 << TABLE_BITS) - 1)
        self.last = ids

    def keep(self, lanes: int) -> None:
        """Go on with the first lanes only; the last one may be shorter."""
        self.last, self.slot = self.last[:lanes], self.slot[:lanes]


def _lanes(count: int) -> tuple[int, int]:
    """Number of lanes and ids per lane."""
    steps = max(1, min(LANE_IDS, int(count ** 0.5)))
    return -(-count // steps), steps


def encode(ids: np.ndarray) -> bytes:
    """One self-contained block with the ids, which must be below ``VOCABULARY``."""
    count = ids.size
    lanes, steps = _lanes(count)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:count] = ids
    grid = grid.reshape(lanes, steps)
    short = steps - (lanes * steps - count)  # ids in the last lane
    model = _Model(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~_U(0))
    owners, words = [], []
    for step in range(steps):
        if step == short:
            model.keep(lanes - 1)
        column = np.ascontiguousarray(grid[:model.last.size, step])
        model.prepare()
        start, width = model.interval(column)
        n = column.size
        unit = span[:n] >> _U(ID_BITS + WEIGHT_BITS)
        low[:n] += start.astype(np.uint64) * unit
        span[:n] = width.astype(np.uint64) * unit
        full = np.flatnonzero(span[:n] <= _LOW)
        a, s = low[full], span[full]
        split = ((a ^ (a + s - _U(1))) >> _U(32)) != 0  # cut at the border of the upper half
        s = np.where(split, (~a & _LOW) + _U(1), s)
        owners.append(full)
        words.append(a >> _U(32))
        low[full], span[full] = a << _U(32), s << _U(32)
        model.update(column)
    every = np.arange(lanes)
    owner = np.concatenate([*owners, every, every])
    word = np.concatenate([*words, low >> _U(32), low & _LOW]).astype("<u4")
    order = np.argsort(owner, kind="stable")
    sizes = np.bincount(owner, minlength=lanes).astype("<u4")
    body = sizes.tobytes() + word[order].tobytes()
    head = _HEAD.pack(MAGIC, 0, count, lanes, word.size)[8:]
    return MAGIC + struct.pack("<I", zlib.crc32(body, zlib.crc32(head))) + head + body


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged block raises ``ValueError``."""
    if len(block) < _HEAD.size or block[:4] != MAGIC:
        raise ValueError("not a block of token ids")
    _, check, count, lanes, total = _HEAD.unpack_from(block)
    if zlib.crc32(memoryview(block)[8:]) != check:
        raise ValueError("checksum of a token block does not match")
    steps = _lanes(count)[1]
    sizes = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", total, _HEAD.size + 4 * lanes).astype(np.uint64)
    words = np.append(words, _U(0))
    at = np.cumsum(sizes) - sizes
    code = (words[at] << _U(32)) | words[at + 1] if lanes else np.zeros(0, np.uint64)
    at = at + 2
    short = steps - (lanes * steps - count)
    model = _Model(lanes, decoding=True)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~_U(0))
    grid = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        if step == short:
            model.keep(lanes - 1)
        n = model.last.size
        model.prepare()
        unit = span[:n] >> _U(ID_BITS + WEIGHT_BITS)
        value = np.minimum((code[:n] - low[:n]) // unit,
                           _U((1 << (ID_BITS + WEIGHT_BITS)) - 1)).astype(np.int64)
        ids = model.lookup(value)
        start, width = model.interval(ids)
        low[:n] += start.astype(np.uint64) * unit
        span[:n] = width.astype(np.uint64) * unit
        full = np.flatnonzero(span[:n] <= _LOW)
        a, s = low[full], span[full]
        split = ((a ^ (a + s - _U(1))) >> _U(32)) != 0
        s = np.where(split, (~a & _LOW) + _U(1), s)
        low[full], span[full] = a << _U(32), s << _U(32)
        code[full] = (code[full] << _U(32)) | words[at[full]]
        at[full] += 1
        grid[step, :n] = ids
        model.update(ids)
    return grid.T.reshape(-1)[:count]
