"""Elias-Fano sequences: sorted numbers in little more than their information content.

Of each number the low bits are stored as they are.  The high bits only say, in
one long bitmap, how many numbers share each value.  Reading and searching work
on whole arrays of queries, and on memory-mapped buffers.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

_ONE = np.uint64(1)
#: Queries answered at once, so that what is worked out for them fits a core's cache.
_BLOCK = 1 << 15


def _select(bits: np.ndarray, before: np.ndarray, rank: np.ndarray, ones: bool) -> np.ndarray:
    """Position of the ``rank``-th (from 0) set or clear bit; ``before`` counts those ahead of each 64-bit part."""
    part = np.searchsorted(before, rank.astype(before.dtype), side="right") - 1
    word = bits[part] if ones else ~bits[part]
    left = (rank - before[part]).astype(np.uint8)
    place = np.zeros(len(rank), dtype=np.uint8)
    for step in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(word & np.uint64((1 << step) - 1))
        over = left >= low
        left -= low * over
        shift = over * np.uint8(step)
        word >>= shift
        place += shift
    return part * 64 + place


def _in_blocks(answer: Callable[[np.ndarray], np.ndarray], queries: np.ndarray, kind: type) -> np.ndarray:
    answers = np.empty(len(queries), dtype=kind)
    for start in range(0, len(queries), _BLOCK):
        answers[start:start + _BLOCK] = answer(queries[start:start + _BLOCK])
    return answers


class Sequence:
    """A non-decreasing sequence of unsigned numbers."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.ones, self.zeros = size, low_bits, low, high, ones, zeros
        # Eight bytes from any byte on, so that one read holds a whole number.
        self._any = np.ndarray((len(low) - 7,), dtype="<u8", buffer=low, strides=(1,))

    @classmethod
    def encode(cls, values: np.ndarray) -> Sequence:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = min(56, max(0, (top // max(n, 1)).bit_length() - 1))
        low = np.zeros(n * low_bits // 8 + 9, dtype=np.uint8)
        places = np.arange(low_bits, dtype=np.uint64)
        for start in range(0, n if low_bits else 0, 1 << 16):
            bits = ((values[start:start + (1 << 16), None] >> places) & _ONE).astype(np.uint8)
            packed = np.packbits(bits.ravel(), bitorder="little")
            low[start * low_bits // 8:start * low_bits // 8 + len(packed)] = packed
        high = (values >> np.uint64(low_bits)).astype(np.int64)
        flags = np.zeros((n + (int(high[-1]) if n else 0)) // 64 * 64 + 128, dtype=np.uint8)
        flags[high + np.arange(n)] = 1
        bits = np.packbits(flags, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(bits).astype(np.int64))])[:-1]
        return cls(n, low_bits, low, bits, ones, np.arange(len(bits)) * 64 - ones)

    def arrays(self) -> dict[str, np.ndarray]:
        return {"meta": np.array([self.size, self.low_bits]), "low": self.low, "high": self.high, "ones": self.ones.astype(np.uint32), "zeros": self.zeros.astype(np.uint32)}

    @classmethod
    def stored(cls, arrays: dict[str, np.ndarray]) -> Sequence:
        return cls(int(arrays["meta"][0]), int(arrays["meta"][1]), arrays["low"], arrays["high"], arrays["ones"], arrays["zeros"])

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.low_bits
        return (self._any[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """Values at the given places."""
        return _in_blocks(self._get, index, np.uint64)

    def _get(self, index: np.ndarray) -> np.ndarray:
        high = _select(self.high, self.ones, index, True) - index
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | self._low(index)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Place of the first number not below each value; ``size`` if there is none."""
        high = np.minimum(values >> np.uint64(self.low_bits), np.uint64(1 << 62)).astype(np.int64)
        total = len(self.high) * 64 - self.size
        beyond = high >= total
        high = np.where(beyond, 0, high)
        first = np.where(high > 0, _select(self.high, self.zeros, np.maximum(high - 1, 0), False) - high + 1, 0)
        last = _select(self.high, self.zeros, high, False) - high
        wanted = values & np.uint64((1 << self.low_bits) - 1)
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) >> 1
            below = self._low(middle) < wanted[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
        return np.where(beyond, self.size, first)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1."""
        return _in_blocks(self._find, values, np.int64) if self.size else np.full(len(values), -1)

    def _find(self, values: np.ndarray) -> np.ndarray:
        place = self.successor(values)
        inside = np.minimum(place, self.size - 1)
        return np.where((place < self.size) & (self.get(inside) == values), place, -1)


def pack(parts: dict[str, Sequence | np.ndarray]) -> bytes:
    """Sequences and arrays as one block of bytes, to be mapped by ``unpack``."""
    flat: dict[str, np.ndarray] = {}
    for name, part in parts.items():
        flat |= {f"{name}/{k}": a for k, a in part.arrays().items()} if isinstance(part, Sequence) else {name: part}
    entries, at = {}, 0
    for name, array in flat.items():
        entries[name] = (str(array.dtype), at, len(array))
        at += -(-array.nbytes // 64) * 64
    head = json.dumps(entries).encode()
    head += b" " * (-(len(head) + 8) % 64)
    body = b"".join(a.tobytes() + bytes(-a.nbytes % 64) for a in flat.values())
    return len(head).to_bytes(8, "little") + head + body


def unpack(data: np.ndarray) -> dict[str, Sequence | np.ndarray]:
    """The parts of a block, without copying them."""
    size = int.from_bytes(data[:8].tobytes(), "little")
    parts: dict = {}
    for name, (kind, at, count) in json.loads(data[8:8 + size].tobytes()).items():
        start = 8 + size + at
        array = data[start:start + count * np.dtype(kind).itemsize].view(kind)
        owner, _, inner = name.partition("/")
        if inner:
            parts.setdefault(owner, {})[inner] = array
        else:
            parts[name] = array
    return {name: Sequence.stored(p) if isinstance(p, dict) else p for name, p in parts.items()}
