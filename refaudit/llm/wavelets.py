"""Wavelet matrix: a list of numbers as bit-planes that can be searched without unpacking.

The first plane holds the highest bit of each number in their order. The numbers are then
dealt stably, those with a 0 before those with a 1, and the next plane holds the next bit in
that order. Counts of ones at every 512th bit make it cheap to follow a number, or a place,
from plane to plane.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
_WORDS = BLOCK // 64
#: Places looked up at once, which bounds the memory of a search.
_AT_ONCE = 1 << 16


class WaveletMatrix:
    """``planes`` from the highest bit down, with ``ones`` before each block and the number of
    ``zeros`` of each plane."""

    def __init__(self, size: int, planes: list[np.ndarray], ones: list[np.ndarray], zeros: list[int]) -> None:
        self.size, self.planes, self.ones, self.zeros = size, planes, ones, zeros

    @classmethod
    def of(cls, numbers: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones, zeros = [], [], []
        room = (len(numbers) // BLOCK + 1) * BLOCK
        for level in reversed(range(bits)):
            high = (numbers & numbers.dtype.type(1 << level)).astype(bool)
            packed = np.zeros(room // 8, np.uint8)
            packed[: (len(high) + 7) // 8] = np.packbits(high, bitorder="little")
            plane = packed.view("<u8")
            counts = np.bitwise_count(plane).reshape(-1, _WORDS).sum(axis=1, dtype=np.int64)
            planes.append(plane)
            ones.append((np.cumsum(counts) - counts).astype("<u4"))
            low = np.compress(~high, numbers)
            zeros.append(len(low))
            numbers = np.concatenate([low, np.compress(high, numbers)])
        return cls(len(numbers), planes, ones, zeros)

    @classmethod
    def load(cls, size: int, planes: list[bytes], ones: list[bytes], zeros: list[int]) -> WaveletMatrix:
        return cls(size, [np.frombuffer(x, "<u8") for x in planes], [np.frombuffer(x, "<u4") for x in ones], zeros)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)

    def numbers(self) -> np.ndarray:
        """All numbers in their order, put together from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        found = np.zeros(self.size, kind)
        for level in reversed(range(len(self.planes))):
            high, dealt = self._bits(level), found
            found = np.empty_like(dealt)
            found[~high] = dealt[: self.zeros[level]]
            found[high] = dealt[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
        return found

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        plane, block = self.planes[level], at // BLOCK
        total = self.ones[level][block].astype(np.int64)
        for word in range(_WORDS):
            here = block * _WORDS + word
            whole, inside = at >= (here + 1) * 64, np.clip(at - here * 64, 0, 63).astype(np.uint64)
            total += np.bitwise_count(np.where(whole, plane[here], plane[here] & ((np.uint64(1) << inside) - np.uint64(1))))
        return total

    def _next(self, level: int, at: np.ndarray, high: np.ndarray | bool) -> np.ndarray:
        """Where the numbers before ``at`` with this bit end on the next plane."""
        ones = self._ones_before(level, at)
        return np.where(high, self.zeros[level] + ones, at - ones)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        places, found = np.asarray(places, np.int64), np.zeros(len(places), np.uint32)
        for level, plane in enumerate(self.planes):
            high = (plane[places // 64] >> (places % 64).astype(np.uint64)) & np.uint64(1) != 0
            found = (found << np.uint32(1)) | high
            places = self._next(level, places, high)
        return found

    def _range(self, number: int, start: int, end: int) -> np.ndarray:
        """First and last place, after all planes, of the copies of ``number`` in a range."""
        if number >> len(self.planes):
            return np.zeros(2, np.int64)
        ends = np.array([start, end], np.int64)
        for level in range(len(self.planes)):
            ends = self._next(level, ends, bool(number >> (len(self.planes) - 1 - level) & 1))
        return ends

    def count(self, number: int, start: int = 0, end: int | None = None) -> int:
        """How often ``number`` occurs from ``start`` up to ``end``."""
        first, last = self._range(number, start, self.size if end is None else end)
        return int(last - first)

    def _place_of(self, level: int, high: bool, rank: np.ndarray) -> np.ndarray:
        """Where the bit with so many equal ones before it lies on a plane."""
        before = self.ones[level].astype(np.int64)
        if not high:
            before = np.arange(len(before)) * BLOCK - before
        block = np.searchsorted(before, rank, side="right") - 1
        words = self.planes[level].reshape(-1, _WORDS)[block]
        bits = np.unpackbits((words if high else ~words).view(np.uint8), axis=1, bitorder="little")
        reached = np.cumsum(bits, axis=1, dtype=np.int16) > (rank - before[block])[:, None]
        return block * BLOCK + reached.argmax(axis=1)

    def places(self, number: int) -> np.ndarray:
        """Every place of ``number``, ascending."""
        first, last = self._range(number, 0, self.size)
        found = [np.empty(0, np.int64)]
        for start in range(first, last, _AT_ONCE):
            at = np.arange(start, min(start + _AT_ONCE, last))
            for level in reversed(range(len(self.planes))):
                high = bool(number >> (len(self.planes) - 1 - level) & 1)
                at = self._place_of(level, high, at - self.zeros[level] if high else at)
            found.append(at)
        return np.concatenate(found)
