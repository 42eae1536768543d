"""Words and word shingles of a text as 64-bit hashes, for code that runs inside tasks.

Words stand between spaces, tabs, newlines, vertical tabs, form feeds and carriage returns.
Case counts; ``bytes.lower()`` changes A-Z alone, which is what the operators mean by it.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Bytes hashed at once; a longer word is hashed by itself.
BLOCK = 1 << 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that high and low bits are equally random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BASE = 0xD6E8FEB86659FD93
_POWERS = np.full(BLOCK + 1, _BASE, np.uint64).cumprod()
_INVERSE = np.full(BLOCK + 1, pow(_BASE, -1, 2**64), np.uint64).cumprod()


def _block_hashes(text: bytes) -> np.ndarray:
    """A polynomial of each word's bytes, from running sums over the whole block."""
    data = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _POWERS[: len(data)], out=sums[1:])
    outside = np.ones(len(data) + 2, bool)
    np.equal(data, 32, out=outside[1:-1])
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return mixed((sums[ends] - sums[starts]) * _INVERSE[starts])


def word_hashes(text: bytes | None) -> np.ndarray:
    """The hash of each word of ``text``, in order."""
    text, at, found = (text or b"").translate(_SPACES), 0, []
    while at < len(text):
        if len(text) - at <= BLOCK:
            end = len(text)
        else:
            end = text.rfind(b" ", at, at + BLOCK + 1) + 1
        if end:
            found.append(_block_hashes(text[at:end]))
        else:
            end = text.find(b" ", at + BLOCK) + 1 or len(text)
            found.append(np.array([xxhash.xxh3_64_intdigest(text[at:end].rstrip(b" "))], np.uint64))
        at = end
    return found[0] if len(found) == 1 else np.concatenate([np.empty(0, np.uint64), *found])


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` words, by its first word; none if the text is shorter."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, k):
        total *= _STEP
        total += hashes[i : i + n]
    return mixed(total)
