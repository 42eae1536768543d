"""Token ids of texts, put together from those of their words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are looked up together.
TEXT_AT_ONCE = 1 << 22


def groups(texts: pa.Array, at_once: int = TEXT_AT_ONCE) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``at_once`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = before = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, before + at_once, side="right")))
        yield texts.slice(start, end - start)
        start, before = end, int(ends[end - 1])


def joined(texts: pa.Array, ids_of: Callable[[list[str]], list[bytes]], kind: str) -> list[np.ndarray]:
    """For each text, the ids of its words between single spaces, one after the other.

    ``ids_of`` gets each different word once, however often it occurs.
    """
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    found = pa.array(ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
    _, ends, ids = found.buffers()
    counts = np.append(0, np.cumsum(pc.list_value_length(words)))
    places = np.frombuffer(ends, np.int64)[counts] // np.dtype(kind).itemsize
    whole = np.frombuffer(ids, kind, places[-1]) if places[-1] else np.empty(0, kind)
    return [whole[a:b] for a, b in zip(places, places[1:])]
