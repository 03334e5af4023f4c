"""Word shingles of texts as 64-bit hashes, computed for whole Arrow batches at a time.

Words are runs of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return, with A-Z in lower case.  All of these are single bytes in UTF-8, so the
work happens on the raw bytes of a batch: one table look-up classifies every byte, and a
sum per word gives its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_RANDOM = np.random.default_rng(20240229)
_BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_HASH[65:91] = _BYTE_HASH[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))


def text_slices(column: pa.Array, max_bytes: int = 250_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of at most ``max_bytes`` (or one row), as
    (first row, bytes, offsets); nulls are empty.  A text is never cut."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the number of words before it (length + 1)."""
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    number = np.cumsum(begins) - 1
    at = np.arange(len(data)) - starts[np.maximum(number, 0)]
    values = _BYTE_HASH[data]
    values *= _powers(_ODD, int(at.max()) + 1)[np.maximum(at, 0)]
    values *= inside
    return mix(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    A text of fewer than ``words`` words has one shingle, the whole sequence; a null, empty
    or blank text has none.
    """
    powers = _powers(np.uint64(0xD6E8FEB86659FD93), words)
    for _, data, offsets in text_slices(column):
        hashes, before = word_hashes(data, offsets)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled += hashes[k : k + len(rolled)] * powers[k]
        rolled = mix(rolled)
        for i in range(len(offsets) - 1):
            a, b = before[i], before[i + 1]
            if b - a >= words:
                own = np.sort(rolled[a : b - words + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                yield mix(np.sum(hashes[a:b] * powers[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
