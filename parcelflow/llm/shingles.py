"""Hashed word shingles of whole batches of texts, computed on byte arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
_RANDOM = np.random.default_rng(20260105)
#: A random value for each byte, A-Z as a-z.
LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
LETTER[65:91] = LETTER[97:123]
PLACE = _RANDOM.integers(1, 2**63, WORDS, dtype=np.uint64) * 2 + 1
LENGTH = _RANDOM.integers(1, 2**63, WORDS + 1, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: An odd multiplier and its inverse, both modulo 2**64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 2**64)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, 2, ..., modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where each value begins (and the last ends)."""
    column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z folded, and the number of words before each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:] |= space
    starts = np.flatnonzero(edge[:-1] & ~space)
    after = np.zeros(len(data) + 1, bool)
    after[offsets] = True
    after[:-1] |= space
    ends = np.flatnonzero(after[1:] & ~space) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTER[data] * powers(STEP, len(data)), dtype=np.uint64, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(BACK, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``WORDS`` words has its whole sequence as one shingle;
    a text without words has none.
    """
    words, first = word_hashes(*flat_bytes(column))
    count = max(len(words) - WORDS + 1, 0)
    runs = np.zeros(count, np.uint64)
    for k in range(WORDS):
        runs += words[k:k + count] * PLACE[k]
    runs = mix(runs)
    sets = []
    for start, end in zip(first, first[1:]):
        if end - start >= WORDS:
            sets.append(np.unique(runs[start:end - WORDS + 1]))
        elif end > start:
            few = words[start:end]
            sets.append(mix((few * PLACE[:len(few)]).sum(keepdims=True, dtype=np.uint64) + LENGTH[len(few)]))
        else:
            sets.append(runs[:0])
    return sets
