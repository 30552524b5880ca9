"""Words of whole text columns as flat NumPy arrays.

A batch of texts is scanned as one byte array: no Python object is made per
word.  Word hashes are polynomial range hashes, so hashing a run of words
costs the same for any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
HASHED_BYTES = 2 << 20  # for texts whose words are hashed, which takes some 100 bytes for each of theirs
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, HASHED_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= HASHED_BYTES + (1 << 16):
            _powers[base] = known
    return known[:n]


@dataclass
class Words:
    """Words of consecutive texts.

    ``data`` holds the texts' bytes, ``start`` and ``end`` the byte range of
    each word, and ``first[i]:first[i + 1]`` the words of text i.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data) + 1
        total = np.zeros(n, np.uint64)
        np.cumsum(_BYTE[self.data] * _power(_BASE, n)[:-1], out=total[1:], dtype=np.uint64)
        inverse = _power(pow(_BASE, -1, 1 << 64), n)
        return mixed((total[self.end] - total[self.start]) * inverse[self.start])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; a null text has none.  ``lower`` maps A-Z to a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw and len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    if lower:
        data = _LOWER[data]
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the k consecutive words that begin at each position; the last k-1 positions have none."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * _STEP + hashes[j:j + n]
    return mixed(out)


def owner(first: np.ndarray, n: int) -> np.ndarray:
    """Index of the text that each of n words belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to
