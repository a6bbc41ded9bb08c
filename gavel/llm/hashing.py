"""Vectorised hashes of byte strings inside many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
CHUNK_BYTES = 1 << 18  # small enough for the working arrays to stay in the processor's cache
ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers, at least, of the factor and of its inverse."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        _POWERS[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, f)])) for f in (FACTOR, INVERSE)]
    return _POWERS


class Prefixes:
    """Hashes of any substrings of one block of bytes, after a single pass over it."""

    def __init__(self, data: np.ndarray):
        powers, self.shift = (p[:len(data) + 1] for p in _powers(len(data) + 1))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * powers[:-1], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def of_length(self, n: int) -> np.ndarray:
        """The hash of the ``n`` bytes from each position that has as many."""
        return mix((self.sums[n:] - self.sums[:-n]) * self.shift[:len(self.shift) - n])


def text_chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts from batches of (id, text), about ``chunk_bytes`` at a time; NULL is empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            raw = text.as_py() or b""
            ids.append(i)
            texts.append(raw)
            size += len(raw)
            if size >= chunk_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
