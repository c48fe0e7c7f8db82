"""Vectorised scanning of whole texts inside Arrow batches.

A batch of texts is treated as one UTF-8 byte array with document offsets, so
that splitting into words and hashing them are a few NumPy passes with no
Python object per word. Batches are cut into slices of bounded size (one very
long text makes a slice of its own)."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: A scan holds some fifty times that in memory.
SLICE_BYTES = 1 << 19

_RANDOM = np.random.Generator(np.random.PCG64(20240317))
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
POSITION_FACTORS = _RANDOM.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Powers:
    """Powers of the hash multiplier and of its inverse, grown as needed."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            factors = np.full(size, MULTIPLIER)
            factors[0] = 1
            self.up = np.cumprod(factors, dtype=np.uint64)
            factors = np.full(size, INVERSE)
            factors[0] = 1
            self.down = np.cumprod(factors, dtype=np.uint64)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its document offsets; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a column into runs of whole texts of about ``limit`` bytes:
    ``(first row, end row, bytes, offsets)``."""
    data, offsets = utf8_column(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        base = offsets[first]
        yield first, end, data[base : offsets[end]], offsets[first : end + 1] - base
        first = end
    release_memory()


def release_memory() -> None:
    """Gives freed memory back to the system. Python workers stay for later
    tasks, and what they keep for themselves is missing elsewhere."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


@dataclass
class Words:
    """Words of a slice in order: byte ``starts`` and ``ends``, 64-bit
    ``hashes``, and ``bounds`` with the first word of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR) -> Words:
    """Words are runs of bytes that ``separator`` does not mark: by default
    those other than space, tab, line feed, vertical tab, form feed and
    carriage return. A-Z count as a-z."""
    n = len(data)
    inside = ~separator[data]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    before = np.empty(n, dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty(n, dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    up, down = POWERS.upto(n + 1)
    values = BYTE_VALUES[LOWER[data]]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with the bounds of each
    document's share. A document of fewer words is one run of all of them;
    one without words has none."""
    bounds, hashes = words.bounds, words.hashes
    counts = np.diff(bounds)
    total = len(hashes)
    runs = np.zeros(total, dtype=np.uint64)
    for j in range(min(size, total)):
        runs[: total - j] += hashes[j:] * POSITION_FACTORS[j]
    valid = np.zeros(total + 1, dtype=np.int64)
    full = counts >= size
    np.add.at(valid, bounds[:-1][full], 1)
    np.add.at(valid, bounds[1:][full] - size + 1, -1)
    keep = np.cumsum(valid[:-1]) > 0
    for i in np.flatnonzero((counts > 0) & ~full):
        own = hashes[bounds[i] : bounds[i + 1]]
        runs[bounds[i]] = (own * POSITION_FACTORS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        keep[bounds[i]] = True
    sizes = np.where(full, counts - size + 1, (counts > 0).astype(np.int64))
    return mix(runs[keep]), np.r_[0, np.cumsum(sizes)]
