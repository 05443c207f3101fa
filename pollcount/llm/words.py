"""Words of whole Arrow text columns as numpy arrays, without a Python string per word.

A column is cut into blocks of whole texts of about half a megabyte, so memory stays
bounded by that or by the longest text.  Each word gets a 64-bit hash of its
(optionally lower-cased) bytes and its place in the block's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

#: Bytes that part words: white space, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NON_ALNUM = np.zeros(256, bool)
NON_ALNUM[:128] = [not chr(b).isalnum() for b in range(128)]

#: A-Z to a-z; other bytes, those of accented letters included, stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept between calls."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, 2 * BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some consecutive texts of a column; a null text has no bytes."""

    first: int            # row of the first text in the column
    data: np.ndarray      # the texts' UTF-8 bytes, one after the other
    offsets: np.ndarray   # where each text starts in data, and the end

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hasher(self, letters: np.ndarray):
        """A function from starts and ends in data to 64-bit hashes of the bytes between, mapped by ``letters``."""
        values = letters[self.data].astype(np.uint64)
        values += np.uint64(1)
        values *= _power(_BASE, len(values))[:len(values)]
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        back = _power(_INVERSE, len(values))
        return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


@dataclass
class Words:
    """Words of a block in order; the words of text i are bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole texts in groups of up to ``size`` bytes, or one longer text alone."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(block: Block, parts: np.ndarray = SPACE, letters: np.ndarray = LOWER) -> Words:
    """The maximal runs of bytes that are not in ``parts``, hashed after mapping by ``letters``."""
    inside = np.concatenate(([False], ~parts[block.data], [False]))
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    joints = block.offsets[1:-1]
    joints = joints[(joints > 0) & (joints < len(block.data))]  # a word ends where its text ends
    begins[joints] = inside[1:-1][joints]
    finishes[joints - 1] = inside[1:-1][joints - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes = block.hasher(letters)(starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each n consecutive hashes, by the place of the first one."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:i + len(out)]
    return mix(out)
