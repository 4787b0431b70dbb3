"""Word splitting and substring hashing on Arrow text columns with numpy.

A column is handled in blocks of about a megabyte of UTF-8 bytes, so memory
stays flat however many rows an Arrow batch has; one text is never cut, so a
block is as large as the longest text if that is longer.  Nulls count as
empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: A-Z to a-z, every other byte unchanged.
TO_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


@dataclass
class Block:
    """Rows ``first`` to ``first + rows`` of a column: their bytes in one
    array, row ``i`` at ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in consecutive blocks of about ``size`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield Block(start, data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start])
        start = end


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without ASCII white space), and for
    each row the index of its first word, with one more entry for the end."""
    space = IS_SPACE[block.data]
    before = np.ones(len(space), bool)
    before[1:] = space[:-1]
    cuts = block.bounds[(block.bounds > 0) & (block.bounds < len(space))]
    before[cuts] = True
    after = np.ones(len(space), bool)
    after[:-1] = space[1:]
    after[cuts - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return starts, ends, np.searchsorted(starts, block.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit words whose output bits all depend on all input
    bits (the finalizer of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < count``."""
    known = _powers[base]
    if len(known) < count:
        factors = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if count <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:count]


class SubstringHashes:
    """64-bit hashes of any substrings of one byte array, equal substrings
    having equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._shift = _power(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive word hashes within a row, and each
    row's first shingle as in :func:`word_spans`.  Shorter rows have none."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    starts = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], count)
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words[starts + k]
    return mix(hashes), bounds
