"""Whole text columns as numpy arrays: their bytes, their words and a 64-bit hash of each word.

A word is a run of ASCII letters, digits and bytes of non-ASCII characters; ``A-Z`` count as ``a-z``.
The functions work on many texts at once, so a task spends no Python time per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes worked on together. Only a single longer text makes a larger block.
BLOCK_BYTES = 1 << 18
#: Rows worked on together.
BLOCK_ROWS = 1 << 15

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
IS_WORD = (_BYTES >= 0x80) | (_BYTES >= 0x30) & (_BYTES <= 0x39) | (_BYTES >= 0x61) & (_BYTES <= 0x7A) | _UPPER
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: What a byte adds to a hash: as it is, and with ``A-Z`` counted as ``a-z``.
EXACT = mix((_BYTES + 1).astype(np.uint64) * np.uint64(_BASE))
FOLDED = np.where(_UPPER, np.roll(EXACT, -32), EXACT)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Block:
    """Some rows of a text column: ``data`` holds their bytes, row ``i`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()


@dataclass
class Words:
    """The words of a block: byte spans, hashes, and row ``i``'s words from ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def blocks(column: pa.Array) -> Iterator[Block]:
    """The column's rows in order, in blocks of bounded size; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, len(column))
        yield Block(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes that depends on nothing outside it."""
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(block: Block) -> Words:
    """Every word of the block; no word spans two rows."""
    data, bounds = block.data, block.bounds
    inside = IS_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = span_hashes(data, starts, ends, FOLDED)
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and their rows.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(found.rows)
    row_of = np.repeat(np.arange(len(counts)), counts)
    n = len(found.hashes)
    runs = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        runs = mix(runs + found.hashes[k:k + len(runs)] + np.uint64(k + 1))
    whole = row_of[:len(runs)] == row_of[size - 1:][:len(runs)] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    values = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        values[has] = mix(values[has] + found.hashes[found.rows[short[has]] + k] + np.uint64(k + 1))
    rows = np.concatenate([row_of[:len(runs)][whole], short])
    return np.concatenate([runs[whole], values]), rows
