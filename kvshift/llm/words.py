"""Words, shingles and their 64-bit hashes, taken straight from the UTF-8 bytes of Arrow text columns.

The functions run inside Spark tasks.  They never build a Python string per word: a batch's bytes
are classified, summed and hashed as numpy arrays, so hashing costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

BLOCK_BYTES = 1 << 20
"""Bytes hashed at once; a block grows beyond this only for a single longer word."""

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Alphabet:
    """Which bytes separate words; A-Z count as a-z if ``fold``.  Non-ASCII bytes always belong to words."""

    def __init__(self, separators: bytes, fold: bool = True, seed: int = 7):
        self.separator = np.zeros(256, bool)
        self.separator[list(separators)] = True
        self.value = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold:
            self.value[65:91] = self.value[97:123]
        self.value[self.separator] = 0


SPACED = Alphabet(bytes([0x20, *range(0x09, 0x0E)]))
"""Words are runs of anything but ASCII white space."""

SPACED_EXACT = Alphabet(bytes([0x20, *range(0x09, 0x0E)]), fold=False)
"""The same words, told apart by case."""

ALPHANUMERIC = Alphabet(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
"""Words are runs of ASCII letters, digits and non-ASCII characters."""


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that close sums become unrelated hashes."""
    x = x ^ (x >> _U64(31))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(29))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(32))


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(column) else np.zeros(0, np.uint8)
    return body, at - at[0]


def row_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch holding about ``max_bytes`` of text each (one longer row stands alone)."""
    body, at = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(at, at[low] + max_bytes, "right")) - 1)
        yield batch.slice(low, high - low), body[at[low] : at[high]], at[low : high + 1] - at[low]
        low = high


def word_bounds(body: np.ndarray, at: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never runs over the end of its row."""
    inside = ~alphabet.separator[body]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(body))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(body: np.ndarray, at: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word in order, and the index of each row's first word (one more at the end)."""
    starts, ends = word_bounds(body, at, alphabet)
    return run_hashes(body, starts, ends, alphabet), np.searchsorted(starts, at)


def run_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """A hash for every run of bytes, given in order and without overlaps."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + BLOCK_BYTES, "right")))
        origin, stop = starts[low], ends[high - 1]
        forward, back = _power_tables(int(stop - origin) + 1)
        sums = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum(alphabet.value[body[origin:stop]] * forward[: stop - origin], out=sums[1:])
        s = starts[low:high] - origin
        out[low:high] = (sums[ends[low:high] - origin] - sums[s]) * back[s]
        low = high
    return mix(out)


def shingles(words: np.ndarray, first: np.ndarray, k: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a row, and the index of each row's first one.

    A row with fewer words, but not none, gives its whole sequence as one run if ``whole_if_short``.
    """
    n = np.diff(first)
    count = np.maximum(n - k + 1, 0)
    short = np.flatnonzero((n > 0) & (n < k)) if whole_if_short else np.zeros(0, np.int64)
    count[short] = 1
    begin = np.concatenate([[0], np.cumsum(count)])
    index = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    total = np.zeros(len(index), np.uint64)
    left = np.repeat(first[1:], count) - index
    for i in range(k):
        part = words[np.minimum(index + i, max(len(words) - 1, 0))] * _U64(pow(_BASE, 2 * i + 3, 1 << 64))
        if len(short):
            part[left <= i] = 0
        total += part
    return mix(total), begin


def numbered(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[tuple[pa.Array, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The blocks of a task's batches, each row with a number of its own, the same if the task runs again."""
    at_row = TaskContext.get().partitionId() << 33
    for batch in batches:
        for rows, body, at in row_blocks(batch, column, max_bytes):
            yield pa.array(np.arange(at_row, at_row + rows.num_rows)), rows, body, at
            at_row += rows.num_rows
