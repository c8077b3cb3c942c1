"""Vectorised scanning of text columns inside Arrow tasks.

A word is a run of bytes other than space and the controls 0x09-0x0D. Texts of
a record batch are scanned together, in slices of bounded size, so the cost is
a few numpy passes over the bytes and memory does not depend on the batch.
A text longer than a slice is scanned alone and whole.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_rng = np.random.default_rng(20_240_501)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]
WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


@dataclass
class TextSlice:
    """Consecutive rows of a text column: their bytes, and where each row starts."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray  # one more than rows

    @property
    def rows(self) -> int:
        return len(self.starts) - 1

    def span_hashes(self, begin: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span ``[begin, end)``, the same wherever the span stands."""
        code = (_BYTE_CODE_LOWER if lower else _BYTE_CODE)[self.data]
        code *= _power_table(_BASE, len(code))[:len(code)]
        total = np.zeros(len(code) + 1, dtype=np.uint64)
        np.cumsum(code, out=total[1:])
        value = (total[end] - total[begin]) * _power_table(_BASE_INVERSE, len(total))[begin]
        return mix64(value + (end - begin).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice: byte spans in order, and the range of words of each row."""

    begin: np.ndarray
    end: np.ndarray
    row_ptr: np.ndarray  # one more than rows

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.row_ptr) - 1), np.diff(self.row_ptr))


_libc = ctypes.CDLL(None) if sys.platform == "linux" else None


def give_back_memory() -> None:
    """Hand freed memory to the system: a Python worker lives on after its task, next to the JVM of its executor."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):  # glibc only
        _libc.malloc_trim(0)


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows of about ``limit`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    payload = column.buffers()[2]
    data = np.frombuffer(payload, dtype=np.uint8) if payload is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield TextSlice(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last
    give_back_memory()


def find_words(part: TextSlice) -> Words:
    """Find the words of every row; a row's end also ends its last word."""
    size = len(part.data)
    if not size:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(part.rows + 1, dtype=np.int64))
    is_word = WORD_BYTE[part.data]
    breaks = part.starts[(part.starts > 0) & (part.starts < size)]
    opens = is_word.copy()
    opens[1:] &= ~is_word[:-1]
    opens[breaks] = is_word[breaks]
    closes = is_word.copy()
    closes[:-1] &= ~is_word[1:]
    closes[breaks - 1] = is_word[breaks - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(begin, end, np.searchsorted(begin, part.starts))


def gram_hashes(word_hashes: np.ndarray, row_ptr: np.ndarray, size: int,
                whole_short_rows: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words inside a row.

    Returns the hashes and the index of each run's first word. With
    ``whole_short_rows`` a row of fewer words gives one run of all its words.
    """
    count = np.diff(row_ptr)
    n = len(word_hashes)
    position = np.arange(n)
    room = np.repeat(row_ptr[1:], count) - position
    first = position[room >= size]
    value = np.zeros(len(first), dtype=np.uint64)
    for place in range(size):
        value += word_hashes[first + place] * _PLACE[place]
    value = mix64(value + np.uint64(size))
    if not whole_short_rows:
        return value, first
    short = np.flatnonzero((count > 0) & (count < size))
    if not len(short):
        return value, first
    extra = np.zeros(len(short), dtype=np.uint64)
    for place in range(size - 1):
        held = count[short] > place
        extra[held] += word_hashes[row_ptr[short[held]] + place] * _PLACE[place]
    extra = mix64(extra + count[short].astype(np.uint64))
    first = np.concatenate([first, row_ptr[short]])
    value = np.concatenate([value, extra])
    order = np.argsort(first, kind="stable")
    return value[order], first[order]


def sum_by_row(values: np.ndarray, row_ptr: np.ndarray) -> np.ndarray:
    """Sum ``values``, one for each word or byte, over each row's range."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[row_ptr[1:]] - total[row_ptr[:-1]]


def as_signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed long."""
    return np.ascontiguousarray(values).view(np.int64)
