"""Whole-batch text arithmetic in numpy: words, rolling hashes, sliding minima.

The operators that look for repeated text work on an Arrow batch as one byte
array with document offsets.  Everything here is a fixed number of vectorised
passes over that array, so no text is walked character by character in Python.

A *word* is a maximal run of characters other than space and U+0009-U+000D.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20240607).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``; kept and doubled on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (max(n, 1) - 1).bit_length())
        step = np.full(size, base, np.uint64)
        step[0] = 1
        have = _powers[base] = np.multiply.accumulate(step)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class RangeHash:
    """Hashes of any range of a sequence of 64-bit values in constant time."""

    total: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> RangeHash:
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power_table(_BASE, len(values)), out=total[1:])
        return cls(total)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * _power_table(_INVERSE, len(self.total))[start])

    def grams(self, k: int) -> np.ndarray:
        """The hash of the ``k`` values from each position on."""
        n = len(self.total) - k
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.total[k:] - self.total[:n]) * _power_table(_INVERSE, n))


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random odd 64-bit value for each byte."""
    return _SYMBOLS[data]


@dataclass
class Words:
    """The words of a batch: byte ranges, document index and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # for each document, the index of its first word; one more entry at the end


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the documents ``data[offsets[i]:offsets[i + 1]]``."""
    n = len(data)
    solid = ~_BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begin, finish = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1] | edge[1:n]
    finish[:-1] &= ~solid[1:] | edge[1:n]
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, doc, RangeHash.of(byte_values(data)).between(start, end), first)


def slide_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    low, reach = values, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:len(values) - width + 1], low[width - reach:])
    return low


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case the letters A-Z of UTF-8 bytes."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and its offsets (null: empty)."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        kind, offset_type = pa.large_binary(), np.int64
        column = column.cast(pa.large_string() if pa.types.is_string(column.type) else kind)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All indices of the ranges ``start[i] .. start[i] + length[i]``, one after another."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


def binary_column(data: np.ndarray, length: np.ndarray) -> pa.Array:
    """A binary column whose values lie one after another in ``data``."""
    offsets = np.zeros(len(length) + 1, np.int64)
    np.cumsum(length, out=offsets[1:])
    made = pa.Array.from_buffers(pa.large_binary(), len(length),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return made.cast(pa.binary())


def small_batches(spark: SparkSession) -> None:
    """Hand Python texts in batches of a few megabytes.

    Spark's own limit is 64 MB, which the JVM and Python both hold, in every running task.  A limit
    that the session was started with stays.
    """
    if not spark.sparkContext.getConf().contains(BATCH_LIMIT):
        spark.conf.set(BATCH_LIMIT, "4m")


def return_memory() -> None:
    """Give freed memory back to the system.

    A Python worker runs task after task, and the allocators otherwise keep what earlier ones used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most`` bytes.

    A single longer text stays whole in a batch of its own.
    """
    return_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    return_memory()
