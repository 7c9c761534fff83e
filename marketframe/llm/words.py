"""Words and byte runs of many texts at once, as numpy arrays.

The operators that read text in Arrow batches share these helpers. All texts
of a slice lie in one byte buffer; words are byte ranges in it and their 64-bit
hashes come from one running sum, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 18
BATCH_ROWS = 1000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)  # odd, so that its powers have inverses modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the base and of its inverse; those of usual slices are kept, longer ones are not."""
    if len(_powers[0]) >= n:
        return _powers
    tables = []
    for base in (_BASE, _INVERSE):
        table = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if n <= 2 * SLICE_BYTES:
        _powers[:] = tables
    return tables


@dataclass
class Text:
    """Texts in one buffer: ``data[offsets[i]:offsets[i + 1]]`` is text i."""

    data: np.ndarray
    offsets: np.ndarray

    def running(self) -> np.ndarray:
        """Running sums from which ``hashes`` takes the hash of any byte range."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * _power_tables(len(self.data) + 1)[0][:len(self.data)], out=out[1:])
        return out


def hashes(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes have equal hashes wherever they stand."""
    return mix((running[end] - running[start]) * _power_tables(len(running))[1][start])


def text_of(column: pa.Array | pa.ChunkedArray) -> Text:
    """The buffer of a string column; null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Text(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Text(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + np.uint8(32) * ((data >= 65) & (data <= 90)).astype(np.uint8)


def is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


@dataclass
class Words:
    """Words as byte ranges; text i has those from ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(text: Text, gap: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that are no gap (by default no blank) within a text."""
    gap = is_blank(text.data) if gap is None else gap
    n = len(gap)
    edge = np.zeros(n + 1, bool)
    edge[text.offsets] = True
    before, after = edge[:n].copy(), edge[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    start = np.flatnonzero(before & ~gap)
    return Words(start, np.flatnonzero(after & ~gap) + 1, np.searchsorted(start, text.offsets))


def short_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of few rows, as a batch is held in memory twice."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def return_memory() -> None:
    """Give freed memory back to the system, as Python workers stay for later tasks, which may be of another kind."""
    gc.collect()  # few but large objects don't start it by themselves
    pa.default_memory_pool().release_unused()
    if hasattr(ctypes.pythonapi, "malloc_trim"):  # else the C library isn't glibc, which keeps what lies below used memory
        ctypes.pythonapi.malloc_trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece take about ``limit`` bytes.

    A longer text stands alone, so memory follows the longest text and not the
    number of rows in a batch.
    """
    return_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        at, total = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(at, row - at)
                at, total = row, 0
            total += size
        yield batch.slice(at)
    return_memory()


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive 64-bit values, by the run's start."""
    running = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][:len(values)], out=running[1:])
    start = np.arange(max(0, len(values) - size + 1))
    return hashes(running, start, start + size)


def expand(first: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range of ``many`` numbers from ``first`` on: all its numbers, and the range of each."""
    owner = np.repeat(np.arange(len(first)), many)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many), owner
