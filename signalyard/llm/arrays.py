"""Vectorised hashing of texts, shared by the operators that run in Arrow batches.

A sequence of symbols gets prefix sums of a polynomial hash, so the hash of
any stretch costs one subtraction and one product whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE = 0x100000001B3
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def per_batch(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str) -> DataFrame:
    """``work`` applied to every Arrow batch of ``df``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield work(batch)
    return df.mapInArrow(run, schema)


def dealt_by(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Rows of equal keys in one task, next to each other and in ``order``. The
    number of tasks is fixed, because the Python work on a byte is too heavy to
    merge small tasks."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, key).sortWithinPartitions(key, *order)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        step = np.full(size, BASE, np.uint64)
        back = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.cumprod(step), np.cumprod(back)
    return _powers, _inverses


class Hashes:
    """Hashes of all stretches of one symbol sequence."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        step, self.back = powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * step[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length, by start."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n])


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of a UTF-8 text start and end. Words are
    separated by spaces and by the control characters tab to carriage return."""
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    turn = np.flatnonzero(gap[1:] != gap[:-1])
    return turn[::2], turn[1::2]


def raw_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def byte_symbols(text: str | None) -> np.ndarray:
    return BYTE_CODES[raw_bytes(text)]


def word_symbols(text: str | None) -> np.ndarray:
    """One hash per word of the text."""
    raw = raw_bytes(text)
    start, end = word_bounds(raw)
    return Hashes(BYTE_CODES[raw]).of(start, end)
