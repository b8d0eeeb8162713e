"""UTF-8 text columns as flat byte arrays, and hashes of many byte runs at once.

Text arrives in Arrow batches, whose string columns already are one byte
buffer plus offsets.  Working on that buffer avoids a Python object per row,
line or word.  ``slices`` bounds the memory of the numpy temporaries.
"""

from __future__ import annotations

import ctypes
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, row offsets) of a string column; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def small_batches(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Hand rows to Python in batches of about ``max_bytes`` at most, from now on in this session.

    Spark's own limit is 64 MB, of which a worker holds several copies.  A
    lower limit stays, and so does one set with a unit, such as "64m".
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(name).removesuffix("b")
    if current.isdigit() and int(current) > max_bytes:
        spark.conf.set(name, str(max_bytes))


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


_given_back = 0.0


def give_back(at_once: bool = False) -> None:
    """Return freed memory to the system; a worker that waits for its next task would hold it otherwise.

    Memory that is needed again soon costs time to get back, so this happens
    once a second at most, unless ``at_once``.
    """
    global _given_back
    if not at_once and time.monotonic() < _given_back + 1:
        return
    _given_back = time.monotonic()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """The column in runs of whole rows of about ``max_bytes`` bytes; a longer text is a run of its own.

    After the last one, freed memory is given back.
    """
    if not len(column):
        return
    _, offsets = utf8(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1)
        yield column.slice(start, end - start)
        start = end
    give_back()


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit image of each 64-bit value."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``values[start:end]``: equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_MULTIPLIER, len(values)), out=sums[1:])
    moved = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts]
    return mix(moved + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
