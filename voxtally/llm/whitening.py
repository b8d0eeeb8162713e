"""Whitening of vectors along the principal axes of their covariance.

Every task takes its vectors in one by one: each is a centred rank-one update
of an eigendecomposition (``spectra``).  The tasks' spectra are joined in
groups by further updates until one is left.  A last pass over all vectors
measures the covariance along the axes found and solves the small problem that
remains (Rayleigh-Ritz), which removes what rounding the updates have added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.spectra import Spectra
from voxtally.llm.vector_dedup import usable
from voxtally.session import checkpointed

_LANES = 8  # spectra that a task updates at a time
_ROWS = 2048
_PART = "part long, state binary"
_LARGEST = 1 << 31


def _integers(batches: Iterable[pa.RecordBatch], dimensions: int, scale: int, offset: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.slice(at, _ROWS)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part.column("vec_id"), np.floor(values * scale).astype(np.int64).reshape(-1, dimensions) + offset


def _reduced(vectors: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
             merge: Callable[[np.ndarray, np.ndarray], np.ndarray], fan_in: int = 16) -> np.ndarray | None:
    """Merge one array of doubles per task into one, ``fan_in`` at a time, so that no task and no driver holds many."""
    def started(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = of_task(batches)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([state.tobytes()], pa.binary())], ["part", "state"])

    def merged(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        states = [np.frombuffer(s.as_buffer(), np.float64) for s in rows["state"]]
        total = states[0]
        for state in states[1:]:
            total = merge(total, state)
        return pa.table({"part": pa.array([rows["part"][0].as_py() // fan_in]), "state": pa.array([total.tobytes()], pa.binary())})

    parts = checkpointed(vectors.mapInArrow(started, _PART))
    last = parts.agg(F.max("part")).first()[0]
    while last is not None and last > 0:
        parts = parts.groupBy(F.floor(F.col("part") / fan_in)).applyInArrow(merged, _PART)
        last //= fan_in
    rows = parts.collect()  # one at most
    return np.frombuffer(bytes(rows[0]["state"]), np.float64) if rows else None


def _packed(s: Spectra) -> np.ndarray:
    return np.concatenate([s.n, s.mean[0], s.values[0], s.vectors[0].ravel()])


def _unpacked(state: np.ndarray, dimensions: int) -> Spectra:
    s = Spectra(1, dimensions)
    s.n, s.mean, s.values = state[:1].copy(), state[None, 1:1 + dimensions].copy(), state[None, 1 + dimensions:1 + 2 * dimensions].copy()
    s.vectors = state[1 + 2 * dimensions:].reshape(1, dimensions, dimensions).copy()
    return s


def _spectrum(vectors: DataFrame, dimensions: int, scale: int, offset: int) -> tuple[int, np.ndarray, np.ndarray] | None:
    """(number of vectors, their exact componentwise sums, approximate principal axes as columns)."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        lanes, n, sums = Spectra(_LANES, dimensions), 0, np.zeros(dimensions, np.int64)
        for _, x in _integers(batches, dimensions, scale, offset):
            n, sums = n + len(x), sums + x.sum(axis=0)
            for at in range(0, len(x), _LANES):
                lanes.add(x[at:at + _LANES].astype(np.float64))
        return np.concatenate([np.array([n, *sums], np.int64).view(np.float64), _packed(lanes.joined())]) if n else None

    exact = dimensions + 1  # numbers that are integers, kept bit by bit

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        one = _unpacked(a[exact:], dimensions)
        one.join(_unpacked(b[exact:], dimensions))
        return np.concatenate([(a[:exact].view(np.int64) + b[:exact].view(np.int64)).view(np.float64), _packed(one)])

    state = _reduced(vectors, of_task, merge)
    if state is None:
        return None
    whole = state[:exact].view(np.int64)
    return int(whole[0]), whole[1:], _unpacked(state[exact:], dimensions).vectors[0]


def _covariance(vectors: DataFrame, dimensions: int, scale: int, offset: int, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of all vectors along ``axes``; they are centred before anything is multiplied."""
    shared = vectors.sparkSession.sparkContext.broadcast((sums, axes))

    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums, axes = shared.value
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for _, x in _integers(batches, dimensions, scale, offset):
            along = (n * x - sums) / n @ axes
            total += along.T @ along
        return total.ravel()

    return _reduced(vectors, of_task, np.add).reshape(axes.shape[1], -1) / n


def whitened_vectors(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000, dimensions: int = 64,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector along the first ``components`` principal axes, each scaled to variance one.

    Components c become integers x = floor(scale * c) + offset.  With n vectors
    and their sums S, a row per vector and axis holds ``vec_id``, ``component``
    (from 1, by falling variance e), ``n``, ``deviation`` (the sum of
    (n * x - S)^2, exact; null where it exceeds a long), ``whitened`` (x - S / n
    along the axis, over sqrt(e)), ``explained`` (e over the total variance)
    and ``identity_error`` (how far the covariance of ``whitened``, measured in
    a pass of its own, is from the identity; one value).

    Vectors that are null, of another length, or hold null, non-finite or huge
    components are left out.  Axes without variance are left out too, so equal
    vectors, a single one and an empty table give an empty result.  Repeated
    rows count each; other columns are ignored.
    """
    kept = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
            .filter(usable("vector") & (F.size("vector") == dimensions)
                    & F.forall("vector", lambda x: F.abs(x.cast("double")) < _LARGEST / scale)))
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    given = (dimensions, scale, offset)
    found = _spectrum(kept, *given)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, axes = found
    values, turned = np.linalg.eigh(_covariance(kept, *given, n, sums, axes))
    order = np.argsort(-values, kind="stable")
    total = values.sum()
    order = order[values[order] > 1e-12 * total][:components]
    if not len(order):
        return vectors.sparkSession.createDataFrame([], schema)
    explained, whitening = values[order] / total, axes @ turned[:, order] / np.sqrt(values[order])
    error = float(np.abs(_covariance(kept, *given, n, sums, whitening) - np.eye(len(order))).max())
    shared = vectors.sparkSession.sparkContext.broadcast((sums, whitening, explained))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, whitening, explained = shared.value
        k = len(explained)
        for ids, x in _integers(batches, *given):
            centred = n * x - sums
            fits = (centred.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array((centred * centred).sum(axis=1), mask=~fits)
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [ids.take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(rows), n)),
                 deviation.take(rows), pa.array((centred / n @ whitening).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(rows), error))], [f.split()[0] for f in schema.split(", ")])
    return kept.mapInArrow(whitened, schema)
