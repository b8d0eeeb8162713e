"""Eigendecompositions of scatter matrices, kept up to date by rank-one updates.

A scatter matrix with eigenvalues ``d`` and eigenvectors ``U`` that gains
``v v'`` becomes ``U (D + z z') U'`` with ``z = U' v``.  The new eigenvalues
are the roots of the secular equation ``1 + sum z_j^2 / (d_j - x) = 0``, one
between each two old ones.  Eigenvalues that coincide are rotated until only
one of them takes part, and those whose ``z_j`` vanishes stay as they are
(deflation).  The eigenvectors are formed from the ``z`` for which the roots
found are exact, which keeps them orthogonal to rounding.

``Spectra`` holds several decompositions and updates all of them at once, so
numpy's cost per call is shared.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps
_CLOSE = 1e-10  # relative distance at which a root counts as found


class Spectra:
    """``count`` decompositions over ``dimensions``, each of its own points: their number, mean and spectrum."""

    def __init__(self, count: int, dimensions: int):
        self.n = np.zeros(count)
        self.mean = np.zeros((count, dimensions))
        self.values = np.zeros((count, dimensions))
        self.vectors = np.tile(np.eye(dimensions), (count, 1, 1))

    def take(self, which) -> Spectra:
        part = object.__new__(Spectra)
        part.n, part.mean, part.values, part.vectors = self.n[which], self.mean[which], self.values[which], self.vectors[which]
        return part

    def add(self, points: np.ndarray) -> None:
        """One more point for each of the first ``len(points)`` decompositions: a centred rank-one update."""
        if len(points) < len(self.n):
            part = self.take(slice(0, len(points)))  # views, but for what an update replaces
            part.add(points)
            self.values[:len(points)], self.vectors[:len(points)] = part.values, part.vectors
            return
        apart = points - self.mean
        self.update(apart * np.sqrt(self.n / (self.n + 1))[:, None])
        self.n += 1
        self.mean += apart / self.n[:, None]

    def join(self, other: Spectra) -> None:
        """The points of ``other`` too: an update for each of its eigenpairs and one for the distance of the means."""
        for i in range(other.values.shape[1]):
            self.update(other.vectors[:, :, i] * np.sqrt(np.maximum(other.values[:, i], 0))[:, None])
        total = np.maximum(self.n + other.n, 1)
        apart = other.mean - self.mean
        self.update(apart * np.sqrt(self.n * other.n / total)[:, None])
        self.mean += apart * (other.n / total)[:, None]
        self.n += other.n

    def joined(self) -> Spectra:
        """All points in one decomposition, joined pair by pair."""
        rest = self
        while len(rest.n) > 1:
            half = (len(rest.n) + 1) // 2
            first, second = rest.take(slice(0, half)), rest.take(slice(half, None))
            front = first.take(slice(0, len(second.n)))
            front.join(second)
            rest = Spectra(half, self.mean.shape[1])
            for name in ("n", "mean", "values", "vectors"):
                setattr(rest, name, np.concatenate([getattr(front, name), getattr(first, name)[len(second.n):]]))
        return rest

    def update(self, v: np.ndarray) -> None:
        """Add ``v v'`` to each scatter matrix."""
        d, z = self.values, np.einsum("bij,bi->bj", self.vectors, v)
        norm = (z * z).sum(axis=1)
        least = 8 * _EPS * np.maximum(d[:, -1], norm)[:, None]
        self._rotate_equal(d, z, least[:, 0])
        active = np.abs(z) * np.sqrt(norm)[:, None] > least
        if not active.any():
            return
        z = np.where(active, z, 0.0)
        roots, apart = _secular(d, z, active, norm)
        turned = _eigenvectors(d, z, active, apart)
        values = np.where(active, roots, d)
        order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, order, 1)
        self.vectors = self.vectors @ np.take_along_axis(turned, order[:, None, :], 2)

    def _rotate_equal(self, d: np.ndarray, z: np.ndarray, least: np.ndarray) -> None:
        """Turn the eigenvectors of equal eigenvalues so that only the last of them sees the update."""
        close = np.diff(d, axis=1) <= least[:, None]
        for i in np.flatnonzero(close.any(axis=0)):
            b = np.flatnonzero(close[:, i] & (z[:, i] != 0))
            long = np.hypot(z[b, i], z[b, i + 1])
            cos, sin = (z[b, i + 1] / long)[:, None], (z[b, i] / long)[:, None]
            one, two = self.vectors[b, :, i], self.vectors[b, :, i + 1]
            self.vectors[b, :, i], self.vectors[b, :, i + 1] = cos * one - sin * two, sin * one + cos * two
            z[b, i], z[b, i + 1] = 0.0, long


def _secular(d: np.ndarray, z: np.ndarray, active: np.ndarray, norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(roots, ``d_j`` minus root ``i`` at [i, j]) of the secular equations.

    Each root is sought from the nearer of the two eigenvalues around it, by
    fitting a sum of two poles there; a step out of its bracket is halved.
    """
    square = z * z
    above = np.minimum.accumulate(np.where(active, d, np.inf)[:, ::-1], axis=1)[:, ::-1]
    above = np.concatenate([above[:, 1:], np.full((len(d), 1), np.inf)], axis=1)
    last = np.isinf(above)
    above = np.where(last, d + norm[:, None], above)
    width = np.where(active, above - d, 1.0)
    below = np.tri(d.shape[1], dtype=bool)  # [i, j]: j <= i
    with np.errstate(all="ignore"):
        middle = 1 + (square[:, None, :] / (d[:, None, :] - (d + width / 2)[:, :, None])).sum(axis=2)
        right = (middle < 0) & ~last
        origin = np.where(right, above, d)
        shifted = d[:, None, :] - origin[:, :, None]
        low, high = np.where(right, -width / 2, 0.0), np.where(right, 0.0, np.where(last, width, width / 2))
        x = (low + high) / 2
        for _ in range(60):
            apart = shifted - x[:, :, None]
            terms = square[:, None, :] / apart
            f = 1 + terms.sum(axis=2)
            slopes = terms / apart
            left, all_of = (slopes * below).sum(axis=2), slopes.sum(axis=2)
            low, high = np.where(f < 0, x, low), np.where(f > 0, x, high)
            p, q = d - origin - x, above - origin - x
            c = f - p * left - q * (all_of - left)
            a, b = (p + q) * f - p * q * all_of, p * q * f
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(last, p + p * p * left / (f - p * left), np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root)))
            done = (np.abs(step) <= _CLOSE * np.abs(x)) | (f == 0) | ~active
            new = x + step
            new = np.where((new > low) & (new < high), new, (low + high) / 2)
            x = np.where(done, x, new)
            if done.all():
                break
    return origin + x, shifted - x[:, :, None]


def _eigenvectors(d: np.ndarray, z: np.ndarray, active: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The eigenvectors of ``D + z z'`` as columns; those of eigenvalues that don't take part are unit vectors."""
    same = np.eye(d.shape[1], dtype=bool)
    with np.errstate(all="ignore"):
        gaps = d[:, None, :] - d[:, :, None]
        ratio = np.where(same, -apart, apart / gaps)
        both = active[:, :, None] & active[:, None, :]
        exact = np.copysign(np.sqrt(np.abs(np.where(both, ratio, 1.0).prod(axis=1))), z)
        turned = np.where(both, exact[:, None, :] / apart, 0.0)
        turned = np.where(active[:, :, None], turned / np.linalg.norm(turned, axis=2, keepdims=True), same)
    return turned.transpose(0, 2, 1)
