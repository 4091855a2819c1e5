"""Eigendecompositions that grow with the vectors seen.

A :class:`Spectrum` holds the scatter of the vectors seen so far (the sum of outer products of their
distances from the mean) as eigenvalues and eigenvectors.  Each update adds one outer product to it; the new eigenvalues are the roots of a secular equation, which lie between the old ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z2 / (d - x)) = 0`` for ascending ``d`` and positive ``z2``, as ``(origin, step)``.

    Root ``i`` is ``d[origin[i]] + step[i]``, taken from its nearer pole: so the differences between roots and
    poles, on which the eigenvectors depend, keep their full precision.
    """
    n = len(d)
    width = np.append(np.diff(d), z2.sum())
    gaps = d[None, :] - d[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        middle = 1 + (z2 / (gaps - width[:, None] / 2)).sum(1)
    # The function rises between poles; below zero at the middle, the root lies in the right half.
    right = (middle < 0) & (np.arange(n) < n - 1)
    origin = np.arange(n) + right
    gaps = d[None, :] - d[origin][:, None]
    low = np.where(right, -width / 2, np.where(middle < 0, width / 2, 0.0))
    high = np.where(right, 0.0, np.where(middle < 0, width, width / 2))
    # Near its pole the function is governed by the pole's own term, so steps solve for that term exactly.
    own = np.arange(n) * n + origin
    weight = z2[origin]
    step = (low + high) / 2
    parts = np.empty((n, n))
    for _ in range(60):
        np.subtract(gaps, step[:, None], out=parts)
        np.reciprocal(parts, out=parts)
        parts.reshape(-1)[own] = 0.0
        rest = 1 + parts @ z2
        slope = np.multiply(parts, parts, out=parts) @ z2
        value = rest - weight / step
        np.copyto(low, step, where=value < 0)
        np.copyto(high, step, where=value >= 0)
        # The other terms as a straight line through the present step: rest + slope * (new - step) = weight / new.
        b = rest - slope * step
        root = np.sqrt(np.maximum(b * b + 4 * slope * weight, 0))
        # Of the two roots the one on the step's side of the pole, in the form without cancellation.
        side = np.where(step > 0, 1.0, -1.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            new = np.where(b * side >= 0, 2 * weight / (b + side * root), (side * root - b) / (2 * slope))
        settled = np.abs(new - step) <= 64 * EPS * np.abs(step)
        if settled.all():
            break
        step = np.where(settled, step, np.where((new > low) & (new < high), new, (low + high) / 2))
    return origin, step


@dataclass
class Spectrum:
    """Count, mean, and scatter as ascending eigenvalues with the eigenvectors in columns."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, rows: np.ndarray) -> None:
        """Take in a block of vectors, by centred rank-one updates.

        A factorisation first condenses the block to as many rows as there are dimensions, at most, with
        the same scatter about the block's mean; each of them is one update, and the step to the new mean another.
        """
        mean = rows.mean(0)
        self._join(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum: one update per eigenvector of it and one for the means."""
        if other.n:
            self._join(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def _join(self, n: int, mean: np.ndarray, changes: np.ndarray) -> None:
        for change in changes:
            self.add_outer(change)
        gap, total = mean - self.mean, self.n + n
        self.add_outer(gap * (self.n * n / total) ** 0.5)
        self.mean, self.n = self.mean + gap * (n / total), total

    def add_outer(self, v: np.ndarray) -> None:
        """Add ``v v'`` to the scatter."""
        d, q = self.values, self.vectors
        z = q.T @ v
        size = max(float(np.abs(d).max()), float(z @ z))
        if size == 0:
            return
        # Deflation: equal eigenvalues share one direction of change, turned into the last of them by a rotation;
        # a direction without change keeps its eigenvalue and eigenvector.
        tiny = 8 * EPS * size
        close = np.flatnonzero(np.diff(d) <= tiny)
        if len(close):
            q = q.copy()
            for i in close:
                length = float(np.hypot(z[i], z[i + 1]))
                if length > 0:
                    c, s = z[i + 1] / length, z[i] / length
                    q[:, [i, i + 1]] = np.stack([c * q[:, i] - s * q[:, i + 1], s * q[:, i] + c * q[:, i + 1]], 1)
                    z[i], z[i + 1] = 0.0, length
        live = np.flatnonzero(np.abs(z) * size**0.5 > tiny)
        if len(live) == 0:
            self.vectors = q
            return
        pole = d[live]
        origin, step = secular_roots(pole, z[live] ** 2)
        apart = (pole[None, :] - pole[origin][:, None]) - step[:, None]  # pole j minus root i
        # The changes of which these roots are exact: with them the new eigenvectors are orthogonal.
        gaps = pole[None, :] - pole[:, None]
        np.fill_diagonal(gaps, 1.0)
        ratio = apart.copy()
        np.fill_diagonal(ratio, 1.0)
        exact = np.abs(np.prod(ratio / np.where(gaps.T == 0, 1.0, gaps.T), 0) * np.diagonal(apart))
        turned = np.copysign(np.sqrt(exact), z[live])[None, :] / apart
        turned /= np.linalg.norm(turned, axis=1, keepdims=True)
        values, vectors = d.copy(), q.copy() if q is self.vectors else q
        values[live] = pole[origin] + step
        vectors[:, live] = q[:, live] @ turned.T
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]
