"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

In the eigenbasis, the updated matrix is a diagonal matrix plus z·zᵀ. Unaffected eigenpairs are deflated,
and the other eigenvalues are the roots of the secular equation 1 + Σ z² / (value − root) = 0 (Bunch, Nielsen and
Sorensen, 1978). z is then recomputed from the roots, which keeps the vectors orthogonal (Gu and Eisenstat, 1994).
"""

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(np.float64).eps
DEFLATION_TOLERANCE = 8 * EPSILON
MAX_ROOT_STEPS = 100


def secular_roots(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the roots of 1 + Σ weight / (pole − root) and the matrix of each pole (column) minus each root (row).

    Poles are strictly increasing and weights are positive, so one root follows each pole. Each root is computed as an
    offset from the nearer pole, which keeps tiny differences exact. The solver uses two-pole rational interpolation,
    with bisection as a safeguard.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 2 * weights.sum())
    is_left = indices <= indices[:, None]
    midpoint_values = 1 + (
        weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    from_right = np.append(midpoint_values[:-1] < 0, False)
    origins = poles[indices + from_right]
    shifted = poles - origins[:, None]
    left = -widths * from_right
    low, high = left, (right := left + widths)
    offsets = (low + high) / 2
    for _ in range(MAX_ROOT_STEPS):
        gaps = shifted - offsets[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > len(poles) * EPSILON * (
            1 + np.abs(terms).sum(axis=1)
        )
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        slopes = terms / gaps
        left_term = (slopes * is_left).sum(axis=1) * (left - offsets)
        right_term = (slopes * ~is_left).sum(axis=1) * (right - offsets)
        a = residual - left_term - right_term
        left_weight = left_term * (left - offsets)
        right_weight = right_term * (right - offsets)
        b = a * (left + right) + left_weight + right_weight
        c = left_weight * right + right_weight * left
        sqrt_discriminant = np.sqrt(np.abs(b**2 - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guess = np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        guess = np.where((low < guess) & (guess < high), guess, (low + high) / 2)
        offsets = np.where(unconverged, guess, offsets)
    return origins + offsets, shifted - offsets[:, None]


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending eigenvalues and eigenvectors (as rows) after adding update·updateᵀ. The rank may grow by one."""
    scale = max(update @ update, values.max(initial=0.0))
    if not scale:
        return values, vectors
    update = update / np.sqrt(scale)
    residual = update - update @ vectors.T @ vectors
    residual -= residual @ vectors.T @ vectors
    values, vectors = values / scale, vectors.copy()
    if (
        len(values) < len(update)
        and (norm := np.linalg.norm(residual)) > DEFLATION_TOLERANCE
    ):
        values = np.append(0.0, values)
        vectors = np.vstack([residual / norm, vectors])

    z = vectors @ update
    active = _deflate(values, vectors, z)
    if len(active):
        poles = values[active]
        values[active], gaps = secular_roots(poles, z[active] ** 2)
        spacings = poles - poles[:, None] - np.eye(len(poles))
        rotation = (
            np.copysign(np.sqrt((gaps / spacings).prod(axis=0)), z[active]) / gaps
        )
        vectors[active] = (
            rotation / np.linalg.norm(rotation, axis=1, keepdims=True) @ vectors[active]
        )
    order = np.argsort(values, kind="stable")
    return values[order] * scale, vectors[order]


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs that the update changes.

    For two equal eigenvalues, an in-place Givens rotation moves all of their weight in z to the second.
    """
    active = np.flatnonzero(np.abs(z) > DEFLATION_TOLERANCE)
    tied = np.flatnonzero(np.diff(values[active]) <= DEFLATION_TOLERANCE)
    for pair in np.c_[active[tied], active[tied + 1]]:
        norm = np.hypot(*z[pair])
        sine, cosine = z[pair] / norm
        vectors[pair], z[pair] = np.array([[cosine, -sine], [sine, cosine]]) @ vectors[
            pair
        ], (0.0, norm)
    return np.delete(active, tied)


@dataclass(frozen=True)
class Spectrum:
    """The `mean` of `n` vectors and the leading eigenpairs of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, n_dims: int) -> "Spectrum":
        return cls(0, np.zeros(n_dims), np.zeros(0), np.zeros((0, n_dims)))

    def with_rows(self, rows: np.ndarray, rank: int) -> "Spectrum":
        """Return the spectrum with `rows` added, applying each centred row as a rank-one update.

        If there are more rows than dimensions, a QR decomposition first reduces them to a square matrix with the
        same scatter.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        centred = rows - mean
        return self._grown(
            len(rows),
            mean,
            np.linalg.qr(centred, "r") if len(rows) > len(mean) else centred,
            rank,
        )

    def merged(self, other: "Spectrum", rank: int) -> "Spectrum":
        """Return the spectrum of both sets of vectors, applying each eigenpair of `other` as a rank-one update."""
        if not self.n:
            return other
        return self._grown(
            other.n,
            other.mean,
            (np.sqrt(other.values)[:, None] * other.vectors)[::-1],
            rank,
        )

    def _grown(
        self, n: int, mean: np.ndarray, updates: np.ndarray, rank: int
    ) -> "Spectrum":
        """Apply `updates`, plus one for the difference between the two means (Chan, Golub and LeVeque, 1979)."""
        values, vectors, total, shift = (
            self.values,
            self.vectors,
            self.n + n,
            mean - self.mean,
        )
        for update in (*updates, np.sqrt(self.n * n / total) * shift):
            values, vectors = (
                updated[-rank:] for updated in rank_one_update(values, vectors, update)
            )
        return Spectrum(total, self.mean + n / total * shift, values, vectors)
