"""Eigenvectors of a symmetric matrix by spectral divide-and-conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` is its matrix sign, which gives the projector onto the eigenvectors
with eigenvalues above the shift. The projector's range and its complement split ``A`` into two smaller matrices.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SHIFT_ATTEMPTS = 40


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a square matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. The weights assume the worst-case
    condition number in double precision, which takes six iterations.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON / 10
    while lower_bound < 1 - 5 * _EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def eigenpairs(
    matrix: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Subspaces that contain none of them are not split further. Signs are normalized so that each vector's
    largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1
    count = size if count is None else min(count, size)
    scaled = matrix / scale
    tolerance = 10 * _EPSILON * np.linalg.norm(scaled)
    vectors = _leading_eigenvectors(scaled, count, tolerance, np.random.default_rng(0))
    if count:
        vectors *= np.sign(vectors[np.abs(vectors).argmax(0), np.arange(count)])
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors) * scale
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    """Return the weights that map singular values in ``[lower_bound, 1]`` closest to 1."""
    bound_squared = lower_bound**2
    gamma = np.cbrt(4 * (1 - bound_squared) / bound_squared**2)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(2 - gamma + 2 * (2 - bound_squared) / (bound_squared * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _leading_eigenvectors(
    matrix: np.ndarray, count: int, tolerance: float, rng: np.random.Generator
) -> np.ndarray:
    diagonal = np.diag(matrix)
    if not count or np.linalg.norm(matrix - np.diag(diagonal)) <= tolerance:
        return np.eye(len(matrix))[:, np.argsort(-diagonal, kind="stable")[:count]]
    vector_blocks = []
    for basis in _split_spectrum(matrix, tolerance, rng):
        block = basis.T @ matrix @ basis
        n_vectors = min(count, basis.shape[1])
        vector_blocks.append(
            basis
            @ _leading_eigenvectors((block + block.T) / 2, n_vectors, tolerance, rng)
        )
        count -= n_vectors
    return np.hstack(vector_blocks)


def _split_spectrum(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the two non-empty invariant subspaces above and below a shift.

    The first shift is the median of the diagonal, which tends to bisect the spectrum. If it equals an
    eigenvalue or lies outside the spectrum, retry with random shifts around the mean eigenvalue, which
    always has eigenvalues on both sides.
    """
    size, identity = len(matrix), np.eye(len(matrix))
    centred = matrix - np.trace(matrix) / size * identity
    shift = np.median(np.diag(centred))
    for _ in range(_MAX_SHIFT_ATTEMPTS):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis = rng.standard_normal((size, size))
            for _ in range(2):
                basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
            upper_basis = basis[:, :rank]
            lower_basis = basis[:, rank:]
            if np.linalg.norm(lower_basis.T @ matrix @ upper_basis) <= tolerance:
                return upper_basis, lower_basis
        shift = rng.uniform(-1, 1) * np.linalg.norm(centred) / size
    raise np.linalg.LinAlgError(
        "No shift splits the spectrum. Is the matrix symmetric and finite?"
    )
