"""Symmetric eigendecomposition by mixed-precision refinement (Ogita and Aishima, JJIAM 2018 and 2019).

Float32 eigenvectors are iteratively refined in float64 using matrix products. Each iteration divides
by the eigenvalue gaps, so it cannot separate eigenvalues that are clustered at float32 precision. Each
cluster's subspace is refined as a whole and then solved separately, shifted to enlarge its relative gaps.
"""

import numpy as np

# Adjacent eigenvalues share a cluster unless their gap exceeds the initial approximation error by this factor.
_CLUSTER_FACTOR = 100
_EPSILON = np.finfo(np.float64).eps


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _residuals(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors' orthonormality residual, the matrix projected onto them, and their Rayleigh quotients."""
    ortho_residual = np.eye(len(matrix)) - _symmetrize(vectors.T @ vectors)
    projected = _symmetrize(vectors.T @ matrix @ vectors)
    return ortho_residual, projected, np.diag(projected) / (1 - np.diag(ortho_residual))


def _assign_clusters(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the cluster id of each vector. The vectors must be sorted by ascending eigenvalue."""
    ortho_residual, projected, values = _residuals(matrix, vectors)
    error = np.abs(projected - np.diag(values)).max() + np.abs(values).max() * (
        np.abs(ortho_residual).max() + 2.0**-24
    )
    return np.cumsum(np.diff(values, prepend=values[0]) > _CLUSTER_FACTOR * error)


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Refine eigenvectors until rounding error stalls convergence. Within a cluster they are only orthonormalised."""
    same_cluster = cluster_ids[:, None] == cluster_ids
    prev_step_size = np.inf
    while True:
        ortho_residual, projected, values = _residuals(matrix, vectors)
        gaps = np.where(same_cluster, 1.0, values - values[:, None])
        correction = np.where(
            same_cluster,
            ortho_residual / 2,
            (projected + values * ortho_residual) / gaps,
        )
        vectors = vectors + vectors @ correction
        step_size = np.abs(correction).max()
        if not _EPSILON < step_size < prev_step_size / 2:
            return vectors
        prev_step_size = step_size


def _eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Compute the eigenvectors. If no entry exceeds `tolerance`, any orthonormal basis is valid, so return the identity."""
    scale = np.abs(matrix).max(initial=0.0)
    if scale <= tolerance:
        return np.eye(len(matrix))
    matrix = matrix / scale
    initial_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(
        np.float64
    )
    cluster_ids = _assign_clusters(matrix, initial_vectors)
    vectors = refine_eigenvectors(matrix, initial_vectors, cluster_ids)
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        basis = vectors[:, cluster_ids == cluster_id]
        projected = _symmetrize(basis.T @ matrix @ basis)
        shifted = projected - np.diag(projected).mean() * np.eye(len(projected))
        vectors[:, cluster_ids == cluster_id] = basis @ _eigenvectors(
            shifted, tolerance / scale
        )
    return vectors


def decompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues (descending) and unit eigenvectors (as columns), to double precision.

    Signs are chosen so that the largest-magnitude entry of each eigenvector is positive.
    """
    if not len(matrix):
        return np.zeros(0), np.zeros((0, 0))
    vectors = _eigenvectors(matrix, _EPSILON * np.abs(matrix).max())
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
