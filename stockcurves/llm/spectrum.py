"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, the factorisation ``V - shift * I = L D L^T`` has as many positive
pivots as ``V`` has eigenvalues above the shift. Bisection on that count finds an interval that
contains only the target eigenvalue. Rayleigh quotient iteration converges to it cubically, and two
more counts verify that the result has the expected index.

The matrix is first reduced to tridiagonal form by an orthogonal change of basis. This preserves the
eigenvalues and makes each factorisation stable and linear in the number of dimensions.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix with entries of order 1. ``beside`` holds the off-diagonal."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def bound(self) -> float:
        """Upper bound on the magnitude of any eigenvalue."""
        return np.abs(self.diagonal).max() + 2 * np.abs(self.beside).max(initial=0)

    @property
    def resolution(self) -> float:
        """Tolerance within which rounding error makes eigenvalues indistinguishable."""
        return 4 * (len(self.diagonal) + 4) * _EPSILON * self.bound

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift`` from the positive pivots of ``L D L^T``."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(
            (self.diagonal - shift).tolist(), [0.0, *self.beside.tolist()]
        ):
            pivot = diag - off_diag * off_diag / pivot or -(_EPSILON**2)
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = self.diagonal * vector
        product[:-1] += self.beside * vector[1:]
        product[1:] += self.beside * vector[:-1]
        return product

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the shifted system with partial pivoting, as it is indefinite and near singular."""
        off_diag = self.beside.tolist()
        rows = zip(
            [0.0, *off_diag],
            (self.diagonal - shift).tolist(),
            [*off_diag, 0.0],
            rhs.tolist(),
        )
        upper, (_, pivot, superdiag, value) = [], next(rows)
        for row in rows:
            other_row, pivot_row = sorted(
                [row, (pivot, superdiag, 0.0, value)], key=lambda r: abs(r[0])
            )
            factor = other_row[0] and other_row[0] / pivot_row[0]
            _, pivot, superdiag, value = (
                x - factor * y for x, y in zip(other_row, pivot_row)
            )
            upper.append(pivot_row)
        solution = [0.0, 0.0]
        for pivot, superdiag, superdiag2, value in reversed(
            [*upper, (pivot, superdiag, 0.0, value)]
        ):
            numerator = value - superdiag * solution[-1] - superdiag2 * solution[-2]
            solution.append(numerator / (pivot if abs(pivot) > _EPSILON else _EPSILON))
        return np.array(solution[:1:-1])


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` eigenvalues, largest first, and their unit eigenvectors as columns.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get orthogonal eigenvectors.
    Each vector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.abs(covariance).max(initial=0)
    values = []
    vectors = np.empty((len(covariance), 0))
    if scale == 0:
        return np.array(values), vectors
    matrix, reflectors = tridiagonalize(covariance / scale)
    for k in range(1, min(count, matrix.count_above(matrix.resolution)) + 1):
        value, vector = _rayleigh_quotient_iteration(
            matrix, k, *bracket_eigenvalue(matrix, k), vectors
        )
        values.append(value * scale)
        vectors = np.column_stack([vectors, vector])
    for reflector in reversed(reflectors):
        trailing_rows = vectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return np.array(values), vectors * np.sign(largest_entries)


def tridiagonalize(symmetric: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return the matrix's tridiagonal form and the Householder reflectors that produce it."""
    matrix, reflectors = symmetric.astype(float), []
    for column in range(len(matrix) - 2):
        reflector = matrix[column + 1 :, column].copy()
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
        if abs(signed_norm) < _EPSILON**2:
            continue
        reflector[0] += signed_norm
        reflector /= np.linalg.norm(reflector)
        submatrix = matrix[column + 1 :, column + 1 :]
        update = 2 * (submatrix @ reflector)
        update -= (reflector @ update) * reflector
        submatrix -= np.outer(reflector, update) + np.outer(update, reflector)
        matrix[column + 1, column] = -signed_norm
        reflectors.append(reflector)
    return Tridiagonal(np.diag(matrix).copy(), np.diag(matrix, -1).copy()), reflectors


def bracket_eigenvalue(matrix: Tridiagonal, k: int) -> tuple[float, float]:
    """Return an interval containing only the ``k``-th largest eigenvalue and any equal to it."""
    low, high = -2 * matrix.bound, 2 * matrix.bound
    above_low, above_high = len(matrix.diagonal), 0
    while above_low - above_high > 1 and high - low > matrix.resolution / 4:
        mid = (low + high) / 2
        if (above_mid := matrix.count_above(mid)) >= k:
            low, above_low = mid, above_mid
        else:
            high, above_high = mid, above_mid
    return low, high


def is_kth_eigenvalue(matrix: Tridiagonal, k: int, value: float) -> bool:
    """Check that ``value`` is the ``k``-th largest eigenvalue, using the counts on either side."""
    tolerance = matrix.resolution
    return (
        matrix.count_above(value + tolerance)
        < k
        <= matrix.count_above(value - tolerance)
    )


def _rayleigh_quotient_iteration(
    matrix: Tridiagonal, k: int, low: float, high: float, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Rayleigh quotient iteration, keeping the iterate orthogonal to ``prev_vectors``.

    Every shift also narrows the interval. A quotient outside it is converging to a neighbouring
    eigenvalue, so the iteration restarts from the interval's midpoint.
    """

    def deflate(vector: np.ndarray) -> np.ndarray:
        return vector - prev_vectors @ (prev_vectors.T @ vector)

    rng = np.random.default_rng(k)
    shift = vector = None
    for _ in range(_MAX_ITERATIONS):
        if (
            shift is None
            or not low - matrix.resolution < shift < high + matrix.resolution
        ):
            shift, vector = (low + high) / 2, deflate(
                rng.normal(size=len(prev_vectors))
            )
        low, high = (shift, high) if matrix.count_above(shift) >= k else (low, shift)
        # Perturb the shift: exactly at a repeated eigenvalue, a previous vector could dominate.
        jitter = matrix.resolution * rng.uniform(0.1, 0.2)
        vector = deflate(deflate(matrix.solve(shift + jitter, vector)))
        vector /= np.linalg.norm(vector)
        product = matrix.times(vector)
        shift = float(vector @ product)
        if np.linalg.norm(deflate(product - shift * vector)) <= matrix.resolution / 8:
            if is_kth_eigenvalue(matrix, k, shift):
                return shift, vector
            shift = None
    raise ArithmeticError(f"eigenvalue {k} could not be certified")
