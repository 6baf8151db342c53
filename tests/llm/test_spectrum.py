"""Test the spectrum-slicing eigensolver against LAPACK."""

import numpy as np
import pytest

from stockcurves.llm.spectrum import (
    Tridiagonal,
    is_kth_eigenvalue,
    bracket_eigenvalue,
    leading_eigenpairs,
    tridiagonalize,
)


def make_matrix_with_spectrum(eigenvalues, seed: int = 0) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def assert_leading_eigenpairs(
    matrix: np.ndarray, count: int, expected_count: int
) -> None:
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-13 * expected[0]
    np.testing.assert_allclose(
        eigenvalues, expected[:expected_count], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(expected_count), rtol=0, atol=1e-13
    )


SPECTRA = {
    "apart": np.linspace(1, 9, 30),
    "one dimension": [3.0],
    "two dimensions": [3.0, 1.0],
    "all equal": [2.0] * 12,
    "ties": [5, 5, 5, 3, 3, 1, 1, 1, 1],
    "near ties": [1 + 10.0**-power for power in range(4, 17)],
    "graded": [10.0**-power for power in range(11)],
    "huge": [1e200, 3e199, 2e199],
    "tiny": [1e-200, 3e-201, 2e-201],
    "low rank": [4, 2, 0, 0, 0, 0],
}


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_all_positive_eigenpairs_in_descending_order(name):
    eigenvalues = np.array(SPECTRA[name], float)
    for matrix in [
        np.diag(eigenvalues),
        *(make_matrix_with_spectrum(eigenvalues, seed) for seed in range(25)),
    ]:
        assert_leading_eigenpairs(
            matrix, len(eigenvalues), np.count_nonzero(eigenvalues)
        )


def test_covariance_eigenpairs_of_small_integer_samples():
    rng = np.random.default_rng(1)
    for _ in range(500):
        samples = rng.integers(-1, 2, size=rng.integers(2, 9, size=2))
        centred = samples - samples.mean(axis=0)
        if rank := np.linalg.matrix_rank(centred, tol=1e-9):
            assert_leading_eigenpairs(
                centred.T @ centred / len(samples), 4, min(rank, 4)
            )


def test_zero_matrix_returns_no_eigenpairs():
    for size in [0, 3]:
        eigenvalues, eigenvectors = leading_eigenpairs(np.zeros((size, size)), 4)
        assert eigenvalues.shape == (0,) and eigenvectors.shape == (size, 0)


def test_sturm_counts_bracket_and_verify_each_eigenvalue():
    eigenvalues = np.linspace(1, 0.1, 10)
    matrix, _ = tridiagonalize(make_matrix_with_spectrum(eigenvalues))
    assert [matrix.count_above(shift) for shift in eigenvalues - 0.05] == list(
        range(1, 11)
    )
    for k, eigenvalue in enumerate(eigenvalues, start=1):
        low, high = bracket_eigenvalue(matrix, k)
        assert eigenvalues[(eigenvalues > low) & (eigenvalues <= high)].tolist() == [
            eigenvalue
        ]
        assert [
            n for n in range(1, 11) if is_kth_eigenvalue(matrix, n, eigenvalue)
        ] == [k]
        assert not is_kth_eigenvalue(matrix, k, eigenvalue + 1e-9)


def test_isolated_eigenvalues_converge_in_few_iterations(monkeypatch):
    calls, original_solve = [], Tridiagonal.solve
    monkeypatch.setattr(
        Tridiagonal, "solve", lambda *args: calls.append(1) or original_solve(*args)
    )
    leading_eigenpairs(make_matrix_with_spectrum(np.linspace(1, 2, 64)), 64)
    assert len(calls) <= 6 * 64
