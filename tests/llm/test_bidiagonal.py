import numpy as np
import pytest

from qualitymeter.llm.bidiagonal import bidiagonalise, directions, squared_values

RANDOM = np.random.default_rng(7)


def turned(values):
    """A matrix with the given singular values and random directions."""
    size = len(values)
    left, right = (np.linalg.qr(RANDOM.normal(size=(size, size)))[0] for _ in range(2))
    return left * np.array(values) @ right


@pytest.mark.parametrize("matrix", [
    turned(np.linspace(1, 3, 40)),
    turned([10.0] * 6 + [1.0] * 20),
    turned(1 + np.linspace(0, 1e-9, 30)),
    turned([3.0, 2.0, 0.0, 0.0]),
    np.eye(5) * 4,
    np.array([[2.0]]),
    np.linalg.cholesky(np.diag(np.abs(np.arange(21) - 10.0) + 5) + np.eye(21, k=1) + np.eye(21, k=-1)).T,
], ids=["spread", "ties", "close", "singular", "diagonal", "single", "close pairs"])
def test_values_and_directions_solve_the_matrix(matrix):
    diagonal, above, right = bidiagonalise(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    values, columns = directions(diagonal, above, 6)
    found = right @ columns
    real = values > 1e-24 * values[0]
    assert np.allclose(squared_values(diagonal, above), expected, rtol=1e-12, atol=1e-24 * expected[0])
    assert np.abs(matrix.T @ (matrix @ found) - found * values).max() < 1e-13 * expected[0]
    assert np.abs(found[:, real].T @ found[:, real] - np.eye(real.sum())).max() < 1e-11


def test_small_values_keep_their_digits():
    diagonal, above = np.array([1.0, 1e-8, 1e-12]), np.array([1e-9, 1e-14])
    assert np.allclose(squared_values(diagonal, above), [1.0, 1e-16, 1e-24], rtol=1e-5, atol=0)
