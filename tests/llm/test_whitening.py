import numpy as np
import pytest

from barworks.llm.whitening import bidiagonalise, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def _rows(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA)


def _on_grid(vectors):
    return np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000


@pytest.mark.parametrize("rows,size", [(300, 24), (40, 5), (6, 20)])
def test_directions_equal_a_full_decomposition(spark, rows, size):
    rng = np.random.default_rng(rows)
    vectors = (rng.standard_normal((rows, size)) * np.linspace(4, 0.3, size)).tolist()
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [], [1.0]]
    table = [*vectors, *odd, *vectors[:9]]
    found = whiten_embeddings(_rows(spark, table)).collect()

    x = _on_grid(vectors)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    kept = min(16, size, n - 1)
    values, directions = values[::-1][:kept], directions[:, ::-1][:, :kept]
    white = (x * n - sums) / n @ directions / np.sqrt(values)
    ids = [*range(rows), *range(rows + len(odd), len(table))]
    got = {(r.vec_id, r.component): r for r in found}
    assert set(got) == {(i, c) for i in ids for c in range(1, kept + 1)}
    for component in range(1, kept + 1):
        own = np.array([got[i, component].whitened for i in ids])
        want = np.concatenate([white, white[:9]])[:, component - 1]
        assert np.abs(own * np.sign(own @ want) - want).max() < 1e-8  # either sign
        share = values[component - 1] / np.trace(np.cov(fitted.T, bias=True))
        assert got[0, component].explained == pytest.approx(share, rel=1e-9)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    assert [got[i, 1].deviation for i in range(rows)] == exact
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-8


def test_repeated_and_missing_directions():
    rng = np.random.default_rng(1)
    for values in ([1e4, 1e3, 1e3, 1, 1, 1, 1e-2, 1e-3], [5, 5, 5, 0, 0, 0, 0, 0], [0] * 8):
        q, p = (np.linalg.qr(rng.standard_normal((n, 8)))[0] for n in (50, 8))
        x = q * np.array(values) @ p

        def multiply(v, left):
            return np.concatenate([x @ v @ x, x @ v @ (x @ left), [x @ v @ (x @ v)]])

        found, directions = bidiagonalise(multiply, 8, 8)
        assert np.abs(directions.T @ directions - np.eye(8)).max() < 1e-12
        assert np.abs(np.linalg.norm(x @ directions, axis=0) - values).max() < 1e-9 * max(*values, 1)


def test_tables_without_directions(spark):
    assert whiten_embeddings(_rows(spark, [])).count() == 0
    assert whiten_embeddings(_rows(spark, [None])).count() == 0
    assert whiten_embeddings(_rows(spark, [[1.0, 2.0]] * 3)).count() == 0
