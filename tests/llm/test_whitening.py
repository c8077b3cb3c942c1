"""Whitening against a plain decomposition of the distinct vectors."""

import numpy as np
import pytest

from tagwise.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_components_equal_a_plain_decomposition():
    rng = np.random.default_rng(3)
    for spectrum in ([9, 5, 3, 1, .5, .1, .01, 1e-6], [4, 4, 4, 4 - 1e-13, 1, 1, .2, .2], [2, 0, 0, 0, 0, 0, 0, 0]):
        turn, _ = np.linalg.qr(rng.standard_normal((8, 8)))
        matrix = turn @ np.diag(spectrum) @ turn.T
        values, vectors = leading_components((matrix + matrix.T) / 2, 6)
        assert np.allclose(values, [v for v in spectrum[:6] if v], rtol=1e-9)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * 9 * 8)


def test_diagonal_and_tiny_matrices():
    values, vectors = leading_components(np.diag([1.0, 3.0, 2.0]), 5)
    assert values == pytest.approx([3, 2, 1]) and np.abs(vectors).max(axis=0) == pytest.approx([1, 1, 1])
    values, vectors = leading_components(np.array([[7.0]]), 16)
    assert values == pytest.approx([7]) and abs(vectors[0, 0]) == pytest.approx(1)


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), None) for i in range(100)]
    odd = [(2000, None, "x"), (2001, [], "x"), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (2003, [float("nan")] * 6, "x"),
           (2004, [float("inf")] * 6, "x"), (2005, [1.0, 2.0], "x"), (2006, [3e38] * 6, "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).toPandas()
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert len(got) == 400 * 4 and got.vec_id.max() < 2000

    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1], axes[:, ::-1]
    assert (got.n == len(fit)).all() and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    deviation = {r[0]: int(((len(fit) * v - fit.sum(axis=0)) ** 2).sum()) for r, v in zip(rows, x)}
    assert (got.deviation == got.vec_id.map(deviation)).all()
    for k in range(4):
        part = got[got.component == k + 1].sort_values("vec_id")
        plain = (x - fit.mean(axis=0)) @ axes[:, k] / np.sqrt(values[k])
        sign = np.sign(plain[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * plain, atol=1e-8)
        assert np.allclose(part.explained, values[k] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
