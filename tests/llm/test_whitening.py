"""Whitening against a dense eigensolver, on vectors the tests make."""

import numpy as np
import pytest

from flightlens.llm import whitening
from flightlens.llm.whitening import spectral_components


@pytest.mark.parametrize(
    "values",
    [[5.0], [3.0, 1.0], [1.0, 2.0, 3.0], [3, 3, 1, 1, 1.0], [0.0] * 4, [1e12, 1.0, 1e-6], [-2.0, 0.0, 7.0], list(range(40))],
)
def test_components_of_known_matrices(values):
    rng = np.random.default_rng(len(values))
    turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    for matrix in (np.diag(values).astype(float), turn @ np.diag(values) @ turn.T):
        matrix = (matrix + matrix.T) / 2
        found, vectors = spectral_components(matrix)
        size = max(np.abs(values).max(), 1e-300)
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * size)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * size)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    return rng.standard_normal((500, 12)) * np.arange(1, 13) @ rng.standard_normal((12, 12))


@pytest.mark.parametrize("whole", [False, True])
def test_whitened_vectors(spark, vectors, whole):
    entries = np.floor(vectors * 8).astype(int) + 10**9 if whole else vectors
    kind = "long" if whole else "double"
    rows = [(k, row.tolist(), "x") for k, row in enumerate(entries)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] + [1] * 11, ""), (903, [1] * 5, "")]
    if not whole:
        odd += [(904, [float("nan")] + [0.0] * 11, ""), (905, [float("-inf")] * 12, ""), (906, [1e200] * 12, "")]
        odd = [(i, v and [x if x is None else float(x) for x in v], t) for i, v, t in odd]
    table = spark.createDataFrame(rows + odd, f"vec_id long, embedding array<{kind}>, whitened string")
    usable = whitening.usable_vectors(table)
    model = whitening.fitted_whitening(usable, components=5)
    got = whitening.whitened_vectors(usable, model)
    assert whitening.distance_from_identity(got) < 1e-9
    places = {r.vec_id: r.whitened for r in got.collect()}
    assert sorted(places) == list(range(500))

    centred = entries - entries.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 500)
    want = (centred @ directions / np.sqrt(variances))[:, ::-1][:, :5]
    own = np.array([places[k] for k in range(500)])
    assert np.allclose(np.abs(own), np.abs(want), atol=1e-6)
    assert np.allclose(model.explained, variances[::-1][:5] / variances.sum())
    if whole:
        assert model.sums == entries.sum(axis=0).tolist()


def test_little_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3):
        usable = whitening.usable_vectors(spark.createDataFrame(rows, schema))
        got = whitening.whitened_vectors(usable, whitening.fitted_whitening(usable)).collect()
        assert [r.whitened for r in got] == [[]] * sum(v is not None for _, v in rows)
    # Two places that move together have one component.
    line = spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(9)], schema)
    model = whitening.fitted_whitening(line)
    assert np.allclose(model.explained, [1.0])
