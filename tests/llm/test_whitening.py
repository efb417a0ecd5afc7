"""Whitening against numpy's own eigenvectors and exact sums in plain Python."""

import math

import numpy as np
import pytest

from campaignwatch.llm import queries, whitening
from campaignwatch.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("kind", ["spread", "repeated", "blocks", "low rank"])
def test_components_of_a_matrix(size, kind):
    rng = np.random.default_rng(size)
    q = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = {"spread": np.arange(size, 0, -1.0), "repeated": np.r_[np.full((size + 1) // 2, 7.0), np.ones(size // 2)],
              "blocks": np.arange(size, 0, -1.0), "low rank": np.r_[3.0, np.zeros(size - 1)]}[kind]
    matrix = np.diag(values) if kind == "blocks" else q * values @ q.T
    found, vectors = whitening.leading_components(matrix, 4)
    want = np.sort(values)[::-1][:4]
    want = want[want > 0]
    assert np.allclose(found, want, rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(vectors @ matrix, want[:, None] * vectors, atol=1e-11)


def by_numpy(rows):
    """vec_id -> (n, deviation, coordinates, shares), from plain sums and numpy's eigenvectors."""
    ok = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in ok})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    x = np.array(fit, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(x.T @ x / n)
    top, share = vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]), values[::-1][:4] / values.sum()
    return {i: (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)), (np.array(x) - np.array(sums) / n) @ top, share) for i, x in ok}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_embeddings_of_a_table(spark, name):
    want = by_numpy([(r.vec_id, r.embedding) for r in read_table(spark, data_dir(name), "embeddings").collect()])
    rows = queries.embedding_components(spark, data_dir(name)).collect()
    assert len(rows) == 4 * len(want)
    first = want[rows[0].vec_id][2]
    sign = {r.component: np.sign(r.whitened * first[r.component - 1]) for r in rows if r.vec_id == rows[0].vec_id}
    for r in rows:
        n, deviation, at, share = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(r.whitened * sign[r.component] - at[r.component - 1]) < 1e-7 and abs(r.explained - share[r.component - 1]) < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0], [0.0, 1.0], [0.0, 1.0], [2.0, 1.0], [4.0, 1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "whitened long, embedding array<double>")
    out = {r.whitened: r.embedding for r in whitening.whiten(rows).collect()}
    assert sorted(out) == [6, 7, 8, 9] and {len(v) for v in out.values()} == {1} and abs(out[8][0]) < 1e-12
    assert np.isclose(abs(out[9][0]), 1.5**0.5) and out[6] == out[7]
    same = whitening.whiten(rows.where("whitened IN (6, 7)")).collect()
    assert [r.embedding for r in same] == [[], []]
    assert whitening.whiten(rows.limit(0)).collect() == []
    huge = spark.createDataFrame([([1e30, 0.0],), ([-1e30, 1.0],)], "embedding array<double>")
    assert sorted(round(r.embedding[0], 6) for r in whitening.whiten(huge).collect()) == [-1.0, 1.0]
