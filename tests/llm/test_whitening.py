"""Whitening against numpy's eigenvectors, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from jobtide.llm.bidiagonal import principal_directions
from jobtide.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, n string, label int"


@pytest.mark.parametrize("kind", ["varied", "graded", "equal", "missing rank", "nothing"])
def test_directions_are_right_singular_vectors(kind):
    draw = np.random.default_rng(3)
    x = {"varied": draw.normal(size=(60, 12)), "graded": draw.normal(size=(60, 12)) * np.logspace(0, -9, 12),
         "equal": np.eye(12), "missing rank": draw.normal(size=(60, 3)) @ draw.normal(size=(3, 12)),
         "nothing": np.zeros((12, 12))}[kind]
    values, vectors = principal_directions(np.linalg.qr(x, mode="r"), 12)
    np.testing.assert_allclose(values, np.linalg.svd(x, compute_uv=False) ** 2, atol=1e-13 * max(values[0], 1))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    np.testing.assert_allclose(x.T @ (x @ vectors), vectors * values, atol=1e-12 * max(values[0], 1))


def test_components_match_a_dense_solution(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, .5, .3, .1]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5, [1e30] * 6]
    rows = [(i, v, "own", 0) for i, v in enumerate(vectors + vectors[:100] + odd)] + [(None, vectors[0], None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = whitened(df, components=3).orderBy("vec_id", "component").collect()

    x = np.floor(np.array(vectors, dtype=float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert [r.vec_id for r in got] == [i for i in [None, *range(400)] for _ in range(3)]
    assert {r.n for r in got} == {n} and {r.label for r in got} == {0, None}
    places = [0, *range(300), *range(100)]
    assert [int(r.deviation) for r in got[::3]] == [int(((n * x[i] - sums) ** 2).sum()) for i in places]
    for k in range(3):
        expected = ((x - sums / n) @ directions[:, k] / np.sqrt(values[k]))[places]
        found = np.array([r.whitened for r in got[k::3]])
        np.testing.assert_allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-9)
        assert got[k].explained == pytest.approx(values[k] / values.sum())
    assert max(r.identity_error for r in got) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.5]] * 3, [[]]])
def test_nothing_to_tell_apart_gives_no_rows(spark, vectors):
    df = spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(vectors)], SCHEMA)
    assert whitened(df).collect() == []


def test_fewer_components_if_fewer_vary(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i], "", 0) for i in range(9)], SCHEMA)
    assert {r.component for r in whitened(df).collect()} == {1}
