"""Whitened vectors against NumPy on whole matrices."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from tidewell.llm import whitening

ROWS = "vec_id long, embedding array<float>, label int"


def made_up(n, d, seed=3):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) / 4 + 2).astype(np.float32)


def test_whitening_matches_numpy(spark):
    x = made_up(300, 6)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (902, [math.nan] * 6, 0), (903, [math.inf] + [0.0] * 5, 0), (904, [], 0), (905, [1.0], 0)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, ROWS).repartition(4), components=4).toPandas()
    whole = np.floor(x.astype(float) * 64).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    cov = centred.T @ centred / len(x)
    values, axes = np.linalg.eigh(cov)
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(300)) and list(table.columns) == [1, 2, 3, 4]
    for k in range(1, 5):
        want = centred @ axes[:, -k] / math.sqrt(values[-k])
        assert np.allclose(np.abs(table[k]), np.abs(want), atol=1e-9) and abs(want @ table[k]) > 299.999
        assert np.allclose(got[got.component == k].explained, values[-k] / np.trace(cov), rtol=1e-9)
    n, sums = len(x), whole.sum(axis=0)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(whole)}
    assert all(exact[i] == int(d) for i, d in zip(got.vec_id, got.deviation))
    assert got.n.eq(n).all() and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_covariances_come_exactly_from_variances(spark):
    x = np.array([[0.5, 3e5, -1], [2, -7e5, 0], [0.25, 1, 9], [1, 1e9, 4]], np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], ROWS)
    fit = whitening.fit_whitening(rows, 3)
    whole = [[Fraction(int(c)) for c in v] for v in np.floor(x.astype(float) * 64)]
    mean = [sum(c) / 4 for c in zip(*whole)]
    trace = sum((v[k] - mean[k]) ** 2 for v in whole for k in range(3)) / 4
    assert fit.trace == float(trace)


def test_equal_vectors_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)], ROWS)
    got = whitening.whiten(same).collect()
    assert len(got) == 6 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in got)
    assert whitening.whiten(same.limit(0)).collect() == []
    assert whitening.whiten(same.withColumn("embedding", same.embedding.cast("array<float>")).where("vec_id > 5")).collect() == []
