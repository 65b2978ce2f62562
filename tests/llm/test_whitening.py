"""Whitening compared with numpy's eigenvectors and with plain exact sums. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import whitening

ROWS = "vec_id long, embedding array<double>, n long, x string, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "x", "y") for k, v in enumerate(vectors)], ROWS).repartition(3)


def test_polynomial_and_roots_are_exact(spark):
    m = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], object)  # roots 3, 3, 1, 0
    p = whitening.characteristic_polynomial(spark, m)
    assert p == [0, -9, 15, -7, 1]
    assert [whitening.roots_above(p, x) for x in (-1, 0, 1, 2, 3)] == [4, 3, 2, 2, 0]
    assert [round(top / 2**places, 12) for top, places in whitening.largest_roots(p, 8, 4)] == [3, 3, 1]


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = random.Random(8)
    vectors = [[rng.gauss(0, 1 + k % 5) + (k == 2) * 3 for k in range(12)] for _ in range(300)]
    vectors += [vectors[0]] * 200 + [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [], [1.0, 2.0], [-0.0] * 12]
    got = whitening.whiten(frame(spark, vectors)).collect()
    usable = [(k, v) for k, v in enumerate(vectors) if v and len(v) == 12 and all(x is not None and math.isfinite(x) for x in v)]
    x = {k: tuple(math.floor(256 * c) for c in v) for k, v in usable}
    distinct = sorted(set(x.values()))
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array(distinct, float) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(usable)
    for k in range(4):
        rows = {r.vec_id: r for r in got if r.component == k + 1}
        plain = {i: (np.array(v) - np.array(sums) / n) @ axes[:, -1 - k] / math.sqrt(values[-1 - k]) for i, v in x.items()}
        sign = 1 if plain[0] * rows[0].whitened > 0 else -1
        for i, v in x.items():
            assert abs(sign * rows[i].whitened - plain[i]) < 1e-9
            assert rows[i].deviation == sum((n * c - s) ** 2 for c, s in zip(v, sums)) and rows[i].n == n
            assert math.isclose(rows[i].explained, values[-1 - k] / values.sum(), rel_tol=1e-9) and rows[i].identity_error < 1e-9


def test_equal_roots_flat_and_huge_vectors(spark):
    cross = [[s * (i == k) * 1.0 for i in range(3)] for k in range(3) for s in (1, -1)]  # three equal roots
    got = whitening.whiten(frame(spark, cross))
    assert got.agg(F.max("component"), F.max("identity_error") < 1e-9).first() == (3, True)
    assert whitening.whiten(frame(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(frame(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    line = whitening.whiten(frame(spark, [[k * 1e14, 0.0] for k in range(4)])).orderBy("vec_id").collect()
    assert [r.component for r in line] == [1] * 4 and line[0].deviation is None
    assert np.allclose(sorted(r.whitened for r in line), np.array([-3, -1, 1, 3]) / math.sqrt(5))
