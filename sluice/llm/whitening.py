"""Embedding whitening with components from an exact characteristic polynomial.

Entries become whole numbers, so the scatter matrix is a whole-number matrix and so are the
coefficients of its characteristic polynomial. Spark tasks compute the polynomial modulo many primes,
by Hessenberg reduction; Chinese remaindering puts the exact coefficients together. All roots of the
polynomial are real, so Descartes' rule counts those above any point exactly, and bisection encloses
the largest ones as closely as wanted. One step of inverse iteration with decimals of 80 digits then
gives each component. Equal roots get components at right angles.

Only matrices of dimension x dimension numbers reach the driver, however many vectors there are.
"""

from __future__ import annotations

import decimal
import random
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm.frames import read_table, written

COMPONENTS = 4
#: Entries are multiples of 1/256.
SCALE = 256
DIGITS, ROOT_BITS = 80, 220
_LIMB = 62


class Fit(NamedTuple):
    """What whitening needs: vectors fitted on, sums by dimension, and a column per component."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of products of all pairs of dimensions; a constant 1 as an extra dimension gives sums and count."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            x = np.c_[_matrix(batch.column(0)), np.ones(batch.num_rows, np.int64)]
            if _largest(x) ** 2 * len(x) < 2**53:  # floating point is exact there, and much faster
                own = (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
            else:
                own = x.astype(object).T @ x.astype(object)
            total = total + own
    if isinstance(total, np.ndarray):
        row, column = np.triu_indices(len(total))
        exact = lambda values: pa.array([Decimal(v) for v in values], pa.decimal128(38, 0))
        sums = total[row, column]
        yield pa.RecordBatch.from_arrays([pa.array(row.astype(np.int32)), pa.array(column.astype(np.int32)), exact(sums >> _LIMB), exact(sums & (2**_LIMB - 1))],
                                         ["i", "j", "high", "low"])


def sum_products(vectors: DataFrame) -> np.ndarray:
    """The matrix of summed products, as Python integers, for a one-column table of whole-number vectors."""
    parts = vectors.mapInArrow(_products, "i int, j int, high decimal(38,0), low decimal(38,0)").groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect()
    size = max((r.i for r in parts), default=-1) + 1
    total = np.zeros((size, size), object)
    for i, j, high, low in parts:
        total[i, j] = total[j, i] = (int(high) << _LIMB) + int(low)
    return total


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every n below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(b, odd, n) == 1 or any(pow(b, odd << k, n) == n - 1 for k in range(twos)) for b in (2, 3, 5, 7))


def primes_above(product: int) -> list[int]:
    """Primes under 2**31, largest first, until their product exceeds ``product``."""
    found, n, reached = [], 2**31 - 1, 1
    while reached <= product:
        if _is_prime(n):
            found.append(n)
            reached *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime ``p``, constant term first."""
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(n - 2):  # to Hessenberg form: nothing below the first subdiagonal
        pivot = next((i for i in range(k + 1, n) if h[i, k]), None)
        if pivot is None:
            continue
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)  # row k: polynomial of the leading k x k block
    leading[0, 0] = 1
    for k in range(n):
        leading[k + 1, 1:] = leading[k, :-1]
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % p
            below = below * int(h[i, i - 1]) % p if i else 0
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant term first, for a symmetric matrix without negative roots."""
    n = len(matrix)
    bound = (int(np.trace(matrix)) // n + 2) ** n  # no coefficient is larger, by the means of the roots
    primes = primes_above(2 * bound)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([polynomial_modulo(matrix, primes[k]) for k in at], pa.list_(pa.int64()))], ["id", "rest"])

    tasks = min(len(primes), 2 * spark.sparkContext.defaultParallelism)
    rests = dict(map(tuple, spark.range(0, len(primes), 1, tasks).mapInArrow(run, "id long, rest array<long>").collect()))
    whole = 1
    for p in primes:
        whole *= p
    share = [whole // p * pow(whole // p, -1, p) for p in primes]
    values = [sum(rests[k][c] * s for k, s in enumerate(share)) % whole for c in range(n + 1)]
    return [v - whole if 2 * v > whole else v for v in values]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, repeated ones counted each time, if all are real.

    Moving the polynomial by ``point`` turns them into its positive roots, and with real roots only,
    the sign changes of the coefficients count those exactly.
    """
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], trace: int, count: int) -> list[tuple[int, int]]:
    """(numerator, binary places) of the largest positive roots, each to about ``ROOT_BITS`` bits of the trace."""
    places, degree = max(0, ROOT_BITS - trace.bit_length()), len(polynomial) - 1
    fine = [c << places * (degree - k) for k, c in enumerate(polynomial)]  # its roots are 2**places times as large
    found = []
    for k in range(1, min(count, roots_above(fine, 0)) + 1):
        low, high = 0, (trace + 1) << places
        above_low, above_high = roots_above(fine, 0), 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(fine, middle)
            else:  # a single root is left, so the sign tells its side
                above = above_high if _sign(fine, middle) in (0, _sign(fine, high)) else above_low
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append((high, places))
    return found


def null_vector(matrix: np.ndarray, root: Decimal, earlier: list[np.ndarray], seed: int) -> np.ndarray:
    """Unit vector that ``matrix - root`` takes nearest to zero, at right angles to ``earlier`` ones.

    The root is so close that one solution of the nearly singular system has no other part left.
    """
    n = len(matrix)
    draw = random.Random(seed)
    a = np.array([[Decimal(int(x)) for x in row] + [Decimal(draw.randrange(-10**6, 10**6))] for row in matrix], object)
    a[np.arange(n), np.arange(n)] -= root
    tiny = max(root, Decimal(1)).scaleb(-DIGITS)
    for k in range(n):
        best = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1:, k:] -= (a[k + 1:, k] / a[k, k])[:, None] * a[k, k:]
    x = np.zeros(n, object)
    for k in range(n - 1, -1, -1):
        x[k] = (a[k, n] - a[k, k + 1:n] @ x[k + 1:]) / a[k, k] if k < n - 1 else a[k, n] / a[k, k]
    for _ in range(2):
        x = x / (x @ x).sqrt()
        for e in earlier:
            x = x - (x @ e) * e
    return x / (x @ x).sqrt()


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Fit on a one-column table of distinct whole-number vectors; None if there are none."""
    total = sum_products(vectors)
    if not len(total):
        return None
    n, sums = total[-1, -1], total[-1, :-1]
    scatter = n * total[:-1, :-1] - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), trace, components) if trace else []
    with decimal.localcontext(prec=DIGITS):
        values = [Decimal(top) / Decimal(2) ** places for top, places in roots]
        axes: list[np.ndarray] = []
        for k, value in enumerate(values):
            axes.append(null_vector(scatter, value, axes, k))
        scaled = [a * n / v.sqrt() for a, v in zip(axes, values)]
        return Fit(n, list(sums), np.array(scaled, float).reshape(len(roots), len(sums)).T, [float(v / trace) for v in values])


def _centred(x: np.ndarray, fitted: Fit) -> np.ndarray:
    """n * x less the sums, exactly: in 64 bits where every square fits, else as Python integers."""
    sums = np.array(fitted.sums, object)
    most = fitted.n * _largest(x) + max(map(abs, fitted.sums))
    wide = most**2 * len(sums) >= 2**63
    return x.astype(object) * fitted.n - sums if wide else x * np.int64(fitted.n) - sums.astype(np.int64)


def _whitened(moved: np.ndarray, fitted: Fit) -> np.ndarray:
    return (moved / fitted.n).astype(float) @ fitted.axes


def _identity_error(vectors: DataFrame, fitted: Fit) -> float:
    """Largest difference between the covariance of the whitened fit list and the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                w = np.c_[_whitened(_centred(_matrix(batch.column(0)), fitted), fitted), np.ones(batch.num_rows)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(w.shape[1] ** 2)), pa.array((w.T @ w).ravel())], ["cell", "part"])

    cells = vectors.mapInArrow(run, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("part")).orderBy("cell").collect()
    size = len(fitted.explained) + 1
    sums = np.array([r.part for r in cells]).reshape(size, size) / fitted.n
    return float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(size - 1)).max(initial=0))


def _apply(fitted: Fit, error: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fitted.explained)
        for batch in batches:
            if batch.num_rows and k:
                moved = _centred(_matrix(batch.column(1)), fitted)
                far = [x if x < 2**63 else None for x in (moved * moved).sum(axis=1).tolist()]
                each = np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                     pa.array(np.full(len(each), fitted.n)), pa.array(far, pa.int64()).take(pa.array(each)), pa.array(_whitened(moved, fitted).ravel()),
                     pa.array(np.tile(fitted.explained, batch.num_rows)), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    The fit uses every distinct vector once, so copies don't pull the components; ``n`` is their
    number. ``deviation`` is the squared distance from the mean, times n*n and SCALE*SCALE; null beyond
    64 bits. Vectors that are null or hold null or non-finite entries are left out, as are those of
    another length than most. Null and repeated ids keep their rows. Directions without variance have
    no component, so equal vectors only, or none, give no rows. Other columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)
    rows = embeddings.filter(finite).select(F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * SCALE)).alias("x"))
    distinct = written(rows.select("x").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    same = F.size("x") == (lengths.size if lengths else 0)
    fitted = fit(distinct.filter(same), components) or Fit(0, [], np.zeros((0, 0)), [])
    error = _identity_error(distinct.filter(same), fitted) if fitted.explained else 0.0
    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.filter(same).mapInArrow(_apply(fitted, error), f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The leading whitened components of the whole ``embeddings`` table."""
    return whiten(read_table(spark, folder, "embeddings"))
