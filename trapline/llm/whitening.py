"""Embedding whitening by the exact characteristic polynomial of the scatter matrix.

Embeddings are laid on a grid of 1/1024, so that sums over any number of rows are exact
integers. Spark adds up each task's products of columns; what is left has one number for
each pair of columns, whatever the number of rows. From that integer matrix:

1. Its characteristic polynomial, modulo enough primes to pin the coefficients down:
   Spark's tasks bring the matrix to Hessenberg form modulo one prime each, and the
   remainders are combined by the Chinese remainder theorem.
2. The largest roots. All roots of a symmetric matrix are real, so the sign changes of the
   polynomial shifted by ``a`` count its roots above ``a`` exactly, repeated ones included.
3. For each root, inverse iteration on the matrix minus the root gives the component.

Steps 2 and 3 calculate in integers with 64 bits after the point, so that near-equal
eigenvalues don't blur their components.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.storage import read

GRID = 1024
OFFSET = 100_000
COMPONENTS = 8
# Grid values beyond this are out of range, like infinities: their products must fit Spark's 38 digits.
LARGEST = 1 << 44
# Products are taken of pieces of so many bits, so that sums over so many rows stay exact in a double.
PIECE_BITS, EXACT_ROWS = 16, 1 << 20
# Bits after the point in eigenvalues and in the elimination.
POINT = 64


def grid_vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``(ids, grid values without the offset)`` for each vector length in a batch; unusable vectors are left out."""
    vectors = batch["embedding"]
    values = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    lengths = np.nan_to_num(np.asarray(vectors.value_lengths().to_numpy(zero_copy_only=False), np.float64)).astype(np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        grid = np.floor(values * GRID)
        fine = np.concatenate([[0], np.cumsum(np.abs(grid) < LARGEST)])
    ends = np.cumsum(lengths)
    usable = (lengths > 0) & (fine[ends] - fine[ends - lengths] == lengths)
    for length in np.unique(lengths[usable]):
        rows = np.flatnonzero(usable & (lengths == length))
        at = (ends[rows] - length)[:, None] + np.arange(length)
        yield batch["vec_id"].take(pa.array(rows)), grid[at].astype(np.int64)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """Sum over the rows of the products of every two columns, as Python integers."""
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    pieces, rest = [], rows
    while not pieces or rest.any():
        pieces.append((rest & ((1 << PIECE_BITS) - 1)).astype(np.float64))
        rest = rest >> PIECE_BITS
        if (rest == -1).any() and ((rest == -1) | (rest == 0)).all():
            # Only signs are left: they belong to the highest piece.
            pieces[-1] += rest.astype(np.float64) * (1 << PIECE_BITS)
            break
    for i, a in enumerate(pieces):
        for j, b in enumerate(pieces):
            total += (a.T @ b).astype(np.int64).astype(object) << (PIECE_BITS * (i + j))
    return total


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's products of columns, with a column of ones in front that also gives the count and the sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, rows in grid_vectors(batch):
            rows = np.column_stack([np.ones(len(rows), np.int64), rows])
            for at in range(0, len(rows), EXACT_ROWS):
                found = exact_products(rows[at:at + EXACT_ROWS])
                totals[rows.shape[1] - 1] = totals.get(rows.shape[1] - 1, 0) + found
    for length, total in totals.items():
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), length, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array([decimal.Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["length", "i", "j", "total"])


@dataclass
class Scatter:
    """Count, column sums, and n times the sum of products less the products of the sums: n^2 times the covariance."""

    n: int
    sums: list[int]
    matrix: np.ndarray


def scatter(embeddings: DataFrame) -> Scatter | None:
    """Exact scatter of the usable vectors; those of the commonest length where lengths differ. None without any."""
    parts = embeddings.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(
        _sums, "length int, i int, j int, total decimal(38,0)")
    rows = parts.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return None
    _, length = max((r["total"], r["length"]) for r in rows if r["j"] == 0)
    products = np.zeros((length + 1, length + 1), object)
    for r in rows:
        if r["length"] == length:
            products[r["i"], r["j"]] = products[r["j"], r["i"]] = int(r["total"])
    n, sums = products[0, 0], products[0, 1:]
    return Scatter(n, list(sums), n * products[1:, 1:] - np.outer(sums, sums))


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3.2 billion."""
    if n % 2 == 0:
        return n == 2
    odd = n - 1
    while odd % 2 == 0:
        odd //= 2
    for base in (2, 3, 5, 7):
        x, power = pow(base, odd, n), odd
        while power != n - 1 and x not in (1, n - 1):
            x, power = x * x % n, power * 2
        if x != n - 1 and power % 2 == 0:
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds ``bound``."""
    found, product, candidate = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2^31, constant first."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + below[0]
        if pivot != m:
            h[[m, pivot]] = h[[pivot, m]]
            h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)
    polynomials[0, 0] = 1
    # Products of the entries below the diagonal, from each column up to the present one.
    chains = np.zeros(d, np.int64)
    for k in range(d):
        if k:
            chains[:k] = chains[:k] * h[k, k - 1] % p
        chains[k] = 1
        weights = h[:k + 1, k] * chains[:k + 1] % p
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] = (polynomials[k + 1] - (weights[:, None] * polynomials[:k + 1] % p).sum(axis=0)) % p
    return polynomials[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, for a matrix without negative eigenvalues."""
    d, trace = len(matrix), int(np.trace(matrix))
    # The k-th elementary symmetric function of such eigenvalues is largest where all are equal.
    bound = 2 * max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_beyond(bound)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([polynomial_modulo(matrix, p)])], ["p", "coefficients"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(run, "p long, coefficients array<long>").collect()
    product = 1
    for p in primes:
        product *= p
    total = np.zeros(d + 1, object)
    for r in rows:
        rest = product // r["p"]
        total += np.array(r["coefficients"], object) * (rest * pow(rest, -1, r["p"]))
    total %= product
    return [int(c) - product if c > product // 2 else int(c) for c in total]


def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``a``, repeated ones counted each time."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _is_positive(polynomial: list[int], a: int) -> bool:
    value = 0
    for c in reversed(polynomial):
        value = value * a + c
    return value > 0


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots in falling order, rounded down to 64 bits after the point."""
    d = len(polynomial) - 1
    scaled = [c << (POINT * (d - k)) for k, c in enumerate(polynomial)]
    top = 1 << (max(-scaled[d - 1], 1).bit_length() + 1)
    counts = {0: roots_above(scaled, 0), top: 0}
    roots = []
    for k in range(1, min(count, counts[0]) + 1):
        low = max(a for a, n in counts.items() if n >= k)
        high = min(a for a, n in counts.items() if n < k)
        # Halve by counting until one root is left between the bounds, then by the sign.
        while high - low > 1 and counts[low] - counts[high] > 1:
            middle = (low + high) // 2
            counts[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if counts[middle] >= k else (low, middle)
        above = _is_positive(scaled, high) if high - low > 1 else False
        while high - low > 1:
            middle = (low + high) // 2
            if _is_positive(scaled, middle) == above:
                high = middle
            else:
                low = middle
        roots.append(low)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solution of a nearly singular system in fixed-point integers, up to a factor."""
    a, b, d = matrix.copy(), right.copy(), len(matrix)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        if a[k, k] == 0:
            a[k, k] = 1
        factors = (a[k + 1:, k] << (2 * POINT)) // a[k, k]
        a[k + 1:, k:] -= (factors[:, None] * a[k, k:]) >> (2 * POINT)
        b[k + 1:] -= (factors * b[k]) >> (2 * POINT)
    x = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        x[k] = ((b[k] << (2 * POINT)) - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    """The vector at length one, with 128 bits after the point."""
    length = isqrt(int((x * x).sum()))
    return (x << (2 * POINT)) // max(length, 1)


def components(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """Unit eigenvectors as columns, one for each root; those of equal roots are at right angles."""
    d, found = len(matrix), []
    for k, root in enumerate(roots):
        shifted = matrix << POINT
        shifted[np.arange(d), np.arange(d)] -= root
        x = _unit(np.array([(7 * i * i + 3 * i * k + 5) % 101 - 50 for i in range(d)], object))
        for _ in range(3):
            for earlier in found:
                x = x - ((earlier * (x * earlier).sum()) >> (4 * POINT))
            x = _unit(_solve(shifted, x))
        for earlier in found:
            x = x - ((earlier * (x * earlier).sum()) >> (4 * POINT))
        found.append(_unit(x))
    return np.array([[int(v) / (1 << (2 * POINT)) for v in x] for x in found]).reshape(-1, d).T


@dataclass
class Whitening:
    """Count, column sums, components as columns, their variances and shares of the whole variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(embeddings: DataFrame, count: int = COMPONENTS) -> Whitening:
    """Fit to every usable vector of ``(vec_id, embedding)``.

    Vectors that are null or empty, hold null or non-finite entries or entries of 2^34 and
    more, or differ in length from most others are left out. There are fewer components
    than ``count`` where the vectors vary in fewer directions, and none without vectors.
    """
    found = scatter(embeddings)
    if found is None or not np.trace(found.matrix):
        n, sums = (0, []) if found is None else (found.n, found.sums)
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(embeddings.sparkSession, found.matrix), count)
    scale, trace = found.n ** 2 << POINT, int(np.trace(found.matrix)) << POINT
    return Whitening(found.n, found.sums, components(found.matrix, roots), np.array([r / scale for r in roots]), np.array([r / trace for r in roots]))


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` of every vector that the model could be fitted to.

    ``whitened`` has one value for each component, with mean 0 and variance 1 over the
    vectors of the fit. ``deviation`` is the exact squared distance from the mean on the
    grid, times n^2. Repeated rows give repeated rows; other columns are ignored.
    """
    n, sums = model.n, model.sums
    middle = np.array([s // max(n, 1) for s in sums], np.int64)
    rest = [s % n for s in sums] if n else []
    off = np.array([r / n for r in rest])
    scaled = model.components / np.sqrt(model.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in grid_vectors(batch):
                if rows.shape[1] != len(sums) or not scaled.shape[1]:
                    continue
                near = rows - middle
                exact = near.astype(object)
                deviation = n * n * (exact * exact).sum(axis=1) - 2 * n * (exact * rest).sum(axis=1) + sum(r * r for r in rest)
                white = (near - off) @ scaled
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([str(v) for v in deviation]), lists], ["vec_id", "deviation", "whitened"])

    return embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id long, deviation string, whitened array<double>")


def identity_error(whitened: DataFrame, count: int) -> float:
    """Largest absolute entry of the whitened values' covariance minus the identity, over all rows."""
    if not count:
        return 0.0

    def moments(shift: np.ndarray):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, sums, products = 0, np.zeros(count), np.zeros((count, count))
            for batch in batches:
                rows = batch["whitened"].flatten().to_numpy(zero_copy_only=False).reshape(-1, count) - shift
                n, sums, products = n + len(rows), sums + rows.sum(axis=0), products + rows.T @ rows
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(count * (count + 1) + 1)), pa.array(np.concatenate([[n], sums, products.ravel()]))], ["i", "total"])

        parts = whitened.select("whitened").mapInArrow(run, "i long, total double")
        return np.array([r["total"] for r in parts.groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()])

    first = moments(np.zeros(count))
    centred = moments(first[1:count + 1] / first[0])
    return float(np.abs(centred[count + 1:].reshape(count, count) / centred[0] - np.eye(count)).max())


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened values of all embeddings, one row for each vector and component, with what the components explain.

    ``deviation`` is null where it doesn't fit a long; ``exact_deviation`` has all its digits.
    """
    embeddings = read(spark, root, "embeddings")
    model = fit(embeddings)
    white = whiten(embeddings, model)
    error = identity_error(white, len(model.variances))
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(shares, "i").alias("explained"),
        F.lit(error).alias("identity_error"), F.col("deviation").alias("exact_deviation"))
