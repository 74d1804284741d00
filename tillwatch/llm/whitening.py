"""Whiten embeddings with principal components from exact integer arithmetic.

Entries are put on an integer grid, so sums over any number of vectors are exact and
don't depend on how Spark spreads the rows. From them follow, step by step:

1. The scatter matrix n * sum(x x') - S S', all integers: n * n times the covariance.
2. Its characteristic polynomial: modulo many primes, each by reduction to Hessenberg
   form in a Spark task, then joined by the Chinese remainder theorem.
3. Its largest roots. All are real, so the sign changes among the coefficients of the
   polynomial moved by a count the roots above a, and halving intervals isolates each.
4. The components: solving (matrix - root) y = v again and again turns any v towards
   the null space. One task per root works in fixed-point numbers long enough for it.

Steps 2 to 4 depend on the number of dimensions alone, not on that of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.sinks import checkpoint_table

_ROOT_BITS = 100  # correct bits of a root
_GUARD_BITS = 160  # further bits of the fixed-point numbers in step 4
_SUM_ROW = -1  # row number of the sums among those of the scatter matrix


# ---------------------------------------------------------------- integer vectors


def _grid(batch: pa.RecordBatch, scale: float) -> np.ndarray:
    """The batch's vectors as whole numbers floor(scale * entry), a row each."""
    column = batch["embedding"]
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    if np.abs(values).max() >= 1 << 52:
        raise ValueError("entries are too large for the grid: lower the scale")
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes != sizes[0]).any():
        raise ValueError("vectors differ in their number of dimensions")
    return values.astype(np.int64).reshape(batch.num_rows, -1)


def _integer_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact left' @ right as Python integers, in float arithmetic as far as it is exact."""
    largest = max(1, int(np.abs(left).max()) * int(np.abs(right).max()))
    if largest >= 1 << 44:
        return left.astype(object).T @ right.astype(object)
    step, total = (1 << 53) // largest, 0
    for at in range(0, len(left), step):
        part = left[at : at + step].astype(float).T @ right[at : at + step].astype(float)
        total = total + part.astype(np.int64).astype(object)
    return total


def _task_sums(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                grid = _grid(batch, scale)
                grid = np.hstack([np.ones((len(grid), 1), np.int64), grid])  # the first row then holds n and the sums
                product = _integer_product(grid, grid)
                if np.ndim(total) and total.shape != product.shape:
                    raise ValueError("vectors differ in their number of dimensions")
                total = total + product
        if np.ndim(total):
            rows, columns = np.triu_indices(len(total))
            cells = [pa.array(rows), pa.array(columns), pa.array([str(v) for v in total[rows, columns]])]
            yield pa.RecordBatch.from_arrays(cells, ["i", "j", "value"])

    return run


def _scatter(vectors: DataFrame, scale: float) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums by dimension, and the scatter matrix."""
    cells = vectors.select("embedding").mapInArrow(_task_sums(scale), "i bigint, j bigint, value string")
    # A cell per pair of dimensions, whatever the number of vectors.
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    found = cells.groupBy("i", "j").agg(total.alias("value"), F.count("value").alias("tasks")).collect()
    if len({r["tasks"] for r in found}) > 1:
        raise ValueError("vectors differ in their number of dimensions")
    dims = max((r["j"] for r in found), default=0)
    moments = np.zeros((dims + 1, dims + 1), object)
    for r in found:
        moments[r["i"], r["j"]] = moments[r["j"], r["i"]] = int(r["value"])
    n, sums = moments[0, 0], moments[0, 1:]
    return n, sums.tolist(), n * moments[1:, 1:] - np.outer(sums, sums)


# ---------------------------------------------------------------- characteristic polynomial


def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these four bases decide every number below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2**31, as many as it takes for their product to exceed ``bound``."""
    primes, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial of an integer matrix modulo the prime ``p``, lowest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, size - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        pivot = m + int(below[0])
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(1)) % p
    # Polynomials of the leading square parts, each from those before it.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, size + 1):
        weights, product = [], 1
        for i in range(k - 1, 0, -1):
            product = product * int(h[i, i - 1]) % p
            weights.append(product * int(h[i - 1, k - 1]) % p)
        new = np.roll(leading[k - 1], 1) - h[k - 1, k - 1] * leading[k - 1] % p
        if weights:
            new -= (np.array(weights[::-1])[:, None] * leading[: k - 1] % p).sum(0) % p
        leading[k] = new % p
    return leading[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for a symmetric integer matrix without negative eigenvalues."""
    size, trace = len(matrix), int(matrix.trace())
    # No coefficient exceeds that of (x + trace / size) ** size.
    bound = max(math.comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = _primes_beyond(2 * bound)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(residues=[polynomial_modulo(matrix, int(p)) for p in frame["prime"]])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(tasks, "prime")
    product = math.prod(primes)
    coefficients = [0] * (size + 1)
    for row in table.mapInPandas(run, "prime bigint, residues array<bigint>").collect():
        others = product // row["prime"]
        unit = others * pow(others, -1, row["prime"])
        coefficients = [c + unit * r for c, r in zip(coefficients, row["residues"])]
    return [c if 2 * c <= product else c - product for c in (c % product for c in coefficients)]


# ---------------------------------------------------------------- roots


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def _roots_above(polynomial: list[int], at: int) -> int:
    """Number of roots above ``at``: the sign changes of the moved polynomial, as all roots are real."""
    moved = list(polynomial)
    for low in range(len(moved) - 1):
        for i in range(len(moved) - 2, low - 1, -1):
            moved[i] += at * moved[i + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[Fraction, int]]:
    """The positive roots of a real-rooted integer polynomial from the largest on, with multiplicities.

    Stops at ``wanted`` roots, multiplicities counted. Roots that agree in their first
    hundred bits count as one.
    """
    while len(polynomial) > 1 and polynomial[0] == 0:
        polynomial = polynomial[1:]
    degree = len(polynomial) - 1
    if not degree:
        return []
    scaled: dict[int, list[int]] = {}

    def fine(bits: int) -> list[int]:
        """The polynomial whose roots are 2**bits times as large."""
        if bits not in scaled:
            scaled[bits] = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
        return scaled[bits]

    found, taken = [], 0
    top = 1 << max(1, (abs(polynomial[-2])).bit_length())  # above the sum of the roots
    open_intervals = [(0, top, 0, degree, 0)]  # low, high, scale in bits, roots above low, roots above high
    while open_intervals and taken < wanted:
        low, high, bits, above_low, above_high = open_intervals.pop()
        if high - low == 1:
            if low >> _ROOT_BITS:
                found.append((Fraction(2 * low + 1, 1 << bits + 1), above_low - above_high))
                taken += above_low - above_high
                continue
            low, high, bits = 2 * low, 2 * high, bits + 1
        middle = (low + high) // 2
        if above_low - above_high == 1:  # the sign tells on which side the root lies
            value = _value(fine(bits), middle)
            above = above_high + (value != 0 and (value < 0) != above_high % 2)
        else:
            above = _roots_above(fine(bits), middle)
        if above_low > above:
            open_intervals.append((low, middle, bits, above_low, above))
        if above > above_high:
            open_intervals.append((middle, high, bits, above, above_high))
    return found


# ---------------------------------------------------------------- components


def null_vectors(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """``count`` orthonormal vectors that ``matrix`` stretches by ``root``, by inverse iteration."""
    size = len(matrix)
    shifted = matrix * root.denominator
    shifted[np.diag_indices(size)] -= root.numerator
    lower = shifted * (1 << _GUARD_BITS)
    bits = max(abs(v) for v in lower.flat).bit_length()
    order = list(range(size))
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(lower[k + i, k]))
        lower[[k, pivot]] = lower[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        lower[k, k] = lower[k, k] or 1  # the root is exact: any tiny pivot leads to the null space
        lower[k + 1 :, k] = (lower[k + 1 :, k] << bits) // lower[k, k]
        lower[k + 1 :, k + 1 :] -= np.outer(lower[k + 1 :, k], lower[k, k + 1 :]) >> bits
    # Fixed and unlike starts: powers of different numbers, one for each vector.
    vectors = np.array([[pow(3 + 2 * c, i + 1, 1009) + 1 << bits for c in range(count)] for i in range(size)], object)
    for _ in range(3):
        vectors = vectors[order]
        for k in range(size):
            vectors[k + 1 :] -= np.outer(lower[k + 1 :, k], vectors[k]) >> bits
        for k in reversed(range(size)):
            vectors[k] = (vectors[k] << bits) // lower[k, k]
            vectors[:k] -= np.outer(lower[:k, k], vectors[k]) >> bits
        for c in range(count):  # orthogonal to those before it, then of length one
            for b in range(c):
                vectors[:, c] -= vectors[:, b] * (vectors[:, b] @ vectors[:, c] >> bits) >> bits
            length = math.isqrt(sum(v * v for v in vectors[:, c]))
            vectors[:, c] = (vectors[:, c] << bits) // length
    return np.array([[v / (1 << bits) for v in row] for row in vectors.T])


def principal_components(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[list[Fraction], np.ndarray]:
    """The largest positive eigenvalues of the scatter matrix, falling, and their unit vectors in rows."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), wanted)
    if not roots:
        return [], np.zeros((0, len(matrix)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [null_vectors(matrix, *roots[i]).tolist() for i in frame["root"]]
            yield frame.assign(vectors=found)

    tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(i,) for i in range(len(roots))], "root int").repartition(tasks, "root")
    found = table.mapInPandas(run, "root int, vectors array<array<double>>").collect()
    vectors = [v for row in sorted(found, key=lambda r: r["root"]) for v in row["vectors"]]
    values = [root for root, count in roots for _ in range(count)]
    return values[:wanted], np.array(vectors[:wanted])


# ---------------------------------------------------------------- whitening


def _project(scale: float, n: int, sums: list[int], axes: np.ndarray):
    mean = np.array([s / n for s in sums])
    largest_sum = max(map(abs, sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grid = _grid(batch, scale)
            fits = len(sums) * (n * int(np.abs(grid).max()) + largest_sum) ** 2 < 1 << 63
            kind = np.int64 if fits else object
            away = n * grid.astype(kind) - np.array(sums, kind)
            deviation = pa.array([str(v) for v in (away * away).sum(1)])
            whitened = pa.array(list((grid - mean) @ axes.T), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, whitened], ["vec_id", "deviation", "whitened"])

    return run


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = batch["whitened"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            total = total + np.vstack([rows.T @ rows, rows.sum(0)])
    if np.ndim(total):
        rows = [*range(len(total) - 1), _SUM_ROW]
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(total))], ["i", "sums"])


def _identity_error(whitened: DataFrame, n: int) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    found = whitened.select("whitened").mapInArrow(_moments, "i bigint, sums array<double>")
    cells = found.select("i", F.posexplode("sums").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    sums = {(r["i"], r["j"]): r["value"] / n for r in cells.collect()}
    return max(
        abs(v - sums[_SUM_ROW, i] * sums[_SUM_ROW, j] - (i == j)) for (i, j), v in sums.items() if i != _SUM_ROW
    )


def whiten(embeddings: DataFrame, components: int = 32, scale: float = 64.0) -> DataFrame:
    """Project every usable vector on the principal components, with a variance of one on each.

    Vectors count as whole numbers x = floor(scale * entry); adding a constant to all
    of them would change nothing. Returns a row per vector and component: vec_id,
    component (from 1, by falling variance), n (vectors used), deviation (exact sum
    over dimensions of (n * x - sum of x) ** 2), whitened, explained (the component's
    share of all variance) and identity_error (largest entry by which the covariance
    of the whitened vectors, as computed from them, differs from the identity).

    Vectors that are NULL, empty or hold NULL or non-finite entries are left out.
    Repeated rows count each, and a NULL vec_id stays NULL. There are only as many
    components as directions with any variance, so an empty table, a single vector or
    equal vectors give an empty result. Vectors of different lengths raise an error.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    vectors = embeddings.select("vec_id", vector.alias("embedding")).where(usable & (F.size("embedding") > 0))

    n, sums, matrix = _scatter(vectors, scale)
    values, axes = principal_components(spark, matrix, components) if n else ([], None)
    names = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not values:
        return spark.createDataFrame([], f"vec_id {id_type}, {names}")
    axes = axes / np.sqrt([[float(v / n**2)] for v in values])
    projected = vectors.mapInArrow(
        _project(scale, n, sums, axes), f"vec_id {id_type}, deviation string, whitened array<double>"
    )
    stored = checkpoint_table(projected, "whitened")
    explained = F.array(*[F.lit(float(v / int(matrix.trace()))) for v in values])
    return stored.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(_identity_error(stored, n)).alias("identity_error"),
    )
