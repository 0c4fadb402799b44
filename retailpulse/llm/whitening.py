"""Whitening of embeddings by principal components, found by contour integration.

The covariance matrix is summed up where the rows are; only that matrix, whose size depends
on the number of dimensions alone, reaches Spark's driver.  There the range of the wanted
eigenvalues is cut into short intervals.  For each interval, solves with the covariance
shifted to points on a circle around it add up to a projection onto its eigenvectors, and a
small eigenproblem in that subspace yields them (the FEAST method).  How many eigenvalues
lie in an interval is known beforehand from the signs of the pivots of the shifted matrix,
so a component that is missed shows up, and the subspace is widened until it is found.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.vectors import all_finite, usual_length


def on_grid(vectors: DataFrame, steps: int = 64, origin: int = 1_000_000, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector of whole numbers): each entry in steps of 1 / ``steps``, counted from -``origin``.

    Sums of whole numbers are exact, so results don't depend on how rows are dealt to tasks.
    Rows whose vector is null or holds null, NaN or infinite entries are dropped.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * steps).cast("long") + origin)
    return vectors.select("vec_id", F.when(all_finite(vector), whole).alias("vector")).where(F.col("vector").isNotNull())


# ---------------------------------------------------------------- eigenvalues of one matrix

def eigenvalue_counter(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that tells how many eigenvalues of a symmetric matrix lie above a number.

    The matrix is brought to tridiagonal form once; then the signs of the pivots of the
    shifted matrix give the count (Sylvester's law of inertia).
    """
    t = np.array(matrix, float)
    for k in range(len(t) - 2):
        x = t[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if length := np.linalg.norm(x):
            x /= length
            t[k + 1:] -= 2 * np.outer(x, x @ t[k + 1:])
            t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ x, x)
    diagonal, beside = np.diag(t).tolist(), [0.0, *(np.diag(t, 1) ** 2).tolist()]
    least = np.finfo(float).tiny / np.finfo(float).eps

    def above(shift: float) -> int:
        pivot, count = 1.0, 0
        for d, b in zip(diagonal, beside):
            pivot = d - shift - b / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int, nodes: int = 8) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``count`` eigenvalues between low and high."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    angles, weights = np.polynomial.legendre.leggauss(nodes)
    around = radius * np.exp(-0.5j * np.pi * (angles - 1))
    width = min(size, 2 * count + 4)
    basis = np.random.default_rng(11).standard_normal((size, width))
    for _ in range(60):
        if width < size:
            basis = sum(w * (z * np.linalg.solve((centre + z) * np.eye(size) - matrix, basis)).real for w, z in zip(weights, around))
        basis, _ = np.linalg.qr(basis)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        nearest = np.argsort(np.abs(values - centre), kind="stable")[:count]
        found, at = basis[:, nearest], values[nearest]
        inside = np.abs(at - centre).max() <= radius + 1e-12 * scale
        if width == size or inside and np.linalg.norm(matrix @ found - found * at, axis=0).max() <= 1e-13 * scale:
            return found
        # Slow progress means that many eigenvalues lie just outside: take in more of them.
        width = min(size, width + max(1, width // 8))
        basis = np.hstack([basis, np.random.default_rng(width).standard_normal((size, width - basis.shape[1]))])
    raise ArithmeticError(f"no convergence between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, most: int, together: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues below 1e-12 of the trace count as zero.  Intervals hold about ``together``
    eigenvalues and end where none is near.
    """
    above, scale = eigenvalue_counter(matrix), float(np.trace(matrix))
    most = min(most, above(1e-12 * scale)) if scale > 0 else 0
    if not most:
        return np.zeros(0), np.zeros((len(matrix), 0))
    near = 1e-9 * scale

    def clear(x: float) -> bool:
        return above(x - near) == above(x + near)

    low, high = 0.0, float(np.abs(matrix).sum(1).max()) + 4 * near
    top = high
    while top - low > near:  # the smallest wanted eigenvalue lies between the two
        middle = (low + top) / 2
        low, top = (middle, top) if above(middle) >= most else (low, middle)
    while not clear(low):
        low -= 2 * near
    parts, vectors = [(low, high)], []
    while parts:
        a, b = parts.pop()
        held = above(a) - above(b)
        cut = next((x for x in a + (b - a) * np.array([0.5, 0.4, 0.6, 0.3, 0.7]) if clear(x)), None) if held > together and b - a > 8 * near else None
        if cut is not None:
            parts += [(a, cut), (cut, b)]
        elif held:
            vectors.append(eigenpairs_between(matrix, a, b, held))
    # One more small eigenproblem makes vectors of different intervals orthogonal to the last digit.
    basis, _ = np.linalg.qr(np.hstack(vectors))
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    if len(values) != above(low):
        raise ArithmeticError("a component was missed")
    return values[::-1][:most], (basis @ inner)[:, ::-1][:, :most]


# ---------------------------------------------------------------- whole tables

class Whitening(NamedTuple):
    """What one table's rows have in common: (entry - sums / n) @ projection is white."""
    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return centred(rows, self.n, self.sums) @ self.projection


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; the difference is taken between whole numbers, so no digits are lost."""
    return (n * rows - sums) / n


def _mean_products(vectors: DataFrame, n: int, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The mean over all rows of the products of every two entries of prepare(row), added up in a tree of tasks."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                rows = prepare(np.stack(batch["vector"].to_numpy()))
                total += rows.T @ rows
        yield pd.DataFrame({"part": [total.tobytes()]})

    parts = vectors.select("vector").mapInPandas(part, "part binary").rdd.map(lambda row: np.frombuffer(row["part"]))
    return parts.treeReduce(np.add).reshape(width, width) / n


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all rows of (vec_id, vector), whole-number vectors of one length; None without rows.

    At most ``components`` are found, and no more than the rows vary in: a table of equal
    rows has none.  identity_error is measured on the whitened rows themselves.
    """
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("col").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], np.array([row["total"] for row in sums])
    covariance = _mean_products(vectors, n, len(totals), lambda rows: centred(rows, n, totals))
    values, directions = leading_eigenpairs(covariance, components)
    fit = Whitening(n, totals, directions / np.sqrt(values), values / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    if not len(values):
        return fit
    means = _mean_products(vectors, n, len(values) + 1, lambda rows: np.hstack([fit.apply(rows), np.ones((len(rows), 1))]))
    error = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1]) - np.eye(len(values))
    return fit._replace(identity_error=float(np.abs(error).max()))


def whiten_vectors(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """vectors with a column ``whitened`` in place of ``vector``: one number for each component."""
    kept = [field for field in vectors.schema.fields if field.name != "vector"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.drop(columns="vector").assign(whitened=list(fit.apply(np.stack(batch["vector"].to_numpy()))))

    return vectors.select(*[field.name for field in kept], "vector").mapInPandas(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "whitened array<double>"]))


def embedding_components(spark: SparkSession, root: str, components: int = 32) -> DataFrame:
    """Every row of ``embeddings`` on the leading components of all of them, a row for each component.

    Vectors that are null, hold null or non-finite entries, or have another length than most
    take no part; repeated rows count each time.  deviation is the exact squared distance
    from the mean times n squared, null where that exceeds a long.
    """
    grid = on_grid(spark.read.parquet(f"{root}/embeddings.parquet"))
    grid = grid.where(F.size("vector") == usual_length(grid, "vector"))
    fit = fit_whitening(grid, components)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    from_mean = F.zip_with("vector", F.lit(fit.sums.tolist()), lambda x, total: x * fit.n - total)
    squares = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    white = whiten_vectors(grid.withColumn("deviation", squares), fit)
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", F.col("value").alias("whitened"),
        F.get(F.lit(fit.explained.tolist()), "place").alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
