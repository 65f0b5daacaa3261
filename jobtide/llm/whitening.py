"""Whitening of embeddings: principal components with unit variance.

Vectors are scaled to whole numbers, so that equal ones are found and sums are
exact.  Every task centres and factorises its distinct vectors block by block
(QR).  Two such factors are combined by factorising both again, with one more
row for the distance between their means, so the covariance is never formed and
each group of tasks leaves one small triangle.  The last few are combined on the
driver, where :mod:`jobtide.llm.bidiagonal` finds the directions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.llm.bidiagonal import EPS, principal_directions
from jobtide.llm.frames import written

BLOCK_ROWS = 4096
TOGETHER = 32  # factors combined by one task
FACTOR_DDL = "place bigint, length int, n bigint, sums array<bigint>, r array<double>"


@dataclass(frozen=True)
class Factor:
    """What is kept of ``n`` vectors: their exact sums, and R'R = their centred squares."""

    n: int
    sums: np.ndarray
    r: np.ndarray

    def __add__(self, other: Factor) -> Factor:
        n = self.n + other.n
        apart = (self.sums / self.n - other.sums / other.n) * np.sqrt(self.n * other.n / n)
        return Factor(n, self.sums + other.sums, _triangle(np.vstack([self.r, other.r, apart])))


def _triangle(rows: np.ndarray) -> np.ndarray:
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def factor_of(x: np.ndarray) -> Factor:
    """The factor of the rows of a matrix of whole numbers."""
    sums = x.sum(axis=0)
    return Factor(len(x), sums, _triangle(x - sums / len(x)))


def _stacked(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows, None] + np.arange(length)]


def _rows(place: int, factors: dict[int, Factor]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([place] * len(factors), pa.int64()), pa.array(factors, pa.int32()),
        pa.array([f.n for f in factors.values()], pa.int64()),
        pa.array([f.sums for f in factors.values()], pa.list_(pa.int64())),
        pa.array([f.r.ravel() for f in factors.values()], pa.list_(pa.float64()))],
        names=["place", "length", "n", "sums", "r"])


def _combined(batches: Iterable[pa.RecordBatch]) -> dict[int, Factor]:
    found: dict[int, Factor] = {}
    for batch in batches:
        for _, length, n, sums, r in zip(*(c.to_pylist() for c in batch.columns)):
            new = Factor(n, np.array(sums, dtype=np.int64), np.array(r).reshape(length, length))
            found[length] = found[length] + new if length in found else new
    return found


def factors(vectors: DataFrame) -> DataFrame:
    """A few rows with the factor of all ``x`` of each length, one row per ``TOGETHER`` ** 2 tasks."""
    def of_task(batches):
        found: dict[int, Factor] = {}
        for batch in batches:
            place = batch.column(1)[0].as_py() if batch.num_rows else 0
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                for rows, x in _stacked(batch.column(0).slice(start, BLOCK_ROWS)):
                    new = factor_of(x)
                    found[x.shape[1]] = found[x.shape[1]] + new if x.shape[1] in found else new
        if found:
            yield _rows(place, found)

    def of_tasks(key, table):
        return pa.Table.from_batches([_rows(key[0].as_py() // TOGETHER, _combined(table.to_batches()))])

    parts = vectors.select("x", F.spark_partition_id().cast("bigint").alias("place")).mapInArrow(of_task, FACTOR_DDL)
    for _ in range(2):
        parts = (parts.withColumn("place", F.floor(F.col("place") / TOGETHER)).groupBy("place")
                 .applyInArrow(of_tasks, FACTOR_DDL))
    return parts


@dataclass(frozen=True)
class Whitening:
    """How to whiten: ``n`` distinct vectors with ``sums``, component directions and their shares."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # a column per component, over the root of its variance
    explained: np.ndarray


def fitted(vectors: DataFrame, components: int) -> Whitening | None:
    """The whitening of distinct whole-number vectors ``x``; of the length that most of them have.

    None without vectors.  Only components whose variance isn't zero to working precision count.
    """
    found = _combined(factors(vectors).toArrow().to_batches())
    if not found:
        return None
    of = max(found.values(), key=lambda f: (f.n, len(f.sums)))
    if not of.r.any():
        return Whitening(of.n, of.sums, np.zeros((len(of.sums), 0)), np.zeros(0))
    values, directions = principal_directions(of.r, components)
    real = values[:components] > len(values) * EPS * values[0]
    return Whitening(of.n, of.sums, (directions / np.sqrt(values[:components] / of.n))[:, real],
                     (values[:components] / values.sum())[real])


def whole_numbers(vector: str, scale: int) -> Column:
    """The vector's entries times ``scale``, rounded down; null if one is missing, not finite or 2^31 or more."""
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) < 1 << 31))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * scale)))


def whitened(df: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Rows with a usable vector, once per component, in place of the vector column.

    Adds ``component`` (from 1, by falling variance), ``n`` (distinct vectors
    fitted), ``deviation`` (squared distance from the mean times n squared,
    exact), ``whitened`` (the component's value, with unit variance over the
    distinct vectors), ``explained`` (its share of all variance) and
    ``identity_error`` (largest entry by which the covariance of the components
    differs from the identity).

    Left out are rows whose vector is null, has a null or infinite entry or NaN
    or one of 2^31 or more once scaled, or has another length than most.  Repeated rows stay.  If fewer components
    vary, there are fewer; if all vectors are equal, none and so no rows.
    Columns with one of the new names are replaced.
    """
    new = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in df.columns if c.lower() not in {vector.lower(), *new}]
    scaled = df.select(*[F.col(f"`{c}`") for c in kept], whole_numbers(vector, scale).alias("__x"))
    scaled = scaled.where(F.col("__x").isNotNull())
    distinct = written(scaled.select(F.col("__x").alias("x")).distinct(), "distinct-vectors")
    fit = fitted(distinct, components)
    count = 0 if fit is None else len(fit.explained)

    def projected(rows: DataFrame, columns: list[str]) -> DataFrame:
        """``columns`` of the rows with their deviation and components as ``__d`` and ``__w``."""
        schema = StructType([*(rows.schema[c] for c in columns),
                             *StructType.fromDDL("__d decimal(38,0), __w array<double>")])

        def run(batches):
            squares = sum(int(s) ** 2 for s in fit.sums)
            for batch in batches:
                for rows_of, x in _stacked(batch.column(len(columns))):
                    if x.shape[1] != len(fit.sums):
                        continue
                    values = (x - fit.sums / fit.n) @ fit.directions
                    # n^2 x.x - 2 n x.S + S.S, with whole numbers of any size
                    own, mixed = (x * x).sum(axis=1).tolist(), (x.astype(object) @ fit.sums.astype(object)).tolist()
                    deviation = [fit.n * (fit.n * a - 2 * b) + squares for a, b in zip(own, mixed)]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.take(pa.array(rows_of)).columns[:len(columns)], pa.array(deviation, pa.decimal128(38, 0)),
                         pa.array(list(values), pa.list_(pa.float64()))], names=schema.names)

        return rows.mapInArrow(run, schema)

    if not count:
        return df.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(None).cast(t).alias(c) for c, t in zip(
            new, ["int", "bigint", "decimal(38,0)", "double", "double", "double"])]).where(F.lit(False))
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    covariances = projected(distinct.select("x"), []).agg(
        *[F.covar_pop(F.col("__w")[i], F.col("__w")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    explained = F.array(*[F.lit(float(e)) for e in fit.explained])
    return (projected(scaled, kept)
            .select("*", F.posexplode("__w").alias("__i", "whitened"))
            .select(*[F.col(f"`{c}`") for c in kept], (F.col("__i") + 1).alias("component"),
                    F.lit(fit.n).cast("bigint").alias("n"), F.col("__d").alias("deviation"), "whitened",
                    explained[F.col("__i")].alias("explained"), F.lit(float(error)).alias("identity_error")))
