"""Whitened vectors from an exact covariance.

The covariance comes from variances alone: for two dimensions a and b,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So one pass adds up the squares
of every centred dimension and of every sum of two, in whole numbers.  Values are
centred on the whole number nearest to their mean, which keeps the squares small;
what that leaves of the mean is taken off exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from runlens.sources.storage import materialize

#: Entries must lie within this, so that the sums of 10**13 squares stay exact.
LARGEST = 1 << 40
#: Vectors that are taken together inside a task.
ROWS = 4096

EXACT = "decimal(38,0)"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values``, as Python's whole numbers if the sum of ``terms`` squares could exceed 64 bits."""
    largest = 1 + int(np.abs(values).max(initial=0))
    return values if largest * largest * terms < 1 << 62 else values.astype(object)


def _square_sums(centre: np.ndarray):
    """Per task, the sums of squares of each centred dimension (a = b) and of each sum of two (a < b)."""
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), dtype=object)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                y = _exact(_matrix(batch.column(0)[start:start + ROWS], width) - centre, 4 * ROWS)
                for a in range(width):
                    both = y[:, a:] + y[:, a:a + 1]
                    both[:, 0] = y[:, a]
                    total[a, a:] += (both * both).sum(axis=0)
        a, b = np.triu_indices(width)
        squares = pa.array([Decimal(int(v)) for v in total[a, b]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), squares], ["a", "b", "squares"])
    return run


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of all vectors with divisor ``n``, each entry rounded once from its exact value."""
    width = len(sums)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    squares = {(r.a, r.b): int(r.squares) for r in vectors.mapInArrow(_square_sums(np.array(centre)), f"a int, b int, squares {EXACT}")
               .groupBy("a", "b").agg(F.sum("squares").alias("squares")).collect()}  # one row per pair of dimensions

    def scatter(a: int, b: int) -> int:  # n times the sum of squares about the mean
        return n * squares[a, b] - (rest[a] if a == b else rest[a] + rest[b]) ** 2
    own = [scatter(a, a) for a in range(width)]
    out = np.empty((width, width))
    for a in range(width):
        for b in range(a, width):
            cross = own[a] if a == b else Fraction(scatter(a, b) - own[a] - own[b], 2)
            out[a, b] = out[b, a] = float(Fraction(cross) / n ** 2)
    return out


def _project(n: int, sums: list[int], axes: np.ndarray):
    """A function of a vector: its ``deviation`` and ``whitened``."""
    width, centre, rest = len(sums), np.array([s // n for s in sums]), np.array([s % n for s in sums])
    longest = (1 << 63) - 1

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        y = _matrix(vectors, width) - centre
        whitened = (y - rest / n) @ axes
        y = _exact(y, width * (2 * n) ** 2)
        far = y * n - rest.astype(y.dtype)
        deviation = pa.array([int(d) if d <= longest else None for d in (far * far).sum(axis=1)], pa.int64())
        ends = pa.array(np.arange(len(y) + 1) * axes.shape[1], pa.int32())
        return pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))], ["deviation", "whitened"])
    return project


def _products(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            w = _matrix(batch.column(0), width)
            total, sums = total + w.T @ w, sums + w.sum(axis=0)
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[a, np.arange(width)], pa.int32()), pa.array(np.r_[b, np.full(width, -1)], pa.int32()),
                                          pa.array(np.r_[total.ravel(), sums])], ["a", "b", "value"])
    return run


def _identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    found = {(r.a, r.b): r.value / n for r in whitened.mapInArrow(_products(width), "a int, b int, value double")
             .groupBy("a", "b").agg(F.sum("value").alias("value")).collect()}
    return max((abs(found[a, b] - found[a, -1] * found[b, -1] - (a == b)) for a in range(width) for b in range(width)), default=0.0)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each row of ``vectors`` with its vector's principal components, scaled to variance one.

    ``vectors`` needs ``vector``, an array of whole numbers within 2**40 (scale
    and round real ones first).  All other columns pass through; those of the
    names below are replaced.  Rows whose vector is null, empty, holds a null or
    a larger number, or has another length than most vectors, are left out; of
    lengths equally common the longer stays.

    Added are ``n`` (vectors left), ``deviation`` (n**2 times the squared
    distance from the mean, exact; null where a long can't hold it), ``whitened``
    (one number per component), ``explained`` (each component's share of the
    variance) and ``identity_error`` (the largest entry of the whitened
    vectors' covariance minus the identity).  Components are numbered by falling
    variance; those without any, as with equal vectors or fewer vectors than
    dimensions, can't be scaled and are left out.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    usable = vectors.drop(*added).withColumn("vector", F.col("vector").cast("array<long>")).where(
        F.coalesce(F.forall("vector", lambda v: F.coalesce(v.between(-LARGEST, LARGEST), F.lit(False))), F.lit(False)) & (F.size("vector") > 0))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = widths or (0, 0)
    usable = materialize(usable.where(F.size("vector") == width), "vectors")
    sums = [int(r[0]) for r in usable.select(F.posexplode("vector")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(28,0)")).alias("s"))
            .orderBy("pos").select("s").collect()]  # one row per dimension

    share, axes = np.empty(0), np.empty((width, 0))
    if n:
        covariance = _covariance(usable.select("vector"), n, sums)
        values, axes = np.linalg.eigh(covariance)
        falling = np.argsort(-values, kind="stable")[:components]
        falling = falling[values[falling] > max(values.max(), 0) * width * np.finfo(float).eps]
        share = values[falling] / max(np.trace(covariance), np.finfo(float).tiny)
        axes = axes[:, falling] / np.sqrt(values[falling])

    own, error = usable.columns, 0.0
    if n:
        usable = materialize(usable.withColumn("__found", _project(n, sums, axes)("vector")).select(*own, "__found.*"), "whitened-vectors")
        error = _identity_error(usable.select("whitened"), n, axes.shape[1])
    else:
        usable = usable.selectExpr("*", "null::long as deviation", "null::array<double> as whitened")
    return usable.withColumns({"n": F.lit(n).cast("long"), "explained": F.lit(share.tolist()).cast("array<double>"),
                               "identity_error": F.lit(error)}).select(*own, *added)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings, scaled to whole 64ths and whitened, one row per vector and component."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    whole = F.transform(entries, lambda c: F.when(F.abs(c) < 1e9, F.floor(c * 64).cast("long") + 1_000_000))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.when(finite, whole).alias("vector"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained"))
    return whiten(vectors).select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")
