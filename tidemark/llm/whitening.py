"""Whiten embeddings: uncorrelated components of variance 1.

The centred distinct vectors are a tall matrix spread over the cluster. Each task
reduces its rows to a small triangle by QR, and triangles are stacked and reduced
again until one is left. It has the singular values and directions of the whole
matrix (:mod:`bidiagonal`), without squaring the data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bidiagonal import EPS, bidiagonalise, right_singular_vectors, squared_singular_values
from tidemark.llm.store import stored
from tidemark.llm.vectors import matrix, whole_vectors

#: Triangles that one task stacks.
STACK = 32

_DDL = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Centred:
    """``n * x - sums`` of whole vectors: exact, and free of fractions."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums

    def rows(self, vectors) -> np.ndarray:
        """Whole numbers, as Python integers where 64 bits don't hold their squares' sum."""
        x = matrix(vectors, len(self.sums))
        reach = self.n * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if len(self.sums) * reach ** 2 < 1 << 63 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def __call__(self, vectors) -> np.ndarray:
        return self.rows(vectors).astype(float) / self.n


def _sums(width: int):
    def run(batches):
        total = [0] * width
        for batch in batches:
            x = matrix(batch.column("x"), width)
            safe = len(x) * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) < 1 << 63
            total = [a + int(b) for a, b in zip(total, (x if safe else x.astype(object)).sum(axis=0))]
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(width), pa.int32()), "total": pa.array(map(str, total))})
    return run


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _reduced(centred: Centred):
    """One triangle for the rows of a task."""
    def run(batches):
        width = len(centred.sums)
        triangle = np.zeros((0, width))
        for batch in batches:
            triangle = _triangle(np.vstack([triangle, centred(batch.column("x"))]))
        if len(triangle):
            yield pa.RecordBatch.from_pydict({"triangle": [triangle.tobytes()]})
    return run


def _stacked(width: int):
    def run(triangles: pa.Table) -> pa.Table:
        rows = [np.frombuffer(t, float).reshape(-1, width) for t in triangles["triangle"].to_pylist()]
        return pa.Table.from_pydict({"triangle": [_triangle(np.vstack(rows)).tobytes()]})
    return run


def _one_triangle(fit: DataFrame, centred: Centred) -> np.ndarray:
    """The triangle of all centred rows, ``STACK`` at a time: its size depends on the dimensions alone."""
    width = len(centred.sums)
    triangles = stored(fit.mapInArrow(_reduced(centred), "triangle binary"), "triangles")
    while (count := triangles.count()) > 1:
        pack = F.pmod(F.xxhash64("triangle"), F.lit(-(-count // STACK)))
        triangles = stored(triangles.groupBy(pack.alias("pack")).applyInArrow(_stacked(width), "triangle binary"),
                           "triangles")
    rows = np.frombuffer(triangles.first()[0], float).reshape(-1, width)
    return np.vstack([rows, np.zeros((width - len(rows), width))])


def _products(centred: Centred, directions: np.ndarray):
    """Sums of products of whitened components over a task's rows."""
    def run(batches):
        total = np.zeros((directions.shape[1],) * 2)
        for batch in batches:
            whitened = centred(batch.column("x")) @ directions
            total += whitened.T @ whitened
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(total.size), pa.int32()), "total": total.ravel()})
    return run


def _whitened(centred: Centred, directions: np.ndarray):
    def run(batches):
        for batch in batches:
            rows = centred.rows(batch.column("x"))
            deviation = [None if d >= 1 << 63 else d for d in (rows ** 2).sum(axis=1).tolist()]
            whitened = (rows.astype(float) / centred.n) @ directions
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "deviation": pa.array(deviation, pa.int64()),
                "whitened": pa.array(whitened.tolist(), pa.list_(pa.float64()))})
    return run


def whiten(embeddings: DataFrame, components: int = 4, factor: int = 256) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    A component c counts as ``floor(factor * c)``. The directions are fitted on
    the ``n`` distinct vectors: unit eigenvectors of their covariance, numbered from 1
    by falling eigenvalue, of which up to ``components`` are returned. ``whitened`` is
    the centred vector along the direction over the root of the eigenvalue, ``explained``
    the eigenvalue's share of the total variance. ``deviation`` is the sum of
    ``(n * x - sums) ** 2`` over the dimensions, null beyond the range of long.
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity.

    Rows whose vector is null or holds null or non-finite components are left out;
    missing components of shorter vectors count as 0. Directions without variance
    are not returned, so vectors that are all equal give no rows.
    """
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings, factor), "vectors")
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if n < 2 or not width:
        return spark.createDataFrame([], _DDL)
    totals = (fit.mapInArrow(_sums(width), "place int, total string")
              .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place"))
    centred = Centred(n, [int(r["total"]) for r in totals.collect()])  # a row for each dimension

    diagonal, upper, v = bidiagonalise(_one_triangle(fit, centred))
    squares = squared_singular_values(diagonal, upper)
    kept = min(components, int((squares > (EPS * width) ** 2 * squares[0]).sum()))
    if not kept:
        return spark.createDataFrame([], _DDL)
    directions = v @ right_singular_vectors(diagonal, upper, squares, kept) / np.sqrt(squares[:kept] / n)

    products = (fit.mapInArrow(_products(centred, directions), "place int, total double")
                .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    error = np.abs(np.array([r["total"] for r in products]).reshape(kept, kept) / n - np.eye(kept)).max()
    explained = F.array(*[F.lit(float(s)) for s in squares[:kept] / squares.sum()])
    return (rows.mapInArrow(_whitened(centred, directions), "vec_id long, deviation long, whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error")))
