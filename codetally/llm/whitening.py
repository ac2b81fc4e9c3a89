"""Whitening of embeddings by spectral divide-and-conquer.

The polar factor of a shifted covariance maps each eigenvector to plus or minus
itself, by the side of the shift that its eigenvalue lies on.  That gives the
projector onto one side; the covariance splits into two smaller ones, which are
split in turn until single components are left.  Polar factors come from the
dynamically weighted Halley iteration (QDWH).

Only sums and the covariance of the vectors reach Spark's driver.  Its size is
the square of the dimension, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.llm.top_products import whole_numbers
from codetally.session import new_work_dir, write_table
from codetally.sources.tables import read_table

COMPONENTS = 16
# Embeddings become whole numbers: so many steps per unit, moved up by so much.
STEPS = 64
RAISED = 1_000_000

EPS = float(np.finfo(float).eps)
WHITENED = (
    "id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE")


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH."""
    n = len(a)
    x = a / max(np.abs(a).sum(0).max(), 1e-300)
    low = EPS / 8  # below the smallest singular value that counts
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * (q[:n] @ q[n:].T)
        new = (new + new.T) / 2
        change = np.abs(new - x).max()
        x, low = new, min(1 - EPS, low * (wa + wb * square) / (1 + wc * square))
        if change < 1e-13 * n:
            break
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the eigenvectors of ``a``
    above some shift, and the number of those columns."""
    n, diagonal = len(a), np.sort(np.diag(a))
    size = np.abs(a).sum(0).max()
    best = (np.inf, np.eye(n), 0)
    # A shift that hits an eigenvalue may fail to split; others are tried then.
    for step in (0.0, 0.03, -0.03, 0.11, -0.11, 0.29, -0.29):
        shift = (diagonal[(n - 1) // 2] + diagonal[n // 2]) / 2 + step * size
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        k = round(float(np.trace(above)))
        if not 0 < k < n:
            continue
        basis = np.random.default_rng(n).standard_normal((n, n))
        for _ in range(3):
            basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]]))
        left = float(np.abs(basis[:, k:].T @ a @ basis[:, :k]).max())
        if left < best[0]:
            best = (left, basis, k)
        if left <= 50 * EPS * size:
            break
    return best[1], best[2]


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""

    def parts(a: np.ndarray) -> np.ndarray:
        n = len(a)
        if n < 2 or np.abs(a - np.diag(np.diag(a))).max() <= EPS * np.abs(np.diag(a)).max():
            return np.eye(n)
        basis, k = split(a)
        if not k:
            return np.eye(n)
        inner = basis.T @ a @ basis
        return np.hstack([basis[:, :k] @ parts(inner[:k, :k]), basis[:, k:] @ parts(inner[k:, k:])])

    vectors = parts((a + a.T) / 2)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), size)


def _covariance(vectors: DataFrame, size: int, n: int, centre: np.ndarray, rest: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The covariance of ``(x - centre - rest) @ onto`` over all ``vectors``.

    Each task adds up the products of its vectors before any are moved."""
    width = onto.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            y = ((_matrix(batch[0], size) - centre) - rest) @ onto
            total[:width] += y.T @ y
            total[width] += y.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "part"])

    sums = vectors.mapInArrow(products, "at BIGINT, part DOUBLE").groupBy("at").agg(F.sum("part").alias("total")).collect()
    total = np.zeros((width + 1, width))
    total.ravel()[[r["at"] for r in sums]] = [r["total"] for r in sums]
    mean = total[width] / n
    return total[:width] / n - np.outer(mean, mean)


def _whitened(vectors: DataFrame, fit: DataFrame, size: int, components: int) -> DataFrame:
    """``WHITENED`` rows of vectors of one ``size``, fitted on ``fit``."""
    sums = {r["at"]: (int(r["total"]), r["n"]) for r in fit.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")).collect()}
    n = sums[0][1]
    total = [sums[i][0] for i in range(size)]
    centre = np.array([s // n for s in total])
    rest = np.array([s % n / n for s in total])
    covariance = _covariance(fit, size, n, centre, rest, np.eye(size))
    values, basis = eigen(covariance)
    used = int((values[:components] > size * EPS * values[0]).sum())
    explained = values[:used] / np.trace(covariance)
    onto = basis[:, :used] / np.sqrt(values[:used])
    error = float(np.abs(_covariance(fit, size, n, centre, rest, onto) - np.eye(used)).max()) if used else 0.0
    # Whole numbers modulo 2**64: exact where the result fits 64 bits.
    model = vectors.sparkSession.sparkContext.broadcast(
        (centre, rest, onto, explained, np.array([s % n for s in total], np.int64).view(np.uint64)))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, rest, onto, explained, left = model.value
        for batch in batches:
            y = _matrix(batch["vector"], size) - centre
            scaled = y.view(np.uint64) * np.uint64(n) - left
            deviation = (scaled * scaled).sum(1).view(np.int64)
            fits = ((y - rest) ** 2).sum(1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
            rows = np.repeat(np.arange(len(batch)), used)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(rows), n)), pa.array(deviation[rows], mask=~fits[rows]),
                pa.array(((y - rest) @ onto).ravel()), pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(rows), error)),
            ], names=[c.split()[0] for c in WHITENED.split(", ")])

    return vectors.mapInArrow(whiten, WHITENED)


def whiten(vectors: DataFrame, work_dir: str, components: int = COMPONENTS) -> DataFrame:
    """Each vector on the first principal ``components`` of all distinct vectors,
    scaled to unit variance: one row (see ``WHITENED``) per vector and component.

    ``vectors`` has ``id BIGINT, vector ARRAY<BIGINT>``; rows with a null vector
    are left out, and ids may repeat or be null.  Directions without variance
    give no component, so equal vectors alone give no rows.  Vectors of another
    length are a table of their own.  ``deviation``, the exact squared distance from the mean times
    ``n`` squared, is null where it does not fit 64 bits.  Distinct vectors are
    written once, under ``work_dir``."""
    given = vectors.where("vector IS NOT NULL AND size(vector) > 0").select("id", "vector")
    fit = write_table(given.select("vector").distinct(), f"{work_dir}/fit")
    sizes = sorted(r[0] for r in fit.select(F.size("vector")).distinct().collect())
    out = vectors.sparkSession.createDataFrame([], WHITENED)
    for number, size in enumerate(sizes):
        part = _whitened(given.where(F.size("vector") == size), fit.where(F.size("vector") == size), size, components)
        out = out.union(part) if number else part
    return out


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, whitened."""
    raised = F.transform(whole_numbers("embedding", STEPS), lambda x: F.least(x, F.lit(1 << 62)) + RAISED)
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), raised.alias("vector"))
    return whiten(vectors, new_work_dir(spark, "whitened_embeddings")).withColumnRenamed("id", "vec_id")
