"""Whitened embeddings: uncorrelated components of unit variance, from an exact covariance.

Entries become integers. Per block of rows, every dimension is shifted by its least value and its bits are packed into
planes, 64 rows to a word. The rows in which two bits are both set are then counted with AND and popcount, and weighted
by the bits' values they add up to exact cross-products. Blocks and partitions just add these up, so the covariance has
no rounding before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# An entry c becomes floor(SCALE * c) + OFFSET.
SCALE = 64
OFFSET = 1_000_000
# Scaled entries beyond this size count as this size.
LARGEST = float(1 << 40)
COMPONENTS = 16
# Components that carry less of the variance than this are rounding errors of constant or dependent dimensions.
LEAST_SHARE = 1e-12


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and integer vector ``x`` of every row whose vector is complete.

    Left out are null and empty vectors, those with a null or non-finite entry, and those whose length is not the
    table's most common one (of several, the greatest).
    """
    complete = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    usable = embeddings.where((F.size("embedding") > 0) & complete)
    common = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()

    def scaled(c):
        return (F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))) + OFFSET).cast("long")

    return usable.where(F.size("embedding") == (common["size"] if common else 0)).select("vec_id", F.transform("embedding", scaled).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Sums over all rows of the product of each two columns, as exact Python integers."""
    low = x.min(axis=0)
    y = (x - low).astype(np.uint64)
    weights = [1 << b for b in range(int(y.max()).bit_length())]
    rows = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), bool)
    planes = np.empty((len(weights), x.shape[1], len(rows) // 64), np.uint64)
    for plane, weight in zip(planes, weights, strict=True):
        rows[: len(x)] = y & np.uint64(weight)
        plane[:] = np.packbits(rows, axis=0).T.copy().view(np.uint64)
    low = low.astype(object)
    sums = sum((w * np.bitwise_count(p).sum(axis=1, dtype=np.int64).astype(object) for w, p in zip(weights, planes, strict=True)), low * 0)
    products = np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    for i in range(x.shape[1]):
        for weight, plane in zip(weights, planes, strict=True):
            shared = np.bitwise_count(planes & plane[i]).sum(axis=2, dtype=np.int64).astype(object)
            products[i] += weight * (np.array(weights, object) @ shared)
    return products


@dataclass
class Whitener:
    """Distinct vectors ``count``, their ``sums`` per dimension, and the components as columns with their shares."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    shares: np.ndarray
    identity_error: float


def fit(vectors: DataFrame) -> Whitener | None:
    """The whitening of the distinct vectors ``x``, each counting once; None without vectors.

    The driver gets one number for each two dimensions, however many rows there are.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                # A first column of ones makes the sums and the number of rows cross-products too.
                total = total + cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape)
            amounts = pa.array([str(v) for v in total.ravel()]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), amounts], ["i", "j", "product"])

    parts = vectors.select("x").distinct().mapInArrow(partial, "i long, j long, product decimal(38,0)")
    cells = parts.groupBy("i", "j").agg(F.sum("product").alias("product")).collect()
    if not cells:
        return None
    products = np.zeros((max(c.i for c in cells) + 1,) * 2, object)
    for cell in cells:
        products[cell.i, cell.j] = int(cell["product"])
    count, sums = products[0, 0], products[0, 1:]
    covariance = ((count * products[1:, 1:] - np.outer(sums, sums)) / count**2).astype(float)
    values, vectors_ = np.linalg.eigh(covariance)
    trace = max(float(np.trace(covariance)), np.finfo(float).tiny)
    kept = [k for k in np.argsort(-values)[:COMPONENTS] if values[k] > LEAST_SHARE * trace]
    components = vectors_[:, kept] / np.sqrt(values[kept])
    error = np.abs(components.T @ covariance @ components - np.eye(len(kept))).max(initial=0.0)
    return Whitener(count, sums, components, values[kept] / trace, float(error))


COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame) -> DataFrame:
    """Every complete vector's whitened components, at most ``COMPONENTS``, the strongest first.

    ``n`` is the number of distinct vectors, ``explained`` the component's share of their variance, ``deviation`` the
    exact squared distance of n times the vector from their sum (null if it exceeds a long), and ``identity_error`` how
    far the whitened covariance is from the identity. Directions in which nothing varies have no component, so a table
    of equal vectors gives no rows. Repeated rows and rows without ``vec_id`` are whitened like others.
    """
    vectors = integer_vectors(embeddings)
    model = fit(vectors)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], COLUMNS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.components.shape[1]
        for batch in batches:
            apart = model.count * _matrix(batch.column("x")).astype(object) - model.sums
            squares = [d if d < 1 << 63 else None for d in (apart * apart).sum(axis=1)]
            whitened = (apart / model.count).astype(float) @ model.components
            each = np.repeat(np.arange(len(batch)), width)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(each), model.count, np.int64)),
                pa.array(squares, pa.int64()).take(pa.array(each)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(model.shares, len(batch))),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in COLUMNS.split(", ")])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(rows, COLUMNS)


def whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
