"""Whiten embeddings by the exact covariance of all vectors.

Entries become whole numbers, so sums and cross-products can be exact.  Within a block
of rows every dimension is shifted to start at 0 and cut into bit planes: one bit of
every row, 64 rows in a machine word.  The cross-product of two dimensions is then the
number of rows where both planes have a bit, for each pair of planes, times the planes'
weights.  A block's shift is undone in whole numbers, tasks return one matrix each, and
Spark adds these up.

Only that one matrix, as large as the square of the dimensions, reaches the driver.  It is
centred there in whole numbers too; rounding starts with the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import shared_dir

SCALE, ORIGIN = 1024, 100_000
COMPONENTS = 8
BLOCK = 1 << 15  # rows
LARGEST = 2.0**40  # entries from here on are treated like infinite ones


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` as doubles, without the rows whose vector is NULL, empty or
    has an entry that is NULL, not a number, infinite or 2^40 and more."""
    fits = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))  # NaN is greater than any number
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(fits & (F.size("embedding") > 0))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The whole numbers of a batch, rows by dimensions, for each length of vector."""
    length = pc.list_value_length(batch.column("embedding"))
    for size in pc.unique(length).to_pylist():
        part = batch.filter(pc.equal(length, size))
        for start in range(0, part.num_rows, BLOCK):
            block = part.slice(start, BLOCK)
            entries = block.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, size)
            yield block, np.floor(SCALE * entries).astype(np.int64) + ORIGIN


def bit_planes(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Bits of non-negative numbers as (dimension, bit, word), with 64 rows in a word."""
    rows, dims = shifted.shape
    words = np.zeros((dims, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((shifted.T >> bit & 1).astype(bool), axis=1)
        words[:, bit, : packed.shape[1]] = packed
    return words.view(np.uint64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns, summed over the rows, as Python integers."""
    low = x.min(0)
    shifted = x - low
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = bit_planes(shifted, bits)
    dims = x.shape[1]
    # the counts of a block stay below 2^16, so narrow numbers fit machine integers
    kind = np.int64 if 2 * bits + 16 < 63 else object
    weights = np.array([1 << b for b in range(bits)], kind)
    products = np.zeros((dims, dims), object)
    for d in range(dims):
        for bit in range(bits):
            both = np.bitwise_count(planes[d:] & planes[d, bit]).sum(2, dtype=np.int64)
            products[d, d:] += ((both.astype(kind) * weights).sum(1) * weights[bit]).astype(object)
        products[d:, d] = products[d, d:]
    low, sums = low.astype(object), shifted.sum(0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _fit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in _matrices(batch):
            # a column of ones adds the sums and the number of rows to the matrix
            own = cross_products(np.concatenate([x, np.ones((len(x), 1), np.int64)], 1))
            held[x.shape[1]] = held.get(x.shape[1], 0) + own
    for dims, products in held.items():
        i, j = np.triu_indices(dims + 1)
        sums = pa.array([Decimal(v) for v in products[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), dims)), pa.array(i), pa.array(j), sums], names=["dims", "i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """Number of fitted vectors, their exact sums, and the components: ``projection`` has
    one column each, divided by the root of the eigenvalue."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self._from_mean(x)[1] @ self.projection

    def _from_mean(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return x - whole, (x - whole) - rest

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n*x - sum)^2 of every row, exact."""
        near, _ = self._from_mean(x)
        rest = np.array([s % self.n for s in self.sums], object)
        small = np.abs(near).max(initial=0) < 1 << 24 and self.n < 1 << 30
        near, part = (near, rest.astype(np.int64)) if small else (near.astype(object), rest)
        squares, mixed, own = (near * near).sum(1).tolist(), (near @ part).tolist(), int((rest * rest).sum())
        return [self.n * (self.n * s - 2 * m) + own for s, m in zip(squares, mixed)]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all usable vectors; None if there are none.

    If vectors differ in length, those of the commonest length count (of equally common
    ones the longest).
    """
    shared_dir(vectors.sparkSession)
    parts = whole_vectors(vectors).select("embedding").mapInArrow(_fit_parts, "dims bigint, i bigint, j bigint, total decimal(38,0)")
    sums = parts.groupBy("dims", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).checkpoint()
    counts = sums.where("i = dims and j = dims").orderBy(F.desc("total"), F.desc("dims")).first()
    if counts is None:
        return None
    dims, n = counts.dims, int(counts.total)
    products = np.zeros((dims + 1, dims + 1), object)
    for row in sums.where(F.col("dims") == dims).collect():
        products[row.i, row.j] = products[row.j, row.i] = int(row.total)
    total = products[dims, :dims]
    covariance = ((n * products[:dims, :dims] - np.outer(total, total)) / (n * n)).astype(np.float64)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    lively = values > trace * 1e-12
    projection = np.where(lively, axes / np.sqrt(np.where(lively, values, 1)), np.nan)
    return Whitening(n, [int(t) for t in total], projection, [float(v / trace) if ok else 0.0 for v, ok in zip(values, lively)])


def with_whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every usable vector of the fitted length.

    ``whitened`` has one entry for each component, NULL for a component without variance.
    ``deviation`` is exact, or NULL if it has more than 38 digits.  Repeated rows and NULL
    ids are kept, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, x in _matrices(batch):
                white = model.whiten(x)
                entries = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
                ends = pa.array(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32))
                far = [Decimal(d) if d < 10**38 else None for d in model.deviations(x)]
                yield pa.RecordBatch.from_arrays(
                    [block.column("vec_id"), pa.array(far, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, entries)],
                    names=["vec_id", "deviation", "whitened"],
                )

    rows = whole_vectors(vectors).where(F.size("embedding") == len(model.sums))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, measured on
    all vectors; components without variance don't count."""
    lively = ~np.isnan(model.projection[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((lively.sum(), lively.sum()))
        for batch in batches:
            for _, x in _matrices(batch):
                white = model.whiten(x)[:, lively]
                total += white.T @ white
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], names=["place", "total"])

    rows = whole_vectors(vectors).where(F.size("embedding") == len(model.sums)).select("embedding")
    sums = rows.mapInArrow(run, "place bigint, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    width = int(lively.sum())
    return max((abs(r.total / model.n - (r.place % (width + 1) == 0)) for r in sums), default=0.0)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, one row for each.

    ``deviation`` is NULL where it doesn't fit 64 bits."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    error = identity_error(vectors, model)
    rows = with_whitened(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"), "whitened",
        F.get(F.lit(model.explained), F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
