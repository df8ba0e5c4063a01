"""Whitening of embeddings from exact integer statistics.

Entries become whole numbers (1,024ths, shifted to be positive). Every task packs
each bit of each dimension over all its rows into 64-bit words; the number of
ones in the AND of two such bit planes, weighted by the planes' powers of two,
gives the exact sum of products of two dimensions. Spark adds up these sums, so
the covariance does not depend on how the rows are split over tasks.

Only sums per pair of dimensions leave the tasks: their number depends on the
length of the vectors, not on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkclean.llm.vectors import matrices
from sparkclean.session import work_root

STEPS = 1024
SHIFT = 100_000
#: Exact sums travel as four longs of this many bits each.
LIMB_BITS = 40
_SUMS = "size int, i int, j int, part0 long, part1 long, part2 long, part3 long"


def whole_numbers(matrix: np.ndarray) -> np.ndarray:
    """Each entry in 1,024ths, rounded down, plus 100,000. Entries beyond 2**61 count as 2**61."""
    return np.clip(np.floor(STEPS * matrix), -(2.0**61), 2.0**61).astype(np.int64) + SHIFT


def bit_products(x: np.ndarray, top: int) -> np.ndarray:
    """Products of every two columns of ``x``, summed over its rows and kept apart by power of two.

    Entry [s, i, j] counts, with its sign, how often bits whose weights multiply to 2**s are
    both set in columns i and j. Bit ``top`` is the sign of two's complement.
    """
    packed, plane, column = [], [], []
    for bit in range(top + 1):
        ones = np.packbits((x.T >> bit) & 1 == 1, axis=1)
        used = np.flatnonzero(ones.any(axis=1))
        packed.append(np.pad(ones[used], ((0, 0), (0, -ones.shape[1] % 8))).view(np.uint64))
        plane += [bit] * len(used)
        column += used.tolist()
    words, plane, column = np.concatenate(packed), np.array(plane), np.array(column)
    sign = np.where(plane == top, -1, 1)
    sums = np.zeros((2 * top + 1, x.shape[1], x.shape[1]), np.int64)
    for row, bit, i, s in zip(words, plane, column, sign, strict=True):
        sums[plane + bit, i, column] += s * sign * np.bitwise_count(words & row).sum(axis=1, dtype=np.int64)
    return sums


def _task_sums(column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for _, matrix in matrices(batch.column(column)):
                x = np.column_stack([whole_numbers(matrix), np.ones(len(matrix), np.int64)])
                top = max(int(x.max()).bit_length(), int(x.min()).bit_length())
                found[matrix.shape[1], top] = found.get((matrix.shape[1], top), 0) + bit_products(x, top)
        for (size, _), sums in found.items():
            i, j = np.triu_indices(size + 1)
            exact = sum(level[i, j].astype(object) << s for s, level in enumerate(sums))
            parts = [exact >> LIMB_BITS * k & (1 << LIMB_BITS) - 1 for k in range(3)] + [exact >> 3 * LIMB_BITS]
            places = [pa.array(p, pa.int32()) for p in (np.full(len(i), size), i, j)]
            names = ["size", "i", "j", *(f"part{k}" for k in range(4))]
            yield pa.RecordBatch.from_arrays(places + [pa.array(p.astype(np.int64)) for p in parts], names)

    return run


def _statistics(vectors: DataFrame, column: str) -> np.ndarray | None:
    """Exact sums of products of the most frequent vector length, a last dimension of ones added; None without vectors."""
    work_root(vectors.sparkSession)
    parts = vectors.select(column).mapInArrow(_task_sums(column), _SUMS).groupBy("size", "i", "j")
    parts = parts.agg(*[F.sum(f"part{k}").alias(f"part{k}") for k in range(4)]).checkpoint()
    totals = parts.filter("i = size AND j = size").orderBy(F.desc("part0"), "size").first()
    if totals is None:
        return None
    products = np.zeros((totals.size + 1, totals.size + 1), object)
    for r in parts.filter(F.col("size") == totals.size).collect():
        products[r.i, r.j] = products[r.j, r.i] = sum(r[f"part{k}"] << LIMB_BITS * k for k in range(4))
    return products


def _project(products: np.ndarray, axes: np.ndarray):
    """(key, deviation, whitened) of every vector as long as the axes; null deviation where no long can hold it."""
    n, sums = int(products[-1, -1]), products[-1, :-1]
    floor = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column("vector")):
                if matrix.shape[1] != len(axes):
                    continue
                x = whole_numbers(matrix) - floor
                centred = x - rest / n
                fits = ((n * centred) ** 2).sum(axis=1) < 2.0**62
                deviation = ((np.where(fits[:, None], x, 0) * n - rest) ** 2).sum(axis=1)
                ends = np.arange(0, len(rows) * axes.shape[1] + 1, axes.shape[1], dtype=np.int32)
                whitened = pa.ListArray.from_arrays(ends, (centred @ axes).ravel())
                columns = [batch.column("key").take(pa.array(rows)), pa.array(deviation, mask=~fits), whitened]
                yield pa.RecordBatch.from_arrays(columns, ["key", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per vector and principal component, up to ``components`` of them.

    Columns: ``key``, component (from 1, by falling variance), n (vectors used), deviation
    (exact sum of (n * x - S)^2 over the dimensions, S being the sums over all vectors),
    whitened, explained (share of the total variance) and identity_error (largest
    difference between the covariance of the whitened values and the identity).

    Vectors that are null or empty or hold null or non-finite entries are left out, and
    so are those of another length than most. Repeated rows count each time and all
    appear in the result. Directions in which all vectors agree have no whitened value
    and are left out, so a table of equal vectors gives no rows, like an empty one. Other
    columns are ignored. deviation is null where it exceeds a long.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector"))

    def columns(name: str, ddl: str) -> StructType:
        return StructType([StructField(name, vectors.schema["key"].dataType), *StructType.fromDDL(ddl).fields])

    result = columns(key, "component int, n long, deviation long, whitened double, explained double, identity_error double")
    products = _statistics(vectors, "vector")
    if products is None:
        return spark.createDataFrame([], result)
    n, sums = products[-1, -1], products[-1, :-1]
    centred = n * products[:-1, :-1] - np.outer(sums, sums)
    covariance = np.array([[int(v) / int(n * n) for v in row] for row in centred])
    variance, directions = np.linalg.eigh(covariance)
    variance, directions = variance[::-1], directions[:, ::-1]
    used = np.flatnonzero(variance[:components] > variance[0] * len(variance) * np.finfo(float).eps)
    if not variance[0] > 0:
        return spark.createDataFrame([], result)
    axes = directions[:, used] / np.sqrt(variance[used])

    shape = columns("key", "deviation long, whitened array<double>")
    projected = vectors.mapInArrow(_project(products, axes), shape)
    error = _identity_error(projected, len(used))
    shares = F.array(*[F.lit(float(v)) for v in variance[used] / np.trace(covariance)])
    return projected.select("key", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def _identity_error(projected: DataFrame, components: int) -> float:
    """Largest entry of the whitened values' covariance minus the identity; the values are centred already."""
    w = [F.get("whitened", F.lit(k)) for k in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    means = projected.agg(*[F.avg(w[i] * w[j]) for i, j in pairs], *[F.avg(x) for x in w]).first()
    centre = means[len(pairs):]
    return float(max(abs(m - centre[i] * centre[j] - (i == j)) for m, (i, j) in zip(means, pairs, strict=False)))
