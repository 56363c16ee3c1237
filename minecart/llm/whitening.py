"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The leading directions of a set of vectors come from alternating products of
the centred matrix X with a short vector v and of its transpose with the long
vector u = Xv.  The products run where the rows are: a pass over the rows
computes their part of u and adds up their part of its product with X, so only
vectors as wide as a row travel, and u is never stored.  It is kept as the short vector p
with u = Xp instead, which is also what it takes to make each new u orthogonal
to all before it.  A few dozen passes do for any number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minecart.llm.expressions import read_table
from minecart.session import settled

#: Directions to keep.
COMPONENTS = 4
#: Entries are multiplied by this and rounded down to whole numbers, so that sums over all rows are exact.
STEPS = 256
#: Bytes of rows that a task multiplies in a pass, where there are more than one for each core.
TASK_BYTES = 64_000_000
#: Partitions whose sums may all go to the driver, each as wide as a row.
MANY = 256


@dataclass
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: np.ndarray
    #: Unit directions, one a row, and the variances along them, falling.
    components: np.ndarray
    variances: np.ndarray
    #: Variance in all directions.
    total: float
    #: Largest deviation of the whitened vectors' covariances from the identity.
    identity_error: float


def _largest(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, known: np.ndarray,
             tolerance: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of X, squared, among directions orthogonal to ``known``, and their directions.

    ``product`` maps p to the transpose of X times Xp.  Stops when the
    directions asked for solve their equations up to ``tolerance``.
    """
    rng = np.random.default_rng(seed)

    def orthogonal(v: np.ndarray, *others: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for basis in others:
                v = v - (v @ basis.T) @ basis
        return v

    def start() -> np.ndarray:
        v = orthogonal(rng.normal(size=size), known, right)
        return v / np.linalg.norm(v)

    right, left, images = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))
    diagonal, beside, largest = [], [], 0.0
    v, steps = None, size - len(known)
    while len(right) < steps:
        v = start() if v is None else v
        right = np.vstack([right, v])
        p = v - beside[-1] * left[-1] if beside else v
        image = product(p)
        for _ in range(2):
            along = left @ image
            p, image = p - along @ left, image - along @ images
        alpha = np.sqrt(max(p @ image, 0.0))
        largest = max(largest, alpha)
        zero = alpha <= 1e-7 * largest
        left = np.vstack([left, 0 * p if zero else p / alpha])
        images = np.vstack([images, 0 * p if zero else image / alpha])
        diagonal.append(0.0 if zero else alpha)
        rest = orthogonal(images[-1] - diagonal[-1] * v, known, right)
        beta = np.linalg.norm(rest)
        u, values, v_t = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1))
        if beta <= 1e-12 * largest:
            beside.append(0.0)  # these directions are complete: go on with one that they leave out
            v = None
            continue
        if len(right) >= count and np.all(beta * np.abs(u[-1, :count]) <= tolerance * values[0]):
            break
        beside.append(beta)
        v = rest / beta
    if not len(right):
        return np.zeros(0), right
    return values[:count] ** 2, v_t[:count] @ right


def leading_directions(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values and right singular vectors of X, largest first; see ``_largest``.

    One start vector finds one direction of several with equal values, so a
    search among all other directions has to confirm that none was missed.
    """
    values, found = _largest(product, size, count, np.zeros((0, size)), 1e-16, 0)
    for seed in range(1, count + 1):
        rough, _ = _largest(product, size, 1, found, 1e-4, seed)
        if not len(rough) or rough[0] <= values[-1] * (1 - 1e-6):
            break
        more, others = _largest(product, size, count, found, 1e-16, seed)
        values, found = np.append(values, more), np.vstack([found, others])
        order = np.argsort(-values, kind="stable")[:count]
        values, found = values[order], found[order]
    return values, found


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], ["block"])


def _total(blocks: RDD, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows; many partitions' sums are added up on the executors first."""
    return blocks.map(part).treeReduce(np.add, depth=2 if blocks.getNumPartitions() > MANY else 1)


def whole_vectors(vector: Column) -> Column:
    """Entries as whole numbers of 1/256; null for vectors that are null, empty or hold null or non-finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double"))))


def fit_whitening(vectors: DataFrame, column: str = "x", count: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector (array of long) of one length once; None if there is none."""
    sc = vectors.sparkSession.sparkContext
    packed = vectors.select(column).distinct().mapInArrow(_packed, "block binary").transform(settled)
    size = vectors.agg(F.max(F.size(column))).first()[0]
    if not size:
        return None
    blocks = packed.rdd.map(lambda row: np.frombuffer(row.block, np.int64).reshape(-1, size))
    n, *sums = map(int, _total(blocks, lambda x: np.append(len(x), x.sum(0))))
    mean = np.array([s / n for s in sums])
    tasks = max(sc.defaultParallelism, 8 * n * size // TASK_BYTES)
    centred = blocks.coalesce(tasks).map(lambda x: x - mean).persist(StorageLevel.MEMORY_AND_DISK)
    total = float(_total(centred, lambda x: np.sum(x * x)))
    squares, found = leading_directions(lambda p: _total(centred, lambda x: (x @ p) @ x), size, count)
    kept = squares > 1e-13 * total
    variances, found = squares[kept] / n, found[kept]
    found *= np.sign(found[np.arange(len(found)), np.abs(found).argmax(1)])[:, None] if len(found) else 1
    scaled = (found / np.sqrt(variances)[:, None]).T
    error = 0.0
    if len(found):
        covariance = _total(centred, lambda x: (x @ scaled).T @ (x @ scaled)) / n
        error = float(np.abs(covariance - np.eye(len(found))).max())
    centred.unpersist()
    return Whitening(n, np.array(sums), found, variances, total / n, error)


def whitened(x: Column, fit: Whitening) -> Column:
    """Whitened components of a column of whole vectors, as array<double>."""
    mean, scaled = fit.sums / fit.n, (fit.components / np.sqrt(fit.variances)[:, None]).T

    @F.pandas_udf("array<double>")
    def projected(rows: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(rows.to_list()) - mean) @ scaled) if len(rows) else [], dtype=object)

    return projected(x)


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings.

    Returns one row per vector and component: (vec_id, component, n, deviation,
    whitened, explained, identity_error).  ``deviation`` is the squared distance
    from the mean in units of 1/n, null where it exceeds a long.  Vectors that
    are null, empty or hold null or non-finite entries are left out, and so are
    those of another length than most.  Repeated rows are returned as often as
    they occur but count once in the fit.  Vectors that span fewer than four
    dimensions have fewer components.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = (read_table(spark, folder, "embeddings").select("vec_id", whole_vectors(F.col("embedding")).alias("x"))
            .filter("x is not null"))
    size = rows.agg(F.mode(F.size("x"), True)).first()[0]
    rows = rows.filter(F.size("x") == F.lit(size))
    fit = fit_whitening(rows)
    if fit is None or not len(fit.components):
        return spark.createDataFrame([], schema)
    sums = F.array(*[F.lit(int(s)) for s in fit.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda a, s: F.try_subtract(F.try_multiply(a, F.lit(fit.n).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances])
    return (rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitened(F.col("x"), fit)).alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("i")).alias("explained"), F.lit(fit.identity_error).alias("identity_error")))
