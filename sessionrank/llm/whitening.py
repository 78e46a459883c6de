"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are held as fixed-point integers, so Spark adds up exact sums and exact
products in any order and a repeated run gives the same result. The covariance is
centred before anything is multiplied. Its eigenvectors are first found in single
precision and then corrected by the matrix products of Ogita and Aishima in extended
precision. Eigenvalues too close to be told apart in one step form a cluster, whose
few vectors are turned by a small eigenproblem of their own.

Only one sum for each pair of dimensions reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import tables, vectors

# An entry c is held as floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
# Entries of this size or more do not fit the fixed-point form.
ENTRY_LIMIT = 2.0**20
COMPONENTS = 8
# A component must hold this share of the largest variance; below it is rounding.
LEAST_SHARE = 1e-13
MAX_REFINEMENTS = 8

COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """What :func:`whiten` needs: vectors counted, sums by dimension, and scaled components."""

    count: int
    sums: list[int]
    components: np.ndarray  # one row for each component: its unit eigenvector over the root of its eigenvalue
    explained: list[float]  # share of the total variance that each component holds


def fixed_point(block: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * block).astype(np.int64) + OFFSET


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of integers, exactly, as Python integers.

    Double precision holds whole numbers up to 2**53, so small entries take the fast
    matrix product in slices that stay below it; large ones are multiplied as integers.
    """
    largest = max(1, int(np.abs(rows).max(initial=0)) ** 2)
    fast = largest <= 2**43
    step = max(1, (2**53 if fast else 2**62) // largest)
    total = np.zeros((rows.shape[1],) * 2, object)
    for start in range(0, len(rows), step):
        part = rows[start : start + step].astype(float if fast else np.int64)
        total += (part.T @ part).astype(np.int64)
    return total


def _sums(df: DataFrame, vector: str, size: int) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros(size, np.int64)
        for _, block in vectors.blocks(batches, vector, size):
            count, total = count + len(block), total + fixed_point(block).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(size), "count": np.full(size, count), "total": total})

    found = df.select(vector).mapInArrow(task, "place long, count long, total long").groupBy("place")
    rows = found.agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return rows[0]["count"], [int(r["total"]) for r in sorted(rows)]


def covariance(df: DataFrame, vector: str, size: int, count: int, sums: list[int]) -> np.ndarray:
    """Covariance of the fixed-point vectors, divided by their number, in extended precision.

    Vectors are centred on the whole number next to the mean before they are
    multiplied; what is left of the mean, below a half, is taken off exactly.
    """
    centre = np.array([(2 * s + count) // (2 * count) for s in sums])
    first, second = np.triu_indices(size)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for _, block in vectors.blocks(batches, vector, size):
            total += products(fixed_point(block) - centre)
        values = pa.array([Decimal(int(v)) for v in total[first, second]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), values], names=["i", "j", "value"])

    found = df.select(vector).mapInArrow(task, "i long, j long, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    rest = [s - count * int(c) for s, c in zip(sums, centre, strict=True)]
    result = np.zeros((size, size), np.longdouble)
    for i, j, value in found.collect():
        top, bottom = count * int(value) - rest[i] * rest[j], count * count
        near = top / bottom
        a, b = near.as_integer_ratio()
        result[i, j] = result[j, i] = np.longdouble(near) + np.longdouble((top * b - a * bottom) / (b * bottom))
    return result


def _size(values: np.ndarray) -> np.longdouble:
    return np.sqrt((values * values).sum())


def _clusters(values: np.ndarray, apart: np.ndarray) -> list[np.ndarray]:
    """Groups of eigenvalues, in order of value, in which neighbours are not told apart."""
    order = np.argsort(values)
    cuts = [k for k in range(1, len(order)) if apart[order[k - 1], order[k]]]
    return [group for group in np.split(order, cuts) if len(group) > 1]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Starts from single precision; each step roughly squares the error, down to
    the precision of ``a``. The largest entry of each vector is positive.
    """
    found = np.linalg.eigh(a.astype(np.float32))[1].astype(a.dtype)
    one = np.eye(len(a), dtype=a.dtype)
    rounding = 8 * len(a) * np.finfo(a.dtype).eps * _size(a)
    for _ in range(MAX_REFINEMENTS):
        skew = one - found.T @ found
        turned = found.T @ a @ found
        values = np.diag(turned) / (1 - np.diag(skew))
        unsure = rounding + 2 * (_size(turned - np.diag(values)) + _size(a) * _size(skew))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (turned + values * skew) / np.where(apart, gaps, 1), skew / 2)
        found = found + found @ change
        clusters = _clusters(values, apart)
        for group in clusters:
            own = found[:, group]
            inner = own.T @ (a @ own - values[group].mean() * own)
            found[:, group] = own @ np.linalg.eigh(inner.astype(float))[1].astype(a.dtype)
        if np.abs(change).max() < np.finfo(float).eps / 16 and not clusters:
            break
    values = (found * (a @ found)).sum(axis=0) / (found * found).sum(axis=0)
    order = np.argsort(-values)
    found = found[:, order] / np.sqrt((found * found).sum(axis=0))[order]
    signs = np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(a))])
    return values[order], found * signs


def fit(df: DataFrame, vector: str, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of usable vectors (see :func:`sessionrank.llm.vectors.usable`).

    At most ``components`` are kept, by falling variance; directions in which the
    vectors do not vary are never components. None if there are no vectors.
    """
    if not size:
        return None
    count, sums = _sums(df, vector, size)
    spread = covariance(df, vector, size, count, sums)
    values, directions = eigenvectors(spread)
    kept = [k for k in range(min(components, size)) if values[k] > LEAST_SHARE * values[0] and values[k] > 0]
    scaled = (directions[:, kept] / np.sqrt(values[kept])).T.astype(float)
    return Whitening(count, sums, scaled, [float(values[k] / np.trace(spread)) for k in kept])


def deviations(centred: np.ndarray, count: int, rest: np.ndarray) -> list[int | None]:
    """Sums over dimensions of ``(count * centred - rest)**2``, exactly; None beyond 64 bits."""
    largest = count * (int(np.abs(centred).max(initial=0)) + 1)
    if largest**2 * centred.shape[1] < 2**63:
        return ((count * centred - rest) ** 2).sum(axis=1).tolist()
    exact = ((count * centred.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def whiten(df: DataFrame, learned: Whitening, vector: str, keep: str) -> DataFrame:
    """Each row's ``keep`` column, ``deviation`` and ``whitened`` vector.

    ``deviation`` is the squared distance from the mean, times the square of the
    number of vectors, which makes it a whole number; null if it exceeds 64 bits.
    """
    count, size = learned.count, len(learned.sums)
    centre = np.array([(2 * s + count) // (2 * count) for s in learned.sums])
    rest = np.array([s - count * int(c) for s, c in zip(learned.sums, centre, strict=True)])
    kind = df.schema[keep].dataType.simpleString()

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in vectors.blocks(batches, vector, size):
            centred = fixed_point(block) - centre
            white = (centred - rest / count) @ learned.components.T
            yield pa.RecordBatch.from_arrays(
                [part.column(keep), pa.array(deviations(centred, count, rest), pa.int64()), pa.array(list(white), pa.list_(pa.float64()))],
                names=[keep, "deviation", "whitened"],
            )

    return df.select(keep, vector).mapInArrow(task, f"`{keep}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry, in size, of the whitened vectors' covariance minus the identity."""
    entry = lambda k: F.col("whitened")[k]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(entry(i), entry(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's first eight whitened components, a row for each.

    ``explained`` is the component's share of all variance, and ``identity_error``
    how far the whitened vectors are from being uncorrelated with variance one.
    Unusable vectors give no rows. Neither do directions without variance, so a
    table of equal vectors, like an empty one, gives none at all.
    """
    rows, size = vectors.usable(tables.read(spark, tables_dir, "embeddings"), "embedding", ENTRY_LIMIT)
    learned = fit(rows, "embedding", size)
    if learned is None or not learned.explained:
        return spark.createDataFrame([], COLUMNS)
    white = tables.stored(whiten(rows, learned, "embedding", "vec_id"), "whitened")
    error = identity_error(white, len(learned.explained))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(learned.count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.array(*map(F.lit, learned.explained))[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
