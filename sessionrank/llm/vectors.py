"""Embeddings as matrices, for the jobs that compute with them in blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Entries of a block: 16 MB in double precision, whatever the length of the vectors.
BLOCK_ENTRIES = 1 << 21


def usable(df: DataFrame, vector: str, limit: float = float("inf")) -> tuple[DataFrame, int]:
    """Rows whose vector is complete and finite, and the length of these vectors.

    Vectors that are null, empty, or hold a null, NaN or an entry of ``limit`` or
    more in size are left out. So are vectors of another length than most, since
    they cannot be compared with the rest (of equally frequent lengths, the
    greater counts). Without any such row the length is 0.
    """
    entry_fails = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= F.lit(limit))
    found = df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, entry_fails))
    sizes = found.groupBy(F.size(vector).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    return found.where(F.size(vector) == size), size


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros((0, size)), *(p.flatten().to_numpy(False).astype(float).reshape(-1, size) for p in parts)])


def blocks(batches: Iterable[pa.RecordBatch], vector: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its vectors as a matrix of bounded size."""
    rows = max(1, BLOCK_ENTRIES // size)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, matrix(part.column(vector), size)
