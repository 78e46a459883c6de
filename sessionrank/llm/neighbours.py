"""Nearest neighbours by cosine through cross-polytope hashing.

Several tables each turn all vectors by a pseudo-random rotation, made of random
signs and fast Hadamard transforms, and file a vector under the signed axis it then
lies nearest to. A query looks in the cells of its own nearest axes in every table,
and what it finds there is ranked by the exact cosine.

How many cells a query opens in each table is fitted on a bounded sample, so that
the wanted share of true neighbours is found. Neighbours in a sample lie further off
than those in the whole table, so the fit errs towards opening too many.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrank.llm import tables, vectors

TABLES = 8
ROTATIONS = 3
SEED = 7
# Vectors that the number of opened cells is fitted on, those of them that search,
# and the share of true neighbours they must find.
SAMPLE_ROWS, SAMPLE_QUERIES, RECALL = 8192, 256, 0.98
# Scores this close may swap places once they are computed exactly.
SLACK = 1e-9


class Index(NamedTuple):
    """The rotations' signs (tables, rotations, axes) and the cells a query opens in each table."""

    signs: np.ndarray
    probes: int


def closeness(block: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """How near each vector lies to each signed axis after a rotation: +1, +2, ..., -1, -2, ...

    Vectors are padded with zeros to a power of two.
    """
    width = signs.shape[1]
    turned = np.pad(block, ((0, 0), (0, width - block.shape[1])))
    for flips in signs:
        turned = turned * flips
        half = 1
        while half < width:
            pairs = turned.reshape(len(block), width // (2 * half), 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(block), width)
            half *= 2
    return np.hstack([turned, -turned])


def fit(df: DataFrame, vector: str, size: int, count: int) -> Index:
    """Choose how many cells a query opens to find :data:`RECALL` of its ``count`` nearest."""
    width = 1 << max(0, size - 1).bit_length()
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, ROTATIONS, width))
    chosen = df.orderBy(F.xxhash64("id")).select(vector).limit(min(SAMPLE_ROWS, 1 + vectors.BLOCK_ENTRIES // size))
    sample = vectors.matrix(chosen.toArrow().column(vector), size)
    sample /= np.sqrt((sample * sample).sum(axis=1))[:, None]
    asking = sample[:SAMPLE_QUERIES]
    scores = asking @ sample.T
    np.fill_diagonal(scores, -np.inf)
    count = min(count, len(sample) - 1)
    if count < 1:
        return Index(signs, 1)
    nearest = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    needed = np.full(nearest.shape, 2 * width)
    for table in signs:
        axes = closeness(sample, table)
        places = np.argsort(np.argsort(-axes[: len(asking)], axis=1), axis=1)
        cells = axes.argmax(axis=1)[nearest]
        needed = np.minimum(needed, 1 + np.take_along_axis(places, cells, axis=1))
    return Index(signs, int(np.quantile(needed, RECALL, method="higher")))


def cells(block: np.ndarray, index: Index, probes: int) -> np.ndarray:
    """The cells of each vector's ``probes`` nearest axes, in all tables; one row for each vector."""
    found = []
    for table, signs in enumerate(index.signs):
        axes = closeness(block, signs)
        width = axes.shape[1]
        best = np.argpartition(-axes, probes - 1, axis=1)[:, :probes] if probes < width else np.tile(np.arange(width), (len(block), 1))
        found.append(best + table * width)
    return np.hstack(found)


def spread(ids: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Deal ids evenly over the given numbers of parts."""
    mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return (mixed % parts.astype(np.uint64)).astype(np.int64)


def _first_copies(block: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` smallest ids of each distinct vector; no other copy can be needed."""
    mix = np.random.default_rng(SEED).integers(1, 2**63, block.shape[1], dtype=np.uint64) | np.uint64(1)
    keys = (np.ascontiguousarray(block + 0.0).view(np.uint64) * mix).sum(axis=1)
    order = np.lexsort([ids, keys])
    starts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < count]


def best_of(asking: np.ndarray, asking_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Each asking vector's ``count`` best rows other than itself: its id, theirs and the cosine.

    The matrix product only preselects. Cosines are then computed pair by pair,
    always in the same order of operations, so copies score alike everywhere.
    """
    kept = _first_copies(rows, ids, count + 1)
    rows, ids = rows[kept], ids[kept]
    lengths, asking_lengths = (np.sqrt((x * x).sum(axis=1)) for x in (rows, asking))
    unit = rows / lengths[:, None]
    results = []
    step = max(1, vectors.BLOCK_ENTRIES // len(rows))
    for start in range(0, len(asking), step):
        part = slice(start, start + step)
        scores = (asking[part] / asking_lengths[part, None]) @ unit.T
        scores[asking_ids[part, None] == ids] = -np.inf
        least = np.partition(scores, -count, axis=1)[:, -count] if len(rows) > count else np.full(len(scores), -np.inf)
        who, which = np.nonzero((scores >= least[:, None] - SLACK) & (scores > -np.inf))
        who += start
        exact = np.empty(len(who))
        for at in range(0, len(who), max(1, vectors.BLOCK_ENTRIES // rows.shape[1])):
            few = slice(at, at + max(1, vectors.BLOCK_ENTRIES // rows.shape[1]))
            a, b = who[few], which[few]
            exact[few] = (asking[a] * rows[b]).sum(axis=1) / (asking_lengths[a] * lengths[b])
        order = np.lexsort([ids[which], -exact, who])
        firsts = np.searchsorted(who[order], who[order])
        order = order[np.arange(len(order)) - firsts < count]
        results.append((asking_ids[who[order]], ids[which[order]], exact[order]))
    return tuple(np.concatenate(x) for x in zip(*results, strict=True))


def nearest(df: DataFrame, asks: Column, count: int, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row where ``asks`` holds, the ``count`` rows found with the greatest cosine.

    Columns: ``query_id``, ``rank`` from 1, ``row_id`` (ties go to the smaller) and
    ``score``. Rows without an id, zero vectors and those that
    :func:`sessionrank.llm.vectors.usable` leaves out take no part; other columns
    are ignored. A cell that holds many rows or queries is dealt over several tasks.
    """
    found, size = vectors.usable(df.where(F.col(row_id).isNotNull()), vector)
    found = found.where(F.exists(vector, lambda c: c != 0)).select(F.col(row_id).cast("long").alias("id"), vector, asks.alias("asks"))
    result = "query_id long, id long, score double"
    if not size or found.isEmpty():
        return df.sparkSession.createDataFrame([], f"query_id long, rank int, `{row_id}` long, score double")
    index = fit(found, vector, size, count)
    number = 2 * TABLES * index.signs.shape[2]
    kind = found.schema[vector].dataType.simpleString()

    def asking(part: pa.RecordBatch) -> np.ndarray:
        return part.column("asks").fill_null(False).to_numpy(False).astype(bool)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, queries = np.zeros((2, number), np.int64)
        for part, block in vectors.blocks(batches, vector, size):
            rows += np.bincount(cells(block, index, 1).ravel(), minlength=number)
            queries += np.bincount(cells(block[asking(part)], index, index.probes).ravel(), minlength=number)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(number), "rows": rows, "queries": queries})

    sums = found.mapInArrow(counted, "cell long, rows long, queries long").groupBy("cell").agg(F.sum("rows"), F.sum("queries"))
    held = np.array(sorted(map(tuple, sums.collect())))[:, 1:]
    most = max(1, vectors.BLOCK_ENTRIES // size)
    row_parts, query_parts = np.maximum(1, -(-held // most)).T
    used = held[:, 1] > 0

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row once in each table; every query in all the cells it opens."""
        for part, block in vectors.blocks(batches, vector, size):
            ids, queries = part.column("id").to_numpy(), np.flatnonzero(asking(part))
            for searching, rows, probes, own, other in (
                (False, np.arange(len(ids)), 1, row_parts, query_parts),
                (True, queries, index.probes, query_parts, row_parts),
            ):
                opened = cells(block[rows], index, probes)
                who, cell = np.repeat(rows, opened.shape[1]), opened.ravel()
                who, cell = who[used[cell]], cell[used[cell]]
                mine, copies = spread(ids[who], own[cell]), other[cell]
                who, cell, mine = (np.repeat(x, copies) for x in (who, cell, mine))
                theirs = np.arange(len(who)) - np.repeat(np.cumsum(copies) - copies, copies)
                for start in range(0, len(who), most):
                    few = slice(start, start + most)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(cell[few]),
                            pa.array((theirs if searching else mine)[few]),
                            pa.array((mine if searching else theirs)[few]),
                            pa.array(np.full(len(who[few]), searching)),
                            pa.array(ids[who[few]]),
                            part.column(vector).take(pa.array(who[few])),
                        ],
                        names=["cell", "row_part", "query_part", "searching", "id", vector],
                    )

    def ranked(group: pa.Table) -> pa.Table:
        searching = group.column("searching").to_numpy()
        block, ids = vectors.matrix(group.column(vector), size), group.column("id").to_numpy()
        columns = ([], [], [])
        if searching.any() and not searching.all():
            columns = best_of(block[searching], ids[searching], block[~searching], ids[~searching], count)
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "id", "score"])

    entries = found.mapInArrow(dealt, f"cell long, row_part long, query_part long, searching boolean, id long, `{vector}` {kind}")
    pairs = entries.groupBy("cell", "row_part", "query_part").applyInArrow(ranked, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(row_id), "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by 50, among all others."""
    return nearest(tables.read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
