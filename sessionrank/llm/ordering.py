"""Places and running sums within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionrank.llm import tables

# Rows of a group that one task adds up before groups are joined by their totals.
BLOCK_ROWS = 1 << 16


def numbered(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """The rows with their ``place`` in their group: 1, 2, 3 ... in the given order.

    Rows are sorted by range over all tasks, which spreads a large group, and stored
    under ``name``; a small table of what each task holds turns their order into
    places. Rows that tie are numbered in the order in which they were read.
    """
    keys = [F.col(group), *order, F.col("_read")]
    rows = df.withColumn("_read", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_read")
    rows = tables.stored(rows.withColumn("_row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("_task", F.shiftright("_row", 33))
    held = rows.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = held.select(group, "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(shifts, [group, "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def running_sums(df: DataFrame, group: str, place: str, columns: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows with ``columns`` summed up to and including each row's place in its group.

    Places count from 1. Long groups are summed in blocks, which then start from
    the totals of the blocks before them.
    """
    rows = df.withColumn("_block", F.expr(f"({place} - 1) div {block_rows}"))
    totals = rows.groupBy(group, "_block").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(group, "_block", *[F.sum(c).over(earlier).alias(f"_{c}") for c in columns]).where("_block > 0")
    so_far = Window.partitionBy(group, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({c: F.sum(c).over(so_far) for c in columns}).join(before, [group, "_block"], "left")
    return summed.withColumns({c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in columns}).drop("_block", *[f"_{c}" for c in columns])
