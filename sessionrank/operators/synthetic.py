"""Synthetic activity data: dirty-value injection and table generation.

Random choices are hashes of (seed, tag, row values or row id), never
``rand()``, so the same seed and input give the same rows on any number of
partitions or executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank import schema as S
from sessionrank.functions.columns import uniform_draw

# Rate at which each kind of dirty value replaces a clean one.
DIRTY_RATE = 0.10

# Choices the generator draws from uniformly; None stands for a null value.
PLATFORM_CHOICES = ("iOS", "Android", "Web", None)
ACTIVITY_CHOICES = ("login", "logout", "view", "click", "purchase", None)


def inject_dirty_values(
    df: DataFrame,
    seed: int = 42,
    rate: float = DIRTY_RATE,
    columns: tuple[str, ...] = S.ACTIVITY_COLUMNS,
    row_identity: tuple[str, ...] = (),
) -> DataFrame:
    """Replace values with sentinels, independently per column at ``rate`` each.

    session -> ``invalid_session``, platform -> ``Unknown``, time -> null and
    type -> ``unknown_activity``; the user id is never changed. Each draw is a
    hash of the seed, a per-column tag, the row's values and the optional
    ``row_identity`` columns (for example a file name and row index), so the
    result does not depend on partitioning. Without a row identity, identical
    input rows get identical output. Only ``columns`` are returned.
    """
    row = [F.col(c) for c in (*columns, *row_identity)]

    def replaced(tag: str) -> Column:
        return uniform_draw(seed, tag, *row) < F.lit(rate)

    return df.withColumns(
        {
            S.SESSION: F.when(replaced("session"), F.lit(S.INVALID_SESSION)).otherwise(F.col(S.SESSION)),
            S.PLATFORM: F.when(replaced("platform"), F.lit(S.UNKNOWN_PLATFORM)).otherwise(F.col(S.PLATFORM)),
            S.TIME: F.when(replaced("time"), F.lit(None).cast("timestamp_ntz")).otherwise(F.col(S.TIME)),
            S.TYPE: F.when(replaced("activity"), F.lit(S.UNKNOWN_ACTIVITY)).otherwise(F.col(S.TYPE)),
        }
    ).select(*columns)


def _pick(choices: tuple[str | None, ...], draw: Column) -> Column:
    index = F.least(F.floor(draw * len(choices)).cast("int"), F.lit(len(choices) - 1)) + 1
    return F.element_at(F.array(*[F.lit(c).cast("string") for c in choices]), index)


def _uuid_text(seed: int, row_id: Column) -> Column:
    """A UUID-shaped lower-case hex id derived from the seed and row id."""
    hexed = F.concat(
        F.lpad(F.hex(F.xxhash64(F.lit(seed), F.lit("uuid-a"), row_id)), 16, "0"),
        F.lpad(F.hex(F.xxhash64(F.lit(seed), F.lit("uuid-b"), row_id)), 16, "0"),
    )
    hexed = F.lower(hexed)
    return F.concat_ws(
        "-",
        F.substring(hexed, 1, 8),
        F.substring(hexed, 9, 4),
        F.concat(F.lit("4"), F.substring(hexed, 14, 3)),
        F.substring(hexed, 17, 4),
        F.substring(hexed, 21, 12),
    )


def generate_activity(
    spark: SparkSession,
    rows: int,
    users: int,
    seed: int = 42,
    start: dt.datetime = dt.datetime(2025, 1, 1),
    end: dt.datetime = dt.datetime(2026, 1, 1),
    rate: float = DIRTY_RATE,
    partitions: int | None = None,
) -> DataFrame:
    """A synthetic activity table of any size, generated in parallel.

    Users are uniform on 1..``users``, each row gets a fresh session id,
    platform and activity type are uniform over their choices (null is one of
    them), and times are uniform in [start, end). Dirty values are then set at
    ``rate`` each: invalid session, ``Unknown`` platform, null time and unknown
    activity, as :func:`inject_dirty_values` does for existing data.
    """
    if rows < 0 or users < 1:
        raise ValueError("rows must be >= 0 and users >= 1")
    ids = spark.range(0, rows, numPartitions=partitions)
    rid = F.col("id")
    span_us = int((end - start).total_seconds() * 1_000_000)

    def draw(tag: str) -> Column:
        return uniform_draw(seed, tag, rid)

    offset = F.floor(draw("time") * span_us).cast("bigint")
    clean_rows = ids.select(
        (F.floor(draw("user") * users).cast("bigint") + 1).alias(S.USER),
        _uuid_text(seed, rid).alias(S.SESSION),
        _pick(PLATFORM_CHOICES, draw("platform")).alias(S.PLATFORM),
        F.timestamp_add("MICROSECOND", offset, F.to_timestamp_ntz(F.lit(start.isoformat(sep=" ")))).alias(S.TIME),
        _pick(ACTIVITY_CHOICES, draw("activity")).alias(S.TYPE),
        rid,
    )

    def dirty(tag: str) -> Column:
        return draw(f"dirty-{tag}") < F.lit(rate)

    return clean_rows.select(
        S.USER,
        F.when(dirty("session"), F.lit(S.INVALID_SESSION)).otherwise(F.col(S.SESSION)).alias(S.SESSION),
        F.when(dirty("platform"), F.lit(S.UNKNOWN_PLATFORM)).otherwise(F.col(S.PLATFORM)).alias(S.PLATFORM),
        F.when(dirty("time"), F.lit(None).cast("timestamp_ntz")).otherwise(F.col(S.TIME)).alias(S.TIME),
        F.when(dirty("activity"), F.lit(S.UNKNOWN_ACTIVITY)).otherwise(F.col(S.TYPE)).alias(S.TYPE),
    )
