"""Deduplication of activity rows and feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrank import schema as S


def dedupe_sessions(
    df: DataFrame,
    keys: Sequence[str] = S.KEYS,
    time: str = S.TIME,
    kind: str = S.TYPE,
) -> DataFrame:
    """One row per (user, session, platform): the earliest by time, then by type.

    Null keys group together, and nulls sort last in both tie-breaks; any
    further columns break remaining ties. The choice is an aggregate (``min``
    over a sort-key struct), so repeated rows and a hot session collapse
    map-side before the shuffle instead of sending a whole group to one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in (time, kind)]
    pick = F.min(
        F.struct(
            F.col(time).isNull().alias("_no_time"),
            F.col(time).alias(time),
            F.col(kind).isNull().alias("_no_kind"),
            F.col(kind).alias(kind),
            *[F.col(c) for c in rest],
        )
    ).alias("_first")
    picked = df.groupBy(*keys).agg(pick)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def dedupe_records(df: DataFrame, key: str = S.SEQ_NO, first_by: str = S.BATCH_ID) -> DataFrame:
    """One record per ``key``: its delivery with the smallest ``first_by``."""
    cols = df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(first_by)).alias("_first")
    return df.groupBy(key).agg(best).select(*[F.col(f"_first.{c}").alias(c) for c in cols])
