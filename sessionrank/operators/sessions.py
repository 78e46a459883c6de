"""Distinct-session counts per group, exact and estimated.

Exact counts use Spark's distinct aggregation: rows are first reduced to
distinct (group, session) pairs, shuffled by the full pair, then counted
with partial counts before the shuffle by group. A user holding a large share
of all rows is therefore spread over many tasks by session id, and only one
partial count per task reaches the final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrank import schema as S

# Relative standard deviation of the HyperLogLog++ estimates. 0.02 keeps 95%
# of estimates within about 4% while each group's sketch stays a few KiB.
DEFAULT_RSD = 0.02


def session_counts(
    df: DataFrame,
    group: Sequence[str] = (S.PLATFORM, S.USER),
    session: str = S.SESSION,
    out: str = S.SESSION_COUNT,
) -> DataFrame:
    """One row per group with the exact number of distinct non-null sessions."""
    return df.groupBy(*group).agg(F.count_distinct(session).alias(out))


def approx_session_counts(
    df: DataFrame,
    group: Sequence[str] = (S.PLATFORM, S.USER),
    session: str = S.SESSION,
    out: str = S.APPROX_SESSION_COUNT,
    rsd: float = DEFAULT_RSD,
) -> DataFrame:
    """One row per group with a HyperLogLog++ estimate of its distinct sessions.

    One shuffle by group with fixed-size sketches merged map-side: memory per
    group is bounded whatever the number of sessions. Repeated rows never
    change an estimate, and equal input gives equal estimates.
    """
    return df.groupBy(*group).agg(
        F.greatest(F.approx_count_distinct(session, rsd), F.lit(1)).cast("bigint").alias(out)
    )


def shared_session_ids(
    df: DataFrame,
    session: str = S.SESSION,
    user: str = S.USER,
    platform: str = S.PLATFORM,
) -> DataFrame:
    """Session ids seen under more than one user or more than one platform.

    Rows are first reduced to distinct (session, user, platform) with a row
    count, which absorbs repeated rows map-side; the distinct counts per
    session then run on that smaller table.
    """
    triples = df.groupBy(session, user, platform).agg(F.count(F.lit(1)).alias("rows"))
    per_session = triples.groupBy(session).agg(
        F.count_distinct(user).alias("users"),
        F.count_distinct(platform).alias("platforms"),
        F.sum("rows").cast("bigint").alias("row_count"),
    )
    return per_session.where((F.col("users") >= 2) | (F.col("platforms") >= 2))
