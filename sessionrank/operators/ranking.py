"""Top-N selection per group and ordered leaderboards.

Per-group top N uses ``row_number``/``rank`` over a window filtered to
``<= n``. Spark plans that as a partial ``WindowGroupLimit`` before the
shuffle, so each map task sends at most N rows per group and the shuffle by
platform stays tiny even when one platform holds most users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionrank import schema as S
from sessionrank.functions.columns import user_id_as_long, user_order

RANK = "rank"

# Buckets per group for two-level top N (used when N is above Spark's partial
# window-limit threshold).
TOP_N_BUCKETS = 256


def _partial_limit_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def _bucketed(group: Sequence[str], user: str, buckets: int) -> list[Column]:
    return [*[F.col(g) for g in group], F.pmod(F.xxhash64(F.col(user)), F.lit(buckets)).alias("_bucket")]


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"N must be a positive integer, got {n!r}")


def _is_text(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "string"


def _comparable(df: DataFrame, user: str, column: str) -> Column:
    """``column`` as a value that compares like the user ids of ``df`` are ordered."""
    if not _is_text(df, user):
        return F.col(column)
    number = user_id_as_long(column)
    return F.struct(number.isNull(), number, F.col(column))


def leaderboard_order(df: DataFrame, score: str = S.SESSION_COUNT, user: str = S.USER) -> list[Column]:
    """Score descending, then the user tie-break (integer reading of text ids first)."""
    return [F.col(score).desc(), *user_order(user, numeric_text=_is_text(df, user))]


def top_n_per_group(
    df: DataFrame,
    n: int,
    group: Sequence[str] = (S.PLATFORM,),
    score: str = S.SESSION_COUNT,
    user: str = S.USER,
    keep_rank: bool = False,
    buckets: int = TOP_N_BUCKETS,
) -> DataFrame:
    """At most ``n`` rows per group: highest score first, ties by user.

    For ``n`` up to Spark's window-limit threshold, each task pre-limits its
    rows before the shuffle by group. Above it, the best ``n`` are first taken
    within (group, user-hash bucket) in parallel and then among those, so no
    task ever ranks a whole large group; the result is the same.
    """
    _check_n(n)
    order = leaderboard_order(df, score, user)
    if n > _partial_limit_threshold(df):
        inner = Window.partitionBy(*_bucketed(group, user, buckets)).orderBy(*order)
        df = df.withColumn(RANK, F.row_number().over(inner)).where(F.col(RANK) <= n).drop(RANK)
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(RANK, F.row_number().over(window)).where(F.col(RANK) <= n)
    return ranked if keep_rank else ranked.drop(RANK)


def top_n_with_ties(
    df: DataFrame,
    n: int,
    group: Sequence[str] = (S.PLATFORM,),
    score: str = S.SESSION_COUNT,
    user: str = S.USER,
    buckets: int = TOP_N_BUCKETS,
) -> DataFrame:
    """Every row whose score has fewer than ``n`` strictly higher scores in its group.

    ``rank`` is one plus that number, so tied rows share a rank and ranks skip.
    The ranks of the scores come from the best ``n`` rows of each group; the
    rows then find theirs by a join, so no task holds all rows tied at the cut.
    """
    best = top_n_per_group(df, n, group, score, user, buckets=buckets)
    higher = Window.partitionBy(*group).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("_rows").over(higher), F.lit(0)) + 1).cast("bigint")
    keys = [*group, score]
    ranks = (
        best.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*[F.col(k).alias(f"_{k}") for k in keys], rank.alias(RANK))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return df.join(ranks, same).select(*df.columns, RANK)


def ranks_of(
    df: DataFrame,
    chosen: DataFrame,
    group: Sequence[str] = (S.PLATFORM,),
    score: str = S.SESSION_COUNT,
    user: str = S.USER,
    rank: str = RANK,
    parts: int = TOP_N_BUCKETS,
) -> DataFrame:
    """The rank of a few ``chosen`` users among all users of their group, ties by user.

    A rank is one plus the users with a higher score, taken from a running sum over the
    number of users per score, plus those with the same score and a smaller id. The
    latter are counted in ``parts`` by a hash of the user, so neither a large group nor
    a very common score ends up in one task. Users who are not in ``df`` give no row.
    """
    keys = [*group, user]
    per_score = df.groupBy(*group, score).agg(F.count(F.lit(1)).alias("_users"))
    higher = Window.partitionBy(*group).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_score.select(*group, score, F.coalesce(F.sum("_users").over(higher), F.lit(0)).alias("_ahead"))
    found = chosen.select(*keys).join(df.select(*keys, score), keys).join(ahead, [*group, score])
    part = F.pmod(F.xxhash64(F.col(user)), F.lit(parts)).alias("_part")
    asked = found.select(*group, score, F.col(user).alias("_asked"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("_part"))
    tied = df.select(*group, score, user, part).join(asked, [*group, score, "_part"])
    tied = tied.where(_comparable(df, user, user) < _comparable(df, user, "_asked")).groupBy(*group, F.col("_asked").alias(user)).agg(F.count(F.lit(1)).alias("_tied"))
    position = (F.col("_ahead") + F.coalesce(F.col("_tied"), F.lit(0)) + 1).cast("bigint")
    return found.join(tied, keys, "left").select(*keys, position.alias(rank))


def top_n(df: DataFrame, n: int, score: str = S.SESSION_COUNT, user: str = S.USER) -> DataFrame:
    """The ``n`` best rows of the whole frame (planned as a distributed take-ordered)."""
    _check_n(n)
    return df.orderBy(*leaderboard_order(df, score, user)).limit(n)


def result_order(df: DataFrame, platform: str = S.PLATFORM, score: str = S.SESSION_COUNT, user: str = S.USER) -> list[Column]:
    """Order of written leaderboards: platform descending in code-point order, then rank."""
    return [F.col(platform).desc(), *leaderboard_order(df, score, user)]


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number rows 1, 2, 3 ... in the given order over the whole frame.

    Meant for small results such as leaderboards: it runs in one task.
    """
    window = Window.orderBy(*order)
    return df.select(F.row_number().over(window).cast("bigint").alias(out), *df.columns)
