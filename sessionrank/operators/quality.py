"""Data-quality profiles of activity tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionrank import schema as S
from sessionrank.functions.columns import normalized_platform


def cleaning_rules(
    user: str = S.USER,
    session: str = S.SESSION,
    platform: str = S.PLATFORM,
    time: str = S.TIME,
    kind: str = S.TYPE,
) -> list[tuple[str, Column]]:
    """The data-quality rules, in report order, as (name, condition) pairs.

    ``clean`` is a row that meets none of the five key rules.
    """
    u, s, p, t, k = (F.col(c) for c in (user, session, platform, time, kind))
    key_rules = [
        ("null_user", u.isNull()),
        ("null_session", s.isNull()),
        ("null_platform", p.isNull()),
        ("invalid_session", F.coalesce(s == F.lit(S.INVALID_SESSION), F.lit(False))),
        ("unknown_platform", F.coalesce(p == F.lit(S.UNKNOWN_PLATFORM), F.lit(False))),
    ]
    any_key_rule = key_rules[0][1]
    for _, cond in key_rules[1:]:
        any_key_rule = any_key_rule | cond
    return [
        ("total", F.lit(True)),
        *key_rules,
        ("null_time", t.isNull()),
        ("unknown_activity", F.coalesce(k == F.lit(S.UNKNOWN_ACTIVITY), F.lit(False))),
        ("null_activity", k.isNull()),
        ("clean", ~any_key_rule),
    ]


def cleaning_report(df: DataFrame) -> DataFrame:
    """Rows meeting each rule: one scan and one global aggregate, then one row per rule.

    Every task pre-aggregates its counts, so only one small row per task is
    shuffled.
    """
    rules = cleaning_rules()
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules])
    return counts.unpivot([], [name for name, _ in rules], "rule", "row_count")


def platform_variants(df: DataFrame, platform: str = S.PLATFORM) -> DataFrame:
    """Each raw platform spelling (null is one), its row count and its normalized value."""
    counts = df.groupBy(platform).agg(F.count(F.lit(1)).alias("row_count"))
    normalized = normalized_platform(platform)
    return counts.select(
        platform,
        "row_count",
        normalized.alias("normalized"),
        (normalized != F.col(platform)).alias("changed"),
    )
