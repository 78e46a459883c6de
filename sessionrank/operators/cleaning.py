"""Row filters that clean activity data.

Each is a ``DataFrame -> DataFrame`` transform for ``DataFrame.transform``.
All are narrow: they add no shuffle and Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrank import schema as S
from sessionrank.functions.columns import is_clean, normalized_platform


def drop_unused_columns(df: DataFrame, keep: Sequence[str] = S.KEYS) -> DataFrame:
    """Keep only the key columns; the scan then reads nothing else."""
    return df.select(*keep)


def drop_null_keys(df: DataFrame, keys: Sequence[str] = S.KEYS) -> DataFrame:
    """Drop rows where any key column is null."""
    return df.dropna(subset=list(keys))


def drop_invalid_sessions(df: DataFrame, session: str = S.SESSION) -> DataFrame:
    """Drop rows whose session id is exactly the invalid-session sentinel."""
    return df.where(F.col(session) != F.lit(S.INVALID_SESSION))


def drop_unknown_platforms(df: DataFrame, platform: str = S.PLATFORM) -> DataFrame:
    """Drop rows whose platform is exactly ``Unknown`` (a deny-list, case-sensitive)."""
    return df.where(F.col(platform) != F.lit(S.UNKNOWN_PLATFORM))


def clean(
    df: DataFrame,
    user: str = S.USER,
    session: str = S.SESSION,
    platform: str = S.PLATFORM,
) -> DataFrame:
    """Keep rows with all keys present and no session or platform sentinel.

    Time and activity type are never looked at; all columns are kept.
    """
    return df.where(is_clean(user, session, platform))


def normalize_platform(df: DataFrame, platform: str = S.PLATFORM) -> DataFrame:
    """Replace platform spellings by their canonical form (see :func:`normalized_platform`)."""
    return df.withColumn(platform, normalized_platform(platform))


# User ids made only of ASCII letters, digits, '_' and '-'.
STRICT_USER_ID = r"^[A-Za-z0-9_-]+\z"
# Text holding at least one character that is not Unicode white space.
HAS_VISIBLE_CHARACTER = r"(?U)\S"


def strict_keys(
    df: DataFrame,
    user: str = S.USER,
    session: str = S.SESSION,
    platform: str = S.PLATFORM,
) -> DataFrame:
    """Strict key validation for text keys.

    Keeps a row only if the user id is non-empty with only ASCII letters,
    digits, '_' and '-'; the session id has a visible character and holds no
    form of the invalid-session sentinel in any letter case; and the platform
    is present and not exactly ``Unknown``.
    """
    u, s, p = F.col(user), F.col(session), F.col(platform)
    keep = (
        u.rlike(STRICT_USER_ID)
        & s.rlike(HAS_VISIBLE_CHARACTER)
        & ~F.lower(s).contains(S.INVALID_SESSION)
        & p.isNotNull()
        & (p != F.lit(S.UNKNOWN_PLATFORM))
    )
    return df.where(F.coalesce(keep, F.lit(False)))


def select_platforms(df: DataFrame, platforms: Sequence[str] | None, platform: str = S.PLATFORM) -> DataFrame:
    """Keep rows on the listed platforms, matched exactly; none or empty keeps all.

    On a platform-partitioned store this becomes a partition filter, so only
    the chosen folders are read.
    """
    if not platforms:
        return df
    return df.where(F.col(platform).isin(list(platforms)))
