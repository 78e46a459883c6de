"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and are pushed into scans where Catalyst can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionrank import schema as S

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clean(
    user: ColumnOrName = S.USER,
    session: ColumnOrName = S.SESSION,
    platform: ColumnOrName = S.PLATFORM,
) -> Column:
    """True for a row with all three keys present and no sentinel.

    Sentinels match exactly and case-sensitively, so ``INVALID_SESSION``,
    ``unknown`` or ``Linux`` are ordinary values here. Never null.
    """
    user, session, platform = _col(user), _col(session), _col(platform)
    return (
        user.isNotNull()
        & session.isNotNull()
        & platform.isNotNull()
        & (session != F.lit(S.INVALID_SESSION))
        & (platform != F.lit(S.UNKNOWN_PLATFORM))
    )


_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: ColumnOrName) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(_col(c), _ASCII_UPPER, _ASCII_LOWER)


def trim_spaces_tabs(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces and U+0009 tabs only."""
    return F.btrim(_col(c), F.lit(" \t"))


def normalized_platform(c: ColumnOrName = S.PLATFORM) -> Column:
    """Unify platform spellings.

    Outer spaces and tabs are removed; if the rest, with ASCII letters
    lower-cased, names a canonical platform it becomes that spelling, otherwise
    the trimmed text stays. Null stays null. Idempotent.
    """
    trimmed = trim_spaces_tabs(c)
    lowered = ascii_lower(trimmed)
    out = None
    for key, canonical in S.CANONICAL_PLATFORMS.items():
        cond = lowered == F.lit(key)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(trimmed)


# A user id readable as a 64-bit integer: ASCII digits with an optional sign,
# spaces around it ignored.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def user_id_as_long(c: ColumnOrName = S.USER) -> Column:
    """The id read as a 64-bit integer, or null if it is not one."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def user_order(c: ColumnOrName = S.USER, numeric_text: bool = False) -> list[Column]:
    """Ascending sort keys that break ties between users.

    Integer ids sort by value. Text ids sort by their integer reading first
    (unreadable ids last), then by code-point order, so text and integer ids
    of the same users rank alike.
    """
    c = _col(c)
    if not numeric_text:
        return [c.asc_nulls_last()]
    return [user_id_as_long(c).asc_nulls_last(), c.asc_nulls_last()]


# Timestamp text accepted by the converters: date, 'T' or a space, time with
# seconds below 60, and an optional fraction of one to six digits.
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-5][0-9])(?:\.([0-9]{1,6}))?\z"


def parse_timestamp_text(c: ColumnOrName) -> Column:
    """Parse timestamp text to TIMESTAMP_NTZ; null for null, empty or invalid text.

    Text must match :data:`TIMESTAMP_TEXT` and name a real calendar time
    (2025-02-30 and hour 24 are rejected). The wall-clock value is kept as is,
    with no time-zone shift.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def uniform_draw(seed: int, tag: str, *cols: ColumnOrName) -> Column:
    """A reproducible uniform number in [0, 1) from a seed, a tag and row values.

    It is a pure function of its inputs, so it does not depend on partitioning
    or task order. Different tags give independent draws for the same row.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
