"""Jobs over the activity table (``activity_log``).

Each job takes a session and the folder holding the tables, reads only the
columns it needs, and returns a DataFrame. Jobs that must store a result write
it under the session's shared folder (or a caller-chosen path) and return the
rows read back from what they wrote.

The ``*_SQL`` constants state what a job returns in plain SQL over a view
named ``activity_log``; tests run them in DuckDB against the job's output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrank import schema as S
from sessionrank.operators import cleaning, dedupe, quality, ranking, sessions, synthetic
from sessionrank.operators.joins import broadcast_if_small
from sessionrank.session import run_dir, table_path
from sessionrank.sinks import writers
from sessionrank.sources.tables import read_activity

ACTIVITY_TABLE = "activity_log"

LEADERBOARD_SCHEMA = S.LEADERBOARD_SCHEMA


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_activity(spark, table_path(tables_dir, ACTIVITY_TABLE))


def leaderboard(df: DataFrame, n: int = 3, platforms: Sequence[str] | None = None) -> DataFrame:
    """Clean rows -> distinct sessions per (platform, user) -> top ``n`` per platform.

    ``platforms`` (matched exactly) keeps only those platforms; the filter
    reaches the scan.
    """
    keys = cleaning.select_platforms(cleaning.drop_unused_columns(df), platforms)
    counts = sessions.session_counts(cleaning.clean(keys))
    return ranking.top_n_per_group(counts, n)


CLEAN_ROWS_SQL = """
SELECT * FROM activity_log
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND platform IS NOT NULL
  AND session_id <> 'invalid_session' AND platform <> 'Unknown'
"""

SESSIONS_PER_PLATFORM_USER_SQL = f"""
SELECT platform, user_id, COUNT(DISTINCT session_id) AS session_count
FROM ({CLEAN_ROWS_SQL})
GROUP BY platform, user_id
"""


def _top_n_sql(n: int) -> str:
    return f"""
SELECT platform, user_id, session_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY platform ORDER BY session_count DESC, user_id) AS pos
  FROM ({SESSIONS_PER_PLATFORM_USER_SQL})
) WHERE pos <= {n}
"""


TOP_USERS_PER_PLATFORM_SQL = _top_n_sql(3)
TOP_50_USERS_PER_PLATFORM_SQL = _top_n_sql(50)


def top_users_per_platform(
    spark: SparkSession,
    tables_dir: str,
    n: int = 3,
    output: str | None = None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """On each platform, the ``n`` users with the most distinct sessions.

    Rows with a null key, the ``invalid_session`` session or the ``Unknown``
    platform are dropped first (exact matches). Ties go to the smaller user id.
    The result is written as one CSV file ordered by platform descending, then
    rank, and read back from that file.
    """
    top = leaderboard(activity(spark, tables_dir), n, platforms)
    path = output or run_dir(spark, "top_users_per_platform")
    writers.write_result_csv(top, path, ranking.result_order(top))
    return writers.read_csv(spark, path, LEADERBOARD_SCHEMA)


def clean_activity(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All activity rows with keys present and no sentinel, written as a Parquet table."""
    rows = cleaning.clean(activity(spark, tables_dir))
    path = output or run_dir(spark, "clean_activity")
    writers.write_table(rows, path)
    return spark.read.schema(S.ACTIVITY_SCHEMA).parquet(path)


def sessions_per_platform_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct sessions of every user on every platform, over clean rows, with no cut."""
    keys = cleaning.drop_unused_columns(activity(spark, tables_dir))
    return sessions.session_counts(cleaning.clean(keys))


TOP_USERS_WITH_TIES_SQL = f"""
SELECT platform, user_id, session_count, rnk AS rank FROM (
  SELECT *, RANK() OVER (PARTITION BY platform ORDER BY session_count DESC) AS rnk
  FROM ({SESSIONS_PER_PLATFORM_USER_SQL})
) WHERE rnk <= 3
"""


def top_users_with_ties(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per platform, every user with fewer than ``n`` users strictly ahead, with that rank."""
    counts = sessions_per_platform_user(spark, tables_dir)
    return ranking.top_n_with_ties(counts, n)


MONTHLY_TOP_USERS_SQL = f"""
WITH counts AS (
  SELECT CAST(date_trunc('month', activity_time) AS DATE) AS month, platform, user_id, COUNT(DISTINCT session_id) AS session_count
  FROM ({CLEAN_ROWS_SQL}) WHERE activity_time IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY month, platform ORDER BY session_count DESC, user_id) AS rank FROM counts
)
SELECT now.*, before.rank AS previous_rank
FROM ranked now LEFT JOIN ranked before
  ON before.platform = now.platform AND before.user_id = now.user_id AND before.month = now.month - INTERVAL 1 MONTH
WHERE now.rank <= 3
"""


def monthly_top_users(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per month and platform the top ``n`` users, each with their rank of the month before."""
    rows = cleaning.clean(activity(spark, tables_dir)).where(F.col(S.TIME).isNotNull())
    place = ["month", S.PLATFORM]
    counts = sessions.session_counts(rows.withColumn("month", F.trunc(S.TIME, "month")), [*place, S.USER])
    top = ranking.top_n_per_group(counts, n, group=place, keep_rank=True).withColumn("rank", F.col("rank").cast("bigint"))
    following = counts.withColumn("month", F.add_months("month", 1))
    earlier = ranking.ranks_of(following, top.select(*place, S.USER), place, rank="previous_rank")
    return top.join(earlier, [*place, S.USER], "left").select(*place, S.USER, S.SESSION_COUNT, "rank", "previous_rank")


ACTION_COLUMNS = {"logins": "login", "logouts": "logout", "views": "view", "clicks": "click", "purchases": "purchase"}

TOP_USER_PROFILES_SQL = f"""
SELECT platform, user_id, session_count, COUNT(*) AS actions,
       {", ".join(f"COUNT(*) FILTER (activity_type = '{kind}') AS {name}" for name, kind in ACTION_COLUMNS.items())},
       COUNT(*) FILTER (activity_type IS NULL OR activity_type NOT IN ({", ".join(f"'{k}'" for k in ACTION_COLUMNS.values())})) AS other_actions,
       COUNT(DISTINCT CAST(activity_time AS DATE)) AS active_days, MIN(activity_time) AS first_time, MAX(activity_time) AS last_time
FROM ({CLEAN_ROWS_SQL}) JOIN ({TOP_50_USERS_PER_PLATFORM_SQL}) USING (platform, user_id)
GROUP BY platform, user_id, session_count
"""


def top_user_profiles(spark: SparkSession, tables_dir: str, n: int = 50, output: str | None = None) -> DataFrame:
    """The leaderboard explained: what each platform's top ``n`` users did, and when.

    All clean rows of a user on the platform count, repeated ones each time. Actions of
    no known type are ``other_actions``; days and times ignore rows without a time.
    The few winners are found from the keys alone and stored; a second scan then keeps
    only their rows before anything is shuffled.
    """
    table = activity(spark, tables_dir)
    path = output or run_dir(spark, "top_user_profiles")
    writers.write_table(leaderboard(table, n), path)
    winners = spark.read.schema(LEADERBOARD_SCHEMA).parquet(path)
    rows = cleaning.clean(table).join(broadcast_if_small(winners), [S.PLATFORM, S.USER])
    known = {name: F.count_if(F.col(S.TYPE) == kind).alias(name) for name, kind in ACTION_COLUMNS.items()}
    other = F.count_if(~F.coalesce(F.col(S.TYPE).isin(*ACTION_COLUMNS.values()), F.lit(False)))
    return rows.groupBy(S.PLATFORM, S.USER, S.SESSION_COUNT).agg(
        F.count(F.lit(1)).alias("actions"),
        *known.values(),
        other.alias("other_actions"),
        F.count_distinct(F.to_date(S.TIME)).alias("active_days"),
        F.min(S.TIME).alias("first_time"),
        F.max(S.TIME).alias("last_time"),
    )


LEADERBOARD_ORDERED_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY platform DESC, session_count DESC, user_id) AS BIGINT) AS position,
       platform, user_id, session_count
FROM ({TOP_USERS_PER_PLATFORM_SQL})
"""


def leaderboard_ordered(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The per-platform top ``n`` as one list numbered by platform descending, then rank."""
    top = leaderboard(activity(spark, tables_dir), n)
    return ranking.with_position(top, ranking.result_order(top))


def top_users_to_parquet(
    spark: SparkSession,
    tables_dir: str,
    n: int = 50,
    output: str | None = None,
    fmt: str = "parquet",
    overwrite: bool = False,
) -> DataFrame:
    """Write the per-platform top ``n`` to a chosen path as Parquet or CSV and read it back.

    An existing path is refused unless ``overwrite`` is set.
    """
    top = leaderboard(activity(spark, tables_dir), n)
    path = output or run_dir(spark, "top_users_to_parquet")
    writers.write_result(top, path, fmt, ranking.result_order(top), overwrite)
    return writers.read_result(spark, path, LEADERBOARD_SCHEMA, fmt)


def export_activity_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the whole activity table as a CSV data set and read it back.

    Nulls become empty fields, times keep six fractional digits, and quotes,
    commas, tabs, outer spaces and non-ASCII text survive unchanged.
    """
    path = output or run_dir(spark, "export_activity_csv")
    writers.write_csv(activity(spark, tables_dir), path)
    return writers.read_csv(spark, path, S.ACTIVITY_SCHEMA)


DEDUPE_SESSIONS_SQL = """
SELECT user_id, session_id, platform, activity_time, activity_type FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY user_id, session_id, platform
    ORDER BY activity_time ASC NULLS LAST, activity_type ASC NULLS LAST) AS pos
  FROM activity_log
) WHERE pos = 1
"""


def dedupe_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (user, session, platform): the earliest by time, then by activity type."""
    return dedupe.dedupe_sessions(activity(spark, tables_dir))


_NORMALIZED_PLATFORM_SQL = """
CASE translate(regexp_replace(platform, '^[ \t]+|[ \t]+$', '', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android'
  WHEN 'web' THEN 'Web' WHEN 'unknown' THEN 'Unknown'
  ELSE regexp_replace(platform, '^[ \t]+|[ \t]+$', '', 'g') END
"""

NORMALIZE_PLATFORM_SQL = f"""
SELECT user_id, session_id, {_NORMALIZED_PLATFORM_SQL} AS platform, activity_time, activity_type
FROM activity_log
"""


def normalize_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity row with its platform spelling unified (case, outer spaces and tabs)."""
    return cleaning.normalize_platform(activity(spark, tables_dir))


PLATFORM_VARIANTS_SQL = f"""
SELECT platform, COUNT(*) AS row_count, {_NORMALIZED_PLATFORM_SQL} AS normalized,
       ({_NORMALIZED_PLATFORM_SQL}) <> platform AS changed
FROM activity_log GROUP BY platform
"""


def platform_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw platform spelling with its row count, normalized value and whether it changed."""
    return quality.platform_variants(activity(spark, tables_dir).select(S.PLATFORM))


TOP_USERS_NORMALIZED_SQL = f"""
WITH normalized AS ({NORMALIZE_PLATFORM_SQL}),
counts AS (
  SELECT platform, user_id, COUNT(DISTINCT session_id) AS session_count FROM normalized
  WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND platform IS NOT NULL
    AND session_id <> 'invalid_session' AND platform <> 'Unknown'
  GROUP BY platform, user_id)
SELECT platform, user_id, session_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY platform ORDER BY session_count DESC, user_id) AS pos FROM counts
) WHERE pos <= 3
"""


def top_users_normalized(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` users per platform after unifying platform spellings, then cleaning."""
    keys = cleaning.drop_unused_columns(activity(spark, tables_dir))
    return leaderboard(cleaning.normalize_platform(keys), n)


SHARED_SESSION_IDS_SQL = f"""
SELECT session_id, COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT platform) AS platforms,
       COUNT(*) AS row_count
FROM ({CLEAN_ROWS_SQL})
GROUP BY session_id
HAVING COUNT(DISTINCT user_id) >= 2 OR COUNT(DISTINCT platform) >= 2
"""


def shared_session_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session ids that clean rows show under two or more users or platforms."""
    keys = cleaning.drop_unused_columns(activity(spark, tables_dir))
    return sessions.shared_session_ids(cleaning.clean(keys))


CLEANING_REPORT_SQL = """
SELECT * FROM (VALUES
  ('total', (SELECT COUNT(*) FROM activity_log)),
  ('null_user', (SELECT COUNT(*) FROM activity_log WHERE user_id IS NULL)),
  ('null_session', (SELECT COUNT(*) FROM activity_log WHERE session_id IS NULL)),
  ('null_platform', (SELECT COUNT(*) FROM activity_log WHERE platform IS NULL)),
  ('invalid_session', (SELECT COUNT(*) FROM activity_log WHERE session_id = 'invalid_session')),
  ('unknown_platform', (SELECT COUNT(*) FROM activity_log WHERE platform = 'Unknown')),
  ('null_time', (SELECT COUNT(*) FROM activity_log WHERE activity_time IS NULL)),
  ('unknown_activity', (SELECT COUNT(*) FROM activity_log WHERE activity_type = 'unknown_activity')),
  ('null_activity', (SELECT COUNT(*) FROM activity_log WHERE activity_type IS NULL)),
  ('clean', (SELECT COUNT(*) FROM activity_log
             WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND platform IS NOT NULL
               AND session_id <> 'invalid_session' AND platform <> 'Unknown'))
) AS t(rule, row_count)
"""


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows meet each data-quality rule, in one pass over the table."""
    return quality.cleaning_report(activity(spark, tables_dir))


def inject_dirty_values(spark: SparkSession, tables_dir: str, seed: int = 42, rate: float = synthetic.DIRTY_RATE) -> DataFrame:
    """Stand-in dirty data: clean activity rows with sentinels set at ``rate`` per column.

    Each row's draws hash its content and, for equal rows, the number of the
    repeat. Repeated rows are dirtied independently, and the result does not
    depend on how the table is stored or read.
    """
    rows = cleaning.clean(activity(spark, tables_dir))
    repeats = Window.partitionBy(*rows.columns).orderBy(F.lit(0))
    rows = rows.withColumn("_repeat", F.row_number().over(repeats))
    return synthetic.inject_dirty_values(rows, seed, rate, row_identity=("_repeat",))


def approx_sessions_per_platform_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per (platform, user) over clean rows, in bounded memory."""
    keys = cleaning.drop_unused_columns(activity(spark, tables_dir))
    return sessions.approx_session_counts(cleaning.clean(keys))


def approx_top_users_per_platform(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` users per platform ranked by estimated distinct sessions (one shuffle fewer)."""
    counts = approx_sessions_per_platform_user(spark, tables_dir)
    return ranking.top_n_per_group(counts, n, score=S.APPROX_SESSION_COUNT)
