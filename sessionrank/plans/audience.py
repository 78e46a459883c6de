"""Jobs on how a platform's audience comes, stays and buys, over the activity table.

All start from clean rows with a time. The ``*_SQL`` constants state what a job
returns in plain SQL over a view named ``activity_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrank import schema as S
from sessionrank.operators import cleaning
from sessionrank.plans.activity import CLEAN_ROWS_SQL, activity

# Devices whose clock was reset report this day.
RESET_CLOCK_DATE = "1970-01-01"

SESSION_KEYS = (S.PLATFORM, S.USER, S.SESSION)


def timed_rows(spark: SparkSession, tables_dir: str, reset_clocks: bool = False) -> DataFrame:
    """Clean activity with a time, by default without rows of reset clocks."""
    rows = cleaning.clean(activity(spark, tables_dir)).where(F.col(S.TIME).isNotNull())
    return rows if reset_clocks else rows.where(F.to_date(S.TIME) != F.lit(RESET_CLOCK_DATE).cast("date"))


_TIMED_ROWS_SQL = f"SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE CAST(activity_time AS DATE) <> DATE '{RESET_CLOCK_DATE}'"

USER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT platform, user_id, CAST(date_trunc('month', activity_time) AS DATE) AS month FROM ({_TIMED_ROWS_SQL})
), since AS (
  SELECT *, MIN(month) OVER (PARTITION BY platform, user_id) AS cohort_month FROM active
), counted AS (
  SELECT platform, cohort_month, date_diff('month', cohort_month, month) AS months_since, COUNT(*) AS active_users FROM since GROUP BY ALL
)
SELECT platform, cohort_month, months_since,
       MAX(active_users) FILTER (months_since = 0) OVER (PARTITION BY platform, cohort_month) AS cohort_users, active_users
FROM counted
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new users on a platform are active in the months after.

    Activity is first reduced to one row for each user and month, so no user holds
    more rows than there are months.
    """
    rows = timed_rows(spark, tables_dir).select(S.PLATFORM, S.USER, F.trunc(S.TIME, "month").alias("month")).distinct()
    user = Window.partitionBy(S.PLATFORM, S.USER)
    since = rows.withColumn("cohort_month", F.min("month").over(user))
    number = lambda c: F.year(c) * 12 + F.month(c)
    months_since = (number("month") - number("cohort_month")).cast("bigint").alias("months_since")
    counted = since.groupBy(S.PLATFORM, "cohort_month", months_since).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = Window.partitionBy(S.PLATFORM, "cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(cohort)
    return counted.select(S.PLATFORM, "cohort_month", "months_since", size.alias("cohort_users"), "active_users")


ROLLING_ACTIVE_USERS_SQL = f"""
WITH days AS (
  SELECT DISTINCT platform, user_id, CAST(activity_time AS DATE) AS day FROM ({CLEAN_ROWS_SQL}) WHERE activity_time IS NOT NULL
)
SELECT d.platform, d.day AS activity_date, COUNT(DISTINCT u.user_id) FILTER (u.day = d.day) AS daily_users,
       COUNT(DISTINCT u.user_id) FILTER (u.day > d.day - 7) AS weekly_users, COUNT(DISTINCT u.user_id) AS monthly_users
FROM (SELECT DISTINCT platform, day FROM days) d JOIN days u ON u.platform = d.platform AND u.day BETWEEN d.day - 29 AND d.day
GROUP BY d.platform, d.day
"""


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of each platform and day, and of the 7 and 30 days ending with it.

    A user counts from an active day until the window has passed or the next active day
    takes over. So each active day adds one user and takes one off later, and running
    sums over days give exact distinct counts without a copy of the rows for each day.
    """
    day = F.to_date(S.TIME).alias("activity_date")
    days = timed_rows(spark, tables_dir, reset_clocks=True).select(S.PLATFORM, S.USER, day).distinct()
    later = F.lead("activity_date").over(Window.partitionBy(S.PLATFORM, S.USER).orderBy("activity_date"))
    days = days.withColumn("later", later)
    until = lambda length: F.least(F.date_add("activity_date", length), "later")
    change = lambda date, *counts: F.struct(date.alias("activity_date"), *[F.lit(c).alias(n) for c, n in zip(counts, ("daily", "weekly", "monthly"), strict=True)])
    changes = F.array(change(F.col("activity_date"), 1, 1, 1), change(until(7), 0, -1, 0), change(until(30), 0, 0, -1))
    by_day = days.select(S.PLATFORM, F.inline(changes)).groupBy(S.PLATFORM, "activity_date")
    sums = by_day.agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    so_far = Window.partitionBy(S.PLATFORM).orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.sum(c).over(so_far).alias(f"{c}_users") for c in ("weekly", "monthly")]
    return sums.select(S.PLATFORM, "activity_date", F.col("daily").alias("daily_users"), *running).where(F.col("daily_users") > 0)


PURCHASE_FUNNEL_SQL = f"""
WITH timed AS ({_TIMED_ROWS_SQL}),
sessions AS (
  SELECT platform, user_id, session_id, MIN(activity_time) AS began, MIN(activity_time) FILTER (activity_type = 'view') AS viewed
  FROM timed GROUP BY ALL
), clicks AS (
  SELECT s.*, (SELECT MIN(activity_time) FROM timed t WHERE t.platform = s.platform AND t.user_id = s.user_id AND t.session_id = s.session_id
               AND t.activity_type = 'click' AND t.activity_time >= s.viewed) AS clicked FROM sessions s
), purchases AS (
  SELECT c.*, (SELECT MIN(activity_time) FROM timed t WHERE t.platform = c.platform AND t.user_id = c.user_id AND t.session_id = c.session_id
               AND t.activity_type = 'purchase' AND t.activity_time >= c.clicked) AS purchased FROM clicks c
)
SELECT platform, CAST(date_trunc('month', began) AS DATE) AS month, COUNT(*) AS sessions,
       COUNT(viewed) AS viewed, COUNT(clicked) AS clicked, COUNT(purchased) AS purchased
FROM purchases GROUP BY ALL
"""


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each platform and month that got to a view, a later click and a later purchase.

    One pass keeps the first and last time of each step of a session. They settle all
    sessions but those that click both before and after their first view, whose first
    click in order is looked up among their own clicks.
    """
    rows = timed_rows(spark, tables_dir)
    at = lambda kind: F.when(F.col(S.TYPE) == kind, F.col(S.TIME))
    sessions = rows.groupBy(*SESSION_KEYS).agg(
        F.min(S.TIME).alias("began"),
        F.min(at("view")).alias("view"),
        F.min(at("click")).alias("first_click"),
        F.max(at("click")).alias("last_click"),
        F.max(at("purchase")).alias("last_purchase"),
    )
    mixed = sessions.where("first_click < view AND last_click >= view AND last_purchase >= view").select(*SESSION_KEYS, "view")
    clicks = rows.where(F.col(S.TYPE) == "click").select(*SESSION_KEYS, S.TIME).join(mixed, list(SESSION_KEYS))
    in_order = clicks.where(F.col(S.TIME) >= F.col("view")).groupBy(*SESSION_KEYS).agg(F.min(S.TIME).alias("click_in_order"))
    click = F.coalesce(F.col("click_in_order"), F.when(F.col("first_click") >= F.col("view"), F.col("first_click")))
    return (
        sessions.join(in_order, list(SESSION_KEYS), "left")
        .groupBy(S.PLATFORM, F.trunc("began", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("view").alias("viewed"),
            F.count_if(F.col("last_click") >= F.col("view")).alias("clicked"),
            F.count_if(F.col("last_purchase") >= click).alias("purchased"),
        )
    )
