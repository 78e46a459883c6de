"""Single cleaning and typing steps run over the whole activity table.

Each exposes one operator on its own, so it can be checked and timed apart
from the jobs that chain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionrank.operators import cleaning
from sessionrank.plans.activity import activity
from sessionrank.sources import csv_files

DROP_UNUSED_COLUMNS_SQL = "SELECT user_id, session_id, platform FROM activity_log"


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the three key columns; the scan reads nothing else."""
    return cleaning.drop_unused_columns(activity(spark, tables_dir))


FILTER_NULL_KEYS_SQL = """
SELECT * FROM activity_log WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND platform IS NOT NULL
"""


def filter_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose three keys are all present."""
    return cleaning.drop_null_keys(activity(spark, tables_dir))


FILTER_INVALID_SESSION_SQL = "SELECT * FROM activity_log WHERE session_id <> 'invalid_session'"


def filter_invalid_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose session is present and not exactly ``invalid_session``."""
    return cleaning.drop_invalid_sessions(activity(spark, tables_dir))


FILTER_UNKNOWN_PLATFORM_SQL = "SELECT * FROM activity_log WHERE platform <> 'Unknown'"


def filter_unknown_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose platform is present and not exactly ``Unknown``."""
    return cleaning.drop_unknown_platforms(activity(spark, tables_dir))


CAST_KEYS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS user_id, session_id, platform, activity_time, activity_type
FROM activity_log WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND platform IS NOT NULL
"""


def cast_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with all keys present, keys cast to text (after the null filter, so no null becomes text)."""
    return csv_files.cast_keys_to_text(cleaning.drop_null_keys(activity(spark, tables_dir)))


VALIDATE_SCHEMA_SQL = "SELECT user_id, session_id, platform, activity_time, activity_type FROM activity_log"


def validate_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity table checked for the five required columns, in standard order."""
    source = activity(spark, tables_dir)
    return csv_files.require_columns(source.select(*reversed(source.columns)))
