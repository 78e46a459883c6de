"""Column names, sentinel values and table schemas of activity data.

Every operator takes column names as arguments that default to these, so the
same code serves the activity table, the partitioned store and the live feed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Activity columns, in the standard order files and tables use.
USER = "user_id"
SESSION = "session_id"
PLATFORM = "platform"
TIME = "activity_time"
TYPE = "activity_type"
ACTIVITY_COLUMNS = (USER, SESSION, PLATFORM, TIME, TYPE)
KEYS = (USER, SESSION, PLATFORM)

# Column order of the platform-partitioned store once read back: the
# partition column comes last.
STORE_COLUMNS = (USER, SESSION, TIME, TYPE, PLATFORM)

# Sentinels that application writers put in place of a real value.
INVALID_SESSION = "invalid_session"
UNKNOWN_PLATFORM = "Unknown"
UNKNOWN_ACTIVITY = "unknown_activity"

# Canonical platform spellings, keyed by their ASCII lower-case form.
CANONICAL_PLATFORMS = {
    "ios": "iOS",
    "android": "Android",
    "web": "Web",
    "unknown": "Unknown",
}

# Feed columns: delivery metadata first, then the activity record.
SEQ_NO = "seq_no"
BATCH_ID = "batch_id"
ARRIVAL_TIME = "arrival_time"
FEED_COLUMNS = (SEQ_NO, BATCH_ID, ARRIVAL_TIME, USER, SESSION, PLATFORM, TIME, TYPE)

# Landed CSV lines: one row per physical line of a landed file.
FILE_NAME = "file_name"
LINE_NO = "line_no"
LINE = "line"
RECEIVED_AT = "received_at"

SESSION_COUNT = "session_count"
APPROX_SESSION_COUNT = "approx_session_count"

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField(SESSION, T.StringType()),
        T.StructField(PLATFORM, T.StringType()),
        T.StructField(TIME, T.TimestampNTZType()),
        T.StructField(TYPE, T.StringType()),
    ]
)

# Keys read as text, as the converter stores them.
TEXT_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.StringType()),
        T.StructField(SESSION, T.StringType()),
        T.StructField(PLATFORM, T.StringType()),
        T.StructField(TIME, T.TimestampNTZType()),
        T.StructField(TYPE, T.StringType()),
    ]
)

STORE_SCHEMA = T.StructType([TEXT_ACTIVITY_SCHEMA[c] for c in STORE_COLUMNS])

FEED_SCHEMA = T.StructType(
    [
        T.StructField(SEQ_NO, T.LongType()),
        T.StructField(BATCH_ID, T.LongType()),
        T.StructField(ARRIVAL_TIME, T.TimestampNTZType()),
        *ACTIVITY_SCHEMA.fields,
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField(FILE_NAME, T.StringType()),
        T.StructField(LINE_NO, T.LongType()),
        T.StructField(LINE, T.StringType()),
        T.StructField(RECEIVED_AT, T.TimestampNTZType()),
    ]
)

# Leaderboards and running counts: one row per (platform, user) with its
# distinct-session count; user ids are integers or, for converted data, text.
LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField(PLATFORM, T.StringType()),
        T.StructField(USER, T.LongType()),
        T.StructField(SESSION_COUNT, T.LongType()),
    ]
)

TEXT_LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField(PLATFORM, T.StringType()),
        T.StructField(USER, T.StringType()),
        T.StructField(SESSION_COUNT, T.LongType()),
    ]
)
