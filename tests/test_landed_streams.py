"""Landed files in any order, and delivery batches in several files."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import types as T
from sessionrank.functions import columns as C
from sessionrank.operators import cleaning
from sessionrank.plans import landing as PL

T0 = dt.datetime(2025, 6, 1)
HEADER = "user_id,session_id,platform,activity_time,activity_type"


def _land(spark, folder, name, rows, schema, order):
    """Write one file and give it a modification time, by which the stream takes files."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={name}")
    for file in os.listdir(f"{folder}/part={name}"):
        os.utime(f"{folder}/part={name}/{file}", (time.time() - 1000 + order,) * 2)


def test_every_invalid_file_is_reported(spark, tmp_path):
    files = spark.range(1500).selectExpr("concat('f', id) AS file_name", "1L AS line_no", "'user_id,platform' AS line")
    report = PL.L.header_report(files)
    with pytest.raises(PL.MalformedInputError, match="1500 files, which lack activity_time, activity_type, session_id"):
        PL.require_valid_headers(report, str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1500


@pytest.mark.parametrize("end", ["\n", "\r", " "])
def test_line_breaks_at_the_end_are_part_of_the_text(spark, end):
    # Keys and times made up for this test.
    row = [("2025-01-01T00:00:00.5" + end, "42" + end, "iOS " + end, "s")]
    df = spark.createDataFrame(row, "time string, user_id string, platform string, session_id string")
    found = df.select(C.parse_timestamp_text("time"), C.user_id_as_long("user_id"), C.normalized_platform("platform")).first()
    assert tuple(found) == (None, None, "iOS " + end)
    assert cleaning.strict_keys(df).count() == 0
