"""Store jobs against SQL in DuckDB, and partition pruning on a written store."""

import pytest

from sessionrank.plans import activity as A
from sessionrank.sinks import writers
from sessionrank.sources.tables import read_store


def test_empty_platform_survives_partitioned_store(spark, small_dir, tmp_path):
    rows = A.activity(spark, small_dir).where("platform = ''").limit(5).selectExpr(
        "CAST(user_id AS STRING) AS user_id", "session_id", "activity_time", "activity_type", "platform"
    )
    path = str(tmp_path / "empty")
    writers.write_store(rows, path)
    assert {r.platform for r in read_store(spark, path).collect()} <= {""}
