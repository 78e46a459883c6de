"""Operator behaviour on small hand-built inputs, laws, estimates and plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from table_helpers import rows_of, tables_dir

from sessionrank import schema as S
from sessionrank.functions.columns import normalized_platform, parse_timestamp_text
from sessionrank.operators import cleaning, ranking, sessions, synthetic
from sessionrank.plans import activity as A
from sessionrank.sources import landing as L

# Activity rows made up for this test: repeated and shared sessions, sentinels, nulls and ties.
LEADERBOARD_CSV = """user_id,session_id,platform,activity_time,activity_type
1,a1,iOS,2025-01-01T10:00:00.000000,login
10,c1,iOS,2025-01-01T12:00:00.000000,view
10,c2,iOS,2025-01-02T12:00:00.000000,purchase
10,invalid_session,iOS,2025-01-03T12:00:00.000000,view
10,,iOS,2025-01-04T12:00:00.000000,view
1,a1,iOS,2025-01-01T10:05:00.000000,view
1,a2,iOS,,click
1,a3,iOS,2025-01-03T09:00:00.123456,
9,b1,iOS,2025-01-01T11:00:00.000000,unknown_activity
9,b2,iOS,2025-01-02T11:00:00.000000,view
1,a1,Web,2025-01-01T10:10:00.000000,view
2,a1,Web,2025-01-01T13:00:00.000000,login
2,d1,Web,2025-01-02T13:00:00.000000,logout
3,e1,Android,2025-01-01T14:00:00.000000,view
3,e2,Unknown,2025-01-02T14:00:00.000000,view
3,e3,,2025-01-03T14:00:00.000000,view
,f1,Android,2025-01-01T15:00:00.000000,view
"""

EXPECTED_TOP2 = [("Android", 3, 1), ("Web", 1, 1), ("Web", 2, 2), ("iOS", 1, 3), ("iOS", 9, 2)]


@pytest.fixture(scope="module")
def handmade_csv(tmp_path_factory):
    folder = tmp_path_factory.mktemp("handmade")
    (folder / "activity.csv").write_text(LEADERBOARD_CSV, encoding="utf-8")
    return str(folder)


def test_laws_duplicates_and_partitioning(spark, small_dir):
    rows = A.activity(spark, small_dir)
    base = rows_of(A.leaderboard(rows, 3))
    assert rows_of(A.leaderboard(rows.unionByName(rows), 3)) == base
    assert rows_of(A.leaderboard(rows.repartition(7), 3)) == base


def test_normalize_platform_values(spark):
    values = [" iOS", "ios", "WEB\t", "\tAndroid ", "unknown", "Linux", "Androïd", "iOS ", "", None]
    df = spark.createDataFrame([(v,) for v in values], "platform string")
    once = [r[0] for r in df.select(normalized_platform("platform")).collect()]
    assert once == ["iOS", "iOS", "Web", "Android", "Unknown", "Linux", "Androïd", "iOS ", "", None]
    twice = [r[0] for r in df.select(normalized_platform(normalized_platform("platform"))).collect()]
    assert twice == once


def test_strict_keys(spark):
    # Keys made up for this test, one per strict rule.
    rows = [
        ("42", "s1", "iOS"), ("u$4", "s2", "iOS"), ("user 9", "s3", "iOS"), ("٤٢", "s4", "iOS"),
        ("", "s5", "iOS"), ("ab_cd-9", "x_INVALID_session_2", "iOS"), ("7", "   ", "iOS"),
        ("7", " ", "iOS"), ("8", "s6", "Unknown"), ("9", "s7", "unknown"),
    ]
    df = spark.createDataFrame(rows, "user_id string, session_id string, platform string")
    kept = [tuple(r) for r in cleaning.strict_keys(df).collect()]
    assert kept == [("42", "s1", "iOS"), ("9", "s7", "unknown")]


def test_timestamp_text(spark):
    cases = {
        "2025-01-01T10:00:00": dt.datetime(2025, 1, 1, 10),
        "2025-01-01 10:00:00.5": dt.datetime(2025, 1, 1, 10, 0, 0, 500000),
        "2025-01-01T10:00:00.123456": dt.datetime(2025, 1, 1, 10, 0, 0, 123456),
        "2025-02-30T10:00:00.000000": None,
        "2025-01-01T24:00:00": None,
        "2025-01-01T23:59:60": None,
        "2025-01-01T10:00:00.1234567": None,
        "14/03/2025 10:00": None,
        "N/A": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_timestamp_text("t").alias("p")).collect()}
    assert got == cases


def test_data_quality_lines(spark):
    # A landed file made up for this test, one line per data-quality case.
    text = [
        "user_id,session_id,platform,activity_time,activity_type",
        '1,"",iOS,,view', "2,NA,iOS,,view", "003,s1, ios ,,view", "u$4,s2,Web,,view",
        "5,x_invalid_session_1,Web,,view", "6,s3,unknown,,view", "7,s4,Web,not-a-time,view",
        "8,s5,Web", "9,s6,Web,,view,extra",
    ]
    lines = spark.createDataFrame(
        [("f.csv", i + 1, t, dt.datetime(2025, 1, 1)) for i, t in enumerate(text)], S.LINES_SCHEMA
    )
    parsed = {r.line_no: r for r in L.parse_lines(lines).collect()}
    assert [parsed[i].reason for i in range(2, 11)] == [None] * 6 + ["bad_timestamp", "field_count", "field_count"]
    assert parsed[2].session_id is None and parsed[3].session_id == "NA" and parsed[4].user_id == "003"
    accepted = L.accepted(L.parse_lines(lines))
    default_clean = [r.user_id for r in cleaning.clean(accepted).collect()]
    assert sorted(default_clean) == ["003", "2", "5", "6", "u$4"]
    strict = cleaning.strict_keys(cleaning.normalize_platform(accepted))
    assert sorted((r.user_id, r.platform) for r in strict.collect()) == [("003", "iOS"), ("2", "iOS")]


def test_inject_dirty_values_rates_and_layout(spark):
    clean_rows = cleaning.clean(A.activity(spark, tables_dir("sf0.1")))
    out = synthetic.inject_dirty_values(clean_rows, seed=7)
    total = clean_rows.count()
    assert total >= 10_000
    stats = out.selectExpr(
        "avg(CAST(session_id = 'invalid_session' AS INT)) AS s",
        "avg(CAST(platform = 'Unknown' AS INT)) AS p",
        "avg(CAST(activity_time IS NULL AS INT)) AS t",
        "avg(CAST(coalesce(activity_type = 'unknown_activity', false) AS INT)) AS k",
        "count(*) AS n",
    ).first()
    assert stats.n == total
    base = clean_rows.selectExpr(
        "avg(CAST(activity_time IS NULL AS INT)) AS t",
        "avg(CAST(coalesce(activity_type = 'unknown_activity', false) AS INT)) AS k",
    ).first()
    assert abs(stats.s - 0.10) < 0.01 and abs(stats.p - 0.10) < 0.01
    assert abs((stats.t - base.t) / (1 - base.t) - 0.10) < 0.01
    assert abs((stats.k - base.k) / (1 - base.k) - 0.10) < 0.01
    again = synthetic.inject_dirty_values(clean_rows.repartition(3), seed=7)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0
    assert rows_of(out.select("user_id")) == rows_of(clean_rows.select("user_id"))


def test_generator_rates_and_layout(spark):
    rows = synthetic.generate_activity(spark, 40_000, 100, seed=3, partitions=4)
    stats = rows.selectExpr(
        "avg(CAST(session_id = 'invalid_session' AS INT)) AS s",
        "avg(CAST(coalesce(platform = 'Unknown', false) AS INT)) AS p",
        "avg(CAST(platform IS NULL AS INT)) AS pn",
        "avg(CAST(activity_time IS NULL AS INT)) AS t",
        "min(user_id) AS lo", "max(user_id) AS hi", "count(DISTINCT session_id) AS sessions",
    ).first()
    assert abs(stats.s - 0.10) < 0.01 and abs(stats.p - 0.10) < 0.01 and abs(stats.t - 0.10) < 0.01
    assert abs(stats.pn - 0.225) < 0.015
    assert stats.lo == 1 and stats.hi == 100
    same = synthetic.generate_activity(spark, 40_000, 100, seed=3, partitions=9)
    assert rows.exceptAll(same).count() == 0


def test_approx_counts_within_bounds(spark, data_dir):
    exact = {(r.platform, r.user_id): r.session_count for r in A.sessions_per_platform_user(spark, data_dir).collect()}
    approx = {(r.platform, r.user_id): r.approx_session_count for r in A.approx_sessions_per_platform_user(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k, v in approx.items() if abs(v - exact[k]) <= 0.1 * exact[k])
    assert close >= 0.95 * len(exact) and min(approx.values()) >= 1
    top = A.approx_top_users_per_platform(spark, data_dir).collect()
    nth = {}
    for r in A.leaderboard(A.activity(spark, data_dir), 3).collect():
        nth[r.platform] = min(nth.get(r.platform, 10**9), r.session_count)
    for r in top:
        assert exact[(r.platform, r.user_id)] >= 0.8 * nth[r.platform]


def test_plans_stay_in_the_jvm_and_push_down(spark, small_dir):
    plan = A.leaderboard(A.activity(spark, small_dir), 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    ties = A.top_users_with_ties(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Only the best rows are ranked; rows tied at the cut find their rank by a join.
    assert "WindowGroupLimit" in ties and " rank(" not in ties and "Join" in ties
    assert "ReadSchema: struct<user_id:bigint,session_id:string,platform:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(session_id), IsNotNull(platform)" in plan
    for df in (A.dedupe_sessions(spark, small_dir), A.cleaning_report(spark, small_dir), A.shared_session_ids(spark, small_dir)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_shuffle_partitions_for():
    from sessionrank.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600


def test_with_position_orders_whole_result(spark, small_dir):
    board = A.leaderboard(A.activity(spark, small_dir), 3)
    ordered = ranking.with_position(board, ranking.result_order(board)).orderBy("position").collect()
    assert [r.position for r in ordered] == list(range(1, len(ordered) + 1))
    keys = [(r.platform, -r.session_count, r.user_id) for r in ordered]
    assert keys == sorted(keys, key=lambda k: ([-ord(c) for c in k[0]] + [0], k[1], k[2]))


def test_all_dirty_input_gives_empty_leaderboard(spark):
    # Rows made up for this test, each failing one cleaning rule.
    rows = [
        (None, "s1", "iOS", None, "view"), (1, None, "iOS", None, "view"), (1, "s1", None, None, "view"),
        (1, "invalid_session", "iOS", None, "view"), (1, "s1", "Unknown", None, "view"),
    ]
    df = spark.createDataFrame(rows, S.ACTIVITY_SCHEMA)
    board = A.leaderboard(df, 3)
    assert board.collect() == [] and board.columns == ["platform", "user_id", "session_count"]
    report = {r.rule: r.row_count for r in A.quality.cleaning_report(df).collect()}
    assert report["total"] == 5 and report["clean"] == 0


def test_n_larger_than_users_keeps_everyone(spark, small_dir):
    counts = A.sessions_per_platform_user(spark, small_dir)
    assert rows_of(A.leaderboard(A.activity(spark, small_dir), 10_000)) == rows_of(counts)


@pytest.mark.parametrize("as_text", [False, True])
def test_ranks_of_chosen_users(spark, small_dir, as_text):
    """Ranks of a few users equal those of a full ranking, for integer and text ids."""
    counts = A.sessions_per_platform_user(spark, small_dir)
    if as_text:
        counts = counts.withColumn("user_id", F.concat(F.when(F.col("user_id") % 3 == 0, "u").otherwise("0"), F.col("user_id").cast("string")))
    full = ranking.top_n_per_group(counts, 10**9, keep_rank=True)
    chosen = full.where("rank % 7 = 1")
    found = ranking.ranks_of(counts, chosen, parts=5)
    assert rows_of(found) == rows_of(chosen.select("platform", "user_id", F.col("rank").cast("bigint")))


def test_header_only_file(spark):
    from sessionrank.plans import landing as PL

    # A landed file made up for this test that holds only its header.
    lines = spark.createDataFrame(
        [("empty.csv", 1, "user_id,session_id,platform,activity_time,activity_type", dt.datetime(2025, 1, 1))],
        S.LINES_SCHEMA,
    )
    report = PL.file_report(lines).collect()
    assert [tuple(r) for r in report] == [("empty.csv", True, 0, None, None)]
    headers = L.header_report(lines).collect()
    assert headers[0].data_lines == 0 and headers[0].valid
    assert L.parse_lines(lines).collect() == []


def test_two_level_top_n_matches_single_level(spark, data_dir):
    counts = A.sessions_per_platform_user(spark, data_dir)
    expected = {n: (rows_of(ranking.top_n_per_group(counts, n)), rows_of(ranking.top_n_with_ties(counts, n))) for n in (3, 40)}
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    try:
        for n, (top, ties) in expected.items():
            assert rows_of(ranking.top_n_per_group(counts, n, buckets=7)) == top
            assert rows_of(ranking.top_n_with_ties(counts, n, buckets=7)) == ties
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
