"""Activity-table jobs against their SQL statements run in DuckDB."""

import csv

import pytest
from table_helpers import rows_of, sql_rows

from sessionrank.plans import activity as A
from sessionrank.plans import audience

CASES = [
    ("top_users_per_platform", A.top_users_per_platform, A.TOP_USERS_PER_PLATFORM_SQL),
    ("sessions_per_platform_user", A.sessions_per_platform_user, A.SESSIONS_PER_PLATFORM_USER_SQL),
    ("top_users_with_ties", A.top_users_with_ties, A.TOP_USERS_WITH_TIES_SQL),
    ("leaderboard_ordered", A.leaderboard_ordered, A.LEADERBOARD_ORDERED_SQL),
    ("monthly_top_users", A.monthly_top_users, A.MONTHLY_TOP_USERS_SQL),
    ("top_users_to_parquet", A.top_users_to_parquet, A.TOP_50_USERS_PER_PLATFORM_SQL),
    ("clean_activity", A.clean_activity, A.CLEAN_ROWS_SQL),
    ("dedupe_sessions", A.dedupe_sessions, A.DEDUPE_SESSIONS_SQL),
    ("normalize_platform", A.normalize_platform, A.NORMALIZE_PLATFORM_SQL),
    ("platform_variants", A.platform_variants, A.PLATFORM_VARIANTS_SQL),
    ("top_users_normalized", A.top_users_normalized, A.TOP_USERS_NORMALIZED_SQL),
    ("shared_session_ids", A.shared_session_ids, A.SHARED_SESSION_IDS_SQL),
    ("cleaning_report", A.cleaning_report, A.CLEANING_REPORT_SQL),
    ("top_user_profiles", A.top_user_profiles, A.TOP_USER_PROFILES_SQL),
    ("user_retention", audience.user_retention, audience.USER_RETENTION_SQL),
    ("rolling_active_users", audience.rolling_active_users, audience.ROLLING_ACTIVE_USERS_SQL),
    ("purchase_funnel", audience.purchase_funnel, audience.PURCHASE_FUNNEL_SQL),
    ("export_activity_csv", A.export_activity_csv, "SELECT * FROM activity_log"),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, sql):
    assert rows_of(job(spark, data_dir)) == sql_rows(data_dir, sql)


def test_leaderboard_csv_format(spark, data_dir):
    out = A.top_users_to_parquet(spark, data_dir, fmt="csv")
    assert rows_of(out) == sql_rows(data_dir, A.TOP_50_USERS_PER_PLATFORM_SQL)
    assert [f.name for f in out.schema] == ["platform", "user_id", "session_count"]


def test_result_path_refused_unless_overwrite(spark, small_dir, tmp_path):
    path = str(tmp_path / "board")
    A.top_users_to_parquet(spark, small_dir, output=path)
    with pytest.raises(Exception, match="already exists"):
        A.top_users_to_parquet(spark, small_dir, output=path)
    again = A.top_users_to_parquet(spark, small_dir, output=path, overwrite=True)
    assert again.count() > 0


def test_flagship_writes_one_ordered_csv(spark, small_dir, tmp_path):
    path = tmp_path / "flagship"
    A.top_users_per_platform(spark, small_dir, output=str(path))
    files = sorted(path.glob("*.csv"))
    assert len(files) == 1
    with files[0].open(encoding="utf-8", newline="") as handle:
        records = list(csv.reader(handle))
    assert records[0] == ["platform", "user_id", "session_count"]
    platforms = [r[0] for r in records[1:]]
    assert platforms == sorted(platforms, reverse=True)


def test_prefix_law(spark, small_dir):
    frame = A.activity(spark, small_dir)
    three = rows_of(A.leaderboard(frame, 3))
    four = A.leaderboard(frame, 4).collect()
    by_platform = {}
    for r in sorted(four, key=lambda r: (r.platform, -r.session_count, r.user_id)):
        by_platform.setdefault(r.platform, []).append(tuple(r))
    prefix = sorted((row for rows in by_platform.values() for row in rows[:3]), key=repr)
    assert three == prefix


def test_ties_contain_top_rows(spark, data_dir):
    ties = {(r.platform, r.user_id) for r in A.top_users_with_ties(spark, data_dir).collect()}
    top = {(r.platform, r.user_id) for r in A.leaderboard(A.activity(spark, data_dir), 3).collect()}
    assert top <= ties


def test_bad_n_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        A.leaderboard(A.activity(spark, small_dir), 0)


def test_platform_list_on_activity_and_lines(spark, data_dir, tmp_path):
    from sessionrank.plans import landing

    full = rows_of(A.top_users_per_platform(spark, data_dir, output=str(tmp_path / "a")))
    web = rows_of(A.top_users_per_platform(spark, data_dir, output=str(tmp_path / "b"), platforms=["Web"]))
    assert web == [r for r in full if r[0] == "Web"]
    lines_full = rows_of(landing.top_users_csv(spark, data_dir, output=str(tmp_path / "c")))
    lines_ios = rows_of(landing.top_users_csv(spark, data_dir, output=str(tmp_path / "d"), platforms=["iOS"]))
    assert lines_ios == [r for r in lines_full if r[0] == "iOS"]


def test_inject_dirty_values_job(spark):
    from table_helpers import tables_dir

    folder = tables_dir("sf0.01")
    out = A.inject_dirty_values(spark, folder)
    clean = A.cleaning.clean(A.activity(spark, folder))
    assert out.count() == clean.count() >= 10_000
    got = out.selectExpr(
        "avg(CAST(session_id = 'invalid_session' AS INT)) AS s",
        "avg(CAST(platform = 'Unknown' AS INT)) AS p",
    ).first()
    assert abs(got.s - 0.10) < 0.01 and abs(got.p - 0.10) < 0.01
    again = A.inject_dirty_values(spark, folder)
    assert out.exceptAll(again).count() == 0 and again.exceptAll(out).count() == 0
    assert rows_of(out.select("user_id")) == rows_of(clean.select("user_id"))
