"""The command line runs the generator, converter and leaderboards end to end."""

import csv

from sessionrank.__main__ import main


def _rows(folder):
    (part,) = list(folder.glob("*.csv"))
    with part.open(encoding="utf-8", newline="") as handle:
        return list(csv.reader(handle))


def test_generate_convert_rank(spark, tmp_path):
    assert main(["generate", "--rows", "5000", "--users", "20", "--output", str(tmp_path / "gen")]) == 0
    main(["top-users", "--input", str(tmp_path / "gen"), "--n", "2", "--output", str(tmp_path / "top")])
    direct = _rows(tmp_path / "top")
    assert direct[0] == ["platform", "user_id", "session_count"] and len(direct) == 7
    main(["convert", "--input", str(tmp_path / "gen"), "--output", str(tmp_path / "store")])
    main(["top-users", "--input", str(tmp_path / "store"), "--source", "store", "--n", "2",
          "--platform", "iOS", "--output", str(tmp_path / "ios")])
    assert _rows(tmp_path / "ios")[1:] == [r for r in direct[1:] if r[0] == "iOS"]


def test_top_users_from_table_and_lines(spark, small_dir, tmp_path):
    from sessionrank.plans import activity, landing

    main(["top-users", "--input", f"{small_dir}/activity_log.parquet", "--source", "activity",
          "--output", str(tmp_path / "a")])
    table = {tuple(r) for r in _rows(tmp_path / "a")[1:]}
    expected = {(r.platform, str(r.user_id), str(r.session_count)) for r in activity.leaderboard(activity.activity(spark, small_dir)).collect()}
    assert table == expected
    main(["top-users", "--input", f"{small_dir}/activity_lines.parquet", "--source", "lines",
          "--output", str(tmp_path / "l")])
    lines = {tuple(r) for r in _rows(tmp_path / "l")[1:]}
    expected_lines = {(r.platform, r.user_id, str(r.session_count)) for r in landing.top_users_csv(spark, small_dir, output=str(tmp_path / "x")).collect()}
    assert lines == expected_lines


def test_convert_line_table(spark, small_dir, tmp_path):
    from sessionrank.plans import landing
    from sessionrank.sources.tables import read_store

    main(["convert", "--input", f"{small_dir}/activity_lines.parquet", "--source", "lines",
          "--output", str(tmp_path / "store")])
    stored = sorted(map(tuple, read_store(spark, str(tmp_path / "store")).collect()), key=repr)
    expected = landing.convert_csv_to_parquet(spark, small_dir, str(tmp_path / "expected")).collect()
    assert stored == sorted(map(tuple, expected), key=repr)
