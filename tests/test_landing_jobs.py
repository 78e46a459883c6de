"""Landed-CSV jobs against a brute-force line-by-line reading of the same lines."""

import datetime as dt
from collections import defaultdict

import duckdb
import landing_bruteforce as R
import pytest
from table_helpers import rows_of

from sessionrank import schema as S
from sessionrank.plans import landing as P
from sessionrank.sources import landing as L


@pytest.fixture(scope="module")
def bruteforce(data_dir):
    raw = duckdb.sql(f"SELECT file_name, line_no, line FROM '{data_dir}/activity_lines.parquet'").fetchall()
    return R.read(raw)


def _vals(r, *cols):
    return tuple(r["values"][c] for c in cols)


def test_top_users_csv(spark, data_dir, bruteforce):
    _, parsed = bruteforce
    rows = [r for r in parsed if r["reason"] in (None, "bad_timestamp") and R.is_clean(r["values"])]
    expected = R.leaderboard(_vals(r, "platform", "user_id", "session_id") for r in rows)
    assert rows_of(P.top_users_csv(spark, data_dir)) == expected


def test_quarantine_and_lenient_partition_all_data_lines(spark, data_dir, bruteforce, tmp_path):
    _, parsed = bruteforce
    quarantine = rows_of(P.quarantine_malformed_lines(spark, data_dir, str(tmp_path / "split")))
    side_by_side = rows_of(P.read_outcome(spark, str(tmp_path / "split"), P.ACCEPTED))
    assert quarantine == sorted(((r["file_name"], r["line_no"], r["line"], r["reason"]) for r in parsed if r["reason"]), key=repr)
    accepted = rows_of(P.lenient_ingest_csv(spark, data_dir))
    expected = [
        (r["file_name"], r["line_no"], *_vals(r, "user_id", "session_id", "platform"), r["time"], r["values"]["activity_type"])
        for r in parsed
        if r["reason"] is None
    ]
    assert accepted == sorted(expected, key=repr)
    assert side_by_side == accepted
    assert len(accepted) + len(quarantine) == len(parsed)


def _converted(parsed):
    return [r for r in parsed if r["reason"] is None and R.is_clean(r["values"])]


def test_convert_csv_to_parquet(spark, data_dir, bruteforce, tmp_path):
    _, parsed = bruteforce
    out = P.convert_csv_to_parquet(spark, data_dir, str(tmp_path / "store"))
    expected = [
        (*_vals(r, "user_id", "session_id"), r["time"], *_vals(r, "activity_type", "platform")) for r in _converted(parsed)
    ]
    assert rows_of(out) == sorted(expected, key=repr)
    assert (tmp_path / "store" / "_metadata").exists() and (tmp_path / "store" / "_common_metadata").exists()
    assert (tmp_path / "store" / "platform=iOS").is_dir()
    assert out.columns == ["user_id", "session_id", "activity_time", "activity_type", "platform"]


def test_convert_with_quarantine_and_then_top_users(spark, data_dir, bruteforce, tmp_path):
    _, parsed = bruteforce
    stored = rows_of(P.convert_csv_with_quarantine(spark, data_dir, str(tmp_path / "q")))
    expected = [
        (*_vals(r, "user_id", "session_id"), r["time"], *_vals(r, "activity_type", "platform")) for r in _converted(parsed)
    ]
    assert stored == sorted(expected, key=repr)
    quarantined = rows_of(P.read_quarantine(spark, str(tmp_path / "q")))
    assert quarantined == sorted(((r["file_name"], r["line_no"], r["line"], r["reason"]) for r in parsed if r["reason"]), key=repr)
    top = rows_of(P.convert_then_top_users(spark, data_dir))
    assert top == R.leaderboard(_vals(r, "platform", "user_id", "session_id") for r in _converted(parsed))


def test_land_raw(spark, data_dir, bruteforce):
    _, parsed = bruteforce
    expected = [
        _vals(r, "user_id", "session_id", "activity_time", "activity_type", "platform")
        for r in parsed
        if r["reason"] in (None, "bad_timestamp") and None not in _vals(r, "user_id", "session_id", "platform")
    ]
    assert rows_of(P.land_csv_to_parquet_raw(spark, data_dir)) == sorted(expected, key=repr)


def test_fail_fast_report(spark, data_dir, bruteforce):
    files, parsed = bruteforce
    first, count = {}, defaultdict(int)
    for r in parsed:
        count[r["file_name"]] += 1
        if r["fault"] and (r["file_name"] not in first or r["line_no"] < first[r["file_name"]][0]):
            first[r["file_name"]] = (r["line_no"], r["fault"])
    expected = []
    for name, usable in files.items():
        bad = first.get(name)
        loaded = usable and bad is None
        reason = None if loaded else ("missing_column" if not usable else bad[1])
        expected.append((name, loaded, count[name] if loaded else 0, bad[0] if bad else None, reason))
    assert rows_of(P.fail_fast_ingest_csv(spark, data_dir)) == sorted(expected, key=repr)


def test_normalized_quarantined_leaderboard(spark, data_dir, bruteforce):
    _, parsed = bruteforce
    canonical = {"ios": "iOS", "android": "Android", "web": "Web", "unknown": "Unknown"}

    def normalize(p):
        t = p.strip(" \t")
        return canonical.get("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t), t)

    rows = []
    for r in parsed:
        if r["reason"] is None:
            v = dict(r["values"])
            v["platform"] = None if v["platform"] is None else normalize(v["platform"])
            if R.is_clean(v):
                rows.append((v["platform"], v["user_id"], v["session_id"]))
    assert rows_of(P.top_users_csv_quarantined(spark, data_dir)) == R.leaderboard(rows)


# Landed files made up for this test: one good, one with malformed lines, one lacking a column.
HANDMADE = [
    ("good.csv", ["platform,user_id,session_id,activity_type,activity_time,device",
                  'iOS,007,s1,view,2025-01-01T10:00:00.5,"pixel, 7"',
                  'iOS,7,s2,view,,x', ' iOS,10,"s""3",view,2025-01-01 10:00:00,x', ""]),
    ("bad.csv", ["user_id,session_id,platform,activity_time,activity_type",
                 "1,s1,Web,2025-02-30T10:00:00,view", '2,"s2,Web,,view', "3,s3,Web", "4,s4,Web,,view,extra",
                 "5,s5,Web,14/03/2025 10:00,view", "6,s6,Web,,view"]),
    ("short.csv", ["user_id,session_id,platform,activity_time", "1,s1,iOS,"]),
]


@pytest.fixture(scope="module")
def handmade(spark):
    rows = [(name, i + 1, line, dt.datetime(2025, 1, 1)) for name, lines in HANDMADE for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, S.LINES_SCHEMA)


def test_handmade_reasons(handmade):
    parsed = {(r.file_name, r.line_no): r for r in L.parse_lines(handmade).collect()}
    assert parsed[("good.csv", 2)].user_id == "007" and parsed[("good.csv", 2)].reason is None
    assert parsed[("good.csv", 2)].activity_time == dt.datetime(2025, 1, 1, 10, 0, 0, 500000)
    assert parsed[("good.csv", 4)].session_id == 's"3' and parsed[("good.csv", 4)].platform == " iOS"
    assert ("good.csv", 5) not in parsed
    assert [parsed[("bad.csv", i)].reason for i in range(2, 8)] == [
        "bad_timestamp", "unbalanced_quote", "field_count", "field_count", "bad_timestamp", None
    ]
    assert parsed[("short.csv", 2)].reason == "missing_column"


def test_single_file_fail_fast(spark, handmade):
    with pytest.raises(P.MalformedInputError, match="bad.csv: line 2: bad_timestamp"):
        P.load_file_fail_fast(spark, handmade, "bad.csv")
    with pytest.raises(P.MalformedInputError, match="short.csv: header: missing_column"):
        P.load_file_fail_fast(spark, handmade, "short.csv")
    assert P.load_file_fail_fast(spark, handmade, "good.csv").count() == 3


def test_strict_refuses_and_accepts(spark, handmade):
    with pytest.raises(P.MalformedInputError, match="bad.csv: line 3: unbalanced_quote"):
        P.strict_leaderboard(handmade)
    with pytest.raises(P.MalformedInputError, match="short.csv: header lacks a required column"):
        P.strict_leaderboard(handmade.where("file_name = 'short.csv'"))
    good = handmade.where("file_name = 'good.csv'")
    assert rows_of(P.strict_leaderboard(good)) == [(" iOS", "10", 1), ("iOS", "007", 1), ("iOS", "7", 1)]


def test_strict_rows_are_empty_on_refusal(spark, data_dir):
    assert P.top_users_csv_strict_rows(spark, data_dir).collect() == []


def test_header_report(spark, handmade):
    report = {r.file_name: r for r in L.header_report(handmade).collect()}
    assert report["good.csv"].extra_columns == ["device"] and not report["good.csv"].standard_order
    assert report["good.csv"].data_lines == 3 and report["good.csv"].valid
    assert report["short.csv"].missing_columns == ["activity_type"] and not report["short.csv"].valid
    with pytest.raises(P.MalformedInputError, match="in 1 files, which lack activity_type") as refused:
        P.require_valid_headers(L.header_report(handmade))
    listed = spark.read.parquet(str(refused.value).rpartition("listed in ")[2]).collect()
    assert [(r.file_name, r.missing_columns) for r in listed] == [("short.csv", ["activity_type"])]


def test_every_line_stored_quarantined_or_dropped_by_keys(spark, data_dir, bruteforce, tmp_path):
    _, parsed = bruteforce
    stored = P.convert_csv_with_quarantine(spark, data_dir, str(tmp_path / "q")).count()
    quarantined = P.read_quarantine(spark, str(tmp_path / "q")).count()
    dropped_by_keys = sum(1 for r in parsed if r["reason"] is None and not R.is_clean(r["values"]))
    assert stored + quarantined + dropped_by_keys == len(parsed)
