"""Property tests: random CSV lines and platform spellings, checked in one Spark job per example."""

import datetime as dt

import landing_bruteforce as R
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sessionrank import schema as S
from sessionrank.functions.columns import normalized_platform
from sessionrank.sources import landing as L

HEADER = "user_id,session_id,platform,activity_time,activity_type"

# Field text drawn from characters that matter to CSV parsing, plus letters and digits.
FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab1 ,"\t-:T.é')), max_size=8)


@st.composite
def csv_line(draw):
    fields = []
    for _ in range(draw(st.integers(min_value=3, max_value=7))):
        value = draw(FIELD_TEXT)
        if draw(st.booleans()) or "," in value or '"' in value:
            value = '"' + value.replace('"', '""') + '"'
        fields.append(value)
    line = ",".join(fields)
    if draw(st.integers(min_value=0, max_value=9)) == 0:
        line += '"'
    return line


SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(csv_line(), min_size=1, max_size=60))
def test_line_parse_matches_bruteforce(spark, lines):
    rows = [("f.csv", 1, HEADER)] + [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    _, expected = R.read(rows)
    frame = spark.createDataFrame([(*r, dt.datetime(2025, 1, 1)) for r in rows], S.LINES_SCHEMA)
    got = {r.line_no: r for r in L.parse_lines(frame).collect()}
    assert len(got) == len(expected)
    for rec in expected:
        row = got[rec["line_no"]]
        assert row.reason == rec["reason"], rec["line"]
        if rec["values"] is not None:
            assert (row.user_id, row.session_id, row.platform, row.activity_type) == tuple(
                rec["values"][c] for c in ("user_id", "session_id", "platform", "activity_type")
            ), rec["line"]


PLATFORM_TEXT = st.text(alphabet=st.sampled_from(list("iIoOsSwWeEbBaAnNdDrRuUkK \t ï")), max_size=10)


@SLOW
@given(st.lists(PLATFORM_TEXT, min_size=1, max_size=80))
def test_normalization_is_idempotent_and_ascii_case_blind(spark, values):
    df = spark.createDataFrame([(v, v.upper().strip(" \t"), f" {v.lower()}\t") for v in values], "a string, b string, c string")
    rows = df.select(
        normalized_platform("a").alias("once"),
        normalized_platform(normalized_platform("a")).alias("twice"),
        normalized_platform("b").alias("upper"),
        normalized_platform("c").alias("lower"),
    ).collect()
    canonical = {"ios": "iOS", "android": "Android", "web": "Web", "unknown": "Unknown"}
    for value, row in zip(values, rows):
        assert row.once == row.twice
        trimmed = value.strip(" \t")
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in trimmed)
        assert row.once == canonical.get(lowered, trimmed)
        if value.isascii() and lowered in canonical:
            assert row.upper == row.once == row.lower
