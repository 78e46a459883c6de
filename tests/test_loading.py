"""Loading folders of CSV files and merging landed lines, against a line-by-line reading."""

from collections import Counter

import landing_bruteforce as R
import pytest
from sessionrank.plans import landing

HEADER = "user_id,session_id,platform,activity_time,activity_type"


def _lay_down(lines, folder):
    """Lines as CSV files; returns the same lines under the files' new names."""
    folder.mkdir()
    names = {name: f"{i}.csv" for i, name in enumerate(sorted({r[0] for r in lines}))}
    for name, short in names.items():
        text = "".join(line + "\n" for _, _, line in sorted(r for r in lines if r[0] == name))
        (folder / short).write_bytes(text.encode())
    return [(names[name], number, line) for name, number, line in lines]


# File contents made up for this test.
FILES = {
    "good": [HEADER, "1,s1,iOS,2025-01-01 10:00:00,view", '"2","s,2","Web",,', "", "3,invalid_session,Web,,view", "4,s4,Unknown,,view", ",s5,Web,,view"],
    "turned": ["device,activity_type,activity_time,platform,session_id,user_id", "x,view,2025-01-01T10:00:00.5,iOS,s1,007"],
    "only_header": [HEADER],
    "lacking": ["user_id,session_id,platform,activity_time", "1,s1,iOS,2025-01-01 10:00:00"],
    "double": [HEADER + ",user_id", "1,s1,iOS,,view,1"],
    "bad": [HEADER, '1,"s1,iOS,,view', "1,s1,iOS", "1,s1,iOS,2025-02-30 10:00:00,view", "1,s1,iOS,2025-02-28 10:00:00,view"],
}


def test_loaded_rows_are_those_of_loaded_files(spark, data_dir, tmp_path):
    report = landing.fail_fast_ingest_csv(spark, data_dir, str(tmp_path / "out"))
    loaded = {r.file_name: r.rows_loaded for r in report.collect() if r.loaded and r.rows_loaded}
    assert Counter(r.file_name for r in landing.loaded_rows(spark, str(tmp_path / "out")).collect()) == loaded
