"""Brute-force, line-by-line reading of landed CSV lines, used to check the Spark jobs."""

import datetime as dt
import re
from collections import defaultdict

REQUIRED = ("user_id", "session_id", "platform", "activity_time", "activity_type")
TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$", re.ASCII)


def split_line(line):
    if line.count('"') % 2:
        return None
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def unquote(field):
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        field = field[1:-1].replace('""', '"')
    return field or None


def parse_time(text):
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None


def read(rows):
    """rows: (file_name, line_no, line). Returns (files, parsed lines)."""
    by_file = defaultdict(list)
    for file_name, line_no, line in rows:
        by_file[file_name].append((line_no, line))
    files, parsed = {}, []
    for file_name, file_lines in by_file.items():
        header = next((line.split(",") for no, line in file_lines if no == 1), None)
        usable = header is not None and all(header.count(c) == 1 for c in REQUIRED)
        files[file_name] = usable
        for no, line in sorted(file_lines):
            if no == 1 or line == "":
                continue
            fields = split_line(line)
            rec = {"file_name": file_name, "line_no": no, "line": line, "values": None, "time": None}
            if fields is None:
                fault = "unbalanced_quote"
            elif header is None or len(fields) != len(header):
                fault = "field_count"
            else:
                values = [unquote(f) for f in fields]
                time_text = values[header.index("activity_time")] if "activity_time" in header else None
                fault = "bad_timestamp" if time_text not in (None, "") and parse_time(time_text) is None else None
                if usable:
                    rec["values"] = {c: values[header.index(c)] for c in REQUIRED}
                    rec["time"] = parse_time(time_text) if time_text else None
            rec["fault"] = fault
            rec["reason"] = "missing_column" if not usable else fault
            parsed.append(rec)
    return files, parsed


def is_clean(v):
    return (
        v["user_id"] is not None
        and v["session_id"] is not None
        and v["platform"] is not None
        and v["session_id"] != "invalid_session"
        and v["platform"] != "Unknown"
    )


def user_key(user):
    text = user.strip(" ")
    numeric = re.fullmatch(r"[+-]?[0-9]+", text, re.ASCII)
    value = int(text) if numeric and -(2**63) <= int(text) < 2**63 else None
    return (value is None, value if value is not None else 0, user.encode("utf-8"))


def leaderboard(records, n=3):
    """records: iterable of (platform, user_id, session_id) already clean."""
    sessions = defaultdict(set)
    for platform, user, session in records:
        sessions[(platform, user)].add(session)
    per_platform = defaultdict(list)
    for (platform, user), ids in sessions.items():
        per_platform[platform].append((platform, user, len(ids)))
    out = []
    for rows in per_platform.values():
        rows.sort(key=lambda r: (-r[2], user_key(r[1])))
        out.extend(rows[:n])
    return sorted(out, key=repr)
