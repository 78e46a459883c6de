"""Parse landed CSV files held as one row per physical line.

Lines sharing ``file_name`` form a file and line 1 is its header. A file is
usable when its header names each of the five activity columns exactly once
(exact case); columns bind by name, so reordered and extra columns are fine.
Data lines are the other non-empty lines.

Each data line gets at most one rejection reason, the first that applies:

``missing_column``   its file is not usable
``unbalanced_quote`` its double quotes do not balance
``field_count``      split on commas outside quotes, it has a different number
                     of fields than its header
``bad_timestamp``    its ``activity_time`` is non-empty and not a valid time

The work is a narrow parse of every line joined to a one-row-per-file header
table. That table is broadcast when a row count shows it is small; lines are
never grouped by file, so a very large file is still parsed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionrank import schema as S
from sessionrank.functions.columns import parse_timestamp_text
from sessionrank.functions.csv_text import quotes_balanced, split_fields, unquote_all, value_at
from sessionrank.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

REQUIRED = S.ACTIVITY_COLUMNS

MISSING_COLUMN = "missing_column"
UNBALANCED_QUOTE = "unbalanced_quote"
FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "bad_timestamp"

HEADER_SIZE = "header_size"
USABLE = "usable"
TIME_TEXT = "activity_time_text"
LINE_FAULT = "line_fault"
REASON = "reason"


def _pos(name: str) -> str:
    return f"pos_{name}"


def header_names(line: Column) -> Column:
    """Header names: the header line split on commas, matched exactly later."""
    return F.split(line, ",", -1)


def _occurrences(header: Column, name: str) -> Column:
    return F.size(F.filter(header, lambda x: x == F.lit(name)))


def header_facts(header_line: Column) -> list[Column]:
    """Header size, 1-based position of each required column (0 if absent), usability."""
    header = header_names(header_line)
    usable = None
    for name in REQUIRED:
        once = _occurrences(header, name) == 1
        usable = once if usable is None else usable & once
    return [
        F.size(header).alias(HEADER_SIZE),
        *[F.array_position(header, name).cast("int").alias(_pos(name)) for name in REQUIRED],
        usable.alias(USABLE),
    ]


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its :func:`header_facts`."""
    return lines.where(F.col(S.LINE_NO) == 1).select(S.FILE_NAME, *header_facts(F.col(S.LINE)))


def data_lines(lines: DataFrame) -> DataFrame:
    """The non-empty lines after each file's header."""
    return lines.where((F.col(S.LINE_NO) > 1) & (F.length(F.col(S.LINE)) > 0))


def with_headers(lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Data lines, each with its file's header facts (null when the file has no header)."""
    headers = file_headers(lines)
    probe = lines.where(F.col(S.LINE_NO) == 1).select(S.FILE_NAME)
    side = broadcast_if_small(headers, probe, max_broadcast_files)
    return data_lines(lines).join(side, S.FILE_NAME, "left")


def parse_lines(lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Parse every data line of landed files.

    Output: ``file_name, line_no, line, received_at`` (when present), the five
    activity columns as text (``activity_time`` parsed, ``activity_time_text``
    as written), ``line_fault`` (the line's own fault, judged against its
    header even when the file is unusable) and ``reason`` (``missing_column``
    for lines of unusable files, else ``line_fault``). A line with a null
    ``reason`` is accepted.
    """
    return parse_with_headers(with_headers(lines, max_broadcast_files))


def parse_with_headers(joined: DataFrame) -> DataFrame:
    """Parse data lines that already carry their file's header facts."""
    line = F.col(S.LINE)
    keep = [c for c in (S.FILE_NAME, S.LINE_NO, S.LINE, S.RECEIVED_AT) if c in joined.columns]
    df = joined.withColumns(
        {
            "_fields": split_fields(line),
            "_balanced": quotes_balanced(line),
            "_usable": F.coalesce(F.col(USABLE), F.lit(False)),
        }
    )
    df = df.withColumns(
        {
            "_well_formed": F.coalesce(F.col("_balanced") & (F.size("_fields") == F.col(HEADER_SIZE)), F.lit(False)),
            "_values": unquote_all(F.col("_fields"), line),
        }
    )
    df = df.withColumn(TIME_TEXT, F.when(F.col("_well_formed"), value_at(F.col("_values"), F.col(_pos(S.TIME)))))
    df = df.withColumn("_time", parse_timestamp_text(F.col(TIME_TEXT)))
    bad_time = F.col(TIME_TEXT).isNotNull() & (F.col(TIME_TEXT) != F.lit("")) & F.col("_time").isNull()
    line_fault = (
        F.when(~F.col("_balanced"), F.lit(UNBALANCED_QUOTE))
        .when(~F.col("_well_formed"), F.lit(FIELD_COUNT))
        .when(bad_time, F.lit(BAD_TIMESTAMP))
    )
    df = df.withColumns({LINE_FAULT: line_fault, "_parsed": F.col("_usable") & F.col("_well_formed")})
    parsed = F.col("_parsed")
    record = F.struct(
        *[F.col(c) for c in keep],
        *[F.when(parsed, value_at(F.col("_values"), F.col(_pos(name)))).alias(name) for name in (S.USER, S.SESSION, S.PLATFORM)],
        F.when(parsed, F.col("_time")).alias(S.TIME),
        F.when(parsed, value_at(F.col("_values"), F.col(_pos(S.TYPE)))).alias(S.TYPE),
        F.when(parsed, F.col(TIME_TEXT)).alias(TIME_TEXT),
        F.col(LINE_FAULT),
        F.when(~F.col("_usable"), F.lit(MISSING_COLUMN)).otherwise(F.col(LINE_FAULT)).alias(REASON),
    )
    # The parsed record leaves through a generator: filters on its fields
    # (cleaning, well-formedness) then stay above it instead of being pushed
    # down with the parse inlined, so each line is split and unquoted once.
    return df.select(F.inline(F.array(record)))


def well_formed(parsed: DataFrame) -> DataFrame:
    """Lines of usable files that parse, whatever their time text."""
    return parsed.where(F.col(REASON).isNull() | (F.col(REASON) == F.lit(BAD_TIMESTAMP)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Lines of usable files that parse and carry a valid or empty time."""
    return parsed.where(F.col(REASON).isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: every rejected line with its raw text and reason."""
    return parsed.where(F.col(REASON).isNotNull()).select(S.FILE_NAME, S.LINE_NO, S.LINE, REASON)


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: required columns missing, extra columns, order, data line count, validity.

    Data lines are counted with a hash aggregate (partial counts per task) and
    the per-file counts are joined to the header lines, which are one filter
    away, so no line is sorted.
    """
    counts = lines.groupBy(S.FILE_NAME).agg(
        F.count_if((F.col(S.LINE_NO) > 1) & (F.length(F.col(S.LINE)) > 0)).cast("bigint").alias("data_lines")
    )
    header_lines = lines.where(F.col(S.LINE_NO) == 1).select(S.FILE_NAME, F.col(S.LINE).alias("_header_line"))
    per_file = counts.join(header_lines, S.FILE_NAME, "left")
    header = F.coalesce(header_names(F.col("_header_line")), F.array().cast("array<string>"))
    required = F.array(*[F.lit(c) for c in REQUIRED])
    present = F.filter(header, lambda x: F.array_contains(required, x))
    missing = F.filter(required, lambda x: ~F.array_contains(header, x))
    return per_file.select(
        S.FILE_NAME,
        missing.alias("missing_columns"),
        F.filter(header, lambda x: ~F.array_contains(required, x)).alias("extra_columns"),
        (present == F.filter(required, lambda x: F.array_contains(present, x))).alias("standard_order"),
        "data_lines",
        (F.size(missing) == 0).alias("valid"),
    )
