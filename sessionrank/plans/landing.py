"""Jobs over landed CSV files (``activity_lines``: one row per physical line).

Parsing rules are those of :mod:`sessionrank.sources.landing`. Keys stay text
exactly as written (``007``, ``7`` and `` 7`` are different users), and user
ids tie-break by their integer reading, then code-point order.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionrank import schema as S
from sessionrank.functions.columns import is_clean
from sessionrank.operators import cleaning, ranking, sessions
from sessionrank.operators.joins import broadcast_if_small
from sessionrank.plans.store import TEXT_LEADERBOARD_SCHEMA, store_leaderboard
from sessionrank.session import run_dir, table_path
from sessionrank.sinks import writers
from sessionrank.sources import landing as L
from sessionrank.sources.tables import read_lines, read_store

LOG = logging.getLogger(__name__)

LINES_TABLE = "activity_lines"

STORE_ROW_COLUMNS = (S.USER, S.SESSION, S.TIME, S.TYPE, S.PLATFORM)

RAW_STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STORE_ROW_COLUMNS])

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField(S.FILE_NAME, T.StringType()),
        T.StructField(S.LINE_NO, T.LongType()),
        T.StructField(S.LINE, T.StringType()),
        T.StructField(L.REASON, T.StringType()),
    ]
)

INGEST_COLUMNS = (S.FILE_NAME, S.LINE_NO, S.USER, S.SESSION, S.PLATFORM, S.TIME, S.TYPE)


class MalformedInputError(ValueError):
    """Raised when a strict job meets an unusable file or a malformed line."""


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, LINES_TABLE))


def validate_csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: missing required columns, extra columns, column order, data lines, validity."""
    return L.header_report(lines(spark, tables_dir))


def require_valid_headers(report: DataFrame, output: str | None = None) -> None:
    """Reject invalid files.

    Writes the report of every invalid file to ``output`` (by default a fresh
    folder under the shared one) and raises an error that names each column
    missing anywhere, the number of invalid files, and that folder.
    """
    invalid = report.where(~F.col("valid"))
    summary = invalid.select(S.FILE_NAME, F.explode_outer("missing_columns").alias("column")).agg(
        F.count_distinct(S.FILE_NAME).alias("files"), F.array_sort(F.collect_set("column")).alias("columns")
    )
    found = summary.first()
    if found["files"]:
        path = output or run_dir(report.sparkSession, "invalid_headers")
        invalid.write.parquet(path)
        raise MalformedInputError(
            f"invalid CSV headers in {found['files']} files, which lack {', '.join(found['columns'])}; listed in {path}"
        )


def lenient_rows(parsed: DataFrame) -> DataFrame:
    return L.accepted(parsed).select(*INGEST_COLUMNS)


def lenient_ingest_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed rows of well-formed lines with a valid or empty time; other lines are dropped.

    One pass writes the rows as a Parquet table and counts the dropped lines,
    whose number is logged. Returns the rows read back.
    """
    seen = Observation()
    parsed = L.parse_lines(lines(spark, tables_dir)).observe(
        seen, F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col(L.REASON).isNotNull()).alias("dropped")
    )
    rows = lenient_rows(parsed)
    path = output or run_dir(spark, "lenient_ingest_csv")
    writers.write_table(rows, path)
    counts = seen.get
    LOG.warning("lenient CSV ingest dropped %d of %d data lines", counts.get("dropped", 0), counts.get("data_lines", 0))
    return spark.read.schema(rows.schema).parquet(path)


FILE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField(S.FILE_NAME, T.StringType()),
        T.StructField("loaded", T.BooleanType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("first_bad_line", T.LongType()),
        T.StructField(L.REASON, T.StringType()),
    ]
)

# Line faults in the order they are checked; a line's first fault and its
# number travel together as one long, ``line_no * 4 + code``, so the earliest
# fault per file is a plain ``min`` that hash aggregation handles.
FAULT_CODES = {L.UNBALANCED_QUOTE: 1, L.FIELD_COUNT: 2, L.BAD_TIMESTAMP: 3}


STAGED_SCHEMA = T.StructType(
    [
        *[QUARANTINE_SCHEMA[c] for c in (S.FILE_NAME, S.LINE_NO)],
        *S.TEXT_ACTIVITY_SCHEMA.fields,
        T.StructField(L.LINE_FAULT, T.IntegerType()),
    ]
)


def with_fault_codes(parsed: DataFrame) -> DataFrame:
    """Every data line's values and the code of its first fault, null if it has none."""
    codes = F.create_map(*[x for k, v in FAULT_CODES.items() for x in (F.lit(k), F.lit(v))])
    return parsed.select(*INGEST_COLUMNS, codes[F.col(L.LINE_FAULT)].alias(L.LINE_FAULT)).select(*STAGED_SCHEMA.names)


def stage_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Parse every data line once and store it at ``path``, to decide later which files count."""
    writers.write_table(with_fault_codes(L.parse_lines(lines_df)), path)
    return lines_df.sparkSession.read.schema(STAGED_SCHEMA).parquet(path)


def file_report(lines_df: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Per file: loaded, rows_loaded, first_bad_line and reason, all-or-nothing per file.

    A data line is bad for an unbalanced quote, a wrong field count or a bad
    timestamp; a file loads if it is usable and has no bad line. ``staged``
    spares a second parse where the lines are stored already.
    """
    coded = staged if staged is not None else with_fault_codes(L.parse_lines(lines_df))
    per_file = coded.groupBy(S.FILE_NAME).agg(
        F.count(F.lit(1)).alias("_data_lines"),
        F.min(F.col(S.LINE_NO) * 4 + F.col(L.LINE_FAULT)).alias("_first"),
    )
    headers = L.file_headers(lines_df).select(S.FILE_NAME, L.USABLE)
    joined = headers.join(per_file, S.FILE_NAME, "full_outer")
    usable = F.coalesce(F.col(L.USABLE), F.lit(False))
    first_bad = F.expr("_first div 4")
    first_fault = F.create_map(*[x for k, v in FAULT_CODES.items() for x in (F.lit(v), F.lit(k))])[F.col("_first") % 4]
    loaded = usable & F.col("_first").isNull()
    return joined.select(
        S.FILE_NAME,
        loaded.alias("loaded"),
        F.when(loaded, F.coalesce(F.col("_data_lines"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        first_bad.alias("first_bad_line"),
        F.when(loaded, F.lit(None).cast("string"))
        .when(~usable, F.lit(L.MISSING_COLUMN))
        .otherwise(first_fault)
        .alias(L.REASON),
    )


def fail_fast_ingest_csv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load each landed file all or nothing and report per file.

    Every line is parsed once and staged under ``output``. The report is then the
    list of published files: :func:`loaded_rows` shows the rows of loaded files
    only, and before it is written there are none. Returns the report.
    """
    source = lines(spark, tables_dir)
    path = output or run_dir(spark, "fail_fast_ingest_csv")
    staged = stage_lines(source, f"{path}/staged")
    writers.write_table(file_report(source, staged), f"{path}/report")
    return spark.read.schema(FILE_REPORT_SCHEMA).parquet(f"{path}/report")


def loaded_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the files that :func:`fail_fast_ingest_csv` loaded at ``path``."""
    loaded = spark.read.schema(FILE_REPORT_SCHEMA).parquet(f"{path}/report").where("loaded").select(S.FILE_NAME)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{path}/staged")
    return staged.join(broadcast_if_small(loaded), S.FILE_NAME, "left_semi").select(*INGEST_COLUMNS)


def load_file_fail_fast(spark: SparkSession, lines_df: DataFrame, file_name: str) -> DataFrame:
    """Load one landed file, or stop with an error naming the file and its first bad line."""
    one = lines_df.where(F.col(S.FILE_NAME) == F.lit(file_name))
    status = file_report(one).collect()
    if not status:
        raise MalformedInputError(f"{file_name}: no such file")
    row = status[0]
    if not row["loaded"]:
        where = f"line {row['first_bad_line']}" if row["first_bad_line"] is not None else "header"
        raise MalformedInputError(f"{file_name}: {where}: {row[L.REASON]}")
    return lenient_rows(L.parse_lines(one))


OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantine"


def split_outcomes(parsed: DataFrame) -> DataFrame:
    """Every data line once, tagged ``accepted`` (typed values) or ``quarantine`` (raw line and reason)."""
    rejected = F.col(L.REASON).isNotNull()
    return parsed.select(
        F.when(rejected, F.lit(QUARANTINED)).otherwise(F.lit(ACCEPTED)).alias(OUTCOME),
        S.FILE_NAME,
        S.LINE_NO,
        *[F.when(~rejected, F.col(c)).alias(c) for c in (S.USER, S.SESSION, S.PLATFORM, S.TIME, S.TYPE)],
        F.when(rejected, F.col(S.LINE)).alias(S.LINE),
        L.REASON,
    )


def read_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """One side of a table written by :func:`quarantine_malformed_lines`."""
    schema = T.StructType(
        [
            *S.TEXT_ACTIVITY_SCHEMA.fields,
            *[QUARANTINE_SCHEMA[c] for c in (S.FILE_NAME, S.LINE_NO, S.LINE, L.REASON)],
            T.StructField(OUTCOME, T.StringType()),
        ]
    )
    rows = spark.read.schema(schema).parquet(path).where(F.col(OUTCOME) == F.lit(outcome))
    if outcome == QUARANTINED:
        return rows.select(*QUARANTINE_SCHEMA.names)
    return rows.select(*INGEST_COLUMNS)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split data lines into accepted records and a quarantine of rejected lines with reasons.

    One pass writes both, side by side, as ``outcome=accepted`` and
    ``outcome=quarantine`` folders under ``output``; returns the quarantine
    rows read back.
    """
    path = output or run_dir(spark, "quarantine_malformed_lines")
    split_outcomes(L.parse_lines(lines(spark, tables_dir))).write.partitionBy(OUTCOME).parquet(path)
    return read_outcome(spark, path, QUARANTINED)


def csv_leaderboard(rows: DataFrame, n: int = 3) -> DataFrame:
    """Clean parsed rows (text keys) -> distinct sessions -> top ``n`` per platform."""
    keys = rows.select(S.PLATFORM, S.USER, S.SESSION)
    counts = sessions.session_counts(cleaning.clean(keys))
    return ranking.top_n_per_group(counts, n)


def _write_board(spark: SparkSession, top: DataFrame, path: str) -> DataFrame:
    writers.write_result_csv(top, path, ranking.result_order(top))
    return writers.read_csv(spark, path, TEXT_LEADERBOARD_SCHEMA)


def top_users_csv(
    spark: SparkSession,
    tables_dir: str,
    n: int = 3,
    output: str | None = None,
    platforms: Sequence[str] | None = None,
) -> DataFrame:
    """Top ``n`` users per platform straight from landed CSV lines (times are not checked).

    Columns bind by header name; files whose header lacks a required column
    are skipped; ``platforms`` optionally keeps only those platforms. The
    result is written as one CSV file and read back.
    """
    return top_users_from_lines(lines(spark, tables_dir), n, output or run_dir(spark, "top_users_csv"), platforms)


def top_users_from_lines(lines_df: DataFrame, n: int, output: str, platforms: Sequence[str] | None = None) -> DataFrame:
    """:func:`top_users_csv` for any line table."""
    rows = cleaning.select_platforms(L.well_formed(L.parse_lines(lines_df)), platforms)
    return _write_board(lines_df.sparkSession, csv_leaderboard(rows, n), output)


def strict_offender(lines_df: DataFrame, staged: DataFrame) -> tuple[str, int, str] | None:
    """The first unusable file or malformed line, by file name then line, if any."""
    headers = L.file_headers(lines_df)
    unusable = headers.where(~F.col(L.USABLE)).select(
        S.FILE_NAME, F.lit(1).cast("bigint").alias(S.LINE_NO), F.lit(L.MISSING_COLUMN).alias("problem")
    )
    problem = F.col(L.LINE_FAULT)
    bad = staged.where(problem.isin(FAULT_CODES[L.UNBALANCED_QUOTE], FAULT_CODES[L.FIELD_COUNT])).select(
        S.FILE_NAME, S.LINE_NO, F.when(problem == FAULT_CODES[L.FIELD_COUNT], L.FIELD_COUNT).otherwise(L.UNBALANCED_QUOTE).alias("problem")
    )
    first = unusable.unionByName(bad).orderBy(S.FILE_NAME, S.LINE_NO).limit(1).collect()
    return (first[0][S.FILE_NAME], first[0][S.LINE_NO], first[0]["problem"]) if first else None


def strict_leaderboard(lines_df: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` per platform from landed lines, refusing any unusable file or malformed line.

    Raises :class:`MalformedInputError` naming the first offending file and
    line (by file name, then line number) before any result is computed.
    """
    staged = stage_lines(lines_df, run_dir(lines_df.sparkSession, "strict_leaderboard"))
    offender = strict_offender(lines_df, staged)
    if offender is not None:
        file_name, line_no, problem = offender
        if problem == L.MISSING_COLUMN:
            raise MalformedInputError(f"{file_name}: header lacks a required column")
        raise MalformedInputError(f"{file_name}: line {line_no}: {problem}")
    return csv_leaderboard(staged, n)


def top_users_csv_strict(spark: SparkSession, tables_dir: str, n: int = 3, output: str | None = None) -> DataFrame:
    """Like :func:`top_users_csv`, but refuse any unusable file or malformed line.

    On refusal it raises :class:`MalformedInputError` and writes nothing.
    """
    top = strict_leaderboard(lines(spark, tables_dir), n)
    return _write_board(spark, top, output or run_dir(spark, "top_users_csv_strict"))


def top_users_csv_strict_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the strict job answers with: its leaderboard, or none when it refuses the input."""
    try:
        return top_users_csv_strict(spark, tables_dir)
    except MalformedInputError as refusal:
        LOG.warning("strict CSV leaderboard refused its input: %s", refusal)
        return spark.createDataFrame([], TEXT_LEADERBOARD_SCHEMA)


def converted_rows(parsed: DataFrame) -> DataFrame:
    """Rows the converter stores: accepted lines with clean keys, in store column order."""
    return cleaning.clean(L.accepted(parsed)).select(*STORE_ROW_COLUMNS)


def convert_csv_to_parquet(
    spark: SparkSession, tables_dir: str, output: str | None = None, summary_metadata: bool = True
) -> DataFrame:
    """Convert landed CSV lines into a Parquet store partitioned by platform.

    Keeps accepted lines (valid or empty time) whose keys are present and not
    exact sentinels; keys stay text and times are parsed. Snappy, by default
    with summary metadata files. Returns the store read back.
    """
    path = output or run_dir(spark, "convert_csv_to_parquet")
    rows = converted_rows(L.parse_lines(lines(spark, tables_dir)))
    writers.write_store(rows, path, summary_metadata=summary_metadata)
    return read_store(spark, path)


def land_csv_to_parquet_raw(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Land CSV lines in the partitioned store as text, dropping only null-key rows.

    Sentinels stay and ``activity_time`` keeps its written text, valid or not.
    """
    parsed = L.well_formed(L.parse_lines(lines(spark, tables_dir)))
    rows = cleaning.drop_null_keys(parsed).select(
        S.USER, S.SESSION, F.col(L.TIME_TEXT).alias(S.TIME), S.TYPE, S.PLATFORM
    )
    path = output or run_dir(spark, "land_csv_to_parquet_raw")
    writers.write_store(rows, path, summary_metadata=True)
    stored = spark.read.schema(RAW_STORE_SCHEMA).parquet(path)
    return stored.withColumn(S.PLATFORM, F.coalesce(F.col(S.PLATFORM), F.lit("")))


STORE_OUTCOME = "store"


def convert_csv_with_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Convert to the partitioned store and write every rejected line, with its reason, to quarantine.

    One pass writes both: ``<output>/outcome=store`` is the store, partitioned
    by platform, and ``<output>/outcome=quarantine`` holds rejected lines (read
    them with :func:`read_quarantine`). Lines failing only the key tests are
    dropped without quarantine. Returns the stored rows read back.
    """
    path = output or run_dir(spark, "convert_csv_with_quarantine")
    parsed = L.parse_lines(lines(spark, tables_dir))
    rejected = F.col(L.REASON).isNotNull()
    kept = parsed.where(rejected | is_clean())
    both = kept.select(
        F.when(rejected, F.lit(QUARANTINED)).otherwise(F.lit(STORE_OUTCOME)).alias(OUTCOME),
        *[F.when(~rejected, F.col(c)).alias(c) for c in (S.USER, S.SESSION, S.TIME, S.TYPE)],
        *[F.when(rejected, F.col(c)).alias(c) for c in (S.FILE_NAME, S.LINE_NO, S.LINE, L.REASON)],
        F.when(~rejected, F.col(S.PLATFORM)).alias(S.PLATFORM),
    )
    (
        both.write.option("compression", "snappy")
        .option("maxRecordsPerFile", writers.MAX_RECORDS_PER_FILE)
        .partitionBy(OUTCOME, S.PLATFORM)
        .parquet(path)
    )
    return read_store(spark, f"{path}/{OUTCOME}={STORE_OUTCOME}")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by :func:`convert_csv_with_quarantine` at ``path``."""
    schema = T.StructType([*QUARANTINE_SCHEMA.fields, T.StructField(OUTCOME, T.StringType())])
    rows = spark.read.schema(schema).parquet(path).where(F.col(OUTCOME) == F.lit(QUARANTINED))
    return rows.select(*QUARANTINE_SCHEMA.names)


def convert_then_top_users(spark: SparkSession, tables_dir: str, n: int = 3, output: str | None = None) -> DataFrame:
    """Nightly workload: convert landed CSV to the store, then rank users from the store.

    The leaderboard input is read back from the written store; lines with
    invalid times therefore do not count.
    """
    path = output or run_dir(spark, "convert_then_top_users")
    convert_csv_to_parquet(spark, tables_dir, f"{path}/store", summary_metadata=False)
    top = store_leaderboard(read_store(spark, f"{path}/store"), n)
    return _write_board(spark, top, f"{path}/result")


def top_users_csv_quarantined(spark: SparkSession, tables_dir: str, n: int = 3, output: str | None = None) -> DataFrame:
    """Robust leaderboard from CSV: lenient parse, platform normalization, cleaning, quarantine.

    One pass writes every data line to ``<output>/lines``, accepted and
    quarantined side by side (see :func:`read_outcome`); the leaderboard is
    then built from the accepted side, written as one CSV file and read back.
    """
    path = output or run_dir(spark, "top_users_csv_quarantined")
    split_outcomes(L.parse_lines(lines(spark, tables_dir))).write.partitionBy(OUTCOME).parquet(f"{path}/lines")
    accepted = read_outcome(spark, f"{path}/lines", ACCEPTED).select(S.PLATFORM, S.USER, S.SESSION)
    top = csv_leaderboard(cleaning.normalize_platform(accepted), n)
    return _write_board(spark, top, f"{path}/result")
