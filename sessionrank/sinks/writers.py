"""Writers for results, exported CSV data sets and the partitioned store.

CSV options are chosen so that data written here reads back unchanged:
quotes inside values are doubled (RFC 4180), spaces around values are kept,
timestamps keep six fractional digits without a zone, and values may span
lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from sessionrank import schema as S

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# On read, an unquoted empty field is null and a quoted empty field ("") is
# the empty string. Spark nulls every field equal to ``nullValue``, so it is
# set to a lone NUL character, which text values do not consist of.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

FORMATS = ("parquet", "csv")


def _mode(overwrite: bool) -> str:
    # "errorifexists" refuses a path that already exists.
    return "overwrite" if overwrite else "errorifexists"


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a CSV data set (one file per partition) with a header."""
    df.write.options(**CSV_WRITE_OPTIONS).mode(_mode(overwrite)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV data set written by :func:`write_csv`; the header must match ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_result_csv(df: DataFrame, path: str, order: Sequence[Column], overwrite: bool = False) -> None:
    """Write a small result as one ordered CSV file with a header.

    The result's last stage runs as one task (no extra shuffle), which suits
    leaderboards (at most N rows per platform); it is not meant for full tables.
    """
    write_csv(df.coalesce(1).sortWithinPartitions(*order), path, overwrite)


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    order: Sequence[Column] | None = None,
    overwrite: bool = False,
) -> None:
    """Write a result as Parquet or as one CSV file, refusing an existing path unless overwriting."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    if fmt == "csv":
        write_result_csv(df, path, order or [], overwrite)
    else:
        out = df.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)
        out.write.mode(_mode(overwrite)).parquet(path)


def read_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a result written by :func:`write_result`."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


# Rows per written store file at most, so a task holding much of one
# platform still writes files of a bounded size (about a GiB of activity rows).
MAX_RECORDS_PER_FILE = 10_000_000


def write_store(
    df: DataFrame,
    path: str,
    partition_column: str = S.PLATFORM,
    overwrite: bool = False,
    summary_metadata: bool = False,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Write a Parquet store partitioned by one column, Snappy-compressed.

    Each task writes files per partition value it holds (Spark sorts rows by
    the value inside the task), so no shuffle is added. With
    ``summary_metadata`` the ``_metadata`` and ``_common_metadata`` summary
    files are written as well; writing them reads every footer at commit, so
    leave it off for stores of very many files.
    """
    writer = (
        df.write.mode(_mode(overwrite))
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_column)
    )
    if summary_metadata:
        writer = writer.option("parquet.summary.metadata.level", "ALL")
    writer.parquet(path)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write rows as a plain Parquet table."""
    df.write.mode(_mode(overwrite)).parquet(path)
