"""Reading and storing tables for the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionrank.session import run_dir, table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
