"""Readers for activity tables stored as Parquet.

Readers apply an explicit schema, so columns bind by name, partition values
are never type-inferred, and Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank import schema as S


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """The activity table (integer user ids, uncleaned)."""
    return spark.read.schema(S.ACTIVITY_SCHEMA).parquet(path)


def read_store(spark: SparkSession, path: str, platforms: Sequence[str] | None = None) -> DataFrame:
    """The platform-partitioned activity store, optionally for some platforms only.

    ``platforms`` (matched exactly) becomes a partition filter on a
    ``platform=<value>`` folder layout, so other folders are never listed or
    read; on a single Parquet file it is a pushed-down row-group filter.

    Stores written by this package hold no null platform, and Hive-style
    folders cannot tell an empty platform from a null one, so the default
    partition reads back as the empty platform.
    """
    df = spark.read.schema(S.STORE_SCHEMA).parquet(path)
    if platforms:
        wanted = list(platforms)
        cond = F.col(S.PLATFORM).isin(wanted)
        if "" in wanted:
            cond = cond | F.col(S.PLATFORM).isNull()
        df = df.where(cond)
    return df.withColumn(S.PLATFORM, F.coalesce(F.col(S.PLATFORM), F.lit(""))).select(*S.STORE_SCHEMA.names)


def read_platform_folder(spark: SparkSession, store_root: str, folder: str) -> DataFrame:
    """One ``platform=<value>`` folder of a store, with ``platform`` restored from its name."""
    df = spark.read.option("basePath", store_root).schema(S.STORE_SCHEMA).parquet(folder)
    return df.withColumn(S.PLATFORM, F.coalesce(F.col(S.PLATFORM), F.lit("")))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The delivered feed records as a table."""
    return spark.read.schema(S.FEED_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files as one row per physical line."""
    return spark.read.schema(S.LINES_SCHEMA).parquet(path)
