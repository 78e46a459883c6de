"""Tables for tests, and their rows through Spark and DuckDB."""

import os

import duckdb

# Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be set.
DATA_DIR = os.environ["TEST_DATA_DIR"]

PROJECT_TABLES = ("activity_log", "activity_lines", "stored_activity", "feed_records")


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each project table registered as a view under its name."""
    con = duckdb.connect()
    for table in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str):
    return sorted((tuple(r) for r in duck(folder).execute(sql).fetchall()), key=repr)
