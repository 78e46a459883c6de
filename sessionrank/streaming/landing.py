"""Streaming jobs over landed CSV files arriving as line tables.

New files of line rows (``file_name, line_no, line, received_at``) land in a
folder, in any order. Each micro-batch is parsed by the batch rules
(:mod:`sessionrank.sources.landing`) with the headers that have arrived so far;
lines whose header has not arrived wait for it. No file is held as one value:
its lines are parsed by as many tasks as the input splits into, and a file may
arrive in several parts.

Output lies in folders named after the micro-batch that wrote it, and a re-run
micro-batch replaces its own, so every line counts once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionrank import schema as S
from sessionrank.functions.columns import is_clean
from sessionrank.operators import cleaning
from sessionrank.sources import landing as L
from sessionrank.streaming import feed as FEED

TEXT_COUNTS_SCHEMA = S.TEXT_LEADERBOARD_SCHEMA

KEYS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (S.PLATFORM, S.USER, S.SESSION)])

EPOCH = "epoch"


def _each_batch(held: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that gives ``write`` the parsed lines whose header has arrived.

    Most files arrive with their header and need nothing else. Headers are also kept
    under ``held``, and are opened again only for lines whose header came in an earlier
    micro-batch. Lines that arrive before their header wait there until a later
    micro-batch brings it. Nothing depends on the order or the times of arrival.
    Folders are written per epoch, so a re-run micro-batch replaces what it wrote before.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession

        def stored(rows: DataFrame, name: str) -> DataFrame:
            path = f"{held}/{name}/{EPOCH}={epoch}"
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(S.LINES_SCHEMA).parquet(path)

        batch = batch.select(*S.LINES_SCHEMA.names)
        headers = stored(batch.where(F.col(S.LINE_NO) == 1), "headers")
        names = headers.select(S.FILE_NAME).distinct()
        data = batch.where(F.col(S.LINE_NO) != 1)
        ready = data.join(names, S.FILE_NAME, "left_semi")
        alone = stored(data.join(names, S.FILE_NAME, "left_anti"), "alone")
        if epoch > 0:
            waited = spark.read.schema(S.LINES_SCHEMA).parquet(f"{held}/waiting/{EPOCH}={epoch - 1}")
            ready = ready.union(waited.join(names, S.FILE_NAME, "left_semi"))
            waiting = waited.join(names, S.FILE_NAME, "left_anti")
            if not alone.isEmpty():
                kept = T.StructType([*S.LINES_SCHEMA.fields, T.StructField(EPOCH, T.LongType())])
                earlier = spark.read.schema(kept).parquet(f"{held}/headers").where(F.col(EPOCH) < epoch).drop(EPOCH)
                earlier = earlier.join(alone.select(S.FILE_NAME).distinct(), S.FILE_NAME, "left_semi").select(*batch.columns)
                found = earlier.select(S.FILE_NAME).distinct()
                headers = headers.union(earlier)
                ready = ready.union(alone.join(found, S.FILE_NAME, "left_semi"))
                alone = alone.join(found, S.FILE_NAME, "left_anti")
            alone = waiting.union(alone)
        stored(alone.select(*batch.columns), "waiting")
        write(L.parse_lines(headers.union(ready.select(*batch.columns))), epoch)

    return handle


def _start(
    lines: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
    state_partitions: int | None,
) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(_each_batch(f"{checkpoint}/landed", write))
    return FEED.start_query(writer, checkpoint, trigger, state_partitions=state_partitions)


def quarantine_lines(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Add every rejected line of arriving files, with its reason, to a quarantine table."""

    def write(parsed: DataFrame, epoch: int) -> None:
        L.rejected(parsed).write.mode("overwrite").parquet(f"{table}/{EPOCH}={epoch}")

    return _start(lines, write, checkpoint, trigger, state_partitions)


def convert_lines(
    lines: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Convert arriving CSV files into the platform-partitioned store, each file once.

    Stores accepted lines (valid or empty time) with clean keys: text keys,
    parsed time; a file delivered under two names is converted twice. Within a
    platform's folder, rows lie by the epoch that wrote them.
    """

    def write(parsed: DataFrame, epoch: int) -> None:
        rows = cleaning.clean(L.accepted(parsed)).select(S.USER, S.SESSION, S.TIME, S.TYPE, S.PLATFORM)
        (
            rows.withColumn(EPOCH, F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(S.PLATFORM, EPOCH)
            .parquet(store)
        )

    return _start(lines, write, checkpoint, trigger, state_partitions)


def clean_keys_of_lines(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Add the clean (platform, user, session) keys of well-formed arriving lines to a table.

    Times are not checked. The table feeds :func:`running_top_users_of_keys`,
    which counts a key once, also if a re-run micro-batch writes it again.
    """

    def write(parsed: DataFrame, epoch: int) -> None:
        keys = cleaning.clean(L.well_formed(parsed).select(S.PLATFORM, S.USER, S.SESSION))
        keys.write.mode("overwrite").parquet(f"{table}/{EPOCH}={epoch}")

    return _start(lines, write, checkpoint, trigger, state_partitions)


OUTCOME, KEYS, REJECTED = "outcome", "keys", "rejected"


def sort_lines(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Do the work of :func:`clean_keys_of_lines` and :func:`quarantine_lines` with one parse.

    Clean keys lie in ``<table>/outcome=keys`` (see :func:`sorted_keys`), rejected lines with
    their reasons in ``<table>/outcome=rejected``. A well-formed line with a bad time is in both.
    """

    def write(parsed: DataFrame, epoch: int) -> None:
        reason = F.col(L.REASON)
        keyed = (reason.isNull() | (reason == F.lit(L.BAD_TIMESTAMP))) & is_clean()
        outcomes = F.array_compact(F.array(F.when(keyed, F.lit(KEYS)), F.when(reason.isNotNull(), F.lit(REJECTED))))
        rows = parsed.withColumn(OUTCOME, F.explode(outcomes))
        of_keys = [F.when(F.col(OUTCOME) == KEYS, F.col(c)).alias(c) for c in KEYS_SCHEMA.names]
        of_rejected = [F.when(F.col(OUTCOME) == REJECTED, F.col(c)).alias(c) for c in (S.FILE_NAME, S.LINE_NO, S.LINE, L.REASON)]
        (
            rows.select(*of_keys, *of_rejected, OUTCOME, F.lit(epoch).alias(EPOCH))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(OUTCOME, EPOCH)
            .parquet(table)
        )

    return _start(lines, write, checkpoint, trigger, state_partitions)


def sorted_keys(table: str) -> str:
    """Where :func:`sort_lines` puts clean keys, as a pattern, since there may be none yet."""
    return f"{table}/{OUTCOME}={KEYS}/*"


def read_keys_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keys appended by :func:`clean_keys_of_lines` or :func:`sort_lines`, in the order they were written."""
    reader = spark.readStream.schema(KEYS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table).select(*KEYS_SCHEMA.names)


def running_top_users_of_keys(
    keys: DataFrame,
    output: str,
    checkpoint: str,
    n: int = 3,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Exact running top ``n`` users per platform (text user ids) over a stream of clean keys.

    The leaderboard is published after every micro-batch.
    """
    counts = FEED.distinct_session_counts(keys)
    handle = FEED.board_publisher(output, n, S.SESSION_COUNT, TEXT_COUNTS_SCHEMA)
    return FEED.start_query(
        counts.writeStream.outputMode("update").foreachBatch(handle),
        checkpoint,
        trigger,
        state_partitions=state_partitions,
    )
