"""Spark session defaults and the shared working folder.

Jobs that must write (result files, converted stores, streaming checkpoints)
place their output under the cluster's shared folder, the one named by
``spark.checkpoint.dir``. The folder is read from the session; only a local
session without one gets a fresh private folder, so that tests and laptop runs
work without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults for a session that runs these jobs. AQE re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions.
# Streaming state lives in RocksDB on local disk, not in the executor heap.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commits write a changelog instead of a full RocksDB checkpoint each trigger.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores of an executor share one bounded memory budget; the rest stays on disk.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int = 8,
    app_name: str = "sessionrank",
    driver_memory: str = "8g",
    **conf: str,
) -> SparkSession:
    """Create (or return) a session configured with :data:`SESSION_DEFAULTS`.

    ``master`` is set only when given, so a master chosen by ``spark-submit``
    is kept. ``driver_memory`` applies when this call starts the JVM, as it
    does for a local session, whose executors share the driver's heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.driver.memory"] = driver_memory
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes per shuffle partition: small enough to aggregate and sort in an
# executor core's share of memory without heavy spilling, large enough to keep
# task overhead low.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 8) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``.

    Set it as ``spark.sql.shuffle.partitions`` (or AQE's initial partition
    number); adaptive execution then coalesces partitions that turn out small.
    At 100 TB of input this gives about 400,000 partitions before coalescing.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).
    A local-mode session without one gets a private temporary folder; any other
    session must name a shared folder, because executors on other hosts cannot
    see a machine-local one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="sessionrank-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/sessionrank/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, table: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"
