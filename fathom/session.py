"""Session helpers: table reading and the shared folders jobs write to.

Jobs never invent a machine-local temporary folder.  Written tables,
streaming checkpoints and lineage cut points live under the folder the
cluster names in ``spark.checkpoint.dir``; only when that setting is unset
(a local session, as in tests) is a folder under the session's warehouse
directory registered in its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Setting that overrides where step tables and lineage are stored.
OUTPUT_DIR_CONF = "spark.fathom.outputDir"

READ_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
TASK_READS = "16m"  # compressed columns take many times their size once a task groups their values


def build_session(master: str = "local[*]", app_name: str = "fathom",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on (UTC timestamps, AQE), and bound what a task reads unless the session does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if spark.conf.get(READ_SIZE_CONF, None) is None:
        spark.conf.set(READ_SIZE_CONF, TASK_READS)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registering one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which step tables and lineage documents are stored."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/fathom-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete output."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
