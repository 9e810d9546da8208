"""Idempotent micro-batch commits for ``foreachBatch`` sinks.

Structured Streaming may replay the last micro-batch after a restart.  A
batch is therefore written to its own folder ``b-<batch id>-<attempt>``
and counts only once its ``_SUCCESS`` marker exists; a replayed batch that
already committed is skipped, and a failed attempt's folder is simply
never read.  Nothing is deleted.  Readers take, per key, the row of the
latest committed batch: an upsert table read by merge-on-read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare_session

_BATCH = re.compile(r"^b-(\d{12})-[0-9a-f]+$")
BATCH_COL = "_batch_id"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch id -> folder of every committed batch of a table."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    out: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _BATCH.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.setdefault(int(m.group(1)), status.getPath().toString())
    return out


def commit_batch(df: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Write one micro-batch's rows once; returns False when the batch was already committed."""
    spark = df.sparkSession
    if batch_id in committed_batches(spark, table_dir):
        return False
    folder = f"{table_dir.rstrip('/')}/b-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(folder)
    return True


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    """All committed rows of a table, with the batch id that wrote them."""
    folders = committed_batches(spark, table_dir)
    if not folders:
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COL} bigint")
    return reader.parquet(*[folders[k] for k in sorted(folders)])


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch (merge-on-read of an upsert table)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", BATCH_COL)


def table_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and what arrives as ``<name>-*.parquet`` as a stream.

    Each may be one file or a folder of part files.  A micro-batch takes as many
    files as make up about ``bytes_per_batch``, so a backlog of small files needs few batches.
    """
    prepare_session(spark)
    # the state of a long-lived stream outgrows the heap of its executors; this store spills to their disks
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{data_dir.rstrip('/')}/{name}{{,-*}}.parquet"))


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
