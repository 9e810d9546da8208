"""Streaming jobs: the batch reports kept up to date as rows arrive.

Each job reads its table as a file stream, keeps exactly-once state in a
checkpoint (stateful de-duplication and aggregation), and commits every
micro-batch idempotently (:mod:`.sink`).  Running a job again with the same
``root`` resumes from its checkpoint; the final table equals the batch
report over all rows, however the rows were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import FLOAT_TYPES, as_number, is_finite, kind_of
from ..operators.cleaning import normalize
from ..operators.profile import profile_of_counts
from ..plans.lineage import manifest_columns, manifest_state
from ..plans.requests import validated
from ..session import new_run_dir
from .sink import BATCH_COL, commit_batch, latest_per_key, read_batches, run_available, table_stream


def _upsert_sink(table_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, table_dir, batch_id)
    return sink


def clean_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean samples as they arrive: drop unusable rows and repeats across batches.

    Stateful ``dropDuplicates`` over the whole cleaned row keeps each row
    once even when copies arrive in different batches; the Parquet file
    sink appends exactly once.
    """
    root = root or new_run_dir(spark, "clean_stream")
    stream = table_stream(spark, data_dir, "samples")
    cleaned = normalize(stream)
    cleaned = cleaned.dropna().dropDuplicates()
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", f"{root}/cleaned")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.schema(cleaned.schema).parquet(f"{root}/cleaned")


def profile_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Column profile of the samples kept current from a stream.

    State is one count per (column, distinct value), so exact distinct
    counts, null counts, ranges and means follow from it at any time.
    """
    root = root or new_run_dir(spark, "profile_stream")
    stream = table_stream(spark, data_dir, "samples")
    entries = []
    for name in stream.columns:
        ranged = kind_of(stream.schema[name].dataType) in ("numeric", "time")
        num = as_number(stream, name)
        # adding 0.0 turns -0.0 into 0.0, as both are one value
        value = F.col(name) + F.lit(0.0) if isinstance(stream.schema[name].dataType, FLOAT_TYPES) else F.col(name)
        entries.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"),
                                (F.when(is_finite(num), num) if ranged else F.lit(None).cast("double")).alias("num")))
    cells = stream.select(F.explode(F.array(*entries)).alias("c")).select("c.*")
    state = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.max("num").alias("num"))
    writer = state.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{root}/state"))
    run_available(writer, f"{root}/checkpoint")
    counts = read_batches(spark, f"{root}/state", "column_name string, value string, n bigint, num double")
    if counts is None:  # nothing has arrived yet
        counts = spark.createDataFrame([], f"column_name string, value string, n bigint, num double, {BATCH_COL} bigint")
    return profile_of_counts(latest_per_key(counts, ["column_name", "value"]), stream.columns)


def job_status_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current status per job from polls arriving in any order, however late."""
    root = root or new_run_dir(spark, "job_status_stream")
    polls = table_stream(spark, data_dir, "service_updates").dropDuplicates(["update_id"])
    state = polls.groupBy("job_id").agg(
        F.max(F.struct("reported_at", "update_id", "status")).alias("_l"),
        F.count(F.lit(1)).alias("n_polls"))
    out = state.select("job_id", F.col("_l.status").alias("status"),
                       F.col("_l.reported_at").alias("reported_at"), F.col("n_polls").cast("bigint"))
    writer = out.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{root}/status"))
    run_available(writer, f"{root}/checkpoint")
    return latest_per_key(read_batches(spark, f"{root}/status"), ["job_id"]).select(
        "job_id", "status", "reported_at", "n_polls")


def manifest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The dataset manifest maintained from bookkeeping documents as they are inserted."""
    root = root or new_run_dir(spark, "manifest_stream")
    docs = table_stream(spark, data_dir, "lineage_records").filter(F.col("minio_path").isNotNull()) \
        .dropDuplicates(["record_id"])
    writer = manifest_state(docs).writeStream.outputMode("update") \
        .foreachBatch(_upsert_sink(f"{root}/manifest"))
    run_available(writer, f"{root}/checkpoint")
    return manifest_columns(latest_per_key(read_batches(spark, f"{root}/manifest"), ["minio_path"]))


def request_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate requests as they arrive and keep the current request per analysis.

    Invalid requests are quarantined batch by batch; valid ones update an
    aggregation keyed by analysis, so a late-arriving older submission never
    replaces a newer one.
    """
    root = root or new_run_dir(spark, "request_stream")
    checked = validated(table_stream(spark, data_dir, "playbooks")).dropDuplicates(["request_id"])
    quarantine = f"{root}/quarantine"
    bad = checked.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    q_writer = bad.writeStream.format("parquet").outputMode("append").option("path", quarantine)
    run_available(q_writer, f"{root}/checkpoint-quarantine")
    valid = checked.filter(F.col("reason").isNull())
    state = valid.groupBy("database_id", "analysis_id").agg(
        F.max(F.struct("received_at", "request_id", F.size("jobs").alias("n_steps"))).alias("_c"),
        F.count(F.lit(1)).alias("n_submissions"))
    out = state.select("database_id", "analysis_id", F.col("_c.request_id").alias("request_id"),
                       F.col("_c.received_at").alias("received_at"),
                       F.col("n_submissions").cast("bigint"), F.col("_c.n_steps").cast("int").alias("n_steps"))
    writer = out.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{root}/current"))
    run_available(writer, f"{root}/checkpoint")
    return latest_per_key(read_batches(spark, f"{root}/current"), ["database_id", "analysis_id"]).select(
        "database_id", "analysis_id", "request_id", "received_at", "n_submissions", "n_steps")
