"""Incremental data-load: upload lines loaded as they arrive, re-uploads replacing earlier ones.

A micro-batch (after stateful de-duplication of ``line_id``) reads nothing but
its own lines.  It commits

1. its parsed lines, valid and quarantined ones apart, with their upload;
2. the earliest arrival of each upload that it holds lines of.

Which upload of an object is current follows from the second table, one small
row per upload and batch, when the loaded table is read: rows of replaced
uploads then drop out by a semi-join.  They stay stored, as a late line can
make an upload older and so give the object back to another one.  Lines may arrive in
any order and days late; a restart resumes from the checkpoint and replays at
most the last batch, which the commits skip.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources import uploads as up
from .sink import commit_batch, read_batches, run_available, table_stream

LOADED = "dataset string, object_key string, line_no int, name string, age int, amount int"
QUARANTINED = "object_key string, line_no int, line string, reason string"
UPLOADS = "object_key string, upload_id bigint, received_at timestamp"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _of_current_uploads(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Stored rows of each object's current upload."""
    rows = read_batches(spark, f"{root}/{table}", f"{schema}, upload_id bigint")
    uploads = read_batches(spark, f"{root}/uploads", UPLOADS)
    if rows is None or uploads is None:
        return spark.createDataFrame([], schema)
    current = up.current_uploads(uploads).select("object_key", F.col("current_upload_id").alias("upload_id"))
    return rows.join(current, on=["object_key", "upload_id"], how="left_semi").select(*_names(schema))


def loaded_so_far(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table stored below ``root``: one typed row per valid current line."""
    return _of_current_uploads(spark, root, "loaded", LOADED)


def quarantined_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Current lines stored below ``root`` that could not be parsed, with the reason."""
    return _of_current_uploads(spark, root, "quarantine", QUARANTINED)


def incremental_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load uploads continuously; the final table equals the batch data-load over all lines."""
    root = root or new_run_dir(spark, "incremental_load")

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = up.parsed_lines(batch).persist(StorageLevel.DISK_ONLY)  # in memory, a task would hold all its lines
        try:
            commit_batch(parsed.filter("reason is null").select(*_names(LOADED), "upload_id"),
                         f"{root}/loaded", batch_id)
            commit_batch(parsed.filter("reason is not null").select(*_names(QUARANTINED), "upload_id"),
                         f"{root}/quarantine", batch_id)
            commit_batch(parsed.groupBy("object_key", "upload_id").agg(F.min("received_at").alias("received_at")),
                         f"{root}/uploads", batch_id)
        finally:
            parsed.unpersist()

    stream = table_stream(spark, data_dir, "raw_lines").dropDuplicates(["line_id"])
    run_available(stream.writeStream.outputMode("append").foreachBatch(load), f"{root}/checkpoint")
    return loaded_so_far(spark, root)
