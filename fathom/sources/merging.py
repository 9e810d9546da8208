"""Tables that hold one row for each key and take in new input run by run.

A run reduces its input to partial results by key, combines them with those of the last
version and publishes the outcome as the next version.  Rows that an earlier run has counted are
marked, by their ids, so input may overlap: several runs give what one run over everything gives.

A version is written under a temporary name and published by one rename, which fails if another
run was faster.  Readers take the latest version; earlier ones stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import Storage

NEW = "_is_new"


def versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of the published versions, the latest last."""
    storage = Storage(spark, table)
    names = (path.getName() for path in storage.listed(storage.path("")))
    return [f"{storage.root}/{name}" for name in sorted(names) if name.startswith("version-")]


def merge_rows(rows: DataFrame, table: str, ids: list[str], reduce: Callable[[DataFrame], DataFrame],
               combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``rows``, which are unique by ``ids``, into ``table``; returns the merged results by key.

    ``reduce`` makes partial results of rows that have a column ``_is_new``, false for those
    that an earlier run has seen.  ``combine`` makes one partial result of several with the same key.
    """
    spark, storage = rows.sparkSession, Storage(rows.sparkSession, table)
    before = versions(spark, table)
    marked = rows.withColumn(NEW, F.lit(True))
    if before:
        seen = spark.read.parquet(*(f"{folder}/seen" for folder in before)).withColumn("_seen", F.lit(True))
        marked = rows.join(seen, ids, "left").withColumn(NEW, F.col("_seen").isNull()).drop("_seen")
    results = reduce(marked)
    if before:
        results = combine(results.unionByName(spark.read.parquet(f"{before[-1]}/results")))
    staging = f"_staging-{uuid.uuid4().hex[:12]}"
    results.write.parquet(f"{storage.root}/{staging}/results")
    marked.filter(NEW).select(*ids).write.parquet(f"{storage.root}/{staging}/seen")
    published = f"version-{len(before) + 1:06d}"
    storage.move(storage.path(staging), published)
    return spark.read.parquet(f"{storage.root}/{published}/results")
