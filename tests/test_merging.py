"""Several runs over overlapping parts of the input give what one run over all of it gives."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from fathom.sources.merging import merge_rows, versions


def test_each_run_publishes_a_version(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, key string")

    def merge(rows):
        out = merge_rows(rows, table, ["id"], lambda r: r.groupBy("key").agg(F.count_if("_is_new").alias("n")),
                         lambda r: r.groupBy("key").agg(F.sum("n").alias("n")))
        return {r.key: r.n for r in out.collect()}

    assert merge(df.filter("id < 3")) == {"a": 2}
    assert merge(df) == {"a": 2, "b": 1} and merge(df) == {"a": 2, "b": 1}
    assert len(versions(spark, table)) == 3
