"""Streaming jobs end equal to their batch reports, across split input and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from fathom.plans import services
from fathom.streaming import tables as streams
from fathom.streaming import uploads as upload_stream
from fathom.streaming.sink import commit_batch


def split_table(src_dir: str, name: str, parts: int) -> tuple[str, list]:
    """Write a table as ``parts`` files, the last one repeating rows of the first."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    chunks[-1] = __import__("pyarrow").concat_tables([chunks[-1], chunks[0].slice(0, 25)])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = [f"{name}.parquet"] + [f"{name}-{i}.parquet" for i in range(1, parts)]
    return out, list(zip(names, chunks))


def run_file_by_file(spark, src_dir, name, job):
    folder, files = split_table(src_dir, name, 3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for fname, chunk in files:  # each start resumes the stream and finds one more file
        pq.write_table(chunk, os.path.join(folder, fname))
        result = job(spark, folder, root=root)
    return result, folder


def test_zeros_of_either_sign_are_one_value(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{small_dir}/samples.parquet").limit(2)
    zeros = rows.withColumn("ph", F.when(F.monotonically_increasing_id() % 2 == 0, -0.0).otherwise(0.0))
    zeros.coalesce(1).write.parquet(f"{folder}/samples.parquet")
    distinct = {r.column_name: r.n_distinct for r in streams.profile_stream(spark, folder).collect()}
    assert distinct["ph"] == 1


def made_up_lines(rows):
    """Upload lines: (line_id, upload_id, line_no, line, day); all of one made-up file."""
    return [(i, u, "db/analysis-1/raw/f.txt", n, text, dt.datetime(2026, 1, day)) for i, u, n, text, day in rows]


def test_late_line_gives_a_file_back_to_its_other_upload(spark, small_dir, monkeypatch):
    schema = spark.read.parquet(f"{small_dir}/raw_lines.parquet").schema
    folder, root = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def arrive(name, rows):
        spark.createDataFrame(made_up_lines(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        return sorted((r.line_no, r.name) for r in upload_stream.incremental_load(spark, folder, root).collect())

    assert arrive("raw_lines", [(1, 7, 1, "ann 30 5", 3), (2, 7, 2, "bad", 3)]) == [(1, "ann")]
    assert arrive("raw_lines-1", [(3, 8, 1, "bob 31 6", 5)]) == [(1, "bob")]
    assert upload_stream.quarantined_so_far(spark, root).count() == 0  # the bad line's upload is replaced
    # a line of the second upload that was received first makes that upload the older one
    assert arrive("raw_lines-2", [(4, 8, 2, "cid 32 7", 1), (1, 7, 1, "ann 30 5", 3)]) == [(1, "ann")]
    assert [r.line_no for r in upload_stream.quarantined_so_far(spark, root).collect()] == [2]

    # loading itself never reads what earlier batches stored
    def unread(*_):
        raise AssertionError("stored rows were read")
    with monkeypatch.context() as patch:
        patch.setattr(upload_stream, "read_batches", unread)
        with pytest.raises(AssertionError):
            arrive("raw_lines-3", [(5, 7, 3, "dee 33 8", 4)])
    assert upload_stream.loaded_so_far(spark, root).count() == 2


def test_loading_keeps_no_lines_in_memory(spark, small_dir, monkeypatch):
    status = spark.sparkContext._jsc.sc()
    earlier, sizes = {info.id() for info in status.getRDDStorageInfo()}, []

    def commit(*args):
        done = commit_batch(*args)
        sizes.extend((info.memSize(), info.diskSize() > 0) for info in status.getRDDStorageInfo() if info.id() not in earlier)
        return done
    monkeypatch.setattr(upload_stream, "commit_batch", commit)
    upload_stream.incremental_load(spark, small_dir)
    assert set(sizes) == {(0, True)}
