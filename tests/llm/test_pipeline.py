"""The corpus pipeline: each stage's decisions, and the whole run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for this test: toxic ones, near copies, repeated lines and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    story = " ".join(f"word{i}" for i in range(200))
    notice = "first line of it\nsecond line of it\nthird line of it"
    rows = [(i, f"You are a stupid idiot, number {i}" if i % 4 == 0 else f"Quiet text {i} on topic {i * 7} and {i * 11}.",
             "en", "a" if i % 3 else "b", 30) for i in range(400)]
    rows += [(1001, story, "en", "a", 1), (1002, story + " end", "en", "a", 1), (1003, notice, "en", "b", 1),
             (1004, "own\n" + notice, "de", "b", 1), (1005, notice, None, None, None), (1006, None, None, "a", None),
             (None, "no id", "en", "b", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic")).write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_filter_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.without_toxic(spark, docs, folder)
    ids = {r["doc_id"] for r in clean.collect()}
    assert ids == {i for i in range(400) if i % 4} | set(range(1001, 1007)) | {None}
    lined = corpus_pipeline.without_repeated_lines(spark, clean, folder)
    texts = {r["doc_id"]: r["text"] for r in lined.collect()}
    assert texts[1004] == "own" and 1005 not in texts and 1006 in texts and None in texts
    single = corpus_pipeline.without_near_copies(spark, lined, folder)
    kept = {r["doc_id"] for r in single.collect()}
    assert set(texts) - kept == {1002}
    assert single.columns == docs.columns


def test_run_gives_tokens(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert out.filter("not restored").count() == 0
    assert 150 < out.count() < 307
