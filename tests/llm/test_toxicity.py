"""Toxicity scores on held-out labels and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fathom.llm import toxicity
from fathom.session import read_table


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = toxicity.scored_documents(spark, folder).filter("held_out")
    rows = scored.join(read_table(spark, folder, "labels"), "doc_id").select("predicted", "toxic").collect()
    caught = sum(r["predicted"] for r in rows if r["toxic"])
    wrong = sum(r["predicted"] for r in rows if not r["toxic"])
    toxic = sum(r["toxic"] for r in rows)
    assert caught >= 0.75 * toxic and wrong <= 0.02 * (len(rows) - toxic)


def test_odd_rows(spark):
    # texts made up for this test
    toxic = ["you are an IDIOT and a moron", "what a moron", "I say you are stupid and more than that", "scum"]
    rows = [(i, toxic[i % 4] + f" {i}" if i % 3 == 0 else f"a calm day for you, number {i}", i % 3 == 0)
            for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    model = toxicity.fit(labelled.withColumn("toxic", F.col("toxic").cast("int")))
    docs = spark.createDataFrame(
        [(1, None, 5.0), (2, "", 5.0), (3, "what a moron you are", 5.0), (4, "fine words " * 50_000, 5.0), (4, "", 5.0)],
        "doc_id long, text string, score double")
    got = [(r["doc_id"], r["score"]) for r in model.score(docs).collect()]
    assert len(got) == 5 and all(0 <= s <= 1 for _, s in got)
    assert [s >= 0.5 for _, s in got] == [False, False, True, False, False]
    assert model.score(docs.limit(0)).count() == 0


def test_without_labels_scores_are_the_share(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert toxicity.fit(none).score(docs).first()["score"] == 0.0
