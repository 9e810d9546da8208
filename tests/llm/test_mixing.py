"""Raking to target shares, and sampling by the fitted probabilities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fathom.llm import mixing

SCHEMA = "doc_id long, text string, source string, lang string, topic string, mass string"


def share(df, column):
    rows = df.groupBy(column).agg(F.sum("weight").alias("w")).collect()
    return {r[column]: r["w"] / sum(x["w"] for x in rows) for r in rows}


def test_shares_fit_the_targets(spark):
    cells = spark.createDataFrame([("a", "en", 700.0), ("a", "de", 100.0), ("b", "en", 150.0), ("b", "de", 300.0),
                                   (None, "en", 200.0), (None, "de", 50.0)], "source string, lang string, mass double")
    targets = {
        "source": spark.createDataFrame([("a", 2.0), ("b", 1.0), (None, 1.0), ("absent", 5.0)], "value string, share double"),
        "lang": spark.createDataFrame([("en", 0.6), ("de", 0.4)], "value string, share double")}
    fitted = mixing.rake(cells, targets, keep=0.4, tolerance=1e-6)
    assert share(fitted, "source") == pytest.approx({"a": 0.5, "b": 0.25, None: 0.25}, abs=0.001)
    assert share(fitted, "lang") == pytest.approx({"en": 0.6, "de": 0.4}, abs=0.001)
    assert fitted.agg(F.sum("weight")).first()[0] == pytest.approx(600, rel=0.001)
    assert fitted.filter("weight > mass").count() == 0


def test_sample_follows_tempered_shares(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("some words here").alias("text"),
        F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"), F.lit(None).cast("string").alias("lang"),
        F.when(F.col("id") % 7 < 3, "x").otherwise("y").alias("topic"), F.lit("kept").alias("mass"))
    out = mixing.mix(docs, {"source": 0.5, "lang": 1.0, "topic": 1.0}, keep=0.3)
    got = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert sum(got.values()) == pytest.approx(12_000, rel=0.03)
    assert got["big"] / got["small"] == pytest.approx(2.0, rel=0.05)  # (8 / 2) ** 0.5
    assert set(docs.columns) < set(out.columns) and out.filter("mass <> 'kept'").count() == 0


def test_odd_rows(spark):
    rows = [(1, None, None, None, "t", ""), (None, "a b", "s", "en", "t", ""), (2, "a b", "s", "en", "t", ""),
            (2, "a b", "s", "en", "t", ""), (3, "w " * 100_000, "s", None, "t", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix(df, mixing.TEMPERING, keep=1.0)
    assert {r["doc_id"] for r in out.collect()} <= {1, 2, 3, None}
    assert out.filter("doc_id = 2").count() in (0, 2)
    assert mixing.mix(df.limit(0), mixing.TEMPERING, keep=0.5).count() == 0


def test_topics(spark):
    texts = ["a | b | c", "Licensed under X", "write to me@home.org", "plain", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(mixing.topic(F.col("text"))).collect()] == [
        "table", "legal", "contact", "prose", "prose"]
