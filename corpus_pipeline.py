"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame.  ``run``
writes what a stage returns as Parquet and hands it on as the next stage's documents.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import bpe, jaccard, lines, mixing, toxicity
from fathom.llm.tables import read_documents
from fathom.session import new_run_dir, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    model = toxicity.fit(toxicity.labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    return model.score(docs).filter("score < 0.5").select(COLUMNS)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that stand elsewhere; those of which nothing is left go."""
    left = lines.drop_repeated_lines(docs, removed_col="n_removed")
    return (left.filter("n_removed = 0 or text <> ''")
            .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(
                F.length("text")).cast(docs.schema["n_chars"].dataType)).select(COLUMNS))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies; documents without an id stay."""
    copies = jaccard.similar_documents(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with 80 per cent of the tokens, in which dominant sources and languages yield to others."""
    return mixing.mix(docs.withColumn("topic", mixing.topic(F.col("text"))), mixing.TEMPERING, keep=0.8).select(COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, and whether they decode to its text."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (docs.withColumn("made", bpe.round_trip(F.col("text"), vocabulary))
            .select("doc_id", "lang", "source", F.col("made.ids").alias("tokens"),
                    (F.length("made.ids") / 4).cast("long").alias("n_tokens"),
                    (F.col("made.decoded") == F.coalesce("text", F.lit(""))).alias("restored")))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token table made from the documents table; every stage's output stays in the run's folder."""
    docs = read_documents(spark, sf_dir).select(COLUMNS)
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
