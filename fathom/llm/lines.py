"""Removal of repeated runs of lines, found by overlapping windows of three lines.

Every window of three consecutive lines is hashed.  Of windows that occur several
times in the corpus, the first occurrence (smallest doc_id, then the earliest line)
stays; each later one covers its three lines.  Covered lines are merged and removed.

Defined results for odd rows: texts of fewer than three lines and null texts stay as
they are; windows of blank lines never count; equal rows with the same doc_id are one
document and stay alike; rows without a doc_id come first in the order.  All columns
are kept, and only the text changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tables import read_documents

WINDOW = 3


def _window_hash(lines: Column, i: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *(F.get(lines, i + k) for k in range(WINDOW)))


def _windows(docs: DataFrame) -> DataFrame:
    """(doc, place, hash, check): each window with the document and the line where it starts."""
    # explode keeps the split lines as a column, so that they aren't split again for each window
    lines = docs.select("_doc", F.explode(F.array(F.split("_text", "\n", -1))).alias("lines"))
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    hashed = F.transform(starts, lambda i: F.struct(
        i.alias("place"), _window_hash(F.col("lines"), i, 1).alias("hash"),
        _window_hash(F.col("lines"), i, 2).alias("check"),
        (F.trim(F.concat(*(F.get("lines", i + k) for k in range(WINDOW)))) == "").alias("blank")))
    return (lines.filter(F.size("lines") >= WINDOW).select("_doc", F.explode(hashed).alias("w"))
            .filter("not w.blank").select("_doc", "w.place", "w.hash", "w.check"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        removed_col: str | None = None) -> DataFrame:
    """``docs`` without later occurrences of repeated runs of lines.

    ``removed_col`` names a column that gets the number of removed lines.
    """
    keyed = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"),
                        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("_doc"))
    windows = _windows(keyed)
    first = (windows.groupBy("hash", "check").agg(F.min(F.struct("_doc", "place")).alias("first"),
                                                  F.count("*").alias("n")).filter("n > 1"))
    covered = (windows.join(first, ["hash", "check"]).filter(F.struct("_doc", "place") != F.col("first"))
               .groupBy(F.col("_doc").alias("_covered_doc")).agg(F.collect_set("place").alias("_starts")))
    taken = F.array_distinct(F.flatten(F.transform("_starts", lambda s: F.array(*(s + k for k in range(WINDOW))))))
    out = (keyed.join(covered, F.col("_doc").eqNullSafe(F.col("_covered_doc")), "left")
           .withColumn("_lines", F.when(F.col("_starts").isNotNull(), F.split("_text", "\n", -1)))
           .withColumn("_kept", F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), taken)))
    columns = {c: F.col(f"_row.`{c}`") for c in docs.columns}
    columns[text_col] = F.when(F.col("_starts").isNull(), F.col("_text")).otherwise(
        F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n"))
    if removed_col:
        columns[removed_col] = F.when(F.col("_starts").isNull(), 0).otherwise(F.size("_lines") - F.size("_kept"))
    return out.select(*(value.alias(name) for name, value in columns.items()))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the table with its remaining text and the number of removed lines."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return drop_repeated_lines(docs, removed_col="n_removed").select("doc_id", "n_removed", "text")
