"""Sampling of a corpus towards target shares of several columns at once.

The corpus is reduced to the token mass of each combination of values (a cell).
Iterative proportional fitting scales the cells to the target share of each source,
then of each language, then of each topic, and again, until all shares fit.  A cell
never gets more than its mass.  Documents are then drawn with the probability that
their cell got; the draw depends on the seed and the row alone, so a task that runs
again draws the same rows.

Everything is DataFrame functions.  Defined results for odd rows: a null value is a
value of its own; a document without tokens is drawn like the others of its cell, and
a cell in which no document has tokens has no mass to draw from;
equal rows are drawn alike; values without a target share get no documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from fathom.llm.tables import read_documents, stored

MOST_CELLS_TO_SEND = 50_000  # more are joined by a shuffle
PASSES_PER_JOB = 2


def token_count(text: Column) -> Column:
    """Number of words, which token counts are in proportion to."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("double")


def topic(text: Column) -> Column:
    """A coarse topic from a text's own marks: table, legal, contact or prose."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(text.contains(" | "), "table")
            .when(text.rlike(r"(?i)licensed? under|all rights reserved|released under"), "legal")
            .when(text.rlike(r"\w@\w+\.\w"), "contact")
            .otherwise("prose"))


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Target shares (value, share) that flatten a column's own shares: each is raised to ``exponent``."""
    return (cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("mass"), F.lit(exponent)).alias("share")))


def cell_masses(docs: DataFrame, columns: list[str], tokens: Column) -> DataFrame:
    """Token mass of each combination of values."""
    return stored(docs.groupBy(*columns).agg(F.sum(tokens).alias("mass")).filter("mass > 0"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float, tolerance: float = 0.005,
         most_passes: int = 40) -> DataFrame:
    """The cells with ``weight``, the mass to sample from each, fitted to the target shares.

    ``keep`` is the share of the whole mass that the sample should have.
    """
    columns = list(targets)
    total = cells.agg((F.sum("mass") * keep).alias("_total"))
    fitted = cells.crossJoin(F.broadcast(total)).withColumn("weight", F.col("mass") * keep)
    for i, (column, shares) in enumerate(targets.items()):
        present = shares.join(cells.select(F.col(column).alias("_v")).distinct(), F.col("value").eqNullSafe(F.col("_v")))
        whole = present.agg(F.sum("share").alias("_whole"))
        goal = present.crossJoin(F.broadcast(whole)).select(
            F.col("value").alias(f"_value{i}"), (F.col("share") / F.col("_whole")).alias(f"_goal{i}"))
        fitted = fitted.join(goal, F.col(column).eqNullSafe(F.col(f"_value{i}")))
    fitted = stored(fitted)
    last = None
    for _ in range(0, most_passes, PASSES_PER_JOB):
        before = fitted.withColumn("_before", F.col("weight"))
        for _ in range(PASSES_PER_JOB):
            for i, column in enumerate(columns):
                now = F.sum("weight").over(Window.partitionBy(column))
                scaled = F.col("weight") * F.col(f"_goal{i}") * F.col("_total") / F.nullif(now, F.lit(0.0))
                before = before.withColumn("weight", F.least("mass", F.coalesce(scaled, F.lit(0.0))))
        after = stored(before)
        moved = after.agg(F.sum(F.abs(F.col("weight") - F.col("_before"))) / F.max("_total")).first()[0]
        fitted = after.drop("_before")
        if moved is None or moved <= tolerance or moved == last:
            break
        last = moved
    return fitted.select(*columns, "mass", "weight")


def sample_documents(docs: DataFrame, cells: DataFrame, columns: list[str], seed: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The drawn rows of ``docs`` with ``sampling_probability``."""
    chance = cells.select(*(F.col(c).alias(f"_cell_{c}") for c in columns),
                          (F.col("weight") / F.col("mass")).alias("sampling_probability"))
    if cells.count() <= MOST_CELLS_TO_SEND:
        chance = F.broadcast(chance)
    same = [F.col(c).eqNullSafe(F.col(f"_cell_{c}")) for c in columns]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) / float(1 << 53)
    return (docs.drop("sampling_probability").join(chance, same).filter(draw < F.col("sampling_probability"))
            .drop(*(f"_cell_{c}" for c in columns)))


def mix(docs: DataFrame, exponents: dict[str, float], keep: float, seed: int = 17) -> DataFrame:
    """A sample of ``docs`` whose token shares per column are the corpus's own, tempered."""
    columns = list(exponents)
    cells = cell_masses(docs, columns, token_count(F.col("text")))
    targets = {c: tempered_shares(cells, c, e) for c, e in exponents.items()}
    return sample_documents(docs, rake(cells, targets, keep), columns, seed)


# Sources are flattened most, so that a dominant one yields to the others; topics keep their shares.
TEMPERING = {"source": 0.7, "lang": 0.85, "topic": 1.0}


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sample of the documents table with 70 per cent of its tokens and tempered shares."""
    docs = read_documents(spark, sf_dir).withColumn("topic", topic(F.col("text")))
    return mix(docs, TEMPERING, keep=0.7).select("doc_id", "source", "lang", "topic", "sampling_probability")
