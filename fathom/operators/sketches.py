"""Frequent values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, share: float, limit: int) -> DataFrame:
    """Values holding at least ``share`` of the non-null rows, most frequent first.

    Returns ``value`` and its number of rows ``n_est``, at most ``limit`` rows (a top-k report).
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n_est"))
    total = counts.agg(F.sum("n_est").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))  # one row
            .filter(F.col("n_est") >= F.lit(share) * F.col("_total"))
            .orderBy(F.desc("n_est"), F.asc("value")).limit(limit).select("value", "n_est"))
