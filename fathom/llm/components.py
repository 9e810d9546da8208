"""Connected components of a graph given as links, without collecting links or nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: links (hi, lo) move towards the least neighbour.

    The first step hangs a node's greater neighbours on its least neighbour, the
    second hangs a node and its lesser neighbours there.  Both keep components.
    """
    both = links.unionByName(links.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
    least = both.groupBy(F.col("hi").alias("node")).agg(F.least(F.min("lo"), F.first("hi")).alias("least"))
    large = (both.filter("lo > hi").join(least, F.col("hi") == F.col("node"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct())
    least = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    pulled = large.join(least, F.col("hi") == F.col("node"))
    return (pulled.select("hi", F.col("least").alias("lo"))
            .unionByName(pulled.filter("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
            .distinct())


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by its smallest id.

    Ids without a link to another id aren't listed.  The number of steps grows
    with the logarithm of a component's width.
    """
    now = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                 .distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
                now.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())
        seen, now = mark, stored(_towards_least(now))
