"""Approximate search for the vectors with the largest inner products.

Vectors are dealt into lists by their nearest centroid.  A query probes the lists of
its nearest centroids.  Inside a list, vectors are rotated at random and compared in
blocks of columns: after each block, a hypothesis test on the partial distance drops
the candidates that are unlikely to come under the distance of the k-th best so far.
What is left is scored exactly, on the original vectors.

Before all that, vectors get one more component that makes all lengths equal (0 for
queries), so that the nearest one has the largest inner product.  Centroids are fitted on at most ``SAMPLE`` vectors;
every vector is in a list.  Defined results for odd rows: vectors that are null, zero
or empty or hold null or non-finite components take no part; equal rows are candidates
of their own; a shorter vector counts as zero where it has no component; with fewer than
k candidates in the probed lists all of them are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tables import stored
from fathom.llm.vectors import BLOCK, QUERIES, best, compared, packed, resized, unpacked, usable
from fathom.session import read_table

SAMPLE = 20_000
LISTS = 32
PROBES = 26  # vectors that hardly cluster need most lists
COLUMNS = 16  # compared at a time
PROMISING = 8  # times k candidates are read whole for the first bound
DOUBT = 2.1  # how much a partial distance has to exceed the bound, in the test's deviations


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def nearest(queries: np.ndarray, rotated: np.ndarray, k: int) -> np.ndarray:
    """Which vectors (columns) may be among the k nearest of which queries (rows), all of them rotated.

    A vector that every query has given up is not read in later blocks of columns.
    """
    size = queries.shape[1]
    if len(rotated) <= k:
        return np.ones((len(queries), len(rotated)), bool)
    left, bound = np.arange(len(rotated)), np.empty((0, 1))
    distance = np.zeros((len(queries), len(rotated)))  # infinite once a query has given a vector up
    for start in range(0, size, COLUMNS):
        end = min(start + COLUMNS, size)
        part, asked = rotated[left, start:end], queries[:, start:end]
        distance -= 2 * asked @ part.T
        distance += (part ** 2).sum(axis=1)
        distance += (asked ** 2).sum(axis=1)[:, None]
        if start == 0:  # the most promising candidates give the bound
            first = np.argpartition(distance, min(PROMISING * k, len(left)) - 1, axis=1)[:, :PROMISING * k]
            exact = np.stack([((rotated[f] - q) ** 2).sum(axis=1) for f, q in zip(first, queries)])
            bound = np.partition(exact, k - 1, axis=1)[:, k - 1:k] + 1e-9
        if end < size:
            distance[distance > bound * (1 + DOUBT / np.sqrt(end)) ** 2 * (end / size)] = np.inf
            kept = np.isfinite(distance).any(axis=0)
            if not kept.all():
                left, distance = left[kept], distance[:, kept]
    held = np.zeros((len(queries), len(rotated)), bool)
    held[:, left] = distance <= bound
    return held


def fit_centroids(vectors: DataFrame, lists: int, seed: int = 5) -> np.ndarray:
    """Centroids of at most ``SAMPLE`` vectors, drawn by the hash of their id."""
    count = vectors.count()
    if not count:
        return np.zeros((1, 1))
    share = min(1.0, SAMPLE / count)
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < F.lit(max(share * 1_000_000, 1))
    sample = vectors.filter(drawn).limit(SAMPLE).select(array_to_vector("vector").alias("features"))
    sample = sample if not sample.isEmpty() else vectors.limit(1).select(array_to_vector("vector").alias("features"))
    model = KMeans(k=max(2, lists), maxIter=10, seed=seed).fit(sample)
    return np.stack(model.clusterCenters())


def nearest_lists(vector: Column, centroids: np.ndarray, probes: int) -> Column:
    """Numbers of the ``probes`` centroids nearest to a vector, the nearest first."""

    @F.pandas_udf("array<int>")
    def assign(batch: pd.Series) -> pd.Series:
        if not len(batch):
            return pd.Series([], dtype=object)
        distance = (centroids ** 2).sum(axis=1) - 2 * np.stack(batch) @ centroids.T
        return pd.Series(list(np.argsort(distance, axis=1, kind="stable")[:, :probes].astype(np.int32)))

    return assign(vector)


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int, lists: int = LISTS,
                    probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k candidates with the largest inner products.

    Both tables have (id, vector); a query never finds its own id.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    queries, candidates = (t.withColumn("squared", squared).filter("squared > 0") for t in (queries, candidates))
    longest = candidates.agg(F.max("squared"), F.count("*"), F.max(F.size("vector"))).first()
    level, size = longest[0] or 0.0, longest[2] or 1
    rest = F.sqrt(F.greatest(F.lit(level) - F.col("squared"), F.lit(0.0)))
    candidates = candidates.withColumn("vector", F.concat(resized(F.col("vector"), size), F.array(rest)))
    queries = queries.withColumn("vector", F.concat(resized(F.col("vector"), size), F.array(F.lit(0.0))))
    centroids = fit_centroids(candidates, lists)

    def search(query_ids: bytes, query_matrix: bytes, ids: bytes, matrix: bytes) -> list[tuple[int, int, float]]:
        asked, wanted = unpacked(query_ids, query_matrix)
        found, exact = unpacked(ids, matrix)
        turn = rotation(exact.shape[1])
        # the distance between a query and vectors of one length orders them as the inner product does
        held = nearest(wanted @ turn, exact @ turn, k + 1)
        out = []
        for n, q in enumerate(asked.tolist()):
            left = np.flatnonzero(held[n] & (found != q))
            scores = exact[left] @ wanted[n]
            order = np.lexsort((found[left], -scores))[:k]
            out += [(q, int(found[left[i]]), float(scores[i])) for i in order]
        return out

    # a list with many vectors is dealt to several tasks
    parts = 1 + (longest[1] or 0) // (lists * BLOCK)
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    own = nearest_lists(F.col("vector"), centroids, 1)
    held = candidates.select("id", "vector", own[0].alias("list"), part.alias("part")).repartition("list", "part")
    probed = queries.select("id", "vector", F.explode(
        nearest_lists(F.col("vector"), centroids, probes)).alias("list")).repartition("list")
    asked = packed(probed, QUERIES, "list int").select(
        "list", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    return best(compared(stored(packed(held, BLOCK, "list int")).join(asked, "list"), search, "double"), k)


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest found of every twentieth vector among all embeddings."""
    vectors = usable(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    return nearest_vectors(vectors.filter("id % 20 = 0"), vectors, 20)
