"""Exact search for the vectors with the largest inner products, by vector approximations.

Vectors lie in blocks.  Each block also has an approximation: every component as the
number of its cell among ``CELLS`` equal ones.  A query first scans the cells, which
gives an upper and a lower bound of each inner product, and then reads exact vectors
in the order of their upper bounds, until the k-th best is above every bound that is
left.  The bests of all blocks are merged.

Components are integers, so scores are exact.  Defined results for odd rows: vectors
that are null or empty or hold null or non-finite components take no part; equal rows
are candidates of their own; a shorter vector counts as zero where it has no component;
with fewer than k candidates all are returned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.vectors import BLOCK, QUERIES, best, compared, packed, unpacked, usable
from fathom.session import read_table

CELLS = 64
STEP = 64  # exact vectors read at a time


class Approximation:
    """The cells of a block of vectors, and bounds of inner products from them."""

    def __init__(self, exact: np.ndarray):
        self.low = exact.min(axis=0)
        self.width = np.maximum((exact.max(axis=0) - self.low) / CELLS, 1e-9)
        self.cells = np.minimum((exact - self.low) / self.width, CELLS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(lower, upper) bounds of every query with every vector."""
        steps = queries * self.width
        base = (queries @ self.low)[:, None] + steps @ self.cells.T.astype(np.float64)
        slack = 1e-6 * (1 + np.abs(queries).sum(axis=1, keepdims=True))  # for rounding
        return (base + np.minimum(steps, 0).sum(axis=1, keepdims=True) - slack,
                base + np.maximum(steps, 0).sum(axis=1, keepdims=True) + slack)


def nearest(query: np.ndarray, own: int, lower: np.ndarray, upper: np.ndarray, ids: np.ndarray, exact: np.ndarray,
            k: int) -> list[tuple[int, float]]:
    """The k best (id, score) of one block for one query, but for the query's own id."""
    at_least = np.partition(lower, -k - 1)[-k - 1] if len(lower) > k + 1 else -np.inf  # one may be the query's own
    left = np.flatnonzero((upper >= at_least) & (ids != own))
    left = left[np.argsort(-upper[left], kind="stable")]
    found_ids, found = np.empty(0, np.int64), np.empty(0)
    for start in range(0, len(left), STEP):
        if len(found) >= k and found[k - 1] > upper[left[start]]:
            break
        read = left[start:start + STEP]
        found_ids, found = np.append(found_ids, ids[read]), np.append(found, exact[read] @ query)
        order = np.lexsort((found_ids, -found))[:k]
        found_ids, found = found_ids[order], found[order]
    return list(zip(found_ids.tolist(), found.tolist()))


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the largest inner products.

    Both tables have (id, vector) with whole-numbered components.  Each block of
    queries meets each block of candidates; a query never meets its own id.
    """
    def search(query_ids: bytes, query_matrix: bytes, ids: bytes, matrix: bytes) -> list[tuple[int, int, int]]:
        asked, wanted = unpacked(query_ids, query_matrix)
        found, exact = unpacked(ids, matrix)
        shared = min(wanted.shape[1], exact.shape[1])  # one side lacks the rest, so it adds nothing
        wanted, exact = wanted[:, :shared], exact[:, :shared]
        lower, upper = Approximation(exact).bounds(wanted)
        return [(q, i, int(score)) for n, q in enumerate(asked.tolist())
                for i, score in nearest(wanted[n], q, lower[n], upper[n], found, exact, k)]

    asked = packed(queries, QUERIES).select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    return best(compared(packed(candidates, BLOCK).crossJoin(asked), search, "long"), k)


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """Components as whole numbers: floor(scale * x)."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def closest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all embeddings, with components in 256ths."""
    vectors = scaled(usable(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"), 256)
    return top_inner_products(vectors.filter("id % 50 = 0"), vectors, 5)
