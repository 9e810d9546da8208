"""k-means on whole-numbered vectors, exact in every step and equal on every cluster.

Each vector keeps its inner products with all centroids.  When a centroid moves, only the
components that changed are multiplied and added to the products; the nearest centroid
follows from the products and the lengths.  All of it is integer arithmetic, so neither the
order of the rows nor the number of tasks changes a result.  Only the sums of each cluster
reach the driver: their size depends on the number of clusters, not on the data.

The products of the last round are persisted and those before it released.  A lost executor's
share is computed again from the stored vectors; every ``ROUNDS_PER_CHECKPOINT`` rounds a
checkpoint bounds how far back that goes.

Defined results for odd rows: vectors that are null, of another length or hold null or
non-finite components take no part, nor do those with components of 2 ** 27 or more, whose
distances don't fit a long; equal rows are vectors of their own; with fewer vectors than
clusters, each vector starts one; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tables import stored
from fathom.session import read_table

LARGEST = 1 << 27
ROUNDS_PER_CHECKPOINT = 10


def whole_numbered(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """(id, vector) with components floor(scale * x), of the vectors that have ``size`` usable components."""
    scaled = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("int"))
    small = F.forall(F.col(vector_col).cast("array<double>"),
                     lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False)))
    return (vectors.filter((F.size(vector_col) == size) & small)
            .select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector")))


def matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows).ravel())


def moved(assigned: DataFrame, before: np.ndarray, now: np.ndarray) -> DataFrame:
    """(id, vector, products, cluster, distance) after the centroids went from ``before`` to ``now``."""
    changes = [(c, np.flatnonzero(step), step[step != 0]) for c, step in enumerate(now - before) if step.any()]
    lengths = (now ** 2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch["vector"], batch.num_rows)
            products = matrix(batch["products"], batch.num_rows)
            for cluster, places, steps in changes:
                products[:, cluster] += vectors[:, places] @ steps
            distances = lengths - 2 * products
            nearest = distances.argmin(axis=1)  # the first of equal ones
            distance = distances[np.arange(len(vectors)), nearest] + (vectors ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], lists(products), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                ["id", "vector", "products", "cluster", "distance"])

    return assigned.select("id", "vector", "products").mapInArrow(
        update, "id long, vector array<int>, products array<long>, cluster int, distance long")


def cluster_means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """floor(sum / count) of each cluster's vectors; clusters without vectors keep their centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                clusters = batch["cluster"].to_numpy()
                np.add.at(sums, clusters, matrix(batch["vector"], batch.num_rows))
                counts += np.bincount(clusters, minlength=len(centroids))
        at = np.flatnonzero(np.repeat(counts, sums.shape[1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(sums.ravel()[at]), pa.array(np.repeat(counts, sums.shape[1])[at])],
            ["place", "total", "n"])

    # decimals, as sums over a large table may not fit a long
    totals = (assigned.select("cluster", "vector").mapInArrow(add, "place long, total long, n long")
              .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    means = centroids.copy()
    for place, total, n in totals.collect():
        means.flat[place] = int(total) // n
    return means


def cluster_vectors(vectors: DataFrame, order: Column, clusters: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of each of ``vectors``, and the centroids.

    ``vectors`` has (id, vector), with whole-numbered vectors of one length.  Those that come
    first by ``order`` are the first centroids.  Each round assigns all vectors and moves the
    centroids to the means; after the last one, the vectors are assigned once more.
    """
    first = vectors.orderBy(order, "id", "vector").limit(clusters).collect()
    if not first:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, 0))
    now = np.array([row["vector"] for row in first], np.int64)
    before = np.zeros_like(now)
    assigned = stored(vectors.select("id", "vector")).withColumn(
        "products", F.array_repeat(F.lit(0).cast("long"), len(now)))
    held = None
    for number in range(1, rounds + 1):
        assigned = moved(assigned, before, now)
        if number % ROUNDS_PER_CHECKPOINT == 0:
            assigned = stored(assigned)
        assigned = assigned.persist(StorageLevel.MEMORY_AND_DISK)
        before, now = now, cluster_means(assigned, now)
        if held is not None:
            held.unpersist()
        held = assigned
    last = stored(moved(assigned, before, now).select("id", "cluster", "distance"))
    if held is not None:
        held.unpersist()
    return last, now


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds, with components in 256ths.

    The first centroids are drawn by the hash of the vectors' ids.
    """
    vectors = whole_numbered(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", 64, 256)
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    assigned, centroids = cluster_vectors(vectors, drawn, clusters=40, rounds=5)
    sums = {r["cluster"]: r["inertia"] for r in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    told = spark.createDataFrame(
        [(c, inertia, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(told), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
