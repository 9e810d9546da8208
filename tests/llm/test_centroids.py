"""Whole-numbered k-means against a plain version."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from fathom.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, products string"
ODD = [None, [], [0.5] * 5, [0.5] * 7, [None] + [0.5] * 5, [float("nan")] + [0.5] * 5, [float("-inf")] + [0.5] * 5,
       [1e30] + [0.5] * 5]


def plain(vectors, order, clusters, rounds):
    """(cluster, distance) by id, and the centroids, in Python integers."""
    now = [vectors[i] for i in sorted(vectors, key=order)[:clusters]]

    def assign():
        out = {}
        for i, v in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in now]
            out[i] = distances.index(min(distances)), min(distances)
        return out

    for _ in range(rounds):
        found = assign()
        for c in range(len(now)):
            own = [vectors[i] for i, (cluster, _) in found.items() if cluster == c]
            if own:
                now[c] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), now


def cluster(spark, rows, clusters, rounds):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    whole = centroids.whole_numbered(df, "vec_id", "embedding", 6, 256)
    found, means = centroids.cluster_vectors(whole, F.md5(F.col("id").cast("string")), clusters, rounds)
    return {r["id"]: (r["cluster"], r["distance"]) for r in found.collect()}, means.tolist()


def test_matches_plain_version(spark):
    rng = np.random.default_rng(8)
    found = rng.normal(size=(500, 6)) + rng.integers(-3, 3, size=(500, 1))
    found[40:90] = found[40]  # copies: several centroids may start at one place, and the later ones stay empty
    rows = [(i, v.tolist()) for i, v in enumerate(found)]
    whole = {i: [int(x) for x in np.floor(v * 256)] for i, v in enumerate(found)}
    odd = [(1000 + i, v) for i, v in enumerate(ODD)]
    for rounds in (0, 4, 12):
        got = cluster(spark, rows + odd, 15, rounds)
        assert got == plain(whole, lambda i: hashlib.md5(str(i).encode()).hexdigest(), 15, rounds)


def test_few_vectors(spark):
    found, means = cluster(spark, [(1, [0.5] * 6), (2, [0.25] * 6)], 40, 3)
    assert sorted(found) == [1, 2] and {d for _, d in found.values()} == {0} and len(means) == 2
    assert cluster(spark, [(1, None)], 40, 3) == ({}, [])


def test_large_components_stay_exact(spark):
    big = float((1 << 26) // 256)
    found, _ = cluster(spark, [(1, [big] * 6), (2, [-big] * 6)], 1, 1)
    assert {d for _, d in found.values()} == {6 * (1 << 26) ** 2}
