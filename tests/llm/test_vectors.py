"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np

from fathom.llm import exact_search, vector_search, vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, id string"
ODD = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]


def table(spark, count, seed, odd=()):
    rng = np.random.default_rng(seed)
    found = rng.normal(size=(count, 12)).astype(np.float32)
    found[5:9] = found[4]  # copies, whose scores tie
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(found)]
    rows += [(count + i, v, None, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), found.astype(np.float64)


def brute_force(found, every, k):
    out = {}
    for q in range(0, len(found), every):
        scores = found @ found[q]
        order = [i for i in np.lexsort((np.arange(len(found)), -scores)) if i != q][:k]
        out |= {(q, r + 1): (i, scores[i]) for r, i in enumerate(order)}
    return out


def test_exact_search_matches_brute_force(spark):
    df, found = table(spark, 700, 1, odd=[v for v in ODD if v != [0.0] * 12])
    whole = exact_search.scaled(vectors.usable(df, "vec_id", "embedding"), 256)
    got = exact_search.top_inner_products(whole.filter("id % 7 = 0 and id < 700"), whole, 5).collect()
    expected = brute_force(np.floor(found * 256), 7, 5)
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == expected


def test_exact_search_returns_all_of_few_candidates(spark):
    df, _ = table(spark, 10, 2)
    whole = exact_search.scaled(vectors.usable(df, "vec_id", "embedding"), 256)
    few = whole.filter("id < 3")
    assert exact_search.top_inner_products(few, few, 5).count() == 6
    assert exact_search.top_inner_products(few.limit(0), few.limit(0), 5).count() == 0


def test_approximate_search_finds_nine_of_ten(spark):
    df, found = table(spark, 3000, 3, odd=ODD)
    whole = vectors.usable(df, "vec_id", "embedding")
    got = vector_search.nearest_vectors(whole.filter("id % 20 = 0"), whole, 10).collect()
    expected = brute_force(found, 20, 10)
    near = {(q, i) for (q, _), (i, _) in expected.items()}
    hits = near & {(r["query_id"], r["vec_id"]) for r in got}
    assert len(got) == len(expected) and len(hits) >= 0.9 * len(near)
    assert max(r["vec_id"] for r in got) < 3000
    for r in got:
        assert abs(r["score"] - found[r["query_id"]] @ found[r["vec_id"]]) < 1e-9


def test_approximate_search_on_few_vectors(spark):
    df, _ = table(spark, 10, 4, odd=ODD)
    whole = vectors.usable(df, "vec_id", "embedding")
    assert vector_search.nearest_vectors(whole.filter("id = 0"), whole, 20, lists=2, probes=2).count() == 9
    none = whole.filter("id < 0")
    assert vector_search.nearest_vectors(none, none, 20).count() == 0


def test_approximate_search_finds_long_vectors(spark):
    rng = np.random.default_rng(6)
    found = rng.normal(size=(3000, 12))
    found[1::30] = rng.normal(size=12) + 0.05 * found[1::30]  # a tight cluster
    found /= np.linalg.norm(found, axis=1, keepdims=True)
    found[1::30] *= 3
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(found)], "vec_id long, embedding array<double>")
    whole = vectors.usable(df, "vec_id", "embedding")
    got = vector_search.nearest_vectors(whole.filter("id % 20 = 0"), whole, 10).collect()
    near = {(q, i) for (q, _), (i, _) in brute_force(found, 20, 10).items()}
    hits = near & {(r["query_id"], r["vec_id"]) for r in got}
    assert len(hits) >= 0.9 * len(near)


def test_shorter_vectors_count_as_zero_where_they_end(spark):
    rng = np.random.default_rng(8)
    found = np.floor(rng.normal(size=(400, 12)) * 50)
    sizes = rng.choice([12, 12, 12, 7, 1], 400)
    sizes[0] = 7  # also a query
    found[np.arange(12) >= sizes[:, None]] = 0
    found[:, 0] += 200 * (found[:, 0] == 0)  # no vector of zeros only
    df = spark.createDataFrame([(i, v[:n].tolist()) for i, (v, n) in enumerate(zip(found, sizes))],
                               "vec_id long, embedding array<double>")
    whole = vectors.usable(df, "vec_id", "embedding")
    asked = whole.filter("id % 20 = 0")
    expected = brute_force(found, 20, 5)
    for got in (exact_search.top_inner_products(asked, whole, 5),
                vector_search.nearest_vectors(asked, whole, 5, lists=2, probes=2)):
        rows = got.collect()
        assert len(rows) == len(expected)
        same = sum(expected[r["query_id"], r["rank"]] == (r["vec_id"], r["score"]) for r in rows)
        assert same == len(expected) if got.schema["score"].dataType.typeName() == "long" else same > 0.9 * len(expected)


def test_pairs_of_blocks_are_compared_a_few_at_a_time(spark):
    def memory(query_ids, query_matrix, ids, matrix):
        with open("/proc/self/statm") as f:
            return [(0, 0, int(f.read().split()[1]) * 4096 >> 20)]  # MB held while this pair is compared

    pairs = spark.range(0, 100, 1, 1).selectExpr(
        "cast('' as binary) query_ids", "cast('' as binary) query_matrix", "cast('' as binary) ids",
        "cast(repeat(cast(id % 10 as string), 8000000) as binary) matrix")
    found = vectors.compared(pairs, memory, "long").collect()
    assert len(found) == 100 and max(r["score"] for r in found) < 600  # all pairs together have 800 MB
