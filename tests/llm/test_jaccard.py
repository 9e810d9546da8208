"""The similarity join against brute force over all pairs."""

from __future__ import annotations

import random

import pytest

from fathom.llm import jaccard
from fathom.llm.components import components

SCHEMA = "doc_id long, text string, size string, node int"


def plain_set(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(rows, n, percent):
    """Smallest id reachable by links, by comparing all pairs."""
    sets = [(i, plain_set(t, n)) for i, t in rows if i is not None]
    label = {i: i for i, _ in sets}
    changed = True
    links = [(a, b) for a, x in sets for b, y in sets
             if x and y and a < b and 100 * len(x & y) >= percent * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def texts_with_copies(seed):
    """Random texts, groups of near copies, chains of small edits, and short common lines."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([2, 4, 7, 30, 60, 120]))
        texts.append(base)
        for _ in range(rng.choice([0, 1, 3, 12])):
            copy = list(rng.choice([base, texts[-1]]))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    texts += [["Common", "line", "of", "many", "texts"] + rng.choices(vocabulary, k=2) for _ in range(15)]
    rng.shuffle(texts)
    return [(i * 3 - 50, " ".join(t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "percent", "seed"), [(4, 85, 1), (5, 80, 2), (2, 60, 3)])
def test_components_match_brute_force(spark, words, percent, seed):
    rows = texts_with_copies(seed)
    df = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: r for r in jaccard.similar_documents(df, words, percent).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == plain_components(rows, words, percent)
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(plain_set(t, words)) for i, t in rows}


def test_odd_rows(spark):
    long_text = " ".join(f"x{i}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one  TWO"), (5, "one two"), (6, "É a b c d"),
            (7, "é a b c d"), (None, "one two"), (8, long_text), (9, long_text + " end"), (10, "a b c d e f"),
            (10, "quite another text under one id"), (11, "a b c d e f")]
    df = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = jaccard.similar_documents(df).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in got} == {
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7), (None, None), (8, 8), (9, 8), (10, 10), (11, 10)}
    assert jaccard.similar_documents(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 400), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in components(chain).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {400: 400, 500: 400}
