"""Removal of repeated byte strings against a plain version."""

from __future__ import annotations

import random

from fathom.llm.repeats import drop_repeated_strings

SCHEMA = "doc_id long, text string, start int, doc string"


def plain(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        out[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone),
                    bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def removed(spark, rows, length, **options):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    return [(r["doc_id"], (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])))
            for r in drop_repeated_strings(df, length, **options).collect()]


def test_matches_plain_version(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(5, 260))) for _ in range(25)]
    rows = [(i, "".join(rng.choice([*passages, str(rng.random())]) for _ in range(rng.randrange(6))))
            for i in range(80)]
    rows += [(100, "a" * 700), (101, "ab" * 300), (102, None), (103, ""), (104, "a" * 99), (105, "a" * 100)]
    for length in (100, 13):
        assert dict(removed(spark, rows, length)) == plain(rows, length)
    assert dict(removed(spark, rows, 100, most_kinds=2)) == plain(rows, 100)  # most anchors count as frequent


def test_odd_rows(spark):
    rng = random.Random(6)
    passage, other = ("".join(rng.choice("abcdefgh") for _ in range(150)) for _ in range(2))
    long_text = "".join(rng.choice("abcdefgh") for _ in range(1_200_000)) + passage
    got = removed(spark, [(None, passage), (1, other), (1, other), (2, long_text), (3, long_text[-500:])], 100)
    assert sorted((doc or 0, n, spans) for doc, (_, n, spans, _) in got) == [
        (0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 150, 1), (3, 500, 1)]


def test_empty_table(spark):
    assert removed(spark, [], 100) == []
