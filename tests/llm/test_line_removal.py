"""Removal of repeated runs of lines against a plain version."""

from __future__ import annotations

import random

from fathom.llm.lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, place int, _lines string"


def plain(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines, covered = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if "".join(window).strip(" "):
                if window in seen:
                    covered |= {i, i + 1, i + 2}
                seen.add(window)
        out[doc] = "\n".join(line for i, line in enumerate(lines) if i not in covered)
    return out


def test_matches_plain_version(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice("abc ") * rng.choice([0, 1, 1]) for _ in range(rng.randrange(1, 12))))
            for i in range(120)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = drop_repeated_lines(df, removed_col="n_removed").collect()
    expected = plain(rows)
    assert {r["doc_id"]: r["text"] for r in got} == expected
    assert all(r["_lines"] == "x" and r["place"] == 1 for r in got)


def test_odd_rows(spark):
    shared = "one\ntwo\nthree"
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, shared), (3, shared), (4, "new\n" + shared + "\nend"), (5, "one\ntwo"),
            (7, long_text), (8, long_text), (9, "\n\n\n\n"), (10, "\n\n\n")]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted(((r["doc_id"], r["text"]) for r in drop_repeated_lines(df).collect()), key=str)
    assert got == sorted([(1, None), (2, ""), (3, shared), (3, shared), (4, "new\nend"), (5, "one\ntwo"),
                          (7, long_text), (8, ""), (9, "\n\n\n\n"), (10, "\n\n\n")], key=str)
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_rows_without_id_are_first(spark):
    df = spark.createDataFrame([(None, "a\nb\nc", 1, ""), (1, "a\nb\nc", 1, "")], SCHEMA)
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(df).collect()} == {None: "a\nb\nc", 1: ""}
