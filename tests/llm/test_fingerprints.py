"""Fingerprints of documents as sums over their paragraphs."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from fathom.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, fingerprint string, _n string"


def prints(spark, rows):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return {r["doc_id"]: r["fingerprint"] for r in fp.fingerprints(df, ["doc_id"]).collect()}


def test_equal_for_equal_paragraphs_in_any_order(spark):
    got = prints(spark, [(1, "a b\nc d\na b"), (2, "a b\na b\nc d"), (3, "a b\nc d"), (4, "a b\nd c\na b"), (5, "a b\nc d\na b\n"),
                         (6, None), (7, ""), (8, "\n"), (9, "b a\nc d\na b"), (None, "a b\nc d\na b")])
    assert got[1] == got[2] == got[None] and got[6] == got[7]
    assert len({tuple(v) for v in got.values()}) == 7
    assert all(len(v) == 65 and 0 <= min(v) <= max(v) < fp.MODULUS for v in got.values())
    assert prints(spark, []) == {}


def test_changed_paragraphs_update_a_fingerprint(spark):
    rng = random.Random(2)
    kept, taken, added = (["\n".join(" ".join(rng.choices("abcdefg", k=rng.randrange(9))) for _ in range(40))
                           for _ in range(20)] for _ in range(3))
    kept[0] = "long text " * 50_000  # more hashes than the modulus
    parts = [(i * 10 + n, text) for i in range(20) for n, text in enumerate(
        [kept[i] + "\n" + taken[i], kept[i] + "\n" + added[i], taken[i], added[i]])]
    found = prints(spark, parts)
    df = spark.createDataFrame([tuple(found[i * 10 + n] for n in range(4)) for i in range(20)],
                               "old array<int>, new array<int>, taken array<int>, added array<int>")
    changed = fp.plus(fp.minus(F.col("old"), F.col("taken")), F.col("added"))
    assert df.filter(changed == F.col("new")).count() == 20


def test_rows_of_one_document_add_up(spark):
    got = prints(spark, [(1, "a b\nc"), (1, "d"), (2, "a b\nc\nd")])
    assert got[1] == got[2]


def test_likeness_follows_the_shared_share(spark):
    rng = random.Random(7)

    def text(count):
        return [" ".join(rng.choice("abcdefghij") + str(rng.randrange(999)) for _ in range(12)) for _ in range(count)]

    rows = []
    for shared in (0, 5, 10, 15, 20):
        for size in (1, 1000):  # a large document overflows the modulus in every lane
            common = text(shared * size // 10 * (10 if size == 1 else 1))
            rest = (20 - shared) * size // 10 * (10 if size == 1 else 1)
            rows.append((shared / 20, "\n".join(common + text(rest)), "\n".join(text(rest) + common)))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, share double, a string, b string")
    a, b = (fp.fingerprints(df, ["id", "share"], c).withColumnRenamed("fingerprint", c) for c in "ab")
    got = a.join(b, ["id", "share"]).select("share", fp.likeness(F.col("a"), F.col("b"))).collect()
    assert len(got) == 10 and all(abs(share - near) < 0.4 for share, near in got)
    assert all(near == 1 for share, near in got if share == 1)


def test_versions(spark):
    versions = spark.createDataFrame([(1, 2, "a b c\nd e", "a b c\nd f"), (2, 1, None, ""), (3, 3, "é", None)],
                                     "doc_id long, next_id long, text string, edited_text string")
    got = {r["doc_id"]: r for r in fp.compare_versions(versions).collect()}
    assert [got[i]["n_chars"] for i in (1, 2, 3)] == [9, 0, 1]
    assert got[1]["edited_sha256"] == hashlib.sha256(b"a b c\nd f").hexdigest()
    assert got[1]["near_edited"] > got[1]["near_next"] and got[2]["near_edited"] == got[3]["near_next"] == 1
    assert got[2]["fingerprint"] == got[2]["edited_fingerprint"] == got[3]["edited_fingerprint"]
    assert fp.compare_versions(versions.limit(0)).count() == 0
