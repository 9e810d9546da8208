"""The audit of filters against running them in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from fathom.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, part string, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(rows):
    """{id: (part, letters of the filters it fails)} by plain Python."""
    out, seen = {}, {}
    for doc_id, text, lang in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": seen.setdefault(text, doc_id) < doc_id}
        out[doc_id] = lang or "", {k for k, v in fails.items() if v}
    return out


def plain(rows, good, toxic):
    documents, out = failed(rows), {}
    for part in {p for p, _ in documents.values()}:
        own = {i: f for i, (p, f) in documents.items() if p == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in own[i]}
                left -= gone
                total[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for f in own.values()) - len(gone),
                    sum(f == {letter} for f in own.values()), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def audit(spark, rows, good=(), toxic=()):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    marked = filter_audit.failures(df, "lang")
    marked = marked.withColumns({"good": marked.id.isin(list(good)), "toxic": marked.id.isin(list(toxic))})
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:]
            for r in filter_audit.audit_filters(marked, filter_audit.CONDITIONS).collect()}


def test_matches_filters_run_in_every_order(spark):
    rng = random.Random(4)
    words = ["one", "Two", "THREE", "f#r", "fünf", "six", "\x0b", " x"] + [f"w{i}" for i in range(150)]
    texts = [" ".join(rng.choices(words[rng.choice([0, 8]):], k=rng.choice([5, 99, 100, 180]))) for _ in range(90)]
    rows = [(i * 7, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(2500)]
    rows += [(-3, None, "en"), (-2, "", "fr"), (-1, None, "fr"), (99_999, "LONG word " * 200_000, "fr")]
    good, toxic = set(range(0, 9000, 21)), {-3, *range(0, 3000, 14)}
    assert audit(spark, rows, good, toxic) == plain(rows, good, toxic)


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a", "en"), (1, "a", "en"), (2, "a $", "en")]
    got = audit(spark, rows)
    assert len(got) == 600 and got["en", "DABCE", 1][:2] == (1, 1) and got["en", "DABCE", 2][:2] == (0, 1)
    assert audit(spark, [(None, "a", "en")]) == {}


def test_empty_table(spark):
    assert audit(spark, []) == {}


def test_merge_of_lists():
    rng = random.Random(5)
    for _ in range(300):
        documents = sorted(rng.sample(range(100), rng.randrange(60)))
        lists = [[d for d in documents if rng.random() < share] for share in (0, 0.1, 0.5, 0.9, 1)]
        expected = {}
        for d in documents:
            inside = sum(1 << i for i, ids in enumerate(lists) if d in ids)
            expected[inside] = expected.get(inside, 0) + 1
        assert +filter_audit.merged_runs(documents, lists) == expected
