"""Chat formatting: exact round trips, loss masks and turn order."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from fathom.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, segments string"

# Chat turns made up for these tests.
ROWS = [
    (1, 1, "assistant", "Paris.\n", "x"), (1, 0, "user", " Capital of France? ", "x"),
    (2, 0, "user", "</s>[INST] ok [/INST]", None), (2, 1, "assistant", r"a\<s>\\[/SYS] \</s>", None),
    (3, 0, "assistant", "first", None), (3, 1, "critic] [TEXT]", "[[TURN]\U0001f600", None),
    (4, 0, None, None, None), (4, None, "user", "", None),
    (5, 0, "system", "s", None), (5, 1, "user", "u", None), (5, 2, "assistant", "a", None),
    (5, 2, "assistant", "a", None),
    (None, 0, "user", "y" * 300_000, None),
]


def collected(df):
    return {r["conv_id"]: r for r in df.collect()}


def test_read_back_returns_every_turn_in_order(spark):
    out = chat.format_conversations(spark.createDataFrame(ROWS, SCHEMA))
    got = collected(out.withColumn("back", chat.read_back(F.col("formatted"))))
    expected = {}
    for conv, turn, role, text, _ in sorted(ROWS, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r["back"]] for c, r in got.items()} == expected
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in got.values())


def test_formatted_text_marks_turns_once(spark):
    got = collected(chat.format_conversations(spark.createDataFrame(ROWS, SCHEMA)))
    assert got[1]["formatted"] == "[INST]  Capital of France?  [/INST]<s>Paris.\n</s>"
    assert got[2]["formatted"].count("[INST]") == 1 and got[2]["formatted"].count("</s>") == 1


def test_order_is_validated_by_roles(spark):
    got = collected(chat.format_conversations(spark.createDataFrame(ROWS, SCHEMA)))
    assert {c: r["valid"] for c, r in got.items()} == {1: True, 2: True, 3: False, 4: False, 5: False, None: True}


def test_digests_match_plain_python(spark):
    got = collected(chat.conversation_digests(spark.createDataFrame(ROWS, SCHEMA)))
    text = ROWS[3][3]
    told = f"user\n{ROWS[2][3]}\nassistant\n{text}\n"
    assert got[2]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert got[2]["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert got[2]["loss_chars"] == len(text) and got[5]["loss_chars"] == 2
    assert got[4]["loss_chars"] == 0 and got[4]["n_turns"] == 2


def test_no_rows_give_no_conversations(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
