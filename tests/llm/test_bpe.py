"""Byte-pair encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts made up for these tests, some with unusual white space and characters.
TEXTS = [
    None, "", " ", "Hello world", "it's  we'll\n\n  you'd\t x", "a<|endoftext|>b <|endoftext|>", "\x1c\x1d a\x85b​ c　",
    "naïve über \U0001f600\U0001f600 กำ ١٢ ½", "x" * 5000, "ab" * 4000 + " " * 3000, "The the THE 123456 $$$ ###",
    "word " * 50_000,
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = "etaoin shrdlu ETA'st'.,\n\téß中́ 09<|>"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 400))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(PATH)


def test_ids_and_decoded_text_match_the_library(spark, vocabulary):
    texts = TEXTS + random_texts(300)
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    out = df.withColumn("packed", bpe.encoded(F.col("text"), vocabulary)).withColumn(
        "back", bpe.decoded(F.col("packed"), vocabulary))
    library = Tokenizer.from_file(PATH)
    for row in out.collect():
        ids = np.frombuffer(row["packed"], "<u4").tolist()
        assert ids == library.encode(row["text"] or "", add_special_tokens=False).ids, repr(row["text"])[:80]
        assert row["back"] == (row["text"] or "") and row["ids"] == "kept"


def test_scan_and_heap_merge_alike(vocabulary):
    pairs = bpe.BytePairs(vocabulary)
    for text in random_texts(200):
        assert pairs._scan(text.encode()) == pairs._heap(text.encode())


def test_invalid_bytes_decode_to_replacement_characters(spark, vocabulary):
    half = np.array([bpe.BytePairs(vocabulary).of_byte[0xE4]], "<u4").tobytes()
    df = spark.createDataFrame([(bytearray(half),), (None,)], "ids binary")
    assert {r[0] for r in df.select(bpe.decoded(F.col("ids"), vocabulary)).collect()} == {"�", ""}


def test_digests_keep_every_row(spark, vocabulary):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    rows = bpe.token_digests(df, vocabulary).collect()
    assert sorted(r["n_tokens"] for r in rows) == [0, 2, 2]
    assert bpe.token_digests(df.limit(0), vocabulary).count() == 0
