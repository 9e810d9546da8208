"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

Reads a vocabulary file of the ``tokenizers`` library (byte-level BPE) and gives
the ids that library gives.  A text is split into words by the vocabulary's
pattern.  A short word is held as two contiguous arrays, the ids of its parts and
the merge ranks of neighbouring parts: the smallest rank is found by a scan, the
boundary between its two parts is deleted and the ranks beside it are refreshed.
A long word keeps its ranks in a heap, so that its cost doesn't grow with the
square of its length.  Words repeat, so each task keeps the ids of words that it
has seen, up to ``CACHED_WORDS``.

Ids are stored as packed little-endian unsigned 32-bit integers, the form in
which training jobs read token files.  A null text is encoded as an empty one;
null ids are decoded to an empty text.  Every other column is left as it is.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tables import read_documents

# Split pattern of byte-level BPE; White_Space leaves out the separators U+001C to U+001F, which \s has.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SHORT_WORD = 64  # bytes
CACHED_WORDS = 400_000
NO_MERGE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary: merges by rank, the bytes of each id and the special strings."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.pieces = {i: bytes(letters[c] for c in word) for word, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: word.encode() for word, i in self.special.items()}
        self.of_byte = [0] * 256
        for letter, byte in letters.items():
            self.of_byte[byte] = vocab[letter]
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])

    def encode_word(self, word: bytes) -> list[int]:
        return self._scan(word) if len(word) <= SHORT_WORD else self._heap(word)

    def _rank(self, left: int, right: int) -> int:
        return self.merges.get((left, right), (NO_MERGE,))[0]

    def _scan(self, word: bytes) -> list[int]:
        parts = [self.of_byte[b] for b in word]
        ranks = [self._rank(a, b) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            i = ranks.index(least)
            parts[i:i + 2] = [self.merges[parts[i], parts[i + 1]][1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self._rank(parts[i - 1], parts[i])
            if i < len(ranks):
                ranks[i] = self._rank(parts[i], parts[i + 1])
        return parts

    def _heap(self, word: bytes) -> list[int]:
        parts: list[int | None] = [self.of_byte[b] for b in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(r, i) for i in range(len(parts) - 1) if (r := self._rank(parts[i], parts[i + 1])) != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or self._rank(parts[i], parts[j]) != rank:
                continue  # a neighbour has changed since this pair was noted
            parts[i], parts[j] = self.merges[parts[i], parts[j]][1], None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := self._rank(parts[a], parts[b])) != NO_MERGE:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p is not None]


class PackedWords(dict):
    """Packed ids of words, encoded when first asked for."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, word: str) -> bytes:
        ids = self.pairs.encode_word(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= SHORT_WORD:
            self[word] = packed
        return packed


def load_vocabulary(path: str) -> str:
    """The vocabulary file's text, read where the job is submitted and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(pairs: BytePairs) -> Callable[[str | None], bytes]:
    """A function that gives the packed ids of a text."""
    packed = PackedWords(pairs)
    words = regex.compile(WORDS)
    special = {s: struct.pack("<I", i) for s, i in pairs.special.items()}
    cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        pieces = cut.split(text) if special else [text]
        return b"".join(special[p] if p in special else b"".join(map(packed.__getitem__, words.findall(p)))
                        for p in pieces)

    return encode


def decoder(pairs: BytePairs) -> Callable[[bytes | None], str]:
    """A function that gives the text of packed ids; bytes that aren't valid UTF-8 become U+FFFD."""
    def decode(ids: bytes | None) -> str:
        found = np.frombuffer(ids or b"", "<u4").tolist()
        return b"".join(map(pairs.pieces.__getitem__, found)).decode("utf-8", "replace")

    return decode


def encoded(text: Column, vocabulary: str) -> Column:
    """Packed ids of ``text``."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = encoder(BytePairs(vocabulary))
        for batch in batches:
            yield pd.Series([ids(one) for one in batch], dtype=object)

    # evaluated once, even where the result is used several times
    return encode.asNondeterministic()(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text of packed ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text = decoder(BytePairs(vocabulary))
        for batch in batches:
            yield pd.Series([text(one) for one in batch], dtype=object)

    return decode.asNondeterministic()(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Packed ids of ``text`` and the text decoded from them, as (ids, decoded).

    Both are made by one Python process a task, which needs half the memory of two
    columns that are encoded and decoded one after the other.
    """

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(vocabulary)
        encode, decode = encoder(pairs), decoder(pairs)
        for batch in batches:
            ids = [encode(one) for one in batch]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                "decoded": pd.Series(map(decode, ids), dtype=object)})

    return both.asNondeterministic()(text)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids, digest of the text decoded from them."""
    return (docs.select("doc_id", round_trip(F.col("text"), vocabulary).alias("made"))
            .select("doc_id", (F.length("made.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("made.ids", 256).alias("ids_sha256"),
                    F.sha2("made.decoded", 256).alias("decoded_sha256")))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token digests of the documents table, with the byte-level vocabulary in TOKENIZER_DIR."""
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_digests(read_documents(spark, sf_dir), vocabulary)
