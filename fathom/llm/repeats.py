"""Removal of byte strings that stand earlier in the corpus.

A byte goes if some string of ``length`` bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one.  Every position counts, and
no row is written for each of them:

1. The strings of a text are split into runs that share an anchor, the short string
   with the smallest hash inside them.  Equal strings have equal anchors.
2. Runs with an anchor that occurs once hold nothing repeated.
3. Of equal runs, all but the first are repeated as a whole.
4. Different runs with one anchor meet at the edges of repeated passages.  Their bytes
   are brought together, the first of each kind of run only, and a task keeps the strings
   of one anchor at a time.  The strings of an anchor with more than ``MOST_KINDS`` kinds
   of runs are grouped by their hashes instead, over all tasks.

Defined results for odd rows: null and short texts stay as they are, null as no bytes;
rows without an id come first in the order; equal rows with one id are one document
and stay alike, and different texts with one id are ordered by their checksums.
Removal may split a character, so what is left is binary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tables import read_documents, rows_with_ids, stored, written

PLACE_BITS = 20  # texts are hashed in pieces of 2**20 strings, so memory doesn't grow with their length
PLACE = np.uint64((1 << PLACE_BITS + 1) - 1)
MULTIPLIER = 0x9E3779B97F4A7C15
MOST_KINDS = 2000
DOCUMENT = ["doc", "version"]
RUN = ["anchor", "content", *DOCUMENT, "start", "strings"]


def anchored_runs(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings with one anchor: where they start, how many strings they have, the anchor's hash."""
    anchor = 1 << (max(length // 3, 1).bit_length() - 1)
    choices = length - anchor + 1
    for base in range(0, len(data) - length + 1, 1 << PLACE_BITS):
        hashes = np.frombuffer(data, np.uint8)[base:base + (1 << PLACE_BITS) + length - 1].astype(np.uint64)
        hashes += np.uint64(1)
        width = 1
        while width < anchor:
            hashes = hashes[:-width] * np.uint64(pow(MULTIPLIER, width, 1 << 64)) + hashes[width:]
            width *= 2
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(MULTIPLIER)
        hashes ^= hashes >> np.uint64(29)
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= choices:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < choices:
            least = np.minimum(least[:width - choices], least[choices - width:])
        place = (least & PLACE).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        yield starts + base, np.diff(starts, append=len(place)), hashes[place[starts]].view(np.int64)


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Every run with its anchor, a hash of its whole text, its document and place."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, rows, sizes = [], [], []
            for row, text in enumerate(batch["text"]):
                data = text.encode()
                for starts, counts, anchors in anchored_runs(data, length):
                    ends = (starts + counts + (length - 1)).tolist()
                    content = np.array([xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(starts.tolist(), ends)],
                                       np.uint64)
                    parts.append((anchors, content.view(np.int64), starts, counts))
                    rows.append(row)
                    sizes.append(len(starts))
            if parts:
                found = dict(zip(["anchor", "content", "start", "strings"], map(np.concatenate, zip(*parts))))
                yield pd.DataFrame(found | {c: np.repeat(batch[c].to_numpy()[rows], sizes) for c in DOCUMENT})[RUN]

    return (texts.filter(F.octet_length("text") >= length)
            .mapInPandas(each, "anchor long, content long, doc long, version long, start int, strings int"))


def _pieces(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each of ``runs``, with its anchor, document, start and number of kinds."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, version, text, found in zip(batch["doc"], batch["version"], batch["text"], batch["runs"]):
                data = text.encode()
                rows += [(r["anchor"], r["kinds"], doc, version, r["start"],
                          data[r["start"]:r["start"] + r["strings"] + length - 1]) for r in found]
            yield pd.DataFrame(rows, columns=["anchor", "kinds", *DOCUMENT, "start", "piece"])

    lists = stored(runs.groupBy(DOCUMENT).agg(F.collect_list(F.struct("anchor", "kinds", "start", "strings")).alias("runs")))
    return (rows_with_ids(texts, "doc", lists.select("doc")).dropDuplicates(DOCUMENT).join(lists, DOCUMENT)
            .mapInPandas(each, "anchor long, kinds long, doc long, version long, start int, piece binary"))


def _known_strings(pieces: DataFrame, length: int) -> DataFrame:
    """Runs of strings that an earlier piece with the same anchor holds too."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, seen = None, set()
        for batch in batches:
            rows = []
            for now, doc, version, start, piece in zip(*(batch[c] for c in ["anchor", *DOCUMENT, "start", "piece"])):
                if now != anchor:
                    anchor, seen = now, set()
                strings = [piece[i:i + length] for i in range(len(piece) - length + 1)]
                for known, run in groupby(range(len(strings)), lambda i: strings[i] in seen):
                    if known:
                        places = list(run)
                        rows.append((doc, version, start + places[0], len(places)))
                seen.update(strings)
            yield pd.DataFrame(rows, columns=[*DOCUMENT, "start", "strings"])

    return (pieces.repartition("anchor").sortWithinPartitions("anchor", *DOCUMENT, "start")
            .mapInPandas(each, "doc long, version long, start int, strings int"))


def _later(found: DataFrame, first: DataFrame, kind: list[str]) -> DataFrame:
    """The rows of ``found`` that come after the first of their kind."""
    return found.join(first.select(*kind, "first"), kind).filter(F.struct(*DOCUMENT, "start") > F.struct(
        *[F.col(f"first.{c}") for c in [*DOCUMENT, "start"]]))


def repeated_ranges(texts: DataFrame, length: int, most_kinds: int = MOST_KINDS) -> DataFrame:
    """(doc, version, start, strings): runs of strings that stand earlier, for texts (doc, version, text)."""
    runs = _runs(texts, length)
    repeated = runs.groupBy("anchor").count().filter("count > 1")
    runs = written(rows_with_ids(runs, "anchor", repeated))
    kinds = written(runs.groupBy("anchor", "content").agg(
        F.min(F.struct(*DOCUMENT, "start", "strings")).alias("first"), F.count("*").alias("n")))
    edges = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    pieces = written(_pieces(texts, kinds.join(edges, "anchor").select("anchor", "kinds", "first.*"), length))

    strings = (pieces.filter(F.col("kinds") > most_kinds)
               .select(*DOCUMENT, "start", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("i"))
               .select(*DOCUMENT, (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("strings"),
                       F.unhex(F.md5(F.substring("piece", F.col("i") + 1, F.lit(length)))).alias("string")))
    first = strings.groupBy("string").agg(F.min(F.struct(*DOCUMENT, "start")).alias("first"), F.count("*").alias("n"))
    found = [_later(runs, kinds.filter("n > 1"), ["anchor", "content"]),
             _known_strings(pieces.filter(F.col("kinds") <= most_kinds), length),
             _later(strings, first.filter("n > 1"), ["string"])]
    return reduce(DataFrame.unionByName, [f.select(*DOCUMENT, "start", "strings") for f in found])


def _without(length: int):
    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            data = (text or "").encode()
            if found is None:
                rows.append((data, 0, 0))
                continue
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, [r["start"] for r in found], 1)
            np.add.at(edges, [r["start"] + r["strings"] + length - 1 for r in found], -1)
            gone = np.cumsum(edges[:-1]) > 0
            rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()),
                         int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return without


def drop_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                          most_kinds: int = MOST_KINDS) -> DataFrame:
    """One row per row of ``docs``: the id, n_bytes, n_removed, n_spans (removed runs) and the bytes kept."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("doc"),
                        F.coalesce(F.crc32(F.col(text_col).cast("binary")), F.lit(0)).alias("version"),
                        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranges = (repeated_ranges(texts.select(*DOCUMENT, "text"), length, most_kinds).groupBy(DOCUMENT)
              .agg(F.collect_list(F.struct("start", "strings")).alias("ranges")))
    return (texts.join(ranges, DOCUMENT, "left").withColumn("left", _without(length)("text", "ranges"))
            .select(F.col("id").alias(id_col), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "left.n_removed", "left.n_spans", "left.kept"))


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier, as a digest."""
    return drop_repeated_strings(read_documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
