"""Similarity join of texts on their word n-grams, grouped into components.

Two documents link when their sets of word n-grams have a Jaccard similarity of
at least ``percent`` per cent.  The join never compares all pairs:

1. All n-grams are counted in a sketch of fixed size, which gives one global
   order, rare ones first.  A wrong estimate costs time, not links.
2. Documents with equal sets become one node.  A node is listed under its first
   n-grams only: similar sets share one of them (prefix filter).
3. In each list, every node is first compared with one leader, the node whose own
   rarest n-grams are the most common, which is the centre of a group of copies.
4. Nodes of one list that are in different components by then are paired, if
   their lengths, the positions of the shared n-gram and the spread of their
   n-grams over hash ranges allow the similarity (length, positional and suffix
   filters).  Each pair is verified once, on the whole texts.

Pairs inside a component that is already joined are skipped, so a large group of
near copies costs about one comparison per member, and no link between different
components is lost.

Words are runs of other characters than ASCII white space, with A-Z in lower
case.  A text with fewer words than an n-gram has one n-gram, the whole sequence.
Defined results for odd rows: a null or blank text has an empty set and no links;
rows with the same id are one document, so they share a component; rows without an
id are returned with a null component and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.components import components
from fathom.llm.tables import read_documents, rows_with_ids, stored

SKETCH_BITS = 20  # the sketch has 2**20 counters, whatever the corpus
SKETCH_PARTS = 64
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(text: str | None, words: int) -> np.ndarray:
    """The set of a text's n-grams: 64-bit hashes in rising order."""
    split = (text or "").encode().lower().split()  # of bytes, both touch ASCII only
    if not split:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    n = min(words, len(one))
    mixed = np.zeros(len(one) - n + 1, np.uint64)
    for i in range(n):
        mixed = mixed * MULTIPLIER + one[i:len(one) - n + 1 + i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter of the sketch, four times the binary logarithm of its count."""
    shift = np.uint64(64 - SKETCH_BITS)
    size = 1 << SKETCH_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size, np.uint32)
        for batch in batches:
            found = [ngram_hashes(t, words) >> shift for t in batch["text"]]
            if found:
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=size).astype(np.uint32)
        if counts.any():
            parts = counts.reshape(SKETCH_PARTS, -1)
            yield pd.DataFrame({"part": range(SKETCH_PARTS), "counts": [
                p.astype(np.min_scalar_type(int(p.max()))).tobytes() for p in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = size // SKETCH_PARTS
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                told = np.frombuffer(counts, f"<u{len(counts) // width}")
                sums[part] = sums[part] + told if part in sums else told.astype(np.uint64)
        yield pd.DataFrame({"part": list(sums), "counts": [
            np.floor(4 * np.log2(s + 1.0)).astype(np.uint8).tobytes() for s in sums.values()]})

    schema = "part int, counts binary"
    rows = (texts.select("text").mapInPandas(count, schema)
            .repartition(SKETCH_PARTS // 4, "part").mapInPandas(add, schema).collect())
    levels = np.zeros((SKETCH_PARTS, size // SKETCH_PARTS), np.uint8)
    for row in rows:
        levels[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return levels.ravel()


def ngram_sets(docs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document: size and digest of its set, its first n-grams, its commonness and its spread.

    ``spread`` has one byte for each eighth of the hash range: how many n-grams lie there.
    """
    shift = np.uint64(64 - SKETCH_BITS)

    def describe(doc_id: int, text: str | None) -> tuple:
        found = ngram_hashes(text, words)
        size = len(found)
        if not size:
            return doc_id, 0, b"", [], 0, 0
        level = levels[(found >> shift).astype(np.int64)]
        first = np.argsort(level, kind="stable")[:size - (percent * size + 99) // 100 + 1]
        spread = np.minimum(np.bincount((found >> np.uint64(61)).astype(np.int64), minlength=8), 255)
        return (doc_id, size, xxhash.xxh3_128_digest(found.tobytes()), found[first].view(np.int64),
                int(level[first].mean() * 16), int(spread.astype(np.uint8).view("<i8")[0]))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([describe(*row) for row in zip(batch["doc_id"], batch["text"])],
                               columns=["doc_id", "size", "digest", "first", "common", "spread"])

    return docs.mapInPandas(each, "doc_id long, size int, digest binary, first array<long>, common int, spread long")


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        ngrams = lru_cache(maxsize=64)(lambda text: ngram_hashes(text, words))
        for batch in batches:
            found = []
            for a, b in zip(*batch):
                x, y = ngrams(a), ngrams(b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pd.Series(found, dtype=bool)

    pairs = stored(pairs)
    docs = rows_with_ids(docs, "doc_id", pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    texts = [docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    return (pairs.join(texts[0], "a").join(texts[1], "b")
            .filter(similar("text_a", "text_b")).select("a", "b").distinct())


def _spread_difference(x: Column, y: Column) -> Column:
    """A lower bound of how many n-grams only one of two sets has."""
    total = F.lit(0)
    for i in range(0, 64, 8):
        total = total + F.abs(F.shiftrightunsigned(x, i).bitwiseAND(F.lit(255))
                              - F.shiftrightunsigned(y, i).bitwiseAND(F.lit(255)))
    return total


def _possible(percent: int) -> Column:
    """Whether ``x`` and ``y``, listed under their first common n-gram, can be similar enough."""
    x, y = F.col("x"), F.col("y")
    total = x["size"] + y["size"]
    left = F.least(x["size"] - x["place"], y["size"] - y["place"])
    return ((x["node"] != y["node"])
            & (100 * F.least(x["size"], y["size"]) >= percent * F.greatest(x["size"], y["size"]))
            & ((100 + percent) * left >= percent * total)
            & ((100 + percent) * (total - _spread_difference(x["spread"], y["spread"])) >= 2 * percent * total))


def _leader_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Each node with the leader that it shares the most first n-grams with, among leaders that can be similar."""
    rank = F.col("y.common") * 1e6 + F.col("y.size")
    lists = lists.withColumnRenamed("entry", "y")
    leaders = lists.groupBy("ngram").agg(F.max_by("y.node", rank).alias("leader"))
    leaders = (lists.withColumnRenamed("y", "x").join(leaders, "ngram").filter("x.node = leader").drop("leader"))
    return (lists.join(leaders, "ngram").filter(_possible(percent))
            .groupBy(F.col("y.node").alias("node"), F.col("x.node").alias("leader")).count()
            .groupBy("node").agg(F.max_by("leader", "count").alias("leader"))
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())


def _open_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one list and different components that can be similar.

    Members are matched by way of the components in their list, so members of
    one component never meet.
    """
    mixed = lists.groupBy("ngram").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    lists = lists.join(mixed.select("ngram"), "ngram", "left_semi")
    # the filters hold for a component as a whole if they hold for its smallest size and its most n-grams to come
    present = lists.groupBy("ngram", F.col("component").alias("other")).agg(
        F.min("entry.size").alias("least_size"), F.max(F.expr("entry.size - entry.place")).alias("most_left"))
    possible = ((100 + percent) * F.least(F.expr("entry.size - entry.place"), "most_left")
                >= percent * (F.col("entry.size") + F.col("least_size")))
    x = (lists.join(present, "ngram").filter((F.col("component") < F.col("other")) & possible)
         .select("ngram", F.col("other").alias("component"), F.col("entry").alias("x")))
    return (x.join(lists.withColumnRenamed("entry", "y"), ["ngram", "component"]).filter(_possible(percent))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.filter("doc_id is not null")
    sets = stored(ngram_sets(docs, frequency_levels(named, words), words, percent))
    nodes = stored(sets.filter("doc_id is not null and size > 0").groupBy("digest").agg(F.min("doc_id").alias("node")))

    # the smallest document of each set is listed under its first n-grams, if others share them
    first = sets.join(nodes, "digest").filter("doc_id = node")
    listed = first.select("node", F.posexplode("first").alias("place", "ngram"))
    shared = listed.groupBy("ngram").count().filter("count > 1").select("ngram")
    lists = stored(listed.join(shared, "ngram").join(first.select("node", "size", "common", "spread"), "node")
                   .select("ngram", F.struct("node", "size", "place", "common", "spread").alias("entry")))

    leader_pairs = stored(_leader_pairs(lists, percent))
    joined = components(verified(leader_pairs, named, words, percent))
    grouped = (lists.join(joined, F.col("entry.node") == F.col("id"), "left")
               .select("ngram", "entry", F.coalesce("component", "entry.node").alias("component")))
    open_pairs = _open_pairs(grouped, percent).join(leader_pairs, ["a", "b"], "left_anti")
    links = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(
        verified(open_pairs, named, words, percent))

    members = sets.select("doc_id", "size", "digest").join(nodes, "digest", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("node", "doc_id").alias("node"))
    repeated = members.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b")
    repeated = members.join(repeated.select("doc_id", "a"), "doc_id").select("a", F.col("node").alias("b"))
    final = components(links.unionByName(repeated))
    return members.join(final, F.col("node") == F.col("id"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node")).alias("component_id"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of the documents table that share 85 per cent of their four-word sequences."""
    return similar_documents(read_documents(spark, sf_dir), words=4, percent=85)
