"""How document filters interact: what each one removes in every order that they can run in.

Each filter keeps a posting list for each part of the corpus: the sorted ids of the
documents that fail it.  The lists are cut into id ranges.  A merge of a range's lists
gallops from one id where they change to the next, and so cuts the range into runs of
documents that lie in the same lists.  The sizes of all unions and differences of lists
are sums of run lengths, so one merge serves every order of the filters.

Defined results for odd rows: a null text counts as an empty one, a null part as an empty
string; labels that are null or missing mark nothing; rows of one part that share an id are
one document, which fails what any of them fails; rows without an id are left out; an empty
table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import permutations
from string import ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tables import read_documents, stored
from fathom.session import read_table

WORD_BREAK = r"[\x20\x09-\x0D]+"


def gallop(start: int, end: int, passed: Callable[[int], bool]) -> int:
    """The first place from ``start`` on where ``passed`` holds, as it does from there up to ``end``.

    Steps double until one has passed it; so a near place is found in few comparisons.
    """
    step = 1
    while start + step <= end and not passed(start + step - 1):
        start, step = start + step, 2 * step
    return bisect_left(range(end), True, start, min(start + step - 1, end), key=passed)


def merged_runs(documents: Sequence[int], lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many documents lie in the same lists, by the sum of 2 ** i over the lists they lie in.

    All are sorted ids without repeats, and the lists hold ids of ``documents`` only.
    """
    sizes: Counter[int] = Counter()
    at, places = 0, [0] * len(lists)
    while at < len(documents):
        heads = {i: ids[places[i]] for i, ids in enumerate(lists) if places[i] < len(ids)}
        first = min(heads.values(), default=None)
        listed = len(documents) if first is None else gallop(at, len(documents), lambda n: documents[n] >= first)
        sizes[0] += listed - at
        if first is None:
            break
        # the lists that start here go on together until one skips a document or another list starts
        inside = [i for i, head in heads.items() if head == first]
        other = min((head for head in heads.values() if head != first), default=None)
        at = len(documents) if other is None else gallop(listed + 1, len(documents), lambda n: documents[n] >= other)
        for i in inside:
            ids, shift = lists[i], places[i] - listed
            at = gallop(listed + 1, min(at, len(ids) - shift), lambda n: documents[n] != ids[n + shift])
        sizes[sum(1 << i for i in inside)] += at - listed
        for i in inside:
            places[i] += at - listed
    return sizes


def posting_lists(marked: DataFrame, marks: Sequence[str]) -> DataFrame:
    """(part, documents, lists): for each id range of a part, all its ids and those that have each mark.

    ``marked`` has part, id and a boolean column for each mark.  A large part has many
    ranges, so it is spread over tasks like the others.
    """
    one = marked.filter("id is not null").groupBy("part", "id").agg(*(F.max(m).alias(m) for m in marks))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(part, rows["id"].to_numpy(), [rows["id"][rows[m]].to_numpy() for m in marks])
                                for part, rows in batch.groupby("part", sort=False)],
                               columns=["part", "documents", "lists"])

    return (one.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
            .mapInPandas(cut, "part string, documents array<long>, lists array<array<long>>"))


def run_sizes(lists: DataFrame) -> DataFrame:
    """(part, inside, size): documents by the lists they lie in, over all id ranges of a part."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes: dict[str, Counter[int]] = {}
        for batch in batches:
            for part, documents, marked in zip(batch["part"], batch["documents"], batch["lists"]):
                runs = merged_runs(documents.tolist(), [ids.tolist() for ids in marked])
                sizes.setdefault(part, Counter()).update(runs)
        yield pd.DataFrame([(part, inside, size) for part, runs in sizes.items() for inside, size in runs.items()],
                           columns=["part", "inside", "size"])

    return (lists.mapInPandas(merge, "part string, inside int, size long")
            .groupBy("part", "inside").agg(F.sum("size").alias("size")))


def audit_orders(runs: dict[int, int], filters: int) -> Iterator[tuple]:
    """A row for each step of each order of the filters; bits above the filters' own are good, then toxic."""
    every, good, toxic = (1 << filters) - 1, 1 << filters, 2 << filters

    def removed(before: int, bit: int, label: int = 0) -> int:
        """The filter's list without the union of those before it."""
        return sum(n for inside, n in runs.items() if inside & bit and not inside & before and inside & label == label)

    steps = {(before, i): [removed(before, 1 << i, label) for label in (0, good, toxic)]
             for i in range(filters) for before in range(every + 1) if not before >> i & 1}
    orders = list(permutations(range(filters)))
    prior = [[sum(1 << j for j in order[:k]) for k in range(filters)] for order in orders]
    shapley = Counter()
    for order, before in zip(orders, prior):
        for i, seen in zip(order, before):
            shapley[i] += steps[seen, i][0]
    for order, before in zip(orders, prior):
        kept = sum(runs.values())
        for k, (i, seen) in enumerate(zip(order, before)):
            here, good_lost, toxic_lost = steps[seen, i]
            kept -= here
            yield ("".join(ascii_uppercase[j] for j in order), k + 1, kept, here, steps[0, i][0] - here,
                   steps[every & ~(1 << i), i][0], good_lost, toxic_lost, shapley[i])


def audit_filters(marked: DataFrame, filters: Sequence[str], good: str = "good", toxic: str = "toxic") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter removes there.

    ``marked`` has part, id, a boolean column for each filter, true where it fails, and two
    for labels.  Filters are named A, B, ... by their place.  There are n! orders of n
    filters, so this is for a handful of them.
    """

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, runs in zip(batch["part"], batch["runs"]):
                sizes = {r["inside"]: r["size"] for r in runs}
                yield pd.DataFrame([(part, *row) for row in audit_orders(sizes, len(filters))], columns=names)

    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
             "shapley"]
    lists = posting_lists(marked, [*filters, good, toxic])
    return (run_sizes(lists).groupBy("part").agg(F.collect_list(F.struct("inside", "size")).alias("runs"))
            .mapInPandas(audited, "part string, filter_order string, step int, " + ", ".join(
                f"{name} long" for name in names[3:])))


CONDITIONS = ["short", "repetitive", "shouting", "symbols", "copy"]


def failures(docs: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, id) of every document with the conditions that it fails.

    ``short``: under 100 words; ``repetitive``: under 80 per cent of the words are distinct;
    ``shouting``: over 10 per cent capitals; ``symbols``: holds one of ``#$%&*|``; ``copy``: a
    document with a smaller id has the same text.
    """
    words = F.array_remove(F.split("text", WORD_BREAK), "")
    judged = stored(
        docs.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(id_col).alias("id"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
        .select("part", "id", "text", F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("kinds"))
        .select("part", "id", F.unhex(F.sha2("text", 256)).alias("digest"), (F.col("words") < 100).alias("short"),
                (100 * F.col("kinds") < 80 * F.col("words")).alias("repetitive"),
                (10 * F.length(F.translate("text", ascii_uppercase, "")) < 9 * F.length("text")).alias("shouting"),
                F.col("text").rlike(r"[#$%&*|]").alias("symbols")))
    # the id is part of the key, so a text with many copies is no hot key
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return judged.join(first, ["id", "digest"], "left").select(
        "part", "id", *CONDITIONS[:-1], F.col("first").isNull().alias("copy"))


def audited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of five filters over the documents table, by language."""
    marked = failures(read_documents(spark, sf_dir), "lang")
    labels = read_table(spark, sf_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = marked.join(labels, "id", "left").fillna(False, ["good", "toxic"])
    return audit_filters(marked, CONDITIONS)
