"""Fingerprints of documents that don't depend on the order of their paragraphs.

A document is a multiset of paragraphs (lines).  Each paragraph stands for a wide vector of
lanes, made from a hash of the whole paragraph and one of each pair of neighbouring words in
it.  A fingerprint is the sum of these vectors, each lane modulo 2 ** 16.  So the fingerprint
of a text with paragraphs added or taken away follows from the old one and the changed
paragraphs alone, with :func:`plus` and :func:`minus`.

Equal multisets of paragraphs have equal fingerprints, and others differ but for a chance
under 2 ** -60.  Every hash adds 0 or 1 to each lane by one of its bits.  Two sums are thus
the more alike the more word pairs the texts share, which :func:`likeness` estimates with a
standard error of about 1 / 8.

Everything is DataFrame functions.  Defined results for odd rows: a null text counts as an
empty one, which is one empty paragraph; rows that agree in all keys are one document and
their paragraphs add up; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import stored

MODULUS = 1 << 16
TWO_LANES = (1 << 32) + 1  # a long holds the sums of two lanes, which 2 ** 31 hashes can't fill


def _hashes(text: Column) -> Column:
    """A hash of each paragraph and of each word with the next one of its paragraph."""
    paragraphs = F.split(text, "\n", -1)
    pairs = F.transform(F.transform(paragraphs, lambda p: F.split(p, " ", -1)), lambda words: F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))))
    return F.concat(F.transform(paragraphs, lambda p: F.xxhash64(F.lit(1), p)), F.flatten(pairs))


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """(keys, fingerprint): the number of hashes and 64 lanes, modulo 2 ** 16, of each document."""
    hashes = texts.select(*keys, F.explode(_hashes(F.coalesce(text_col, F.lit("")))).alias("_hash"))
    sums = hashes.groupBy(*keys).agg(F.count("*").alias("_n"), *(
        F.sum(F.shiftright("_hash", i).bitwiseAND(F.lit(TWO_LANES))).alias(f"_lanes{i}") for i in range(32)))
    lanes = [half for i in range(32) for half in (F.col(f"_lanes{i}"), F.shiftright(f"_lanes{i}", 32))]
    return sums.select(*keys, F.array(*((lane % MODULUS).cast("int") for lane in [F.col("_n"), *lanes]))
                       .alias("fingerprint"))


def _by_lane(a: Column, b: Column, change: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with(a, b, lambda x, y: F.pmod(change(x, y), F.lit(MODULUS)))


def plus(fingerprint: Column, added: Column) -> Column:
    """The fingerprint after the paragraphs behind ``added`` were put in."""
    return _by_lane(fingerprint, added, lambda x, y: x + y)


def minus(fingerprint: Column, taken: Column) -> Column:
    """The fingerprint after the paragraphs behind ``taken`` were taken out."""
    return _by_lane(fingerprint, taken, lambda x, y: x - y)


def likeness(a: Column, b: Column) -> Column:
    """About the share of paragraphs and word pairs that two documents have in common, 0 to 1."""

    def balanced(fingerprint: Column) -> Column:
        """Ones less zeros of each lane: 0 on average, so that the modulus doesn't matter."""
        return F.transform(F.slice(fingerprint, 2, 64), lambda lane: (F.pmod(
            2 * lane - F.get(fingerprint, F.lit(0)) + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    # the products are lanes times the pairs that both have, and those that each has
    x, y = balanced(a), balanced(b)
    both = 2 * product(x, y) / F.nullif(product(x, x) + product(y, y), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.least(F.coalesce(both, F.lit(0.0)), F.lit(1.0)), F.lit(0.0)))


def printed(fingerprint: Column) -> Column:
    """Four hexadecimal digits for each lane."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda lane: F.lpad(F.hex(lane), 4, "0")), ""))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of two versions of each document, and how alike they and the next document are.

    ``versions`` has doc_id, next_id (another document), text and edited_text.
    """
    keys = ["doc_id", "next_id", "edited", "n_chars", "sha256"]
    texts = versions.select("doc_id", "next_id", F.explode(F.array(
        F.struct(F.lit(False).alias("edited"), F.coalesce("text", F.lit("")).alias("text")),
        F.struct(F.lit(True).alias("edited"), F.coalesce("edited_text", F.lit("")).alias("text")))).alias("version"))
    texts = texts.select("doc_id", "next_id", "version.*").withColumns({
        "n_chars": F.when(~F.col("edited"), F.length("text").cast("long")),
        "sha256": F.when(F.col("edited"), F.sha2("text", 256))})
    prints = fingerprints(texts, keys)
    own, edited = (F.max(F.when(F.col("edited") == flag, F.col("fingerprint"))) for flag in (False, True))
    both = stored(prints.groupBy("doc_id", "next_id").agg(
        F.max("n_chars").alias("n_chars"), F.max("sha256").alias("edited_sha256"), own.alias("own"),
        edited.alias("edited")))
    following = both.select(F.col("doc_id").alias("next_id"), F.col("own").alias("next"))
    return both.join(following, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", printed(F.col("own")).alias("fingerprint"),
        printed(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
