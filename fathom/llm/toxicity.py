"""Calibrated toxicity scores from boosted trees over a few dense features of a text.

The features are how many words of two lexicons a text holds and how dense they are,
how often such a word stands near a second-person pronoun, and the rates of capitals,
of exclamation and question marks and of words with letters replaced by signs.  One
lexicon is given.  The other is learned from labelled texts: words and beginnings of
words that occur almost only in toxic ones, which also covers languages and spellings
that the given list lacks.

Trees and lexicon are fitted on at most ``SAMPLE`` labelled rows, drawn by hash, and the
learned lexicon keeps the ``LEARNED_TERMS`` terms that tell most, which bounds the model.  A
quarter of them is kept back to calibrate the scores (isotonic regression).  Every text
is scored whole.  Defined results for odd rows: null and empty texts are scored like a
text without any word; rows without a label aren't learned from; without labels of both
kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tables import read_documents, rows_with_ids, stored
from fathom.session import read_table

SAMPLE = 10_000
LEARNED_TERMS = 1_000
LEAST_TEXTS = 8  # that a learned term occurs in
LEAST_SHARE = 0.85  # of them that are toxic
BEGINNINGS = (4, 5, 6)  # letters

# Insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot idiots stupid moron morons loser losers scum trash worthless pathetic disgusting clown dumb jerk
    idiotin dumm dummkopf blöd trottel abschaum widerlich erbärmlich
    imbécile idiote stupide crétin débile ordure minable
    idiota estúpido estúpida imbécil basura asqueroso patético
""".split())
SECOND_PERSON = frozenset("""
    you your yours you're u du dich dir dein deine ihr euch tu toi te vous votre ton ta tú ti usted ustedes vosotros
""".split())
WORDS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_][0-9@$*!#]+[^\W\d_]")
NEAR = 3  # words


class WordKinds(dict):
    """Per word: 1 for an insult, 2 for a learned term, 4 for a second-person pronoun, or their sum."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> int:
        known = word in self.learned or any(word[:n] + "*" in self.learned for n in BEGINNINGS if len(word) > n)
        kind = (word in INSULTS) + 2 * known + 4 * (word in SECOND_PERSON)
        if len(self) > 50_000:
            self.clear()
        self[word] = kind
        return kind


def describe(text: str | None, kinds: WordKinds) -> list[float]:
    text = text or ""
    words = WORDS.findall(text.lower())
    kind = np.fromiter(map(kinds.__getitem__, words), np.uint8, len(words))
    insults, learned = int((kind & 1).sum()), int((kind & 2).sum()) // 2
    hits, persons = np.flatnonzero(kind & 3), np.flatnonzero(kind & 4)
    near = np.searchsorted(persons, hits + NEAR, "right") > np.searchsorted(persons, hits - NEAR)
    size, letters = max(len(words), 1), max(len(text), 1)
    capitals = np.frombuffer(text.encode(), np.uint8)
    return [np.log1p(insults), insults / size, np.log1p(learned), learned / size, np.log1p(near.sum()),
            float(((capitals >= 65) & (capitals <= 90)).sum()) / letters,
            (text.count("!") + text.count("?")) / letters, len(DISGUISED.findall(text)) / size]


def features(text: Column, learned: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = WordKinds(learned)
        for batch in batches:
            yield pd.Series([describe(text, kinds) for text in batch], dtype=object)

    return array_to_vector(each(text))


def learn_terms(labelled: DataFrame) -> frozenset[str]:
    """Words and beginnings of words (with a ``*``) that occur almost only in toxic texts."""

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            words = set(WORDS.findall((text or "").lower()))
            found.append(sorted(words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) > n}))
        return pd.Series(found, dtype=object)

    counted = (labelled.select("toxic", F.explode(terms("text")).alias("term")).groupBy("term")
               .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
               .filter((F.col("texts") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * F.col("texts"))))
    return frozenset(r["term"] for r in counted.orderBy(F.desc("toxic"), "term").limit(LEARNED_TERMS).collect())


@dataclass
class ToxicityModel:
    learned: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with a score from 0 to 1; a column of that name is replaced."""
        rows = docs.select(F.struct(*(c for c in docs.columns if c != score_col)).alias("row"),
                           F.col(text_col).alias("text"))
        if self.trees is None or self.calibration is None:
            return rows.select("row.*", F.lit(self.share).alias(score_col))
        scored = self.calibration.transform(_raw(self.trees, rows.select(
            "row", features(F.col("text"), self.learned).alias("features"))))
        return scored.select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias(score_col))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def fit(labelled: DataFrame) -> ToxicityModel:
    """A model from (text, toxic) rows; the caller bounds their number, see ``labelled_sample``."""
    labelled = stored(labelled.select("text", F.col("toxic").cast("double").alias("toxic"))
                      .filter("toxic in (0, 1)").withColumn("back", F.pmod(F.xxhash64("text"), F.lit(4)) == 0))
    kinds = {(r["toxic"], r["back"]): r["count"] for r in labelled.groupBy("toxic", "back").count().collect()}
    share = sum(n for (toxic, _), n in kinds.items() if toxic) / max(sum(kinds.values()), 1)
    if len(kinds) < 4:  # one kind of label is missing on one side
        return ToxicityModel(frozenset(), None, None, share)
    fitted = labelled.filter("not back")
    learned = learn_terms(fitted)
    rows = stored(labelled.select("toxic", "back", features(F.col("text"), learned).alias("features")))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=3).fit(rows.filter("not back"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
        _raw(trees, rows.filter("back")).select("raw", "toxic"))
    return ToxicityModel(learned, trees, calibration, share)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """(text, toxic) of at most about ``rows`` labelled documents, drawn by the hash of their id."""
    labels = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    share = min(1.0, rows / max(labels.count(), 1))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1_000_000)) < int(share * 1_000_000))
    return rows_with_ids(docs.select("doc_id", "text"), "doc_id", drawn).join(drawn, "doc_id").select("text", "toxic")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by the checksum of doc_id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    return fit(labelled_sample(docs, labels)).score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
