"""License notices in texts, found by conditional compression.

The words around each cue word are cut into overlapping pieces that hold any notice of a
template's length whole, however its lines wrap.  Each piece is compressed alone and then
with each license template as a raw zstandard dictionary.  A template that saves a good part of
what it saves on itself is a candidate.  The wording only confirms it: a notice is reported if most of the template's words stand there in
the same order, with the words that are missing and those that were put between, and if the
template's version is the one in the text.  Of templates that claim the same words, the one that
saves most bytes on them is reported.

Defined results for odd rows: null and empty texts and texts without a cue word give
no rows; equal rows give equal rows; words near no template give no row.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.license_texts import TEMPLATES
from fathom.llm.tables import read_documents

CUES = (r"(?i)licen[sc]e|copyright|rights\W+reserved|hereby\W+granted|free\W+software|creative\W+commons|gpl"
        r"|permission\W+is\W+granted|public\W+domain")
WORD = re.compile(r"[\w.+-]*\w")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
LEVEL = 19  # finds the short matches that tell templates of a few words
LEAST_SAVED = 0.25  # of the bytes that a template saves on itself
LEAST_WORDING = 0.85  # share of the template's words that have to stand in the text
MISSING = 7  # a missing word counts as much as so many added ones: 1 / (1 - LEAST_WORDING), rounded up


@dataclass
class Notice:
    """A template's words found in a text, by their positions."""

    license: str
    at: list[int]
    wording: float
    differences: list[str]  # -missing and +added words
    saved: int  # bytes that the template saves on the notice
    reduction: float  # the same as a share


def plain(word: str) -> str:
    """A word in lower case; versions without what authors write or leave out: 3 for v3.0."""
    version = VERSION.fullmatch(word.lower())
    return version[1] if version else word.lower()


def pieces(cued: list[int], count: int, span: int) -> Iterator[tuple[int, int]]:
    """(start, end) of pieces that hold every run of ``span`` words with a cue word whole."""
    start = end = None
    for at in [*cued, None]:
        if start is not None and (at is None or at - span > end):
            yield from ((i, min(i + 2 * span, end)) for i in range(start, max(end - span, start + 1), span))
            start = None
        if at is not None:
            start, end = max(at - span, 0) if start is None else start, min(at + span, count)


def aligned(template: list[str], words: list[str]) -> tuple[list[int], list[str]]:
    """Positions of the template's words where they stand with the fewest differences, and the differences."""
    number = {w: i for i, w in enumerate(dict.fromkeys(template))}
    text = np.array([number.get(w, -1) for w in words])
    steps = np.arange(len(words) + 1)
    # cost[i, j]: of the template's first i words in the text before word j, from any start
    cost = np.zeros((len(template) + 1, len(words) + 1), np.int64)
    for i, word in enumerate(template):
        cost[i + 1] = cost[i] + MISSING
        same = np.flatnonzero(text == number[word])
        cost[i + 1, same + 1] = np.minimum(cost[i + 1, same + 1], cost[i, same])
        cost[i + 1] = np.minimum.accumulate(cost[i + 1] - steps) + steps
    i, j = len(template), int(cost[-1].argmin())
    at, told = [], []
    while i:
        if j and template[i - 1] == words[j - 1] and cost[i, j] == cost[i - 1, j - 1]:
            i, j = i - 1, j - 1
            at.append(j)
        elif cost[i, j] == cost[i - 1, j] + MISSING:
            i -= 1
            told.append(f"-{template[i]}")
        else:
            j -= 1
            told.append(f"+{words[j]}")
    return at[::-1], told[::-1]


class Scanner:
    """Compressors and words of each template."""

    def __init__(self, templates: dict[str, str]):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.words = {name: [plain(w) for w in WORD.findall(text)] for name, text in templates.items()}
        self.versions = {name: {w for w in words if VERSION.fullmatch(w)} for name, words in self.words.items()}
        self.given, self.own = {}, {}
        self.spans: dict[int, list[str]] = {}  # templates by the longest run of words that a notice takes
        for name, words in self.words.items():
            data = " ".join(words).encode()
            given = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.given[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=given)
            self.own[name] = len(self.plain.compress(data)) - len(self.given[name].compress(data))
            self.spans.setdefault(1 << (2 * len(words) - 1).bit_length(), []).append(name)

    def notices(self, name: str, words: list[str], first: int) -> Iterator[Notice]:
        """Every notice of one template among the words, of which the first stands at ``first``."""
        template, left = self.words[name], [(0, len(words))]
        present = set(words)
        if sum(w in present for w in template) < LEAST_WORDING * len(template):
            return
        while left:
            start, end = left.pop()
            if end - start < LEAST_WORDING * len(template):
                continue
            at, differences = aligned(template, words[start:end])
            if (len(at) >= LEAST_WORDING * len(template) and len(differences) <= len(template)
                    and self.versions[name] <= {words[start + i] for i in at}):
                data = " ".join(words[start + at[0]:start + at[-1] + 1]).encode()
                alone, given = len(self.plain.compress(data)), len(self.given[name].compress(data))
                yield Notice(name, [first + start + i for i in at], len(at) / len(template), differences,
                             alone - given, 1 - given / alone)
                left += [(start, start + at[0]), (start + at[-1] + 1, end)]

    def candidates(self, words: list[str], cued: list[int]) -> Iterator[Notice]:
        """Notices of all templates, also where they claim the same words."""
        for span, names in self.spans.items():
            for start, end in pieces(cued, len(words), span):
                piece = words[start:end]
                data = " ".join(piece).encode()
                alone = len(self.plain.compress(data))
                for name in names:
                    if alone - len(self.given[name].compress(data)) >= LEAST_SAVED * self.own[name]:
                        yield from self.notices(name, piece, start)

    def scan(self, text: str) -> Iterator[tuple[int, str, float, float, list[str]]]:
        """(line, license, reduction, wording, differences) of every confirmed notice."""
        found = list(WORD.finditer(text))
        words, starts = [plain(m[0]) for m in found], [m.start() for m in found]
        cued = sorted({max(bisect_right(starts, m.start()) - 1, 0) for m in re.finditer(CUES, text)})
        breaks = [m.start() for m in re.finditer("\n", text)]
        taken: set[int] = set()
        kept = []
        for notice in sorted(self.candidates(words, cued),
                             key=lambda n: (-n.saved, len(n.differences) - len(n.at), n.at[0], n.license)):
            if 2 * len(taken.intersection(notice.at)) <= len(notice.at):
                taken.update(notice.at)
                kept.append(notice)
        for notice in sorted(kept, key=lambda n: (n.at[0], n.license)):
            yield (bisect_left(breaks, starts[notice.at[0]]), notice.license, notice.reduction, notice.wording,
                   notice.differences)


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per notice: doc_id, line, license, reduction, wording, differences."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates)
        for batch in batches:
            yield pd.DataFrame([(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"])
                                for found in scanner.scan(text)],
                               columns=["doc_id", "line", "license", "reduction", "wording", "differences"])

    return (docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"))
            .filter(F.col("text").rlike(CUES))
            .mapInPandas(each, "doc_id string, line int, license string, reduction double, wording double, "
                               "differences array<string>")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType)))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents of the table."""
    return find_licenses(read_documents(spark, sf_dir))
