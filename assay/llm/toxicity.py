"""Toxicity of texts by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: look-alike letters and digits become plain letters, everything else a space.
The lexicon holds beginnings of words that labelled toxic documents have far more often than clean
ones, weighted by the log of that ratio. Whole words and phrases can be exceptions, which cancel the
entries inside them. The weights found are added up, related to the text's length and turned into a
probability by a curve fitted on the same labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from assay.llm.arrow_columns import with_arrow_columns
from assay.llm.stored import stored

#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones. Capitals have shapes of their own: Greek Ν is an N, but ν a v.
LOOKALIKES = dict(zip(
    "асеорхуіјѕԁԛԝһвкмнтьѵүӏ" "АСЕОРХУІЈЅԀԚԜҺВКМНТЬѴҮӀ" "αβγεηικμνορστυχωϲϳ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧϹͿ" "ɡꞬ",
    "aceopxyijsdqwhbkmhtbvyl" "aceopxyijsdqwhbkmhtbvyi" "abyenikuvopotuxwcj" "abezhikmnoptyxcj" "gg"))
#: Harmless phrases that contain words used as insults.
PHRASES = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "class clown", "pond scum", "sore loser")

ENTRY_LETTERS = (3, 4, 5, 6, 7, 8, 10, 12)
#: An entry stands in at least this many toxic documents of the sample, and this much more often than in clean ones.
MIN_DOCUMENTS, MIN_WEIGHT = 4, 2.0
#: Entries kept, by weight. Exceptions have no limit but the sample's size.
MAX_ENTRIES = 20_000
#: Documents whose words a task counts at once.
COUNTED_TOGETHER = 64


class Folding(dict):
    """A table for ``str.translate`` that folds each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        char = SUBSTITUTES.get(char) or LOOKALIKES.get(char) or LOOKALIKES.get(plain) or plain.lower()
        self[code] = char if char.isalpha() else "" if unicodedata.category(chr(code)) == "Cf" else " "
        return self[code]


def fold(text: str, folding: Folding) -> str:
    """The words of a text, folded, with one space before and after each."""
    return f" {' '.join(text.translate(folding).split())} "


@dataclass
class Lexicon:
    """Beginnings of folded words with their weights, exceptions, and the curve from matches to a score."""

    entries: dict[str, float]
    exceptions: list[str]
    slope: float = 1.0
    intercept: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        patterns = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            patterns.add_word(f" {entry}", (len(entry), weight))
        for exception in self.exceptions:
            patterns.add_word(f" {exception} ", (len(exception) + 1, 0.0))
        if not len(patterns):
            patterns.add_word("\0", (1, 0.0))
        patterns.make_automaton()
        return patterns


def density(folded: str, patterns: ahocorasick.Automaton) -> float:
    """The weights matched in a folded text, one per word and none inside exceptions, over its length's root."""
    found: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (back, weight) in patterns.iter(folded):
        if weight:
            found[end - back] = max(weight, found.get(end - back, 0.0))
        else:
            excepted.append((end - back, end))
    total, until, excepted = 0.0, 0, sorted(excepted, reverse=True)
    for at in sorted(found):
        while excepted and excepted[-1][0] <= at:
            until = max(until, excepted.pop()[1])
        total += found[at] if at >= until else 0.0
    return total / math.sqrt(folded.count(" ") + 10)


def _beginnings(sample: DataFrame) -> DataFrame:
    """Per beginning of a folded word (or whole word, marked by a space after it): documents by label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding = Folding()
        for batch in (batch.slice(at, COUNTED_TOGETHER) for batch in batches for at in range(0, len(batch), COUNTED_TOGETHER)):
            counts = (Counter(), Counter())
            for text, label in zip(*batch.columns):
                seen = set(fold(text.as_py(), folding).split())
                counts[label.as_py()].update({word[:n] for word in seen for n in ENTRY_LETTERS if len(word) >= n} | {f"{w} " for w in seen})
            entries = list(counts[0] | counts[1])
            columns = [pa.array(entries, pa.string()), *[pa.array([c[e] for e in entries], pa.int64()) for c in counts]]
            yield pa.RecordBatch.from_arrays(columns, names=["entry", "clean", "toxic"])

    counted = sample.mapInArrow(count, "entry string, clean long, toxic long")
    return counted.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def fit_lexicon(sample: DataFrame, phrases: tuple[str, ...] = PHRASES) -> Lexicon:
    """A lexicon from ``text`` and ``label`` (1: toxic) of a bounded sample; without toxic rows it is empty."""
    sample = stored(sample, "labelled")
    totals = dict(sample.groupBy("label").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    folding = Folding()
    exceptions = [fold(phrase, folding).strip() for phrase in phrases]
    if not toxic or not clean:
        return Lexicon({}, exceptions, intercept=-4.0)
    weight = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    counts = _beginnings(sample).withColumn("weight", weight)
    strong = (F.col("toxic") >= MIN_DOCUMENTS) & (F.col("weight") >= MIN_WEIGHT) & ~F.col("entry").endswith(" ")
    entries = {r.entry: r.weight for r in counts.where(strong).orderBy(F.desc("weight"), "entry").limit(MAX_ENTRIES).collect()}
    # Words that begin like an entry but that clean documents use as much as toxic ones.
    harmless = (F.col("clean") >= MIN_DOCUMENTS) & (F.col("weight") < MIN_WEIGHT / 2) & F.col("entry").endswith(" ")
    begins = F.exists(F.array(*[F.substring("entry", 1, n) for n in ENTRY_LETTERS]), lambda start: start.isin(list(entries)))
    exceptions += [r.entry.strip() for r in counts.where(harmless & begins).orderBy("entry").collect()] if entries else []
    lexicon = Lexicon(entries, exceptions)
    points = np.array(with_arrow_columns(sample, ["text"], _SCORE, lambda: _densities(lexicon), ["label"]).collect(), float)
    lexicon.slope, lexicon.intercept = _curve(points[:, 1], points[:, 0])
    return lexicon


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of ``y`` on ``x``, lightly held back, by Newton's method."""
    rows, theta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ theta, -30, 30)))
        held = np.array([0.1, 0.01])
        theta -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(held), rows.T @ (p - y) + held * theta)
    return max(float(theta[0]), 0.0), float(theta[1])


_SCORE = StructType([StructField("score", DoubleType())])


def _densities(lexicon: Lexicon) -> Callable[[pa.Array], list[pa.Array]]:
    patterns, folding = lexicon.automaton(), Folding()
    return lambda texts: [pa.array([density(fold(t.as_py() or "", folding), patterns) for t in texts], pa.float64())]


def score_toxicity(docs: DataFrame, lexicon: Lexicon, score: str = "score", text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) and ``score``, from 0 (clean) to 1 (toxic), of the whole text.

    Null and wordless texts match nothing. Give ``score`` a name that is free in ``docs``.
    """
    def scores() -> Callable[[pa.Array], list[pa.Array]]:
        densities = _densities(lexicon)

        def compute(texts: pa.Array) -> list[pa.Array]:
            x = lexicon.slope * densities(texts)[0].to_numpy(zero_copy_only=False) + lexicon.intercept
            return [pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))), pa.float64())]

        return compute

    return with_arrow_columns(docs, [text], StructType([StructField(score, DoubleType())]), scores, keep)
