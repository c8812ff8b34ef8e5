"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed character trigrams gives each text a value; ordered thresholds on that
value separate the grades (the cumulative-link, or proportional-odds, model). The result is a
probability for reaching each grade, and so an expected grade.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from assay.llm.arrow_columns import with_arrow_columns
from assay.llm.text_arrays import Block, blocks, mix

HASH_BITS = 15
STEPS, STEP_SIZE, HELD_BACK = 250, 0.05, 1e-4

_CODES = [(mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(1000 * k)) >> np.uint64(64 - HASH_BITS)).astype(np.int32) for k in range(3)]


def trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigrams within the block's rows, and their rows."""
    data = block.data
    codes = _CODES[0][data[:-2]] ^ _CODES[1][data[1:-1]] ^ _CODES[2][data[2:]]
    rows = np.repeat(np.arange(len(block)), np.diff(block.bounds))
    whole = rows[:-2] == rows[2:]
    return codes[whole], rows[:-2][whole]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class OrdinalModel:
    """``weights`` of the trigrams and the ``thresholds`` of the grades from 1 on, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, values: np.ndarray) -> np.ndarray:
        """For each value, the probabilities of at least grade 1, 2 and so on."""
        return _sigmoid(values[:, None] - self.thresholds)


def fit_ordinal(sample: DataFrame, grades: int) -> OrdinalModel:
    """A model of ``grades`` grades, from 0, fitted to ``text`` and ``label`` of a bounded sample.

    The sample is collected, so its size must be bounded. An empty one gives even odds everywhere.
    """
    rows = sample.toArrow()
    y = rows["label"].to_numpy().astype(int)
    keys, shares, of = [], [], []
    for block in blocks(rows["text"].combine_chunks()):
        codes, of_row = trigrams(block)
        ends = np.searchsorted(of_row, np.arange(len(block) + 1))
        for row in range(len(block)):
            code, count = np.unique(codes[ends[row]:ends[row + 1]], return_counts=True)
            keys.append(code)
            shares.append((count / max(count.sum(), 1)).astype(np.float32))
            of.append(np.full(len(code), block.first_row + row, np.int32))
    n, size = len(y), 1 << HASH_BITS
    if not n:
        return OrdinalModel(np.zeros(size), np.zeros(grades - 1))
    keys, shares, of = map(np.concatenate, (keys, shares, of))
    scale = 1 / np.sqrt(np.bincount(keys, shares.astype(float) ** 2, size) / n + 1e-7)
    shares = shares * scale[keys]
    reached = (y[:, None] >= np.arange(1, grades)).astype(float)
    # Thresholds stay in order as a first one and positive gaps.
    theta = np.concatenate([np.zeros(size), [0.0], np.full(grades - 2, 0.5)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        thresholds = np.cumsum(np.concatenate([theta[size:size + 1], np.exp(theta[size + 1:])]))
        wrong = (_sigmoid(np.bincount(of, theta[keys] * shares, n)[:, None] - thresholds) - reached) / n
        by_gap = -np.cumsum(wrong.sum(0)[::-1])[::-1]
        by_gap[1:] *= np.exp(theta[size + 1:])
        slope = np.concatenate([np.bincount(keys, wrong.sum(1)[of] * shares, size) + HELD_BACK * theta[:size], by_gap])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta -= STEP_SIZE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    thresholds = np.cumsum(np.concatenate([theta[size:size + 1], np.exp(theta[size + 1:])]))
    return OrdinalModel(theta[:size] * scale, thresholds)


def grade(docs: DataFrame, model: OrdinalModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all), ``expected_grade`` and ``tails``, the odds of at least grade 1, 2 and so on.

    The new columns replace any of their names. Texts of under three bytes, null ones
    included, have no trigrams and so the value 0. Equal texts get equal grades, whatever rows are around them.
    """
    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(texts: pa.Array) -> list[pa.Array]:
            values = [np.zeros(0)]
            for block in blocks(texts):
                codes, rows = trigrams(block)
                # Each row is summed by itself, so its neighbours don't show even in the last digit.
                sums = np.bincount(rows, model.weights[codes], len(block))
                values.append(sums / np.maximum(np.bincount(rows, minlength=len(block)), 1))
            tails = model.tails(np.concatenate(values))
            return [pa.array(tails.sum(1)), pa.array(list(tails), pa.list_(pa.float64()))]

        return compute

    new = StructType([StructField("expected_grade", DoubleType()), StructField("tails", ArrayType(DoubleType()))])
    return with_arrow_columns(docs, [text], new, make, keep)
