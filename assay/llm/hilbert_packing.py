"""Training sequences of neighbouring documents, packed along a space-filling curve.

Each document's words are hashed into a vector of few dimensions, and the place of that vector on a
Hilbert curve is the document's key. Documents are range-sorted by key, so those that share much of
their wording become neighbours, and are cut into full sequences in that order. Only the last
sequence of each range is padded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from assay.llm.arrow_columns import with_arrow_columns
from assay.llm.columns import free_name
from assay.llm.text_arrays import blocks, words
from assay.llm.token_ids import TokenIds

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
DIMENSIONS, BITS = 4, 12


def hilbert_key(axes: np.ndarray, bits: int) -> np.ndarray:
    """The distance along the Hilbert curve of each row of ``axes``, whole numbers below ``2 ** bits``."""
    x = axes.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(n):
            set_ = (x[k] & bit) > 0
            swap = np.where(set_, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(set_, below, swap)
            if k:
                x[k] ^= swap
    for k in range(1, n):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(n):
            key = key << 1 | x[k] >> level & 1
    return key


def _curve_keys() -> Callable[[pa.Array], list[pa.Array]]:
    """Each word adds a random vector of its own; the sum, scaled by the word count, is close to normal."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        keys = [np.zeros(0, np.int64)]
        for block in blocks(texts):
            found = words(block)
            counts = np.maximum(np.diff(found.rows), 1)
            axes = []
            for k in range(DIMENSIONS):
                part = (found.hashes >> np.uint64(16 * k) & np.uint64(0xFFFF)).astype(np.float64) / 0x8000 - 1
                sums = np.concatenate([[0.0], np.cumsum(part)])[found.rows]
                place = 1 / (1 + np.exp(-3 * np.diff(sums) / np.sqrt(counts)))
                axes.append(np.minimum(place * (1 << BITS), (1 << BITS) - 1))
            keys.append(hilbert_key(np.stack(axes, 1), BITS))
        return [pa.array(np.concatenate(keys))]

    return compute


PIECES = [("start", LongType()), ("length", LongType()), ("ids", BinaryType()), ("doc_tokens", LongType()),
          ("sequence_id", LongType()), ("offset", LongType())]


def pack(docs: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence: the columns ``keep`` (default: all but the text) and

    ``start`` (the document's tokens before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in the sequence), which take the place of
    columns of the same names. Each document ends with ``END_OF_DOCUMENT``; a null or empty text has
    nothing else. Repeated rows are packed as often as they come.
    """
    made = [name for name, _ in PIECES]
    keep = [c for c in docs.columns if c != text and c not in made] if keep is None else keep
    key, spread = free_name(docs, "curve_key"), free_name(docs, "curve_tie")
    keyed = with_arrow_columns(docs, [text], StructType([StructField(key, LongType())]), _curve_keys,
                               list(dict.fromkeys([*keep, text])))
    # Copies share a key; the hash of the whole row lets a range end between them.
    ordered = (keyed.withColumn(spread, F.xxhash64(*[F.col(f"`{c}`") for c in keep], F.lit(1)))
               .repartitionByRange(key, spread).sortWithinPartitions(key, spread)
               .select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("text to pack")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TokenIds(tokenizer_path)
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for block in blocks(batch.column(len(keep))):
                rows, pieces = [], []
                ids, bounds = tokenizer.encode(block, END_OF_DOCUMENT)
                for row in range(len(block)):
                    at, end = bounds[row], bounds[row + 1]
                    while at < end:
                        length = min(end - at, sequence_tokens - offset)
                        rows.append(block.first_row + row)
                        pieces.append((at - bounds[row], length, ids[at:at + length].tobytes(), end - bounds[row], sequence, offset))
                        at, offset = at + length, offset + length
                        if offset == sequence_tokens:
                            sequence, offset = sequence + 1, 0
                columns = [batch.column(k).take(pa.array(rows)) for k in range(len(keep))]
                kinds = [pa.binary() if name == "ids" else pa.int64() for name in made]
                columns += [pa.array(values, kind) for values, kind in zip(zip(*pieces), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *made])

    schema = StructType([*[StructField(c, docs.schema[c].dataType) for c in keep], *[StructField(*x) for x in PIECES]])
    return ordered.mapInArrow(run, schema)
