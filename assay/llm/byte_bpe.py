"""Token ids of whole texts under a byte-level BPE vocabulary, and the texts back from their ids.

A long text is cut into overlapping chunks that tasks split into pre-tokens at the same time. A chunk may
begin inside a pre-token, but soon its boundaries are those of the chunk before it. There the two are
stitched, and the pieces between the stitches are encoded, again in parallel. Shorter texts are encoded
where they are read.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.llm.stored import stored
from assay.llm.token_ids import PATTERN
from assay.operators.lookup import lookup_join

#: Characters in a chunk, besides those it shares with the next one.
CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 10

_PRE_TOKEN = regex.compile(PATTERN)
#: The tokenizer's own splitting fails on runs of white space some hundred thousand characters long.
_LONG_SPACE = regex.compile(r"\s{50000,}")


@lru_cache(maxsize=2)
def vocabulary(ranks_path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks: one base64 token and its rank a line."""
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """The ids of a text; strings of special tokens are ordinary text."""
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The last character of a run belongs to what follows it.
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def _ids(ranks_path: str) -> Callable[[Column], Column]:
    """A column function from texts to their ids."""
    @F.arrow_udf("array<int>")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = vocabulary(ranks_path)
        for batch in texts:
            found = [encode(text.as_py(), encoding) for text in batch]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32))

    return ids


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array of ids stands for, which is the encoded text in UTF-8; null stays null."""
    @F.arrow_udf("binary")
    def texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = vocabulary(ranks_path)
        for batch in arrays:
            values, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
            yield pa.array([encoding.decode_bytes(values[start:end].tolist()) if valid else None
                            for start, end, valid in zip(ends, ends[1:], batch.is_valid().to_pylist())], pa.binary())

    return texts(ids)


def boundaries(part: str, chunk_chars: int, overlap_chars: int) -> list[int]:
    """Where pre-tokens end in the parts that a chunk shares with its neighbours, and its start.

    Ends after white space are left out, as a text cut there splits otherwise; so are the last two
    characters, because what follows them may still change the pre-token.
    """
    ends = (match.end() for match in _PRE_TOKEN.finditer(part))
    return [0, *(end for end in ends if (end <= overlap_chars or end >= chunk_chars) and end <= len(part) - 2
                 and not regex.match(r"\s", part[end - 1]))]


def _chunks(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """``key``, ``chunk``, ``start``, ``part`` and ``ends`` (boundaries, counted from the text's start) of each chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, text in (row for batch in batches for row in zip(*batch.columns)):
            text = text.as_py()
            for k, start in enumerate(range(0, len(text), chunk_chars)):
                part = text[start:start + chunk_chars + overlap_chars]
                yield pa.RecordBatch.from_pydict({"key": [key.as_py()], "chunk": [k], "start": [start], "part": [part]})

    @F.arrow_udf("array<long>")
    def ends(parts: pa.Array) -> pa.Array:
        return pa.array([boundaries(part.as_py(), chunk_chars, overlap_chars) for part in parts], pa.list_(pa.int64()))

    # A chunk goes to a task of its own choice, wherever its text was read.
    cuts = texts.mapInArrow(cut, "key string, chunk long, start long, part string").repartition("key", "chunk")
    return cuts.withColumn("ends", F.transform(ends("part"), lambda end: end + F.col("start")))


def _long_texts(texts: DataFrame, ids: Callable[[Column], Column], chunk_chars: int, overlap_chars: int) -> DataFrame:
    """``key`` and ``token_ids`` of the texts, one row per key."""
    chunks = stored(_chunks(texts.dropDuplicates(["key"]), chunk_chars, overlap_chars), "chunks")
    line = Window.partitionBy("key").orderBy("chunk")
    # Without a common boundary, a pre-token spans the whole overlap: the two chunks make one piece.
    seams = (chunks.select("key", "chunk", "start", F.array_min(F.array_intersect("ends", F.lag("ends").over(line))).alias("seam"))
             .select("key", "chunk", "start", F.coalesce("seam", "start").alias("begin"),
                     F.lead(F.coalesce("seam", "start")).over(line).alias("end"), F.count("seam").over(line).alias("piece")))
    span = F.substring("part", F.col("begin") - F.col("start") + 1, F.coalesce(F.col("end"), F.col("start") + chunk_chars) - F.col("begin"))
    spans = (seams.join(chunks.select("key", "chunk", "part"), ["key", "chunk"])
             .groupBy("key", "piece").agg(F.array_sort(F.collect_list(F.struct("chunk", span.alias("span")))).alias("spans")))
    pieces = spans.select("key", "piece", ids(F.array_join("spans.span", "")).alias("ids"))
    return pieces.groupBy("key").agg(F.flatten(F.array_sort(F.collect_list(F.struct("piece", "ids")))["ids"]).alias("token_ids"))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None,
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """The columns ``keep`` (default: all) of every row, and ``token_ids``, which replaces any column of its name.

    A null text counts as empty and has no ids. Repeated rows stay; long texts that repeat are encoded once.
    """
    ids = _ids(ranks_path)
    keep = [name for name in (docs.columns if keep is None else keep) if name != "token_ids"]
    rows = docs.select(F.struct(F.lit(0).alias("no column"), *[F.col(f"`{name}`") for name in keep]).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars
    long = rows.where(is_long).withColumn("key", F.sha2("text", 256))
    found = _long_texts(long.select("key", "text"), ids, chunk_chars, overlap_chars)
    encoded = rows.where(~is_long).select("row", ids("text").alias("token_ids")).unionByName(
        lookup_join(long.select("row", "key"), found, "key").select("row", "token_ids"))
    return encoded.select(*[F.col("row")[name].alias(name) for name in keep], "token_ids")
