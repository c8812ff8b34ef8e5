"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that go on, in the same columns; the last
one returns the pieces of the training sequences. The result of each stage is written before the next
one reads it. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.columns import free_name
from assay.llm.decontamination import remove_items
from assay.llm.hilbert_packing import pack
from assay.llm.jobs import default_tokenizer, fit_toxicity
from assay.llm.line_dedup import drop_boilerplate
from assay.llm.minhash_dedup import drop_near_duplicates
from assay.llm.stored import stored
from assay.llm.toxicity import score_toxicity

MAX_TOXICITY = 0.5


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns, with ``n_chars`` brought in line with the text."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are more likely clean than toxic; those without words are clean."""
    lexicon = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, lexicon, score).where(F.col(score) < MAX_TOXICITY).drop(score)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that are boilerplate on their source; null texts stay null, and emptied documents stay."""
    return _with_length(drop_boilerplate(docs), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; all null and empty texts stay."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of benchmark items; those that are mostly such passages go whole."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _with_length(remove_items(docs, items), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in training sequences, neighbours in wording side by side.

    A document without text has its closing token alone; repeated rows are packed as often as they come.
    """
    return pack(docs, default_tokenizer(), keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
