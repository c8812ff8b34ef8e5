"""Small made-up documents for the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, text_key string, size string, items string"


def prose(seed: int, count: int, vocabulary: int = 3000) -> str:
    """``count`` made-up words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents numbered from 0, with extra columns whose names the operators use themselves."""
    sources = sources or ["site"] * len(texts)
    rows = [(k, text, "en", source, len(text or ""), "mine", "mine", "mine") for k, (text, source) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENTS)
