"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, most: int, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, chosen by a hash of their ids.

    Rows without an id, a label or a text are left out. The choice depends only on the labelled ids.
    """
    chosen = (labels.select(F.col(doc_id).alias("labelled_id"), label.cast("int").alias("label")).dropna()
              .groupBy("labelled_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most))
    return (docs.select(F.col(doc_id).alias("labelled_id"), F.col(text).alias("text")).dropna()
            .join(F.broadcast(chosen), "labelled_id").select("text", "label"))
