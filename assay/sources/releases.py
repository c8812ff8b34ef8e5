"""Releases of a validated book: many tables written apart, and shown to readers all at once.

Each table keeps the rows of every release, and what each release left out, in folders of their own. A
release becomes visible when a single row is added to the list of releases, after all tables are
written. Readers and metric views take the newest release in that list, so none of them sees half of
one, and a run that stops on the way changes nothing they see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.schemas import BOOK_SCHEMAS
from assay.sources.book import Book

_KEPT, _LEFT_OUT = "kept", "left_out"


def new_release() -> str:
    """An id for a release that no other has."""
    return uuid.uuid4().hex


def _folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_table(rows: DataFrame, keep: Column, root: str, table: str, release: str) -> None:
    """Write the rows of one table, those to ``keep`` and those left out in separate folders of the release."""
    part = F.when(F.coalesce(keep, F.lit(False)), _KEPT).otherwise(_LEFT_OUT)
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in BOOK_SCHEMAS[table].fields]
    (rows.select(*columns, F.lit(release).alias("release"), part.alias("part"))
     .write.mode("append").partitionBy("release", "part").parquet(_folder(root, table)))


def read_table(spark: SparkSession, root: str, table: str, release: str, kept: bool = True) -> DataFrame:
    """The rows of a table that a release kept, or those it left out."""
    schema = BOOK_SCHEMAS[table]
    parts = [T.StructField(name, T.StringType()) for name in ("release", "part")]
    rows = spark.read.schema(T.StructType([*schema.fields, *parts])).parquet(_folder(root, table))
    return rows.where((F.col("release") == release) & (F.col("part") == (_KEPT if kept else _LEFT_OUT))).select(*schema.fieldNames())


def read_release(spark: SparkSession, root: str, release: str) -> Book:
    """The book that a release kept."""
    return Book(**{name: read_table(spark, root, name, release) for name in BOOK_SCHEMAS})


def show(spark: SparkSession, root: str, release: str, run_id: int) -> None:
    """Make a release, whose tables are all written, the one that readers see."""
    row = spark.range(1).select(F.lit(release).alias("release"), F.lit(run_id).cast("int").alias("run_id"), F.current_timestamp().alias("released_at"))
    row.coalesce(1).write.mode("append").parquet(_folder(root, "releases"))


def current_tables(root: str) -> dict[str, str]:
    """SQL that stands for each table of the newest release whenever it is read."""
    def source(table: str) -> str:
        return "parquet.`" + _folder(root, table).replace("`", "``") + "`"

    newest = f"(SELECT max_by(release, struct(released_at, release)) FROM {source('releases')})"
    return {table: f"(SELECT * FROM {source(table)} WHERE part = '{_KEPT}' AND release = {newest})"
            for table in ("policies", "premiums", "claims")}
