"""The book: four business tables read under declared, all-nullable schemas.

Schemas are declared, never inferred. Every file of a stored table must carry every declared column with
the declared type (or one that widens to it without loss); anything else fails the load instead of
silently turning into NULLs.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assay.schemas import BOOK_SCHEMAS

#: Files that an error names at most.
NAMED_FILES = 10


class Book(NamedTuple):
    customers: DataFrame
    policies: DataFrame
    premiums: DataFrame
    claims: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(self._asdict())


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under an incompatible type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        fields = {f.name: f.dataType for f in stored.fields}
        return all(f.name in fields and _compatible(fields[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    return False


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def sql_names(path: str) -> dict[str, str]:
    """How SQL names the stored tables that the metrics read."""
    return {name: "parquet.`" + table_path(path, name).replace("`", "``") + "`" for name in ("policies", "premiums", "claims")}


def _stand_in(kind: T.DataType, n: int) -> str | None:
    """The ``n``-th SQL literal at the far end of a type, for a value that a file doesn't have."""
    if isinstance(kind, T.DecimalType):
        return f"{Decimal(10**kind.precision - 1 - n).scaleb(-kind.scale):f}BD"
    literals = {"string": f"'{chr(0xFFFF) * (n + 1)}'", "date": f"DATE '9999-12-{30 - n}'", "timestamp": f"TIMESTAMP '9999-12-{30 - n} 00:00:00'",
                "int": f"{2**31 - 1 - n}", "bigint": f"{2**63 - 1 - n}L"}
    return literals.get(kind.simpleString())


def lacking_files(spark: SparkSession, path: str, schema: T.StructType, n: int = 0) -> DataFrame:
    """``file`` and ``column`` wherever a Parquet file with rows lacks a column of ``schema``.

    Spark reads a column that a file lacks as its existence default, here a value that tables don't hold (``n``
    chooses one). Only rows with such a value are asked for, so files that have all columns are passed over
    by their statistics. Columns of booleans, floating numbers and nested types are not looked at.
    """
    marks = {f.name: mark for f in schema.fields if (mark := _stand_in(f.dataType, n))}
    probe = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": marks[f.name]}) for f in schema.fields if f.name in marks])
    absent = {name: F.col(name) == F.expr(mark) for name, mark in marks.items()}
    found = F.array_compact(F.array(*[F.when(condition, name) for name, condition in absent.items()]))
    return (spark.read.schema(probe).parquet(path).where(reduce(Column.__or__, absent.values()))
            .select(F.col("_metadata.file_path").alias("file"), F.explode(found).alias("column")).distinct())


def load_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table under ``schema``, after checking that its files have the declared columns.

    Types are compared with those that one file's footer states; a file that differs from it fails when it is read.
    """
    found = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in found.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _compatible(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if not problems and len(found.inputFiles()) > 1 and not (lacking := lacking_files(spark, path, schema)).isEmpty():
        # A stored value may equal one stand-in, but hardly two of them in one file.
        problems += [f"missing column {r.column} in {r.file}" for r in lacking.intersect(lacking_files(spark, path, schema, 1)).limit(NAMED_FILES).collect()]
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return read_saved(spark, path, schema).select(*[F.col(f"`{name}`") for name in schema.fieldNames()])


def read_saved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table this library wrote under ``schema``: no footer check, no inference job."""
    return spark.read.schema(schema).parquet(path)


def load_book(spark: SparkSession, path: str) -> Book:
    """The four book tables stored as ``<path>/<table>.parquet``."""
    return Book(**{name: load_table(spark, table_path(path, name), s) for name, s in BOOK_SCHEMAS.items()})


def read_saved_book(spark: SparkSession, path: str) -> Book:
    """A book written by ``save_book`` (or a job of this library), read under the declared schemas."""
    return Book(**{name: read_saved(spark, table_path(path, name), s) for name, s in BOOK_SCHEMAS.items()})


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, rows)`` row per table, repeated and all-NULL rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def book_shape(book: Book) -> DataFrame:
    """Rows and columns of each loaded book table."""
    counts = row_counts(book.tables())
    widths = {name: len(df.columns) for name, df in book.tables().items()}
    width = F.create_map(*[x for name, w in widths.items() for x in (F.lit(name), F.lit(w))])
    return counts.select("table_name", "rows", width[F.col("table_name")].cast("int").alias("columns"))


def save_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Overwrite ``path`` with ``df`` in the declared column order and types (readable by ``read_saved``)."""
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode("overwrite").parquet(path)


def save_book(book: Book, path: str) -> None:
    """Replace the stored book tables with ``book``: each table is overwritten, never appended to."""
    for name, df in book.tables().items():
        save_table(df, table_path(path, name), BOOK_SCHEMAS[name])
