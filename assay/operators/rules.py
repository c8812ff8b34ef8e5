"""Declarative data-quality rules.

A ``Rule`` carries its catalogue metadata (id, name, dimension, severity, table) and a ``Check`` that
knows how to evaluate it two ways:

* ``counts(tables)`` -> one row ``(records_checked, records_failed)``, built from aggregates only;
* ``flag(tables)`` -> the checked table's rows with a Boolean ``__fails`` column, for gates and
  exception lists.

A row fails only when its condition is true; an unknown (NULL) condition passes unless the check
says otherwise. ``records_failed`` is NULL when the checked table has no rows, except for uniqueness,
which reports 0 (an empty table has no surplus copies).

Counting never fans out and never sends a hot key to one task: keyed checks aggregate the child by
key (map-side combined) before any join, and lookups reduce the parent to one row per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions.dates import calendar_age
from assay.operators.lookup import hot_keys, lookup_join
from assay.session import scratch_path

FAILS = "__fails"
_RID = "__rid"

Tables = dict[str, DataFrame]


def _checked_failed(checked: Column, failed: Column) -> list[Column]:
    """Final columns, with ``records_failed`` NULL on an empty table."""
    return [
        F.coalesce(checked, F.lit(0)).cast("long").alias("records_checked"),
        F.when(F.coalesce(checked, F.lit(0)) > 0, F.coalesce(failed, F.lit(0))).cast("long").alias("records_failed"),
    ]


class Check:
    """How a rule finds failures in its ``table``; ``reads`` lists every table it reads."""

    table: str

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table,)

    def counts(self, tables: Tables) -> DataFrame:
        raise NotImplementedError

    def annotate(self, df: DataFrame, tables: Tables, name: str) -> DataFrame:
        """Add Boolean column ``name`` (true = the row fails) to rows of the checked table."""
        raise NotImplementedError

    def flag(self, tables: Tables) -> DataFrame:
        return self.annotate(tables[self.table], tables, FAILS)


@dataclass(frozen=True)
class RowCheck(Check):
    """A condition on one row of the table; rules of this kind share one scan in a suite."""

    table: str
    fails: Callable[[], Column]

    def condition(self) -> Column:
        return F.coalesce(self.fails(), F.lit(False))

    def counts(self, tables: Tables) -> DataFrame:
        return tables[self.table].agg(
            *_checked_failed(F.count(F.lit(1)), F.count_if(self.condition())))

    def annotate(self, df: DataFrame, tables: Tables, name: str) -> DataFrame:
        return df.withColumn(name, self.condition())


def _group_key(cols: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Non-NULL surrogate columns so that NULLs form one group under plain equality."""
    exprs, names = [], []
    for i, c in enumerate(cols):
        exprs += [F.col(c).isNull().alias(f"__kn{i}"),
                  F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"__kv{i}")]
        names += [f"__kn{i}", f"__kv{i}"]
    return exprs, names


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Counts surplus copies: a group of k rows with equal key columns gives k - 1 failures.

    NULL keys form one group. Row-level, the first row of each group (ordered by every column,
    ascending, NULLs first) passes and every other row fails.
    """

    table: str
    cols: tuple[str, ...]

    def counts(self, tables: Tables) -> DataFrame:
        groups = tables[self.table].groupBy(*self.cols).agg(F.count(F.lit(1)).alias("n"))
        return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records_checked"),
                          F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("records_failed"))

    def annotate(self, df: DataFrame, tables: Tables, name: str) -> DataFrame:
        # Apply to rows straight from a scan: the tie-break row id must be reproducible.
        return flag_surplus(df, list(self.cols), order=list(tables[self.table].columns), flag=name)


def flag_surplus(df: DataFrame, cols: list[str], order: list[str] | None = None,
                 flag: str = "__surplus") -> DataFrame:
    """Flag every row but the first of each group of equal ``cols`` (NULLs one group).

    Rows are ordered by ``order`` (default: all columns in table order) ascending with NULLs first;
    exact copies tie-break on a row id taken from the scan. Keys are counted first, and only the rows
    of repeated keys are ordered, by a min-aggregate that Spark combines map-side. The repeated keys are
    stored: while they are few, Spark picks out their rows without shuffling the table. The joins are
    skew-aware, so a group holding a third of the table never lands in one task.
    """
    order = order or list(df.columns)
    key_exprs, key_names = _group_key(cols)
    rows = df.withColumn(_RID, F.monotonically_increasing_id()).select("*", *key_exprs)
    hot = hot_keys(rows, key_names)
    repeated = (rows.groupBy(*key_names).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(*key_names))
    path = scratch_path(df.sparkSession, "repeated-keys")
    repeated.write.parquet(path)
    repeated = df.sparkSession.read.schema(repeated.schema).parquet(path)
    copies = lookup_join(rows, repeated, key_names, "left_semi", hot=hot, stored=True)
    first = (copies.groupBy(*key_names)
             .agg(F.min(F.struct(*[F.col(c) for c in order], F.col(_RID))).getField(_RID).alias("__first")))
    tagged = lookup_join(copies, first, key_names, "left", hot=hot).withColumn(
        flag, F.coalesce(F.col(_RID) != F.col("__first"), F.lit(False)))
    others = lookup_join(rows, repeated, key_names, "left_anti", hot=hot, stored=True).withColumn(flag, F.lit(False))
    return others.unionByName(tagged.drop("__first")).drop(_RID, *key_names)


@dataclass(frozen=True)
class ReferenceCheck(Check):
    """The row's ``col`` must equal some ``parent.parent_col``; NULL matches nothing and fails.

    ``records_checked`` counts joined pairs: a row whose key appears k times in the parent counts k
    times, an unmatched row once.
    """

    table: str
    col: str
    parent: str
    parent_col: str

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    def counts(self, tables: Tables) -> DataFrame:
        child = tables[self.table].groupBy(self.col).agg(F.count(F.lit(1)).alias("m"))
        parent = (tables[self.parent].where(F.col(self.parent_col).isNotNull())
                  .groupBy(F.col(self.parent_col).alias(self.col)).agg(F.count(F.lit(1)).alias("k")))
        joined = child.join(parent, self.col, "left")
        return joined.agg(*_checked_failed(
            F.sum(F.col("m") * F.coalesce(F.col("k"), F.lit(1))),
            F.sum(F.when(F.col("k").isNull(), F.col("m")).otherwise(0))))

    def parent_keys(self, tables: Tables) -> DataFrame:
        return (tables[self.parent].where(F.col(self.parent_col).isNotNull())
                .select(F.col(self.parent_col).alias(self.col)).distinct())

    def annotate(self, df: DataFrame, tables: Tables, name: str) -> DataFrame:
        keys = self.parent_keys(tables).withColumn("__found", F.lit(True))
        joined = lookup_join(df, keys, self.col, "left", hot=hot_keys(tables[self.table], self.col))
        return joined.withColumn(name, F.col("__found").isNull()).drop("__found")


@dataclass(frozen=True)
class ParentCheck(Check):
    """Compares ``col`` with the parent's value for the row's ``key``.

    The parent value is the smallest non-NULL ``parent_col`` among parent rows with that key, so
    repeated parents never multiply child rows. ``compare(child_value, parent_value)`` gives the
    failure condition; rows outside ``when``, without a parent or with NULLs pass.
    """

    table: str
    col: str
    parent: str
    key: str
    parent_col: str
    compare: Callable[[Column, Column], Column]
    when: Callable[[], Column] | None = None

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.table, self.parent)

    def expected(self, tables: Tables) -> DataFrame:
        return (tables[self.parent].where(F.col(self.key).isNotNull())
                .groupBy(self.key).agg(F.min(self.parent_col).alias("__expected")))

    def _applies(self) -> Column:
        return F.lit(True) if self.when is None else F.coalesce(self.when(), F.lit(False))

    def counts(self, tables: Tables) -> DataFrame:
        # Collapse the child to (key, value, applies) before joining: a key holding a tenth of the
        # table shrinks to a handful of rows in the map-side combine.
        child = (tables[self.table]
                 .groupBy(self.key, F.col(self.col).alias("__value"), self._applies().alias("__applies"))
                 .agg(F.count(F.lit(1)).alias("n")))
        joined = child.join(self.expected(tables), self.key, "left")
        bad = F.col("__applies") & F.coalesce(self.compare(F.col("__value"), F.col("__expected")), F.lit(False))
        return joined.agg(*_checked_failed(F.sum("n"), F.sum(F.when(bad, F.col("n")).otherwise(0))))

    def annotate(self, df: DataFrame, tables: Tables, name: str) -> DataFrame:
        joined = lookup_join(df, self.expected(tables), self.key, "left", hot=hot_keys(tables[self.table], self.key))
        bad = self._applies() & F.coalesce(self.compare(F.col(self.col), F.col("__expected")), F.lit(False))
        return joined.withColumn(name, bad).drop("__expected")


@dataclass(frozen=True)
class Rule:
    rule_id: str
    rule_name: str
    dimension: str
    severity: str
    table: str
    check: Check = field(compare=False)

    @property
    def table_name(self) -> str:
        return f"dw.{self.table}"


# Check constructors -------------------------------------------------------------------------------

def not_null(table: str, col: str) -> RowCheck:
    """Fails NULL values; empty strings and blanks pass."""
    return RowCheck(table, lambda: F.col(col).isNull())


def positive(table: str, col: str) -> RowCheck:
    """Fails NULL values and values at or below zero."""
    return RowCheck(table, lambda: F.col(col).isNull() | (F.col(col) <= 0))


def not_future(table: str, col: str, as_of: dt.date) -> RowCheck:
    """Fails dates strictly after ``as_of``; NULL passes."""
    return RowCheck(table, lambda: F.col(col) > F.lit(as_of))


def age_between(table: str, col: str, lo: int, hi: int, as_of: dt.date) -> RowCheck:
    """Fails NULL birth dates and calendar-year ages outside ``lo..hi`` (bounds pass)."""
    def fails() -> Column:
        age = calendar_age(F.col(col), as_of)
        return F.col(col).isNull() | ~age.between(lo, hi)
    return RowCheck(table, fails)


def in_set(table: str, col: str, values: Sequence[str]) -> RowCheck:
    """Fails non-NULL values not exactly equal to one of ``values``; NULL passes."""
    allowed = list(values)
    return RowCheck(table, lambda: F.col(col).isNotNull() & ~F.col(col).isin(allowed))


def custom(table: str, fails: Callable[[], Column]) -> RowCheck:
    """Any Boolean condition over the table's own columns; true means the row fails."""
    return RowCheck(table, fails)


def unique(table: str, *cols: str) -> UniqueCheck:
    return UniqueCheck(table, tuple(cols))


def references(table: str, col: str, parent: str, parent_col: str) -> ReferenceCheck:
    return ReferenceCheck(table, col, parent, parent_col)


def not_above_parent(table: str, col: str, parent: str, key: str, parent_col: str) -> ParentCheck:
    """Fails when the value is strictly greater than the parent's (e.g. a claim above its cover)."""
    return ParentCheck(table, col, parent, key, parent_col, lambda v, p: v > p)


def matches_parent(table: str, col: str, parent: str, key: str, parent_col: str,
                   tolerance: Decimal | str = Decimal("0.01"),
                   when: Callable[[], Column] | None = None) -> ParentCheck:
    """Fails when ``|value - parent value| > tolerance``, in exact decimal arithmetic."""
    tol = F.lit(Decimal(str(tolerance)))
    return ParentCheck(table, col, parent, key, parent_col, lambda v, p: F.abs(v - p) > tol, when)
