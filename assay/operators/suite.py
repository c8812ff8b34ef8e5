"""Evaluate a list of rules into results-log rows, and read a results log back as a scorecard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions.rounding import percent
from assay.operators.rules import FAILS, RowCheck, Rule, Tables

_META = ("rule_id", "rule_name", "dimension", "severity", "table_name")
COUNT_COLUMNS = [*_META, "records_checked", "records_failed"]


def _meta(rule: Rule) -> list[Column]:
    return [F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.rule_name).alias("rule_name"),
            F.lit(rule.dimension).alias("dimension"), F.lit(rule.severity).alias("severity"),
            F.lit(rule.table_name).alias("table_name")]


def _condition(rule: Rule) -> Column:
    """The non-NULL failure condition of a row rule."""
    check = rule.check
    if not isinstance(check, RowCheck):
        raise TypeError(f"{rule.rule_id} is not a row rule")
    return check.condition()


def _row_rules_of_table(tables: Tables, table: str, rules: list[Rule]) -> DataFrame:
    """All row rules on one table in a single scan and aggregate, unpivoted to one row per rule."""
    aggs = [F.count(F.lit(1)).alias("__checked")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(_condition(r)).alias(f"__f{i}"))
    one = tables[table].agg(*aggs)
    entries = F.array(*[F.struct(*_meta(r), F.col(f"__f{i}").alias("__failed"))
                        for i, r in enumerate(rules)])
    checked = F.col("__checked")
    return (one.select(checked, F.inline(entries))
            .select(*_META, checked.cast("long").alias("records_checked"),
                    F.when(checked > 0, F.col("__failed")).cast("long").alias("records_failed")))


def evaluate(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: metadata, ``records_checked`` and ``records_failed``.

    Row rules on the same table share one scan; keyed rules run their own pre-aggregated plans.
    Adding a rule adds its row and never changes another rule's counts.
    """
    if not rules:
        raise ValueError("no rules to evaluate")
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if isinstance(r.check, RowCheck):
            by_table.setdefault(r.check.table, []).append(r)
    for table, rs in by_table.items():
        parts.append(_row_rules_of_table(tables, table, rs))
    for r in rules:
        if not isinstance(r.check, RowCheck):
            parts.append(r.check.counts(tables).select(*_meta(r), "records_checked", "records_failed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {r.rule_id: i for i, r in enumerate(rules)}
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return out.withColumn("__o", rank[F.col("rule_id")]).orderBy("__o").drop("__o")


def run_suite(tables: Tables, rules: Sequence[Rule], run_id: int = 1,
              checked_at: dt.datetime | None = None) -> DataFrame:
    """Results-log rows for one run: ``run_id``, the rule counts and one shared ``checked_at``.

    The time is that at which the run executes, one for all its rows. A given ``checked_at`` without a
    time zone is in UTC.
    """
    if checked_at is None:
        stamp = F.current_timestamp()
    else:
        stamp = F.lit(checked_at if checked_at.tzinfo else checked_at.replace(tzinfo=dt.timezone.utc))
    return evaluate(tables, rules).select(
        F.lit(run_id).cast("int").alias("run_id"), *COUNT_COLUMNS,
        stamp.cast("timestamp").alias("checked_at"))


def pass_rate(checked: Column, failed: Column) -> Column:
    """``100 * (checked - failed) / checked``, NULL when checked is 0 or failed is NULL."""
    return percent(checked - failed, checked, "decimal(5,2)")


def result_label(failed: Column) -> Column:
    """PASS only when nothing failed; a NULL failure count is a FAIL."""
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def latest_run(results: DataFrame) -> DataFrame:
    """Rows of the highest ``run_id``, found with a scalar subquery (prunes a run-partitioned log)."""
    return results.where(F.col("run_id") == results.agg(F.max("run_id")).scalar())


def severity_rank(severity: Column) -> Column:
    return F.when(severity == "Critical", 1).when(severity == "High", 2).otherwise(3)


def scorecard(results: DataFrame) -> DataFrame:
    """Scorecard of the latest run, worst severity first, then most failures, then rule id."""
    latest = latest_run(results)
    return (latest
            .select("rule_id", "rule_name", "dimension", "severity", "records_checked", "records_failed",
                    pass_rate(F.col("records_checked"), F.col("records_failed")).alias("pass_rate_pct"),
                    result_label(F.col("records_failed")).alias("result"),
                    severity_rank(F.col("severity")).alias("__rank"))
            .orderBy("__rank", F.col("records_failed").desc_nulls_last(), "rule_id")
            .drop("__rank"))


def exceptions(tables: Tables, rules: Sequence[Rule], key_of: dict[str, str]) -> DataFrame:
    """One row per failing row and rule: ``rule_id``, ``table_name`` and the row's ``record_key``.

    Row rules on the same table share one scan: each row yields the rules it fails, exploded into
    one output row per failure. Keyed rules flag their table with their own lookups.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if isinstance(r.check, RowCheck):
            by_table.setdefault(r.check.table, []).append(r)
    for table, rs in by_table.items():
        failures = F.array_compact(F.array(*[
            F.when(_condition(r), F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.table_name).alias("table_name")))
            for r in rs]))
        parts.append(tables[table]
                     .select(F.col(key_of[table]).cast("string").alias("record_key"), F.explode(failures).alias("f"))
                     .select("f.rule_id", "f.table_name", "record_key"))
    for r in rules:
        if isinstance(r.check, RowCheck):
            continue
        flagged = r.check.flag(tables)
        parts.append(flagged.where(F.col(FAILS)).select(
            F.lit(r.rule_id).alias("rule_id"), F.lit(r.table_name).alias("table_name"),
            F.col(key_of[r.check.table]).cast("string").alias("record_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
