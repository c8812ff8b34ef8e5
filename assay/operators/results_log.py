"""Reports over the results log: release decision, pass-rate history, latest results, dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.functions.rounding import percent
from assay.operators.suite import latest_run, pass_rate, result_label

SEVERITY_ACTIONS = (("Critical", "block"), ("High", "fix_in_cycle"))
OTHER_ACTION = "monitor"


def _failing(failed: str = "records_failed"):
    """A logged rule is failing unless it found exactly zero failures (NULL is failing)."""
    return F.coalesce(F.col(failed) != 0, F.lit(True))


def release_gate(results: DataFrame) -> DataFrame:
    """Per severity of the latest run: failing rules, failures, action, and whether release is blocked."""
    latest = latest_run(results)
    action = F.lit(OTHER_ACTION)
    for sev, act in reversed(SEVERITY_ACTIONS):
        action = F.when(F.col("severity") == sev, F.lit(act)).otherwise(action)
    blocked = latest.agg(F.coalesce(F.max(F.when((F.col("severity") == "Critical") & _failing(), 1)), F.lit(0))
                         ).scalar() == 1
    return (latest.groupBy("severity")
            .agg(F.count_if(_failing()).alias("failing_rules"),
                 F.coalesce(F.sum("records_failed"), F.lit(0)).cast("long").alias("records_failed"))
            .select("severity", "failing_rules", "records_failed", action.alias("action"),
                    blocked.alias("release_blocked")))


def dedupe_runs(results: DataFrame) -> DataFrame:
    """One row per (rule_id, run_id): the latest ``checked_at`` wins (a rerun replaces its run).

    Remaining ties (exact repeats) collapse to one row, preferring the larger failure count.
    """
    best = F.max(F.struct("checked_at", F.col("records_failed").isNull().alias("_nf"), "records_failed",
                          "records_checked"))
    return (results.groupBy("rule_id", "run_id").agg(best.alias("b"))
            .select("rule_id", "run_id", "b.checked_at", "b.records_checked", "b.records_failed"))


def pass_rate_trend(history: DataFrame) -> DataFrame:
    """Each rule's pass rate per run and its change since that rule's previous logged run.

    The window is partitioned by rule, so each task holds one rule's run history: one row per run,
    growing with the number of runs, not with the size of the book.
    """
    runs = dedupe_runs(history).withColumn(
        "pass_rate_pct", pass_rate(F.col("records_checked"), F.col("records_failed")))
    w = Window.partitionBy("rule_id").orderBy("run_id")
    prev = F.lag("pass_rate_pct").over(w)
    return runs.select("rule_id", "run_id", "checked_at", "pass_rate_pct",
                       prev.alias("previous_pass_rate_pct"),
                       (F.col("pass_rate_pct") - prev).cast("decimal(6,2)").alias("change_pct"))


def latest_result_per_rule(results: DataFrame) -> DataFrame:
    """Each rule's most recent logged row, flagged ``stale`` when older than the latest run."""
    best = F.max(F.struct("run_id", "checked_at", F.col("records_failed").isNull().alias("_nf"),
                          "records_failed", "records_checked"))
    top = results.agg(F.max("run_id")).scalar()
    return (results.groupBy("rule_id").agg(best.alias("b"))
            .select("rule_id", "b.run_id", "b.checked_at", "b.records_checked", "b.records_failed",
                    pass_rate(F.col("b.records_checked"), F.col("b.records_failed")).alias("pass_rate_pct"),
                    result_label(F.col("b.records_failed")).alias("result"),
                    (F.col("b.run_id") < top).alias("stale")))


def scorecard_by_dimension(results: DataFrame) -> DataFrame:
    """The latest run rolled up to quality dimensions."""
    latest = latest_run(results)
    checked = F.coalesce(F.sum("records_checked"), F.lit(0)).cast("long")
    failed = F.coalesce(F.sum("records_failed"), F.lit(0)).cast("long")
    return (latest.groupBy("dimension")
            .agg(F.count(F.lit(1)).alias("rules"), F.count_if(_failing()).alias("failing_rules"),
                 checked.alias("records_checked"), failed.alias("records_failed"))
            .withColumn("pass_rate_pct",
                        percent(F.col("records_checked") - F.col("records_failed"), F.col("records_checked"))))
