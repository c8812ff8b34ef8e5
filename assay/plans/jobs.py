"""Runnable jobs over a stored book: ``job(spark, path)`` where ``path`` holds the book's tables.

``path`` is a folder with ``customers``, ``policies``, ``premiums`` and ``claims`` (and, where a job
needs them, ``policy_capture``, ``rule_catalog`` and ``check_log``) stored as ``<name>.parquet``.
Jobs that write (results logs, validated tables, stream sinks) write under a fresh folder in the
checkpoint root (``spark.checkpoint.dir``) and return what they read back.

Checks and controls run as of today (UTC), or as of the date that ``spark.assay.valuationDate`` or the
environment variable ``ASSAY_VALUATION_DATE`` names, for an extract taken earlier. The nightly jobs
keep their results in the log that ``spark.assay.resultsLog`` names.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.dates import as_of_date
from assay.operators import capture as C
from assay.operators import controls as K
from assay.operators import metrics as M
from assay.operators import profiling as P
from assay.operators import results_log as L
from assay.operators import suite as S
from assay.operators.generate import inject_duplicates as _inject_duplicates
from assay.operators.generate import inject_orphans as _inject_orphans
from assay.operators.generate import inject_values as _inject_values
from assay.operators.lookup import lookup_join
from assay.plans import insurance as I
from assay.schemas import BOOK_KEYS, BOOK_SCHEMAS, CHECK_LOG_NAME, POLICY_CAPTURE, RESULTS, RULE_CATALOG
from assay.session import scratch_path
from assay.sources.book import (Book, book_shape, load_book, load_table, read_saved, read_saved_book, row_counts,
                                save_book, save_table, sql_names, table_path)
from assay.sources.results_log import read_results, write_results as _write_results
from assay.streaming import capture as SC

VALUATION_DATE_KEY = "spark.assay.valuationDate"
VALUATION_DATE_VARIABLE = "ASSAY_VALUATION_DATE"
RESULTS_LOG_KEY = "spark.assay.resultsLog"


def valuation_date(spark: SparkSession) -> dt.date:
    """The date the checks run as of: the session's, else the environment's, else today (UTC)."""
    return as_of_date(spark.conf.get(VALUATION_DATE_KEY, None) or os.environ.get(VALUATION_DATE_VARIABLE) or None)


def results_log(spark: SparkSession) -> str:
    """The lasting results log that the session names, else a fresh one."""
    return spark.conf.get(RESULTS_LOG_KEY, None) or scratch_path(spark, "results")


def _book(spark: SparkSession, path: str) -> Book:
    return load_book(spark, path)


def _log(spark: SparkSession, path: str) -> DataFrame:
    return load_table(spark, table_path(path, CHECK_LOG_NAME), RESULTS)


def _captures(spark: SparkSession, path: str) -> DataFrame:
    return load_table(spark, table_path(path, "policy_capture"), POLICY_CAPTURE)


def _rule(spark: SparkSession, path: str, rule_id: str) -> DataFrame:
    book = _book(spark, path)
    return S.evaluate(book.tables(), [I.RULES[rule_id](valuation_date(spark))])


# Rules -------------------------------------------------------------------------------------------

def dq01_sum_assured(spark: SparkSession, path: str) -> DataFrame:
    """Policy rows without a sum assured."""
    return _rule(spark, path, "DQ01")


def dq02_gender(spark: SparkSession, path: str) -> DataFrame:
    """Customer rows without a gender."""
    return _rule(spark, path, "DQ02")


def dq03_positive_premium(spark: SparkSession, path: str) -> DataFrame:
    """Policy rows whose monthly premium is missing, zero or negative."""
    return _rule(spark, path, "DQ03")


def dq04_start_date(spark: SparkSession, path: str) -> DataFrame:
    """Policy rows starting after the valuation date."""
    return _rule(spark, path, "DQ04")


def dq05_age_range(spark: SparkSession, path: str) -> DataFrame:
    """Customers whose calendar-year age lies outside 18 to 90."""
    return _rule(spark, path, "DQ05")


def dq06_unique_policy(spark: SparkSession, path: str) -> DataFrame:
    """Surplus copies of policy ids."""
    return _rule(spark, path, "DQ06")


def dq07_customer_exists(spark: SparkSession, path: str) -> DataFrame:
    """Policy rows whose customer does not exist."""
    return _rule(spark, path, "DQ07")


def dq08_valid_province(spark: SparkSession, path: str) -> DataFrame:
    """Customers whose province is not one of the nine valid names."""
    return _rule(spark, path, "DQ08")


def dq09_claim_within_cover(spark: SparkSession, path: str) -> DataFrame:
    """Claims above their policy's cover."""
    return _rule(spark, path, "DQ09")


def dq10_premium_matches(spark: SparkSession, path: str) -> DataFrame:
    """Paid premiums more than a cent away from the policy premium."""
    return _rule(spark, path, "DQ10")


def dq11_payment_date(spark: SparkSession, path: str) -> DataFrame:
    """A user-added rule: premium rows without a payment date."""
    return _rule(spark, path, "DQ11")


def dq_run_suite(spark: SparkSession, path: str) -> DataFrame:
    """Results-log rows of DQ01-DQ10 for run 1."""
    book = _book(spark, path)
    return S.run_suite(book.tables(), I.book_rules(valuation_date(spark)), run_id=1)


def catalog_rule_suite(spark: SparkSession, path: str) -> DataFrame:
    """The active rules of the stored rule catalogue, run over the book."""
    book = _book(spark, path)
    catalog = load_table(spark, table_path(path, "rule_catalog"), RULE_CATALOG)
    return S.evaluate(book.tables(), I.rules_from_catalog(catalog, valuation_date(spark)))


def rule_exceptions(spark: SparkSession, path: str) -> DataFrame:
    """Every failing row behind DQ01-DQ10: rule, table and the row's key."""
    book = _book(spark, path)
    return S.exceptions(book.tables(), I.book_rules(valuation_date(spark)), BOOK_KEYS)


def sampled_rule_estimate(spark: SparkSession, path: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """DQ01-DQ10 failure rates estimated from a seeded sample of each checked table.

    Rows are sampled by a hash of their contents and the seed (the same rows under any
    partitioning); parent tables used for lookups stay whole so orphans are not overstated.
    """
    book = _book(spark, path)
    return P.estimate_failure_rates(book.tables(), I.book_rules(valuation_date(spark)), fraction, seed)


# Results log -------------------------------------------------------------------------------------

def dq_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Scorecard of the latest run in the stored check log."""
    return S.scorecard(_log(spark, path))


def release_gate(spark: SparkSession, path: str) -> DataFrame:
    """Release decision per severity from the latest logged run."""
    return L.release_gate(_log(spark, path))


def latest_result_per_rule(spark: SparkSession, path: str) -> DataFrame:
    return L.latest_result_per_rule(_log(spark, path))


def scorecard_by_dimension(spark: SparkSession, path: str) -> DataFrame:
    return L.scorecard_by_dimension(_log(spark, path))


def _copy_log(spark: SparkSession, path: str, name: str) -> str:
    target = scratch_path(spark, name)
    _write_results(_log(spark, path), target)
    return target


def pass_rate_history(spark: SparkSession, path: str) -> DataFrame:
    """Keep the logged runs in a run-partitioned history store and report each rule's trend."""
    history = _copy_log(spark, path, "history")
    return L.pass_rate_trend(read_results(spark, history))


def write_results(spark: SparkSession, path: str, run_ids: tuple[int, ...] = (401, 150)) -> DataFrame:
    """Write check runs into a copy of the stored log, replacing those runs only; read the log back."""
    log = _copy_log(spark, path, "results")
    book = _book(spark, path)
    rules = I.book_rules(valuation_date(spark))
    for run_id in run_ids:
        _write_results(S.run_suite(book.tables(), rules, run_id=run_id), log)
    return read_results(spark, log)


def quality_check_run(spark: SparkSession, path: str, run_id: int = 1, log: str | None = None,
                      as_of: dt.date | None = None) -> DataFrame:
    """The nightly job: check the book, replace the run in the results log, return the scorecard."""
    log = log or results_log(spark)
    book = _book(spark, path)
    _write_results(S.run_suite(book.tables(), I.book_rules(as_of or valuation_date(spark)), run_id=run_id), log)
    return S.scorecard(read_results(spark, log).where(F.col("run_id") == run_id))


def gated_release(spark: SparkSession, path: str, run_id: int = 1, log: str | None = None,
                  as_of: dt.date | None = None) -> DataFrame:
    """Run the checks, log them, and publish the metric views only when no Critical rule fails."""
    log = log or results_log(spark)
    book = _book(spark, path)
    _write_results(S.run_suite(book.tables(), I.book_rules(as_of or valuation_date(spark)), run_id=run_id), log)
    run = read_results(spark, log).where(F.col("run_id") == run_id)
    failing = F.coalesce(F.col("records_failed") != 0, F.lit(True))
    decision = run.agg(
        F.lit(run_id).cast("int").alias("run_id"),
        F.count_if(failing & (F.col("severity") == "Critical")).alias("critical_failing"),
        F.count_if(failing & (F.col("severity") == "High")).alias("high_failing"),
        F.count_if(failing & ~F.col("severity").isin("Critical", "High")).alias("medium_failing"),
    ).withColumn("released", F.col("critical_failing") == 0)
    if decision.select("released").first()["released"]:
        M.publish_views(spark, sql_names(path))
    return decision


# Metrics -----------------------------------------------------------------------------------------

def annualised_premium(spark: SparkSession, path: str) -> DataFrame:
    return M.annualised_premium(_book(spark, path).policies)


def loss_ratio(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return M.loss_ratio(b.policies, b.premiums, b.claims)


def loss_ratio_by_channel(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return M.loss_ratio(b.policies, b.premiums, b.claims, by="channel")


def lapse_rate(spark: SparkSession, path: str) -> DataFrame:
    return M.lapse_rate(_book(spark, path).policies)


def lapse_rate_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return M.lapse_rate(_book(spark, path).policies, by="channel")


def persistency(spark: SparkSession, path: str) -> DataFrame:
    return M.persistency(_book(spark, path).policies)


def claims_summary(spark: SparkSession, path: str) -> DataFrame:
    return M.claims_summary(_book(spark, path).claims)


def exec_summary(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return M.exec_summary(b.policies, b.premiums, b.claims)


def publish_metric_views(spark: SparkSession, path: str) -> DataFrame:
    """Publish the six views over the stored book and report how many rows each returns."""
    names = M.publish_views(spark, sql_names(path))
    parts = [spark.table(v).agg(F.lit(v).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for v in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Controls ----------------------------------------------------------------------------------------

def _policy_rules(spark: SparkSession) -> list:
    return I.book_rules(valuation_date(spark), I.POLICY_RULES)


def _gated_policies(spark: SparkSession, book: Book) -> DataFrame:
    return K.capture_gate(book.tables(), "policies", _policy_rules(spark))


def _write_gated(gated: DataFrame, target: str) -> None:
    gated.write.mode("overwrite").partitionBy("outcome").parquet(target)


def capture_gate(spark: SparkSession, path: str) -> DataFrame:
    """Tag every policy row with the rules it fails; accepted and returned rows go to two folders."""
    target = scratch_path(spark, "policy_gate")
    gated = _gated_policies(spark, _book(spark, path))
    _write_gated(gated, target)
    return spark.read.schema(gated.schema).parquet(target).select(*BOOK_SCHEMAS["policies"].fieldNames(), "failed_rules", "outcome")


def capture_gate_customers(spark: SparkSession, path: str) -> DataFrame:
    book = _book(spark, path)
    rules = I.book_rules(valuation_date(spark), I.CUSTOMER_RULES)
    return K.capture_gate(book.tables(), "customers", rules)


def claim_approval_guard(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return K.claim_guard(b.claims, b.policies)


def premium_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return K.reconcile_premiums(b.premiums, b.policies, Decimal("0.01"))


def premium_reconciliation_summary(spark: SparkSession, path: str) -> DataFrame:
    """Paid premiums per product, month and reconciliation outcome, for the finance control report."""
    b = _book(spark, path)
    return K.reconciliation_summary(b.premiums, b.policies, Decimal("0.01"))


def claim_guard_summary(spark: SparkSession, path: str) -> DataFrame:
    """Non-approvable claims and their excess over cover, per product and decision."""
    b = _book(spark, path)
    return K.claim_guard_summary(b.claims, b.policies)


def premium_collection(spark: SparkSession, path: str) -> DataFrame:
    """Paid, missed and other premium rows per product and payment month, with the collection rate."""
    b = _book(spark, path)
    return K.premium_collection(b.premiums, b.policies)


def _validated(spark: SparkSession, path: str, name: str = "validated",
               block_on: tuple[str, ...] = K.DEFAULT_BLOCK_ON) -> tuple[Book, Book]:
    """The raw book and its validated form, written out and read back (lineage cut at the write)."""
    book = _book(spark, path)
    rules = I.book_rules(valuation_date(spark), I.POLICY_RULES + I.CUSTOMER_RULES)
    target = scratch_path(spark, name)
    customers, policies = K.validated_parents(book, rules, block_on)
    save_table(customers, table_path(target, "customers"), BOOK_SCHEMAS["customers"])
    save_table(policies, table_path(target, "policies"), BOOK_SCHEMAS["policies"])
    kept_policies = read_saved(spark, table_path(target, "policies"), BOOK_SCHEMAS["policies"])
    premiums, claims = K.validated_children(book.premiums, book.claims, kept_policies)
    save_table(premiums, table_path(target, "premiums"), BOOK_SCHEMAS["premiums"])
    save_table(claims, table_path(target, "claims"), BOOK_SCHEMAS["claims"])
    return book, read_saved_book(spark, target)


def store_validated_book(spark: SparkSession, path: str, block_on: tuple[str, ...] = K.DEFAULT_BLOCK_ON) -> Book:
    """The validated book, written out and read back; rules of the severities in ``block_on`` remove rows."""
    return _validated(spark, path, block_on=block_on)[1]


def validated_book(spark: SparkSession, path: str) -> DataFrame:
    """Write the validated book; per table, rows in, kept and removed."""
    raw, kept = _validated(spark, path)
    rin = row_counts(raw.tables()).withColumnRenamed("rows", "rows_in")
    rkept = row_counts(kept.tables()).withColumnRenamed("rows", "rows_kept")
    return (rin.join(rkept, "table_name")
            .select("table_name", "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_removed")))


def validated_loss_ratio(spark: SparkSession, path: str) -> DataFrame:
    """The loss ratio of accepted policies; it joins facts to policies, so others' facts drop out by themselves."""
    book = _book(spark, path)
    return M.loss_ratio(_accepted_policies(spark, path), book.premiums, book.claims)


def validated_exec_summary(spark: SparkSession, path: str) -> DataFrame:
    """The headline figures of accepted policies; facts are summed per policy before they are looked up."""
    book, target = _book(spark, path), scratch_path(spark, "accepted")
    save_table(_accepted_policies(spark, path), target, BOOK_SCHEMAS["policies"])
    policies = read_saved(spark, target, BOOK_SCHEMAS["policies"])
    ids = policies.select("policy_id").distinct()
    premiums = book.premiums.groupBy("policy_id", "status").agg(F.sum("amount").alias("amount"))
    claims = book.claims.groupBy("policy_id", "decision").agg(F.sum("claim_amount").alias("claim_amount"))
    return M.exec_summary(policies, premiums.join(ids, "policy_id", "left_semi"), claims.join(ids, "policy_id", "left_semi"))


def _accepted_policies(spark: SparkSession, path: str) -> DataFrame:
    accepted, _ = K.split(_gated_policies(spark, _book(spark, path)))
    return accepted.drop("failed_rules")


def validated_annualised_premium(spark: SparkSession, path: str) -> DataFrame:
    return M.annualised_premium(_accepted_policies(spark, path))


def validated_lapse_rate(spark: SparkSession, path: str) -> DataFrame:
    return M.lapse_rate(_accepted_policies(spark, path))


def validated_persistency(spark: SparkSession, path: str) -> DataFrame:
    return M.persistency(_accepted_policies(spark, path))


def validated_claims_summary(spark: SparkSession, path: str) -> DataFrame:
    book = _book(spark, path)
    ids = _accepted_policies(spark, path).where(F.col("policy_id").isNotNull()).select("policy_id").distinct()
    return M.claims_summary(lookup_join(book.claims, ids, "policy_id", "left_semi"))


# Captures ----------------------------------------------------------------------------------------

def _judged(spark: SparkSession, path: str) -> DataFrame:
    return C.judge(C.distinct_captures(_captures(spark, path)), _book(spark, path).customers,
                   valuation_date(spark))


def resubmission_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return C.resubmission_outcomes(_judged(spark, path))


def clerk_capture_quality(spark: SparkSession, path: str) -> DataFrame:
    return C.clerk_capture_quality(_judged(spark, path))


def capture_merge_into_book(spark: SparkSession, path: str) -> DataFrame:
    """Upsert accepted captures into a copy of the policies table and read it back."""
    target = scratch_path(spark, "policies")
    merged = C.merge_captures(_book(spark, path).policies, _judged(spark, path))
    save_table(merged, target, BOOK_SCHEMAS["policies"])
    return read_saved(spark, target, BOOK_SCHEMAS["policies"])


def _capture_stream(spark: SparkSession, path: str) -> DataFrame:
    return SC.read_stream(spark, path, POLICY_CAPTURE, file_glob="policy_capture.parquet")


def capture_gate_stream(spark: SparkSession, path: str) -> DataFrame:
    """The capture gate run as a stream over the capture feed; the committed records read back."""
    out, ckpt = scratch_path(spark, "capture_gate"), scratch_path(spark, "capture_gate_ckpt")
    SC.gate_captures(_capture_stream(spark, path), _book(spark, path).customers, out, ckpt,
                     valuation_date(spark)).awaitTermination()
    return SC.read_gate_records(spark, out).select("capture_id", "policy_id", "failed_rules", "outcome")


def capture_rule_counts_stream(spark: SparkSession, path: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "capture_counts"), scratch_path(spark, "capture_counts_ckpt")
    SC.gate_captures(_capture_stream(spark, path), _book(spark, path).customers, out, ckpt,
                     valuation_date(spark)).awaitTermination()
    return SC.read_rule_counts(spark, out)


def capture_dedup_stream(spark: SparkSession, path: str) -> DataFrame:
    landing, ckpt = scratch_path(spark, "landing"), scratch_path(spark, "landing_ckpt")
    SC.land_captures(_capture_stream(spark, path), landing, ckpt).awaitTermination()
    return SC.read_landing(spark, landing, POLICY_CAPTURE)


def premium_reconciliation_stream(spark: SparkSession, path: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "reconciled"), scratch_path(spark, "reconciled_ckpt")
    stream = SC.read_stream(spark, path, BOOK_SCHEMAS["premiums"], file_glob="premiums.parquet")
    SC.reconcile_stream(stream, _book(spark, path).policies, out, ckpt).awaitTermination()
    return SC.read_reconciled(spark, out)


def claim_guard_stream(spark: SparkSession, path: str) -> DataFrame:
    out, ckpt = scratch_path(spark, "guarded"), scratch_path(spark, "guarded_ckpt")
    stream = SC.read_stream(spark, path, BOOK_SCHEMAS["claims"], file_glob="claims.parquet")
    SC.guard_stream(stream, _book(spark, path).policies, out, ckpt).awaitTermination()
    return SC.read_guarded(spark, out)


# Storage and profiles ----------------------------------------------------------------------------

def load_book_job(spark: SparkSession, path: str) -> DataFrame:
    """Rows and columns of each book table as loaded under the declared schemas."""
    return book_shape(_book(spark, path))


def save_book_job(spark: SparkSession, path: str) -> DataFrame:
    """Save the book to a fresh location and count what reads back."""
    target = scratch_path(spark, "book")
    save_book(_book(spark, path), target)
    return row_counts(read_saved_book(spark, target).tables())


def row_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return row_counts(_book(spark, path).tables())


def column_completeness(spark: SparkSession, path: str) -> DataFrame:
    return P.column_completeness(_book(spark, path).tables())


def duplicate_policies(spark: SparkSession, path: str) -> DataFrame:
    return P.duplicates(_book(spark, path).policies, "policy_id")


def duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return P.duplicate_customers(b.customers, b.policies)


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    b = _book(spark, path)
    return P.orphan_references(b.customers, b.policies, b.premiums, b.claims)


def premium_arrears(spark: SparkSession, path: str) -> DataFrame:
    return P.premium_arrears(_book(spark, path).premiums)


def approx_distinct_keys(spark: SparkSession, path: str) -> DataFrame:
    return P.approx_distinct_keys(_book(spark, path).tables(), BOOK_KEYS)


def claim_amount_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return P.claim_amount_percentiles(_book(spark, path).claims)


# Defect planting on the stored policies ------------------------------------------------------------

def inject_values(spark: SparkSession, path: str) -> DataFrame:
    """Plant the completeness defect: sum assured NULL in the 15 lowest-keyed policy rows."""
    return _inject_values(_book(spark, path).policies, "policy_id", "sum_assured", None, 15)


def inject_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Plant the uniqueness defect: one copy of the lowest-keyed policy row."""
    return _inject_duplicates(_book(spark, path).policies, "policy_id", 1)


def inject_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Plant the referential defect: 12 template policies whose customer does not exist."""
    b = _book(spark, path)
    return _inject_orphans(b.policies, b.customers, 12)
