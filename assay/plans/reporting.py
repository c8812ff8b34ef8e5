"""The reporting cycle and the reports around it, as jobs ``job(spark, path)`` over a stored book.

Jobs that take a ``store`` keep their outputs there from run to run; without one they start a fresh
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.operators import controls as K
from assay.operators import metrics as M
from assay.operators import reporting as R
from assay.operators import results_log as L
from assay.operators import suite as S
from assay.operators.lookup import hot_keys, lookup_join
from assay.plans import insurance as I
from assay.plans import jobs
from assay.schemas import BOOK_SCHEMAS, CHECK_LOG_NAME, RESULTS
from assay.session import scratch_path
from assay.sources import releases
from assay.sources.book import Book, load_book, load_table, sql_names, table_path
from assay.sources.results_log import claim_run_id, read_results, write_results

DASHBOARD_DATABASE = "dw"
CRITICAL_POLICY_RULES = ("DQ03", "DQ06", "DQ07")
FIGURES = {"inforce_policies": "bigint", "total_exposure": "decimal(24,2)", "annual_premium_income": "decimal(27,2)",
           "overall_lapse_rate_pct": "decimal(5,2)", "overall_loss_ratio_pct": "decimal(18,2)"}


def lasting_log(spark: SparkSession, path: str) -> str:
    """A results log that starts as the book's check log."""
    log = scratch_path(spark, "lasting-log")
    write_results(load_table(spark, table_path(path, CHECK_LOG_NAME), RESULTS), log)
    return log


def _write_release(book: Book, as_of: dt.date, root: str, release: str) -> None:
    """Write what the release keeps of each table and what it leaves out, parents before their children."""
    spark, tables = book.policies.sparkSession, book.tables()
    accepted = F.col("outcome") == "accepted"
    customers = K.capture_gate(tables, "customers", I.book_rules(as_of, I.CUSTOMER_RULES))
    releases.write_table(customers, accepted, root, "customers", release)
    insured = releases.read_table(spark, root, "customers", release).where("customer_id IS NOT NULL").select("customer_id").distinct()
    # Keys are profiled on the tables as stored: on judged rows, that would judge them twice.
    policies = lookup_join(K.capture_gate(tables, "policies", I.book_rules(as_of, I.POLICY_RULES)), insured.withColumn("insured", F.lit(True)),
                           "customer_id", hot=hot_keys(book.policies, "customer_id"))
    releases.write_table(policies, accepted & F.col("insured"), root, "policies", release)

    kept = releases.read_table(spark, root, "policies", release)
    ids = kept.where("policy_id IS NOT NULL").select("policy_id").distinct().withColumn("covered", F.lit(True))
    releases.write_table(lookup_join(book.premiums, ids, "policy_id"), F.col("covered"), root, "premiums", release)
    claims = K.claim_guard(book.claims, kept)
    releases.write_table(lookup_join(claims, ids, "policy_id", hot=hot_keys(book.claims, "policy_id")), F.col("covered") & F.col("approvable"), root, "claims", release)


def reporting_cycle(spark: SparkSession, path: str, as_of: dt.date | None = None, run_id: int | None = None,
                    log: str | None = None, store: str | None = None) -> DataFrame:
    """One reporting cycle: captures into the book, validated records only, checks, and figures if no Critical rule fails.

    The kept tables and the rows left out are written as a new release. Readers of ``store`` and of the metric
    views, which last in the database ``dw``, see it only once everything is in place and the checks have
    passed; a cycle that fails or stops leaves them with the release they had.
    """
    as_of, log, store = as_of or jobs.valuation_date(spark), log or lasting_log(spark, path), store or scratch_path(spark, "releases")
    run_id = claim_run_id(spark, log) if run_id is None else run_id
    raw = load_book(spark, path)
    book = Book(raw.customers, jobs.capture_merge_into_book(spark, path), raw.premiums, raw.claims)
    release = releases.new_release()
    _write_release(book, as_of, store, release)

    kept = releases.read_release(spark, store, release)
    write_results(S.run_suite(kept.tables(), I.book_rules(as_of), run_id=run_id), log)
    results = read_results(spark, log).where(F.col("run_id") == run_id)

    def failures(severity: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("severity") == severity, F.col("records_failed"))), F.lit(0))

    critical = F.col("severity") == "Critical"
    decision = results.agg(*[failures(s).alias(f"{s.lower()}_failures") for s in ("Critical", "High", "Medium")],
                           F.coalesce(F.bool_and(F.when(critical, F.col("records_failed").eqNullSafe(0))), F.lit(False)).alias("released")).first()
    if decision.released:
        releases.show(spark, store, release, run_id)
        M.publish_views(spark, releases.current_tables(store), DASHBOARD_DATABASE)
        figures = M.exec_summary(kept.policies, kept.premiums, kept.claims)
    else:
        figures = spark.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in FIGURES.items()])
    left_out = sum(releases.read_table(spark, store, name, release, kept=False).count() for name in BOOK_SCHEMAS)
    return figures.select(
        F.lit(run_id).cast("int").alias("run_id"), F.lit(left_out).cast("long").alias("rows_left_out"),
        *[F.lit(decision[name]).cast("long").alias(name) for name in ("critical_failures", "high_failures", "medium_failures")],
        F.lit(decision.released).alias("released"), *FIGURES)


def dashboard_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Publish the metric views in the database ``dw`` and return all their figures as another session reads them."""
    names = M.publish_views(spark, sql_names(path), DASHBOARD_DATABASE)
    reader = spark.newSession()
    return M.view_figures({name.split(".")[-1]: reader.table(name) for name in names})


def nightly_check(spark: SparkSession, path: str, log: str, as_of: dt.date | None = None) -> int:
    """Check the book as of a date, today in UTC unless given, and add the results to the lasting log as a run of its own."""
    run_id = claim_run_id(spark, log)
    rules = I.book_rules(as_of or dt.datetime.now(dt.timezone.utc).date())
    write_results(S.run_suite(load_book(spark, path).tables(), rules, run_id=run_id), log)
    return run_id


def nightly_check_series(spark: SparkSession, path: str, log: str | None = None,
                         nights: tuple[str, ...] = ("2026-06-30", "2026-07-01", "2027-03-01")) -> DataFrame:
    """The nightly check on several dates in turn, and how each rule's pass rate moved from run to run.

    The default nights lie before, on and long after the start dates that the book's future policies have.
    """
    log = log or lasting_log(spark, path)
    runs = [(nightly_check(spark, path, log, dt.date.fromisoformat(night)), night) for night in nights]
    dates = F.create_map(*[F.lit(x) for run_id, night in runs for x in (run_id, night)])
    results = read_results(spark, log)
    own = results.where(F.col("run_id").isin([run_id for run_id, _ in runs])).select("run_id", "rule_id", "records_checked", "records_failed")
    return own.join(L.pass_rate_trend(results), ["run_id", "rule_id"]).select(
        "run_id", dates[F.col("run_id")].cast("date").alias("as_of"), "rule_id", "records_checked", "records_failed",
        "pass_rate_pct", "previous_pass_rate_pct", "change_pct")


def kpi_distortion(spark: SparkSession, path: str) -> DataFrame:
    """The executive summary with all records, and without those that fail each Critical rule."""
    return R.figure_distortion(load_book(spark, path), I.book_rules(jobs.valuation_date(spark), CRITICAL_POLICY_RULES), "DQ09")


def claim_payout_run(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Decide every claim; payments, returned, rejected and other claims go to a folder each, in one write."""
    target = target or scratch_path(spark, "payouts")
    decided = R.decide_payouts(load_book(spark, path), I.book_rules(jobs.valuation_date(spark), I.POLICY_RULES))
    decided.write.partitionBy("outcome").parquet(target)
    return spark.read.schema(decided.schema).parquet(target).select("claim_id", "policy_id", "claim_amount", "outcome")


def domain_violations(spark: SparkSession, path: str) -> DataFrame:
    """Category values outside the data dictionary, with the value each was probably meant to be."""
    return R.domain_violations(load_book(spark, path).tables(), I.DATA_DICTIONARY)


def claims_experience(spark: SparkSession, path: str) -> DataFrame:
    """Claims frequency, severity and loss ratio by product and smoker status, over the validated book."""
    return R.claims_experience(jobs.store_validated_book(spark, path))
