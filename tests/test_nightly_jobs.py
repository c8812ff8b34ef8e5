"""The nightly jobs on small books: their date, their lasting log and the gated release."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assay.operators import generate as G
from assay.plans import jobs
from assay.sources.book import Book, load_book, read_saved_book, save_book
from assay.sources.results_log import read_results


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """A generated book without defects, saved twice."""
    policies = G.gen_policies(spark, 60, 40, seed=5)
    book = Book(G.gen_customers(spark, 40, seed=5), policies, G.gen_premiums(policies, seed=5), G.gen_claims(policies, seed=5))
    path = str(tmp_path_factory.mktemp("clean"))
    save_book(book, path)
    save_book(book, path)
    return path


def test_saving_twice_keeps_rows_and_types(spark, clean):
    stored = load_book(spark, clean)
    assert stored.policies.count() == 60 and stored.customers.count() == 40
    assert dict(stored.policies.dtypes)["monthly_premium"] == "decimal(14,2)"
    assert [t.schema for t in stored] == [t.schema for t in read_saved_book(spark, clean)]


def test_runs_build_up_in_one_log(spark, clean, tmp_path):
    log = str(tmp_path / "log")
    spark.conf.set(jobs.RESULTS_LOG_KEY, log)
    try:
        for run_id in (1, 2, 2):
            jobs.quality_check_run(spark, clean, run_id=run_id)
    finally:
        spark.conf.unset(jobs.RESULTS_LOG_KEY)
    runs = {r.run_id: r["count"] for r in read_results(spark, log).groupBy("run_id").count().collect()}
    assert runs == {1: 10, 2: 10}


def test_checks_follow_their_date(spark, clean):
    def late(as_of):
        return {r.rule_id: r.records_failed for r in jobs.quality_check_run(spark, clean, as_of=as_of).collect()}["DQ04"]

    assert late(dt.date(2026, 7, 1)) == 0
    assert late(dt.date(2015, 1, 1)) == 60


def test_date_defaults_to_today(spark, monkeypatch):
    pinned = spark.conf.get(jobs.VALUATION_DATE_KEY)
    monkeypatch.delenv(jobs.VALUATION_DATE_VARIABLE, raising=False)
    spark.conf.unset(jobs.VALUATION_DATE_KEY)
    try:
        before = dt.datetime.now(dt.timezone.utc).date()
        assert before <= jobs.valuation_date(spark) <= dt.datetime.now(dt.timezone.utc).date()
        monkeypatch.setenv(jobs.VALUATION_DATE_VARIABLE, "2025-02-03")
        assert jobs.valuation_date(spark) == dt.date(2025, 2, 3)
    finally:
        spark.conf.set(jobs.VALUATION_DATE_KEY, pinned)


def test_release_only_without_critical_failures(spark, clean, tmp_path):
    spark.catalog.dropTempView("vw_api")
    book = load_book(spark, clean)
    flawed = str(tmp_path / "flawed")
    save_book(book._replace(policies=book.policies.withColumn("customer_id", F.lit("nobody"))), flawed)
    blocked = jobs.gated_release(spark, flawed).first()
    assert not blocked["released"] and blocked["critical_failing"] >= 1
    assert not spark.catalog.tableExists("vw_api")
    assert jobs.gated_release(spark, clean).first()["released"]
    assert spark.table("vw_api").count() > 0
