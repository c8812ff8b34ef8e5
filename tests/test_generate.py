"""Seeded generation and defect injection: reproducible rows and known counts per rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assay.operators import generate as G
from assay.operators import suite as S
from assay.plans import insurance as I
from assay.plans import jobs
from assay.session import scratch_path
from assay.sources.book import Book, save_book

AS_OF = dt.date(2026, 7, 1)


def _counts(book: Book) -> dict[str, int]:
    return {r.rule_id: r.records_failed for r in S.evaluate(book.tables(), I.book_rules(AS_OF)).collect()}


@pytest.fixture(scope="module")
def clean(spark):
    customers = G.gen_customers(spark, 400, seed=3)
    policies = G.gen_policies(spark, 600, 400, seed=3)
    return Book(customers, policies, G.gen_premiums(policies, seed=3), G.gen_claims(policies, seed=3))


def test_same_rows_under_any_partitioning(spark, clean):
    a = G.gen_premiums(clean.policies.repartition(1), seed=3).collect()
    b = G.gen_premiums(clean.policies.repartition(7), seed=3).collect()
    assert sorted(a) == sorted(b)


def test_shapes(spark, clean):
    per_policy = clean.premiums.groupBy("policy_id").count()
    lo, hi = per_policy.agg(F.min("count"), F.max("count")).first()
    assert 12 <= lo and hi <= 48
    assert clean.premiums.select("payment_id").distinct().count() == clean.premiums.count()
    cancelled = clean.policies.where(F.col("status") == "Cancelled").select("policy_id")
    assert clean.premiums.join(cancelled, "policy_id", "left_semi").count() == 0
    claimed = clean.policies.where(F.col("status") == "Claimed").count()
    assert clean.claims.count() == claimed
    share = clean.claims.join(clean.policies, "policy_id").select(
        (F.col("claim_amount") / F.col("sum_assured")).alias("s")).agg(F.min("s"), F.max("s")).first()
    assert 0.199 <= float(share[0]) and float(share[1]) <= 0.601


def test_clean_book_passes_every_rule(spark, clean):
    assert set(_counts(clean).values()) == {0}


def test_a_stored_validated_book_reads_parents_as_written(spark, clean, capsys):
    path, gone = scratch_path(spark, "book"), F.col("customer_id") == "C0000000007"
    save_book(clean._replace(customers=clean.customers.withColumn("gender", F.when(~gone, F.col("gender")))), path)
    assert jobs.store_validated_book(spark, path).customers.count() == 400
    kept = jobs.store_validated_book(spark, path, block_on=("Medium",))
    assert kept.customers.count() == 399
    assert sorted(kept.policies.collect()) == sorted(clean.policies.where(~gone).collect())
    kept.policies.explain()
    assert "Join" not in capsys.readouterr().out


def test_preset_plants_known_counts(spark, clean):
    planted = Book(*G.defect_preset(*clean, seed=3))
    got = _counts(planted)
    assert got["DQ01"] == 16 and got["DQ02"] == 20 and got["DQ04"] == 11 and got["DQ05"] == 15
    assert got["DQ03"] in (18, 19) and got["DQ06"] == 1 and got["DQ07"] == 12 and got["DQ08"] == 18
    assert 0 <= got["DQ09"] <= 8 and got["DQ10"] == 30


def test_injections_move_only_their_rule(spark, clean):
    base = _counts(clean)
    dup = Book(clean.customers, G.inject_duplicates(clean.policies, "policy_id", 3), clean.premiums, clean.claims)
    assert _counts(dup)["DQ06"] == base["DQ06"] + 3
    orph = Book(clean.customers, G.inject_orphans(clean.policies, clean.customers, 5), clean.premiums, clean.claims)
    got = _counts(orph)
    assert got["DQ07"] == base["DQ07"] + 5 and got["DQ06"] == base["DQ06"]


def test_inject_values_hits_first_rows_by_key(spark, clean):
    out = G.inject_values(clean.policies, "policy_id", "sum_assured", None, 4)
    hit = sorted(r.policy_id for r in out.where(F.col("sum_assured").isNull()).collect())
    first = sorted(r.policy_id for r in clean.policies.orderBy("policy_id").limit(4).collect())
    assert hit == first and out.count() == clean.policies.count()


def test_policies_without_a_status_have_premiums(spark, clean):
    policies = clean.policies.limit(5).withColumn("status", F.lit(None).cast("string"))
    per_policy = G.gen_premiums(policies, seed=3).groupBy("policy_id").count().collect()
    assert len(per_policy) == 5 and all(12 <= r["count"] <= 48 for r in per_policy)


def test_defects_of_one_table_share_their_marks(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("b", 2, "y"), (None, 3, "x"), ("c", None, "x")]
    df = spark.createDataFrame(rows, "k string, v int, w string").coalesce(1)
    out = G.overwrite_values(df, "k", [
        G.Overwrite("v", 9, 2),                                         # the NULL key and one of the copies
        G.Overwrite("w", F.concat("w", F.lit("!")), 10, where=lambda: F.col("v") >= 2),
        G.Overwrite("v", 7, 0)])
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, [
        (None, 9, "x!"), ("a", 9, "x"), ("a", 1, "x"), ("b", 2, "y!"), ("c", None, "x")]))
    assert out.schema == df.schema
