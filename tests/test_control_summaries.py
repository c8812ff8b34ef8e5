"""Summaries of the finance and claim-assessment controls on hand-made rows.

All rows are invented for the tests; expected values were worked out by hand.
"""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

from pyspark.sql import functions as F

from assay.operators import controls as K
from assay.plans import insurance as I
from assay.sources.book import load_book
from tests.conftest import folder
from tests.fixtures import AS_OF, CLAIM_ROWS, d, edge_book

D = Decimal

PREMIUMS = [
    ("Y1", "P1", d("2025-01-31"), D("100.00"), "Paid"),
    ("Y1", "P1", d("2025-01-31"), D("100.00"), "Paid"),    # a double posting counts twice
    ("Y2", "P1", d("2025-01-01"), D("100.01"), "Paid"),    # one cent off still matches
    ("Y3", "P1", d("2025-02-10"), D("100.02"), "Paid"),
    ("Y4", "P1", d("2025-02-10"), D("0.00"), "Missed"),
    ("Y5", "P2", None, D("450.00"), "Paid"),
    ("Y6", "P3", d("2025-01-15"), D("50.00"), "Paid"),
    ("Y7", "PX", d("2025-01-15"), D("999.97"), "Paid"),    # no such policy
    ("Y8", None, d("2025-01-15"), D("10.00"), "Paid"),
    ("Y9", "P3", d("2025-01-20"), None, "Paid"),
    ("Y10", "P1", d("2025-01-05"), D("100.00"), "PAID"),   # not exactly 'Paid': not reconciled
]

EXPECTED_RECONCILIATION = {
    ("Life Cover", d("2025-01-01"), "matched"): (3, D("300.01"), D("300.00"), D("0.01")),
    ("Life Cover", d("2025-02-01"), "mismatch"): (1, D("100.02"), D("100.00"), D("0.02")),
    ("Life Cover", None, "mismatch"): (1, D("450.00"), D("200.00"), D("250.00")),
    ("Funeral Cover", d("2025-01-01"), "matched"): (1, D("50.00"), D("50.00"), D("0.00")),
    ("Funeral Cover", d("2025-01-01"), "unverifiable"): (1, None, D("50.00"), None),
    (None, d("2025-01-01"), "unverifiable"): (2, D("1009.97"), None, None),
}


def _summary(df, keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_reconciliation_summary_by_product_and_month(spark):
    b = edge_book(spark, premiums=PREMIUMS)
    got = _summary(K.reconciliation_summary(b.premiums, b.policies), ["product", "payment_month", "outcome"])
    assert got == EXPECTED_RECONCILIATION


def test_reconciliation_summary_agrees_with_row_reconciliation(spark):
    b = edge_book(spark, premiums=PREMIUMS)
    rows = K.reconcile_premiums(b.premiums, b.policies)
    per_outcome = {r.outcome: r.n for r in rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    summary = K.reconciliation_summary(b.premiums, b.policies).groupBy("outcome").agg(F.sum("payments").alias("n"))
    assert {r.outcome: r.n for r in summary.collect()} == per_outcome


def test_claim_guard_summary(spark):
    repeated = [r for r in CLAIM_ROWS if r[0] == "L3"]
    b = edge_book(spark, claims=CLAIM_ROWS + repeated)
    got = _summary(K.claim_guard_summary(b.claims, b.policies), ["product", "decision"])
    assert got == {
        ("Life Cover", "Approved"): (1, 0, D("0.00"), D("0.00")),
        ("Funeral Cover", "Repudiated"): (1, 0, D("0.00"), D("0.00")),    # equal to cover is approvable
        ("Credit Life", "Approved"): (2, 2, D("2000.02"), D("0.02")),
        ("Life Cover", "Pending"): (1, 0, D("0.00"), D("0.00")),           # NULL cover is approvable
        (None, "Approved"): (1, 0, D("0.00"), D("0.00")),                  # orphan claim
    }


def test_claim_guard_summary_agrees_with_guard(spark):
    b = edge_book(spark)
    guarded = K.claim_guard(b.claims, b.policies).where(~F.col("approvable")).count()
    total = K.claim_guard_summary(b.claims, b.policies).agg(F.sum("non_approvable")).first()[0]
    assert total == guarded


def test_reconciliation_summary_plan_pushes_the_filter_and_prunes_columns(spark):
    b = load_book(spark, folder("sf0.01"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        K.reconciliation_summary(b.premiums, b.policies).explain("formatted")
    text = out.getvalue()
    assert "EqualTo(status,Paid)" in text
    assert "ReadSchema: struct<policy_id:string,payment_date:date,amount:decimal(14,2),status:string>" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def _as_multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_control_outputs_do_not_depend_on_partitioning(spark):
    one, many = edge_book(spark, premiums=PREMIUMS, partitions=1), edge_book(spark, premiums=PREMIUMS, partitions=7)
    rules = I.book_rules(AS_OF, I.POLICY_RULES)
    for build in (lambda b: K.reconciliation_summary(b.premiums, b.policies),
                  lambda b: K.claim_guard_summary(b.claims, b.policies),
                  lambda b: K.capture_gate(b.tables(), "policies", rules).select(
                      "policy_id", "status", F.col("failed_rules").cast("string"), "outcome")):
        assert _as_multiset(build(one)) == _as_multiset(build(many))


def test_premium_collection_by_product_and_month(spark):
    b = edge_book(spark, premiums=PREMIUMS)
    got = _summary(K.premium_collection(b.premiums, b.policies), ["product", "payment_month"])
    assert got == {
        ("Life Cover", d("2025-01-01")): (4, 3, 0, 1, D("300.01"), D("75.00")),     # 'PAID' counts as other
        ("Life Cover", d("2025-02-01")): (2, 1, 1, 0, D("100.02"), D("50.00")),
        ("Life Cover", None): (1, 1, 0, 0, D("450.00"), D("100.00")),
        ("Funeral Cover", d("2025-01-01")): (2, 2, 0, 0, D("50.00"), D("100.00")),  # NULL amount adds nothing
        (None, d("2025-01-01")): (2, 2, 0, 0, D("1009.97"), D("100.00")),
    }
