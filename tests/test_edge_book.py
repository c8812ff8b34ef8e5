"""Rules, scorecard, metrics and controls on the hand-made edge book."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal

from pyspark.sql import functions as F

from assay.operators import controls as K
from assay.operators import metrics as M
from assay.operators import suite as S
from assay.operators.results_log import release_gate
from assay.plans import insurance as I
from tests.fixtures import AS_OF, CLAIM_ROWS, CUSTOMER_ROWS, POLICY_ROWS, PREMIUM_ROWS, edge_book

D = Decimal

EXPECTED_SCORECARD = [
    ("DQ03", 8, 3, D("62.50")), ("DQ07", 8, 2, D("75.00")), ("DQ06", 8, 1, D("87.50")),
    ("DQ09", 5, 1, D("80.00")), ("DQ05", 6, 3, D("50.00")), ("DQ01", 8, 1, D("87.50")),
    ("DQ04", 8, 1, D("87.50")), ("DQ10", 7, 2, D("71.43")), ("DQ02", 6, 1, D("83.33")),
    ("DQ08", 6, 1, D("83.33")),
]


def test_scorecard_counts_and_order(spark):
    book = edge_book(spark)
    results = S.run_suite(book.tables(), I.book_rules(AS_OF), run_id=1)
    card = S.scorecard(results).collect()
    got = [(r.rule_id, r.records_checked, r.records_failed, r.pass_rate_pct) for r in card]
    assert got == EXPECTED_SCORECARD
    assert {r.result for r in card} == {"FAIL"}


def test_failing_rows_per_rule(spark):
    book = edge_book(spark)
    ex = S.exceptions(book.tables(), I.book_rules(AS_OF), {"customers": "customer_id", "policies": "policy_id",
                                                           "premiums": "payment_id", "claims": "claim_id"})
    got = {}
    for r in ex.collect():
        got.setdefault(r.rule_id, []).append(r.record_key)
    assert sorted(got["DQ03"]) == ["P4", "P5", "P6"]
    assert sorted(got["DQ07"]) == ["P4", "P5"]
    assert got["DQ06"] == ["P1"]
    assert got["DQ09"] == ["L3"]
    assert sorted(got["DQ05"]) == ["C3", "C5", "C6"]
    assert got["DQ04"] == ["P4"]
    assert sorted(got["DQ10"]) == ["Y3", "Y5"]
    assert got["DQ02"] == ["C2"] and got["DQ08"] == ["C2"] and got["DQ01"] == ["P2"]


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_metrics(spark):
    b = edge_book(spark)
    assert rows(M.annualised_premium(b.policies), "product", "channel", "policy_count",
                "annualised_premium_income") == [
        ("Life Cover", "Broker", 2, D("2400.00")), ("Life Cover", "Direct", 2, D("320.00"))]
    assert rows(M.loss_ratio(b.policies, b.premiums, b.claims), "product", "earned_premium", "claims_paid",
                "loss_ratio_pct") == [
        ("Funeral Cover", D("50.00"), D("0.00"), D("0.00")), ("Life Cover", D("1050.06"), D("600.00"), D("57.14"))]
    assert rows(M.lapse_rate(b.policies), "product", "total_policies", "lapsed_policies", "lapse_rate_pct") == [
        ("Credit Life", 1, 0, D("0.00")), ("Funeral Cover", 3, 1, D("33.33")), ("Life Cover", 4, 0, D("0.00"))]
    assert rows(M.persistency(b.policies), "cohort_year", "policies_written", "still_in_force",
                "persistency_pct") == [
        (2020, 3, 2, D("66.67")), (2021, 2, 2, D("100.00")), (2026, 2, 1, D("50.00"))]
    assert rows(M.claims_summary(b.claims), "claim_type", "decision", "claim_count", "avg_claim_amount",
                "total_claim_amount") == [
        ("Death", "Approved", 2, D("200.005"), D("400.01")), ("Death", "Pending", 1, D("900000"), D("900000.00")),
        ("Death", "Repudiated", 1, D("20000"), D("20000.00")), ("Disability", "Approved", 1, D("1000.01"),
                                                                D("1000.01"))]
    [e] = M.exec_summary(b.policies, b.premiums, b.claims).collect()
    assert tuple(e) == (5, D("290000.00"), D("2720.00"), D("12.50"), D("77.78"))


def test_capture_gate_on_policies(spark):
    b = edge_book(spark)
    rules = I.book_rules(AS_OF, I.POLICY_RULES)
    gated = K.capture_gate(b.tables(), "policies", rules).collect()
    accepted = sorted(r.policy_id for r in gated if r.outcome == "accepted")
    returned = sorted(r.policy_id for r in gated if r.outcome == "returned")
    assert accepted == ["P1", "P2", "P3", "P7"]
    assert returned == ["P1", "P4", "P5", "P6"]
    tags = {(r.policy_id, r.outcome): r.failed_rules for r in gated}
    assert tags[("P1", "returned")] == ["DQ06"]
    assert tags[("P5", "returned")] == ["DQ03", "DQ07"]
    assert tags[("P2", "accepted")] == ["DQ01"]


def test_claim_guard_and_reconciliation(spark):
    b = edge_book(spark)
    guard = {r.claim_id: r.approvable for r in K.claim_guard(b.claims, b.policies).collect()}
    assert [k for k, v in guard.items() if not v] == ["L3"]
    rec = {r.payment_id: r.outcome for r in K.reconcile_premiums(b.premiums, b.policies).collect()}
    assert rec == {"Y1": "matched", "Y2": "matched", "Y6": "matched", "Y3": "mismatch", "Y5": "mismatch",
                   "Y7": "unverifiable"}


def test_validated_loss_ratio(spark):
    b = edge_book(spark)
    v = K.validated_book(b, I.book_rules(AS_OF, I.POLICY_RULES + I.CUSTOMER_RULES))
    assert rows(M.loss_ratio(v.policies, v.premiums, v.claims), "product", "earned_premium", "claims_paid",
                "loss_ratio_pct") == [
        ("Funeral Cover", D("50.00"), D("0.00"), D("0.00")), ("Life Cover", D("750.03"), D("300.00"), D("40.00"))]


def test_release_gate_blocks_on_critical(spark):
    b = edge_book(spark)
    results = S.run_suite(b.tables(), I.book_rules(AS_OF), run_id=1)
    gate = {r.severity: r for r in release_gate(results).collect()}
    assert gate["Critical"].failing_rules == 4 and gate["Critical"].action == "block"
    assert all(r.release_blocked for r in gate.values())


def test_empty_tables_report_null_failures(spark):
    b = edge_book(spark, customers=[], policies=[], premiums=[], claims=[])
    card = {r.rule_id: r for r in S.scorecard(S.run_suite(b.tables(), I.book_rules(AS_OF))).collect()}
    assert card["DQ06"].records_failed == 0 and card["DQ06"].result == "PASS"
    for rid in ("DQ01", "DQ02", "DQ03", "DQ04", "DQ05", "DQ07", "DQ08", "DQ09", "DQ10"):
        assert card[rid].records_checked == 0 and card[rid].records_failed is None
        assert card[rid].pass_rate_pct is None and card[rid].result == "FAIL"


def test_null_ids_form_one_group_and_duplicated_customer_inflates_checked(spark):
    p = POLICY_ROWS[2:] + [(None,) + POLICY_ROWS[2][1:], (None,) + POLICY_ROWS[3][1:]]
    c = CUSTOMER_ROWS + [CUSTOMER_ROWS[0]]
    b = edge_book(spark, customers=c, policies=p)
    counts = {r.rule_id: r for r in S.evaluate(b.tables(), I.book_rules(AS_OF, ("DQ06", "DQ07"))).collect()}
    assert counts["DQ06"].records_failed == 1
    b2 = edge_book(spark, customers=c)
    counts = {r.rule_id: r for r in S.evaluate(b2.tables(), I.book_rules(AS_OF, ("DQ07",))).collect()}
    assert counts["DQ07"].records_checked == 10 and counts["DQ07"].records_failed == 2


def test_conflicting_duplicate_policies_use_smallest_cover(spark):
    p = POLICY_ROWS + [("P3", "C3", "Funeral Cover", "Online", "Lapsed", None, D("19999.99"), D("50.00"), "Monthly")]
    b = edge_book(spark, policies=p)
    [r] = S.evaluate(b.tables(), I.book_rules(AS_OF, ("DQ09",))).collect()
    assert r.records_failed == 2


def test_null_product_and_no_approved_claims(spark):
    p = POLICY_ROWS + [("P8", "C1", None, "Broker", "In-Force", None, D("1000.00"), D("5.00"), "Monthly")]
    pr = PREMIUM_ROWS + [("Y8", "P8", None, D("5.00"), "Paid")]
    cl = [r[:5] + ("Repudiated",) for r in CLAIM_ROWS] + [("L9", "P8", None, "Death", D("10.00"), "Repudiated")]
    b = edge_book(spark, policies=p, premiums=pr, claims=cl)
    lr = {r.product: r for r in M.loss_ratio(b.policies, b.premiums, b.claims).collect()}
    assert lr[None].earned_premium == D("5.00") and lr[None].claims_paid == D("0.00")
    [e] = M.exec_summary(b.policies, b.premiums, b.claims).collect()
    assert e.overall_loss_ratio_pct is None


def test_ratio_above_ten_thousand_percent(spark):
    pr = [("Y1", "P1", None, D("0.01"), "Paid")]
    cl = [("L1", "P1", None, "Death", D("5000.00"), "Approved")]
    b = edge_book(spark, premiums=pr, claims=cl)
    [r] = M.loss_ratio(b.policies, b.premiums, b.claims).collect()
    # Two copies of P1 double both sides: 10000.00 / 0.02.
    assert r.loss_ratio_pct == D("50000000.00")


def test_results_do_not_depend_on_partitioning(spark):
    a = S.evaluate(edge_book(spark, partitions=1).tables(), I.book_rules(AS_OF)).collect()
    b = S.evaluate(edge_book(spark, partitions=7).tables(), I.book_rules(AS_OF)).collect()
    assert a == b


def test_plans_have_no_python_udf(spark):
    b = edge_book(spark)
    plans = [S.run_suite(b.tables(), I.book_rules(AS_OF)),
             K.capture_gate(b.tables(), "policies", I.book_rules(AS_OF, I.POLICY_RULES)),
             M.loss_ratio(b.policies, b.premiums, b.claims)]
    for df in plans:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        text = out.getvalue()
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_accepted_plus_returned_equals_input(spark):
    b = edge_book(spark)
    gated = K.capture_gate(b.tables(), "policies", I.book_rules(AS_OF, I.POLICY_RULES))
    accepted, returned = K.split(gated)
    assert accepted.count() + returned.count() == b.policies.count()
    assert gated.where(F.col("outcome").isNull()).count() == 0
