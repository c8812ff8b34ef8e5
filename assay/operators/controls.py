"""Preventive controls: the capture gate, the claim guard, premium reconciliation and the validated book.

The same rules that feed the scorecard become controls here: instead of counting failures, each
row is tagged with the rules it fails and routed. No row is ever dropped by a gate: accepted plus
returned rows always equal the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions.rounding import percent
from assay.operators.lookup import hot_keys, lookup_join
from assay.operators.rules import ParentCheck, ReferenceCheck, RowCheck, Rule, Tables, UniqueCheck
from assay.sources.book import Book

DEFAULT_BLOCK_ON = ("Critical",)


def _fail_col(rule: Rule) -> str:
    return f"__fail_{rule.rule_id}"


def _annotation_order(rule: Rule) -> int:
    # Uniqueness first: its tie-break row ids must be drawn straight from the scan.
    if isinstance(rule.check, UniqueCheck):
        return 0
    if isinstance(rule.check, RowCheck):
        return 1
    return 2


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Ascending ids of the rules whose failure column is true (empty array if none)."""
    ids = sorted(rules, key=lambda r: r.rule_id)
    return F.array_compact(F.array(*[F.when(F.col(_fail_col(r)), F.lit(r.rule_id)) for r in ids]))


def outcome(rules: Sequence[Rule], block_on: Iterable[str]) -> Column:
    blocking = [F.col(_fail_col(r)) for r in rules if r.severity in set(block_on)]
    returned = F.lit(False)
    for c in blocking:
        returned = returned | c
    return F.when(returned, F.lit("returned")).otherwise(F.lit("accepted"))


def tag(tables: Tables, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Rows of ``table`` with one Boolean failure column per rule (``__fail_<rule_id>``)."""
    own = [r for r in rules if r.check.table == table]
    df = tables[table]
    for r in sorted(own, key=_annotation_order):
        df = r.check.annotate(df, tables, _fail_col(r))
    return df


def capture_gate(tables: Tables, table: str, rules: Sequence[Rule],
                 block_on: Iterable[str] = DEFAULT_BLOCK_ON) -> DataFrame:
    """Every row of ``table`` with ``failed_rules`` and ``outcome`` ('accepted' or 'returned').

    A row is returned when it fails a rule whose severity is in ``block_on``; other failures only
    tag it. The output has exactly one row per input row.
    """
    own = [r for r in rules if r.check.table == table]
    block_on = tuple(block_on)
    tagged = tag(tables, table, own)
    return tagged.select(*tables[table].columns, failed_rules(own).alias("failed_rules"),
                         outcome(own, block_on).alias("outcome"))


def split(gated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, returned) rows of a gated table, without the tag columns."""
    cols = [c for c in gated.columns if c != "outcome"]
    return (gated.where(F.col("outcome") == "accepted").select(*cols),
            gated.where(F.col("outcome") == "returned").select(*cols))


def claim_guard(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Each claim with ``approvable``: false exactly when the amount exceeds the policy's cover.

    Cover is the smallest non-NULL sum assured among the policy rows of the claim's policy id.
    Equal amounts, NULL amounts, NULL covers and claims without a policy are approvable.
    """
    check = ParentCheck("claims", "claim_amount", "policies", "policy_id", "sum_assured", lambda v, p: v > p)
    flagged = check.annotate(claims, {"claims": claims, "policies": policies}, "__over")
    return flagged.select(*claims.columns, (~F.col("__over")).alias("approvable"))


def reconcile_premiums(premiums: DataFrame, policies: DataFrame, tolerance: Decimal | str = Decimal("0.01"),
                       paid_status: str = "Paid") -> DataFrame:
    """Each paid premium against its policy premium: matched, mismatch or unverifiable.

    ``expected_amount`` is the smallest non-NULL monthly premium among the policy rows of the id;
    ``difference`` is exact decimal ``amount - expected_amount``.
    """
    expected = (policies.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
                .agg(F.min("monthly_premium").alias("expected_amount")))
    paid = premiums.where(F.col("status") == paid_status).select("payment_id", "policy_id", "amount")
    joined = lookup_join(paid, expected, "policy_id", "left")
    diff = (F.col("amount") - F.col("expected_amount")).cast("decimal(15,2)")
    tol = F.lit(Decimal(str(tolerance)))
    return joined.select(
        "payment_id", "policy_id", "amount", "expected_amount", diff.alias("difference"),
        F.when(diff.isNull(), F.lit("unverifiable"))
         .when(F.abs(diff) <= tol, F.lit("matched"))
         .otherwise(F.lit("mismatch")).alias("outcome"))


def validated_parents(book: Book, rules: Sequence[Rule], block_on: Iterable[str] = DEFAULT_BLOCK_ON
                      ) -> tuple[DataFrame, DataFrame]:
    """Kept customers and kept policies of the validated book.

    Customers keep the rows no blocking customer rule returns; policies keep the rows the policy
    gate accepts whose customer is kept.
    """
    block_on = tuple(block_on)
    tables = book.tables()
    customer_rules = [r for r in rules if r.check.table == "customers"]
    policy_rules = [r for r in rules if r.check.table == "policies"]

    customers = book.customers
    customers_trimmed = any(r.severity in block_on for r in customer_rules)
    if customers_trimmed:
        customers = split(capture_gate(tables, "customers", customer_rules, block_on))[0].drop("failed_rules")

    policies = split(capture_gate(tables, "policies", policy_rules, block_on))[0].drop("failed_rules")
    reference_blocks = any(isinstance(r.check, ReferenceCheck) and r.check.parent == "customers"
                           and r.severity in block_on for r in policy_rules)
    if customers_trimmed or not reference_blocks:
        # Only needed when the gate itself does not already guarantee an existing, kept customer.
        kept_customers = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        policies = lookup_join(policies, kept_customers, "customer_id", "left_semi",
                               hot=hot_keys(book.policies, "customer_id"))
    return customers, policies


def validated_children(premiums: DataFrame, claims: DataFrame, policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Premiums and claims whose policy id is the id of a kept policy (orphans and NULL ids go).

    Filtered with skew-aware semi-joins, so a policy holding a tenth of all premiums is salted.
    """
    kept_ids = policies.where(F.col("policy_id").isNotNull()).select("policy_id").distinct()
    return (lookup_join(premiums, kept_ids, "policy_id", "left_semi"),
            lookup_join(claims, kept_ids, "policy_id", "left_semi"))


def validated_book(book: Book, rules: Sequence[Rule], block_on: Iterable[str] = DEFAULT_BLOCK_ON) -> Book:
    """The book management reports draw on: accepted rows only, children of removed parents removed.

    Lazy composition of ``validated_parents`` and ``validated_children``; a job that stores the
    result should write the parents first and derive the children from the stored policies.
    """
    customers, policies = validated_parents(book, rules, block_on)
    premiums, claims = validated_children(book.premiums, book.claims, policies)
    return Book(customers=customers, policies=policies, premiums=premiums, claims=claims)


def _policy_facts(policies: DataFrame, value: str, alias: str) -> DataFrame:
    """One row per policy id: the smallest non-NULL ``value`` and the smallest non-NULL product."""
    return (policies.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
            .agg(F.min(value).alias(alias), F.min("product").alias("product")))


def _times(amount: Column, n: Column) -> Column:
    return amount * n.cast("decimal(20,0)")


def reconciliation_summary(premiums: DataFrame, policies: DataFrame, tolerance: Decimal | str = Decimal("0.01"),
                           paid_status: str = "Paid") -> DataFrame:
    """Paid premiums per product, payment month and reconciliation outcome, with their amounts.

    Outcomes are those of ``reconcile_premiums`` row by row; ``product`` is the smallest non-NULL
    product among the policy rows of the id (NULL for orphans and NULL ids), ``payment_month`` the
    first day of the payment's month. ``total_expected`` and ``total_difference`` sum over rows
    where they are known, so they are NULL for a group of unverifiable payments.

    Each payment looks its policy up with the skew-aware join and is then summed by the few groups of
    the report, so the premiums are shuffled once at most.
    """
    paid = (premiums.where(F.col("status") == paid_status)
            .select("policy_id", F.trunc("payment_date", "month").alias("payment_month"), "amount"))
    joined = lookup_join(paid, _policy_facts(policies, "monthly_premium", "expected"), "policy_id", "left")
    diff = (F.col("amount") - F.col("expected")).cast("decimal(15,2)")
    tol = F.lit(Decimal(str(tolerance)))
    outcome_col = (F.when(diff.isNull(), F.lit("unverifiable"))
                   .when(F.abs(diff) <= tol, F.lit("matched")).otherwise(F.lit("mismatch")))
    return (joined.groupBy("product", "payment_month", outcome_col.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(24,2)").alias("total_amount"),
                 F.sum("expected").cast("decimal(24,2)").alias("total_expected"),
                 F.sum(diff).cast("decimal(25,2)").alias("total_difference")))


def claim_guard_summary(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Per product and decision: claims, the non-approvable ones, their amount and excess over cover.

    A claim is non-approvable exactly when ``claim_guard`` says so (amount strictly above the
    smallest non-NULL cover of its policy id). ``product`` is the smallest non-NULL product of the
    policy id, NULL for orphans. Amounts of the non-approvable claims are summed, 0.00 when there
    are none. Claims are collapsed to ``(policy_id, decision, claim_amount)`` before the lookup.
    """
    grouped = (claims.groupBy("policy_id", "decision", "claim_amount")
               .agg(F.count(F.lit(1)).alias("n")))
    joined = grouped.join(_policy_facts(policies, "sum_assured", "cover"), "policy_id", "left")
    over = F.coalesce(F.col("claim_amount") > F.col("cover"), F.lit(False))
    n = F.col("n")
    zero = F.lit(Decimal("0.00"))
    return (joined.groupBy("product", "decision")
            .agg(F.sum(n).cast("long").alias("claims"),
                 F.sum(F.when(over, n).otherwise(0)).cast("long").alias("non_approvable"),
                 F.coalesce(F.sum(F.when(over, _times(F.col("claim_amount"), n))), zero)
                 .cast("decimal(24,2)").alias("non_approvable_amount"),
                 F.coalesce(F.sum(F.when(over, _times(F.col("claim_amount") - F.col("cover"), n))), zero)
                 .cast("decimal(24,2)").alias("excess_over_cover")))


def premium_collection(premiums: DataFrame, policies: DataFrame, paid_status: str = "Paid",
                       missed_status: str = "Missed") -> DataFrame:
    """Premium rows per product and payment month: paid, missed and other, with the collection rate.

    ``product`` is the smallest non-NULL product among the policy rows of the premium's policy id
    (NULL for orphans and NULL ids) and ``payment_month`` the first day of the payment's month.
    ``paid_amount`` sums the amounts of paid rows (0.00 when there are none);
    ``collection_rate_pct`` is 100 x paid / payments, rounded half up to two places. Statuses are
    matched exactly, so a row spelt differently counts as ``other``. Each premium looks its policy up
    with the skew-aware join and is then counted by product and month, so the premiums are shuffled
    once at most.
    """
    products = (policies.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
                .agg(F.min("product").alias("product")))
    rows = premiums.select("policy_id", F.trunc("payment_date", "month").alias("payment_month"), "amount", "status")
    joined = lookup_join(rows, products, "policy_id", "left")
    paid, missed = F.col("status") == paid_status, F.col("status") == missed_status
    out = (joined.groupBy("product", "payment_month")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.count_if(paid).alias("paid"),
                F.count_if(missed).alias("missed"),
                F.count_if(~F.coalesce(paid | missed, F.lit(False))).alias("other"),
                F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(Decimal("0.00")))
                .cast("decimal(24,2)").alias("paid_amount")))
    return out.withColumn("collection_rate_pct", percent(F.col("paid"), F.col("payments")))
