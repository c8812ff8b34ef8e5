"""What management and the claims desk take from the book: distorted figures, payouts, experience, stray values."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.functions.rounding import percent, round_ratio
from assay.operators import controls as K
from assay.operators.lookup import lookup_join
from assay.operators.rules import Rule
from assay.sources.book import Book

ZERO = Decimal("0.00")


def _sums(rows: DataFrame, flags: Sequence[str], figures: dict[str, Column]) -> DataFrame:
    return rows.groupBy(*flags).agg(F.count(F.lit(1)).alias("rows"), *[figure.alias(name) for name, figure in figures.items()])


def _left_out(sums: DataFrame, cases: dict[str, Column], figures: Sequence[str], count: str) -> DataFrame:
    """Per case, the rows it leaves out and the figures of those that stay, from few partial sums."""
    parts = []
    for case, out in cases.items():
        parts.append(sums.agg(F.lit(case).alias("left_out"), F.coalesce(F.sum(F.when(out, F.col("rows"))), F.lit(0)).alias(count),
                              *[F.sum(F.when(~out, F.col(name))).alias(name) for name in figures]))
    return reduce(DataFrame.unionByName, parts)


def figure_distortion(book: Book, policy_rules: Sequence[Rule], claim_rule: str) -> DataFrame:
    """The executive summary with all records, and without those that fail each Critical rule, or any of them.

    Policies go by the rules they fail, and with them the premiums and claims of ids of which no policy
    stays. Claims above their policy's cover go by ``claim_rule``. Every table is read once and summed by the set
    of rules its rows fail; the cases are then put together from these sums.
    """
    ids = [rule.rule_id for rule in policy_rules]
    gated = K.capture_gate(book.tables(), "policies", policy_rules)
    fails = {rule: F.array_contains("failed_rules", rule) for rule in ids} | {"all": F.size("failed_rules") > 0}
    policies = gated.select("*", *[failed.alias(f"out_{rule}") for rule, failed in fails.items()])
    in_force = F.col("status") == "In-Force"
    yearly = F.when(F.col("payment_frequency") == "Annual", F.col("monthly_premium")).otherwise(F.col("monthly_premium") * 12)
    policy_figures = {
        "inforce": F.count_if(in_force), "exposure": F.sum(F.when(in_force, F.col("sum_assured"))),
        "income": F.sum(F.when(in_force & (F.col("monthly_premium") > 0), yearly)),
        "lapsed": F.count_if(F.col("status") == "Lapsed"), "policies": F.count(F.lit(1))}
    flags = [f"out_{rule}" for rule in fails]
    # A policy id is out when every policy row that has it is.
    gone = (policies.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(*[F.min(flag).alias(flag) for flag in flags])
            .where(reduce(lambda a, b: a | b, map(F.col, flags))))

    def facts(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, gone, "policy_id").select(*rows.columns, *[F.coalesce(flag, F.lit(False)).alias(flag) for flag in flags])

    no, rules = F.lit(False), {rule: F.col(f"out_{rule}") for rule in ids}
    base = rules | {claim_rule: no, "all": F.col("out_all"), "none": no}
    over = ~F.col("approvable")
    of_claims = base | {claim_rule: over, "all": F.col("out_all") | over}
    premiums = facts(book.premiums.select("policy_id", "status", "amount"))
    claims = facts(K.claim_guard(book.claims, book.policies).select("policy_id", "decision", "claim_amount", "approvable"))
    parts = [
        _left_out(_sums(policies, flags, policy_figures), base, list(policy_figures), "policies_left_out"),
        _left_out(_sums(premiums, flags, {"paid": F.sum(F.when(F.col("status") == "Paid", F.col("amount")))}), base, ["paid"], "premiums_left_out"),
        _left_out(_sums(claims, [*flags, "approvable"], {"approved": F.sum(F.when(F.col("decision") == "Approved", F.col("claim_amount")))}),
                  of_claims, ["approved"], "claims_left_out")]
    cases = reduce(lambda a, b: a.join(b, "left_out"), parts)
    return cases.select(
        "left_out", "policies_left_out", "premiums_left_out", "claims_left_out", F.coalesce("inforce", F.lit(0)).alias("inforce_policies"),
        F.col("exposure").cast("decimal(24,2)").alias("total_exposure"), F.col("income").cast("decimal(27,2)").alias("annual_premium_income"),
        percent(F.col("lapsed"), F.col("policies")).alias("overall_lapse_rate_pct"),
        percent(F.col("approved"), F.col("paid"), "decimal(18,2)").alias("overall_loss_ratio_pct"))


def decide_payouts(book: Book, policy_rules: Sequence[Rule], tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Every distinct claim with its ``outcome``, the first that applies.

    ``returned`` for correction: no id or amount, an id that claims with other values share, or no policy that
    the capture gate accepts. ``rejected``: repudiated, or above the policy's cover. ``undecided``: not approved.
    ``held``: a paid premium of the policy doesn't match. ``paid``: all others. Exact copies are one claim.

    All that is asked of a policy is put together per policy id first, so claims look it up once.
    """
    claims = book.claims.distinct()
    repeated = (claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1"))
    known = F.col("policy_id").isNotNull()
    policies = (K.capture_gate(book.tables(), "policies", policy_rules).where(known).groupBy("policy_id")
                .agg(F.max(F.col("outcome") == "accepted").alias("accepted"), F.min("sum_assured").alias("cover")))
    # Equal premiums of a policy are judged once.
    premiums = book.premiums.where(known).select("policy_id", "amount", "status").distinct().withColumn("payment_id", F.lit(None).cast("string"))
    mismatched = (K.reconcile_premiums(premiums, book.policies, tolerance).where("outcome = 'mismatch'")
                  .select("policy_id").distinct().withColumn("mismatched", F.lit(True)))
    judged = lookup_join(lookup_join(claims, policies.join(mismatched, "policy_id", "left"), "policy_id"), repeated, "claim_id")
    incomplete = F.col("claim_id").isNull() | F.col("claim_amount").isNull() | F.col("versions").isNotNull()
    outcome = (F.when(incomplete | ~F.coalesce("accepted", F.lit(False)), "returned")
               .when((F.col("decision") == "Repudiated") | (F.col("claim_amount") > F.col("cover")), "rejected")
               .when(~F.col("decision").eqNullSafe("Approved"), "undecided")
               .when(F.col("mismatched"), "held").otherwise("paid"))
    return judged.select(*claims.columns, outcome.alias("outcome"))


def domain_violations(tables: dict[str, DataFrame], dictionary: dict[str, dict[str, Sequence[str]]]) -> DataFrame:
    """Every value outside the data dictionary, how many rows hold it, and the allowed value it was probably meant to be.

    A value was meant to be the allowed one that it equals but for case and spaces at its ends. Null is no
    value. Each table is read once, whatever the number of its columns.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = []
    for table, domains in dictionary.items():
        stray = [F.when(~F.col(name).isin(list(allowed)), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")))
                 for name, allowed in domains.items()]
        meant = F.create_map(*[F.lit(x) for name, allowed in domains.items() for value in allowed
                               for x in (f"{name}={value.translate(str.maketrans(upper, lower))}", value)])
        plain = F.translate(F.trim("value"), upper, lower)
        parts.append(tables[table].select(F.inline(F.array_compact(F.array(*stray))))
                     .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "rows",
                             F.try_element_at(meant, F.concat("column_name", F.lit("="), plain)).alias("intended_value")))
    return reduce(DataFrame.unionByName, parts)


def claims_experience(book: Book) -> DataFrame:
    """Claims frequency, mean claim and loss ratio by product and the insured's smoker status.

    A repeated customer counts with the first row in the order of all columns. Premiums and claims are summed
    per policy id before they meet the policies.
    """
    rest = [name for name in book.customers.columns if name != "customer_id"]
    smokers = (book.customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.min(F.struct(*rest))["smoker_status"].alias("smoker_status")))
    approved = (book.claims.where("decision = 'Approved'").groupBy("policy_id")
                .agg(F.count(F.lit(1)).alias("claims"), F.count("claim_amount").alias("amounts"), F.sum("claim_amount").alias("claimed")))
    earned = book.premiums.where("status = 'Paid'").groupBy("policy_id").agg(F.sum("amount").alias("earned"))
    policies = lookup_join(book.policies.select("policy_id", "customer_id", "product"), smokers, "customer_id")
    joined = policies.join(approved, "policy_id", "left").join(earned, "policy_id", "left")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    sums = joined.groupBy("product", "smoker_status").agg(
        F.count(F.lit(1)).alias("policies"), total("claims").alias("approved_claims"), total("amounts").alias("amounts"),
        F.coalesce(F.sum("claimed"), F.lit(ZERO)).cast("decimal(24,2)").alias("claims_paid"),
        F.coalesce(F.sum("earned"), F.lit(ZERO)).cast("decimal(24,2)").alias("earned_premium"))
    return sums.select(
        "product", "smoker_status", "policies", "approved_claims",
        percent(F.col("approved_claims"), F.col("policies"), "decimal(18,2)").alias("claim_frequency_pct"),
        round_ratio(F.col("claims_paid"), F.col("amounts"), 6, "decimal(18,6)").alias("avg_claim_amount"), "claims_paid", "earned_premium",
        percent(F.col("claims_paid"), F.col("earned_premium"), "decimal(18,2)").alias("loss_ratio_pct"))
