"""The insurance preset: the book's ten data-quality rules and the rule catalogue reader."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.dates import as_of_date
from assay.operators import rules as R
from assay.operators.rules import Rule

# The nine valid South African province names, spelt exactly as the checks require.
PROVINCES = (
    "Gauteng", "Western Cape", "KwaZulu-Natal", "Eastern Cape", "Free State",
    "Limpopo", "Mpumalanga", "North West", "Northern Cape",
)

# Ages accepted by the age rule, in calendar years.
AGE_LO, AGE_HI = 18, 90

# Paid premiums may differ from the policy premium by at most one cent.
#: The values that the data dictionary allows in each category column.
DATA_DICTIONARY = {
    "customers": {"gender": ("M", "F"), "smoker_status": ("Non-Smoker", "Smoker"), "province": PROVINCES},
    "policies": {
        "product": ("Life Cover", "Funeral Cover", "Disability Cover", "Critical Illness", "Credit Life"),
        "channel": ("Broker", "Direct", "Bancassurance", "Tied Agent", "Online"),
        "status": ("In-Force", "Lapsed", "Cancelled", "Claimed"),
        "payment_frequency": ("Monthly", "Annual"),
    },
    "premiums": {"status": ("Paid", "Missed")},
    "claims": {"claim_type": ("Death", "Disability", "Critical Illness", "Retrenchment"), "decision": ("Approved", "Repudiated", "Pending")},
}

PREMIUM_TOLERANCE = Decimal("0.01")

SEVERITY_ACTION = {"Critical": "block", "High": "fix_in_cycle"}


def dq01(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ01", "Sum assured is populated", "Completeness", "High", "policies",
                R.not_null("policies", "sum_assured"))


def dq02(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ02", "Customer gender is populated", "Completeness", "Medium", "customers",
                R.not_null("customers", "gender"))


def dq03(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ03", "Monthly premium is positive", "Validity", "Critical", "policies",
                R.positive("policies", "monthly_premium"))


def dq04(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ04", "Policy start date is not in the future", "Validity", "High", "policies",
                R.not_future("policies", "start_date", as_of_date(as_of)))


def dq05(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ05", "Customer age is within 18-90", "Validity", "High", "customers",
                R.age_between("customers", "date_of_birth", AGE_LO, AGE_HI, as_of_date(as_of)))


def dq06(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ06", "Policy ID is unique", "Uniqueness", "Critical", "policies",
                R.unique("policies", "policy_id"))


def dq07(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ07", "Policy customer exists (referential integrity)", "Consistency", "Critical",
                "policies", R.references("policies", "customer_id", "customers", "customer_id"))


def dq08(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ08", "Province is a valid SA province", "Consistency", "Medium", "customers",
                R.in_set("customers", "province", PROVINCES))


def dq09(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ09", "Claim amount does not exceed sum assured", "Accuracy", "Critical", "claims",
                R.not_above_parent("claims", "claim_amount", "policies", "policy_id", "sum_assured"))


def dq10(as_of: dt.date | None = None) -> Rule:
    return Rule("DQ10", "Paid premium matches policy premium", "Accuracy", "Medium", "premiums",
                R.matches_parent("premiums", "amount", "policies", "policy_id", "monthly_premium",
                                 PREMIUM_TOLERANCE, when=lambda: F.col("status") == "Paid"))


def dq11(as_of: dt.date | None = None) -> Rule:
    """A user-added rule through the extension point: every premium row has a payment date."""
    return Rule("DQ11", "Payment date is populated", "Completeness", "Medium", "premiums",
                R.not_null("premiums", "payment_date"))


RULES = {f.__name__.upper(): f for f in (dq01, dq02, dq03, dq04, dq05, dq06, dq07, dq08, dq09, dq10, dq11)}


def book_rules(as_of: dt.date | None = None, ids: tuple[str, ...] = tuple(f"DQ{i:02d}" for i in range(1, 11))
               ) -> list[Rule]:
    """The book's rules DQ01-DQ10 (or the given ids), checked as of ``as_of``."""
    return [RULES[i](as_of) for i in ids]


POLICY_RULES = ("DQ01", "DQ03", "DQ04", "DQ06", "DQ07")
CUSTOMER_RULES = ("DQ02", "DQ05", "DQ08")


# The rule catalogue ------------------------------------------------------------------------------

def _table(name: str) -> str:
    return name.split(".", 1)[1] if "." in name else name


def _condition(text: str):
    column, value = text.split("=", 1)
    return lambda: F.col(column.strip()) == value


def check_from_catalog(kind: str, table: str, column: str, params: list[str], as_of: dt.date) -> R.Check:
    """Build the check a catalogue row declares with ``check_kind`` and ``parameters``."""
    if kind == "not_null":
        return R.not_null(table, column)
    if kind == "positive":
        return R.positive(table, column)
    if kind == "not_future":
        return R.not_future(table, column, as_of)
    if kind == "age_between":
        return R.age_between(table, column, int(params[0]), int(params[1]), as_of)
    if kind == "unique":
        return R.unique(table, column)
    if kind == "references":
        return R.references(table, column, _table(params[0]), params[1])
    if kind == "in_set":
        return R.in_set(table, column, params)
    if kind == "not_above_parent":
        return R.not_above_parent(table, column, _table(params[0]), params[1], params[2])
    if kind == "matches_parent":
        tolerance = Decimal(params[3]) if len(params) > 3 else PREMIUM_TOLERANCE
        when = _condition(params[4]) if len(params) > 4 else None
        return R.matches_parent(table, column, _table(params[0]), params[1], params[2], tolerance, when)
    raise ValueError(f"unknown check kind {kind!r}")


def rules_from_catalog(catalog: DataFrame, as_of: dt.date | None = None) -> list[Rule]:
    """The active rules of a rule catalogue, in rule-id order.

    The catalogue is configuration: its active rows are read on the driver to build the plan. The book
    itself never leaves the executors.
    """
    day = as_of_date(as_of)
    active = catalog.where(F.col("active")).orderBy("rule_id").collect()
    out = []
    for row in active:
        table = _table(row["table_name"])
        check = check_from_catalog(row["check_kind"], table, row["column_name"], list(row["parameters"] or []), day)
        out.append(Rule(row["rule_id"], row["rule_name"], row["dimension"], row["severity"], table, check))
    return out
