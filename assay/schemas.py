"""Declared schemas of the book, the results log, the rule catalogue and the capture feed.

Every column is nullable: the book is loaded without constraints so that bad rows arrive and can be
checked. Money is ``decimal(14,2)``, never a floating type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("smoker_status", T.StringType()),
        T.StructField("province", T.StringType()),
    ]
)

POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("sum_assured", MONEY),
        T.StructField("monthly_premium", MONEY),
        T.StructField("payment_frequency", T.StringType()),
    ]
)

PREMIUMS = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("amount", MONEY),
        T.StructField("status", T.StringType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("claim_type", T.StringType()),
        T.StructField("claim_amount", MONEY),
        T.StructField("decision", T.StringType()),
    ]
)

BOOK_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "policies": POLICIES,
    "premiums": PREMIUMS,
    "claims": CLAIMS,
}

# The intended (unenforced) key of each book table.
BOOK_KEYS: dict[str, str] = {
    "customers": "customer_id",
    "policies": "policy_id",
    "premiums": "payment_id",
    "claims": "claim_id",
}

RESULTS = T.StructType(
    [
        T.StructField("run_id", T.IntegerType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("records_checked", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("checked_at", T.TimestampType()),
    ]
)

RULE_CATALOG = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("check_kind", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("parameters", T.ArrayType(T.StringType())),
        T.StructField("active", T.BooleanType()),
    ]
)

INSURED = T.StructType(
    [
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("smoker_status", T.StringType()),
        T.StructField("province", T.StringType()),
    ]
)

POLICY_CAPTURE = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("clerk_id", T.StringType()),
        *POLICIES.fields,
        T.StructField("insured", INSURED),
    ]
)

POLICY_COLUMNS = [f.name for f in POLICIES.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
PREMIUM_COLUMNS = [f.name for f in PREMIUMS.fields]
CLAIM_COLUMNS = [f.name for f in CLAIMS.fields]
RESULT_COLUMNS = [f.name for f in RESULTS.fields]

# Name under which a book folder stores its results log.
CHECK_LOG_NAME = "check_log"
