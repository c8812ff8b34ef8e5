"""Seeded generation of a book of any size, and injection of known defects into any table.

Every random choice is ``draw(n, seed, tag, key...)``, a hash of the arguments, so the same call
gives the same rows on any cluster, under any partitioning, and after any task retry. Tables are
built from ``spark.range`` and ``explode(sequence(...))``: no shuffle, no driver-side data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.functions.draws import draw
from assay.plans.insurance import PROVINCES
from assay.session import scratch_path
from assay.sources.book import Book, read_saved_book, save_book

# Category values of the generated book, in the order draws index them.
PRODUCTS = ("Life Cover", "Funeral Cover", "Disability Cover", "Critical Illness", "Credit Life")
CHANNELS = ("Broker", "Direct", "Bancassurance", "Tied Agent", "Online")
CLAIM_TYPES = ("Death", "Disability", "Critical Illness", "Retrenchment")

# The date the generated book is anchored at, and the window of premium and claim dates.
ANCHOR = dt.date(2026, 7, 1)
POLICY_START = dt.date(2016, 1, 1)
POLICY_START_DAYS = 3805
ACTIVITY_START = dt.date(2024, 1, 1)
ACTIVITY_DAYS = 912

# Premium rows per policy: 12 + draw(37), so 12 to 48.
MIN_PAYMENTS, PAYMENT_SPREAD = 12, 37


def _pick(values: Sequence[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _number(id_col: Column) -> Column:
    """The numeric part of a generated id such as ``P0000000042``."""
    return F.regexp_extract(id_col, r"(\d+)$", 1).cast("long")


def gen_customers(spark: SparkSession, n: int = 4000, seed: int = 1) -> DataFrame:
    """``n`` customers aged 18 to 75 at the anchor date, M/F evenly, 25% smokers, nine provinces."""
    k = F.col("id")
    years = F.lit(18) + draw(58, seed, "age", k)
    born = F.date_sub(F.add_months(F.lit(ANCHOR), (-12 * years).cast("int")), draw(365, seed, "dob", k).cast("int"))
    return spark.range(1, n + 1).select(
        F.format_string("C%010d", k).alias("customer_id"),
        born.alias("date_of_birth"),
        F.when(draw(2, seed, "gender", k) == 0, F.lit("M")).otherwise(F.lit("F")).alias("gender"),
        F.when(draw(100, seed, "smoker", k) < 75, F.lit("Non-Smoker")).otherwise(F.lit("Smoker"))
        .alias("smoker_status"),
        _pick(PROVINCES, draw(9, seed, "province", k)).alias("province"))


def gen_policies(spark: SparkSession, n: int = 5000, n_customers: int = 4000, seed: int = 1) -> DataFrame:
    """``n`` policies over ``n_customers`` customers; status In-Force/Lapsed/Cancelled/Claimed at 70/18/7/5%.

    Cover is 20,000 to 1,999,999; the monthly premium is 0.05% to 0.15% of cover; 25% pay annually.
    """
    k = F.col("id")
    p = draw(100, seed, "status", k)
    status = (F.when(p < 70, F.lit("In-Force")).when(p < 88, F.lit("Lapsed"))
              .when(p < 95, F.lit("Cancelled")).otherwise(F.lit("Claimed")))
    cover = (F.lit(20000) + draw(1980000, seed, "cover", k)).cast("decimal(14,2)")
    rate = (F.lit(5) + draw(11, seed, "rate", k)).cast("decimal(4,0)")
    premium = (cover * rate / F.lit(10000)).cast("decimal(14,2)")
    return spark.range(1, n + 1).select(
        F.format_string("P%010d", k).alias("policy_id"),
        F.format_string("C%010d", F.lit(1) + draw(n_customers, seed, "customer", k)).alias("customer_id"),
        _pick(PRODUCTS, draw(5, seed, "product", k)).alias("product"),
        _pick(CHANNELS, draw(5, seed, "channel", k)).alias("channel"),
        status.alias("status"),
        F.date_add(F.lit(POLICY_START), draw(POLICY_START_DAYS, seed, "start", k).cast("int")).alias("start_date"),
        cover.alias("sum_assured"),
        premium.alias("monthly_premium"),
        F.when(draw(4, seed, "frequency", k) == 0, F.lit("Annual")).otherwise(F.lit("Monthly"))
        .alias("payment_frequency"))


def _payment_number(id_col: Column) -> Column:
    """Digits that belong to one policy id only: the number in generated ids, else the codes of all bytes.

    The former begin with a zero, the latter with 2, and a missing id is 1.
    """
    code = F.hex(id_col)
    codes = F.transform(F.sequence(F.lit(1), F.greatest(F.octet_length(id_col), F.lit(1))),
                        lambda k: F.lpad(F.coalesce(F.conv(F.substr(code, 2 * k - 1, F.lit(2)), 16, 10), F.lit("")), 3, "0"))
    return (F.when(id_col.isNull(), "1").when(id_col.rlike(r"^P\d{10}\z"), F.concat(F.lit("0"), F.substr(id_col, F.lit(2))))
            .when(id_col == "", "2").otherwise(F.concat(F.lit("2"), F.array_join(codes, ""))))


def gen_premiums(policies: DataFrame, seed: int = 1) -> DataFrame:
    """12 to 48 premium rows per policy that is not Cancelled; about 8% Missed with amount 0.00.

    Policy ids are unique, and one may be null. The row count depends on the seed and the policy id only.
    Payment ids are ``PAY``, the policy id as a number and the payment's number in two digits: unique,
    derived from the key, not from row order.
    """
    pid = F.col("policy_id")
    count = F.lit(MIN_PAYMENTS) + draw(PAYMENT_SPREAD, seed, "payments", pid)
    rows = (policies.where(~F.col("status").eqNullSafe("Cancelled"))
            .select("policy_id", "monthly_premium", F.explode(F.sequence(F.lit(1), count.cast("int"))).alias("i")))
    i = F.col("i")
    missed = draw(100, seed, "missed", pid, i) < 8
    return rows.select(
        F.concat(F.lit("PAY"), _payment_number(pid), F.lpad(i.cast("string"), 2, "0")).alias("payment_id"),
        pid.alias("policy_id"),
        F.date_add(F.lit(ACTIVITY_START), draw(ACTIVITY_DAYS, seed, "paid_on", pid, i).cast("int")).alias("payment_date"),
        F.when(missed, F.lit(Decimal("0.00"))).otherwise(F.col("monthly_premium")).cast("decimal(14,2)").alias("amount"),
        F.when(missed, F.lit("Missed")).otherwise(F.lit("Paid")).alias("status"))


def gen_claims(policies: DataFrame, seed: int = 1) -> DataFrame:
    """One claim per Claimed policy at 20% to 60% of cover; Approved/Repudiated/Pending at 75/22.5/2.5%."""
    pid = F.col("policy_id")
    share = (F.lit(20) + draw(41, seed, "share", pid)).cast("decimal(3,0)")
    decision = (F.when(draw(100, seed, "approve", pid) < 75, F.lit("Approved"))
                .when(draw(100, seed, "repudiate", pid) < 90, F.lit("Repudiated"))
                .otherwise(F.lit("Pending")))
    return policies.where(F.col("status") == "Claimed").select(
        F.format_string("CLM%010d", _number(pid)).alias("claim_id"),
        pid.alias("policy_id"),
        F.date_add(F.lit(ACTIVITY_START), draw(ACTIVITY_DAYS, seed, "claimed_on", pid).cast("int")).alias("claim_date"),
        _pick(CLAIM_TYPES, draw(4, seed, "claim_type", pid)).alias("claim_type"),
        (F.col("sum_assured") * share / F.lit(100)).cast("decimal(14,2)").alias("claim_amount"),
        decision.alias("decision"))


# Defect injection --------------------------------------------------------------------------------

_RID = "__rid"


@dataclass(frozen=True)
class Overwrite:
    """``column`` becomes ``value`` in the first ``n`` rows, or in the first ``n`` that meet ``where``.

    ``value`` is a literal or a ``Column`` over the row (e.g. ``-abs(monthly_premium)``); it is cast
    to the column's type.
    """

    column: str
    value: object
    n: int
    where: Callable[[], Column] | None = None


def overwrite_values(df: DataFrame, key: str, defects: Sequence[Overwrite]) -> DataFrame:
    """Plant several defects in one table; row count and schema are unchanged.

    The first rows are those by ``key``, then by every column, NULLs first, in ``df`` as given: no
    defect sees the values that another one planted. Of two defects in one column the later wins.

    Each defect's rows are found by a top-n sort. Rows are told apart, identical copies included, by
    a row id drawn from the scan, which is reproducible for stored or generated tables. The marks of
    all defects are stored once and joined back once, however many there are.
    """
    rows = df.withColumn(_RID, F.monotonically_increasing_id())
    order = [F.col(c).asc_nulls_first() for c in [key, *[c for c in df.columns if c != key], _RID]]
    found = []
    for k, defect in enumerate(defects):
        candidates = rows if defect.where is None else rows.where(defect.where())
        found.append(candidates.orderBy(*order).limit(defect.n).select(_RID, F.lit(k).alias("__defect")))
    marks = reduce(DataFrame.unionByName, found).groupBy(_RID).agg(F.collect_set("__defect").alias("__defects"))
    path = scratch_path(df.sparkSession, "defects")
    marks.write.parquet(path)
    marked = rows.join(df.sparkSession.read.schema(marks.schema).parquet(path), _RID, "left")
    columns = {c: F.col(c) for c in df.columns}
    for k, defect in enumerate(defects):
        value = defect.value if isinstance(defect.value, Column) else F.lit(defect.value)
        columns[defect.column] = (F.when(F.array_contains("__defects", k), value.cast(df.schema[defect.column].dataType))
                                  .otherwise(columns[defect.column]))
    return marked.select(*[value.alias(c) for c, value in columns.items()])


def inject_values(df: DataFrame, key: str, column: str, value: object, n: int,
                  where: Callable[[], Column] | None = None) -> DataFrame:
    """Overwrite ``column`` with ``value`` in the first ``n`` rows, as ``overwrite_values`` does."""
    return overwrite_values(df, key, [Overwrite(column, value, n, where)])


def inject_duplicates(df: DataFrame, key: str, n: int = 1) -> DataFrame:
    """Append exact copies of the first ``n`` rows by key, then every column (NULLs first)."""
    order = [key] + [c for c in df.columns if c != key]
    return df.unionByName(df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n))


def inject_orphans(policies: DataFrame, customers: DataFrame, n: int = 12,
                   template: dict[str, object] | None = None) -> DataFrame:
    """Append ``n`` template policies with fresh ids and a customer id that matches no customer.

    Fresh ids extend the largest existing id (``max + '-' + i``), so they sort after, and differ
    from, every id present; the customer id extends the largest customer id the same way.
    """
    spark = policies.sparkSession
    template = template or ORPHAN_TEMPLATE
    top_policy = F.coalesce(policies.agg(F.max("policy_id")).scalar(), F.lit("P"))
    top_customer = F.coalesce(customers.agg(F.max("customer_id")).scalar(), F.lit("C"))
    cols = []
    for f in policies.schema.fields:
        if f.name == "policy_id":
            c = F.concat(top_policy, F.lit("-"), F.format_string("%06d", F.col("id")))
        elif f.name == "customer_id":
            c = F.concat(top_customer, F.lit("-0"))
        else:
            c = F.lit(template.get(f.name))
        cols.append(c.cast(f.dataType).alias(f.name))
    return policies.unionByName(spark.range(1, n + 1).select(*cols))


# The template policy planted as an orphan.
ORPHAN_TEMPLATE: dict[str, object] = {
    "product": "Life Cover", "channel": "Broker", "status": "In-Force",
    "start_date": dt.date(2023, 6, 1), "sum_assured": Decimal("500000.00"),
    "monthly_premium": Decimal("350.00"), "payment_frequency": "Monthly",
}

# Invalid provinces planted for the province rule.
BAD_PROVINCES = ("Unknown", "XX", "Gautng", "Cape Town")
FUTURE_START = dt.date(2027, 3, 1)
IMPOSSIBLE_BIRTH = dt.date(2030, 1, 1)


def defect_preset(customers: DataFrame, policies: DataFrame, premiums: DataFrame, claims: DataFrame,
                  seed: int = 1) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The ten planted defects, one kind per rule DQ01-DQ10."""
    province = _pick(BAD_PROVINCES, draw(len(BAD_PROVINCES), seed, "bad_province", F.col("customer_id")))
    customers = overwrite_values(customers, "customer_id", [
        Overwrite("gender", None, 20),                                                            # DQ02
        Overwrite("date_of_birth", IMPOSSIBLE_BIRTH, 15),                                         # DQ05
        Overwrite("province", province, 18)])                                                     # DQ08
    policies = overwrite_values(policies, "policy_id", [
        Overwrite("sum_assured", None, 15),                                                       # DQ01
        Overwrite("monthly_premium", -F.abs(F.col("monthly_premium")), 18,
                  where=lambda: F.col("status") == "Cancelled"),                                  # DQ03
        Overwrite("start_date", FUTURE_START, 10)])                                               # DQ04
    policies = inject_duplicates(policies, "policy_id", 1)                                        # DQ06
    policies = inject_orphans(policies, customers, 12)                                            # DQ07
    claims = inject_values(claims, "claim_id", "claim_amount", F.col("claim_amount") * 3, 8)      # DQ09
    premiums = inject_values(premiums, "payment_id", "amount", F.col("amount") + 250, 30,
                             where=lambda: F.col("status") == "Paid")                             # DQ10
    return customers, policies, premiums, claims


def generate_book(spark: SparkSession, path: str, n_customers: int = 4000, n_policies: int = 5000,
                  seed: int = 1) -> None:
    """Generate a seeded book, plant the ten defects, and save it under ``path``.

    The clean tables are written first (under ``path/clean``) so that the defects are planted on
    stored rows: the lineage is cut and every injection reads a deterministic scan.
    """
    customers = gen_customers(spark, n_customers, seed)
    policies = gen_policies(spark, n_policies, n_customers, seed)
    clean = f"{path.rstrip('/')}/clean"
    save_book(Book(customers, policies, gen_premiums(policies, seed), gen_claims(policies, seed)), clean)
    book = read_saved_book(spark, clean)
    save_book(Book(*defect_preset(*book, seed=seed)), path)
