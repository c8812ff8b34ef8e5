"""The edge book: a few hand-made rows covering NULLs, boundaries, duplicates and orphans.

All values are invented for the tests. Expected results were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from assay.schemas import CLAIMS, CUSTOMERS, POLICIES, PREMIUMS
from assay.sources.book import Book

AS_OF = dt.date(2026, 7, 1)
D = Decimal


def d(s: str | None) -> dt.date | None:
    return dt.date.fromisoformat(s) if s else None


CUSTOMER_ROWS = [
    ("C1", d("1980-05-05"), "M", None, "Gauteng"),
    ("C2", d("2008-12-31"), None, None, "Gautng"),
    ("C3", d("2009-01-01"), "F", None, None),
    ("C4", d("1936-01-01"), "F", None, "Limpopo"),
    ("C5", d("1935-12-31"), "M", None, "Free State"),
    ("C6", None, "M", None, "Western Cape"),
]

POLICY_ROWS = [
    ("P1", "C1", "Life Cover", "Broker", "In-Force", d("2020-01-15"), D("100000.00"), D("100.00"), "Monthly"),
    ("P1", "C1", "Life Cover", "Broker", "In-Force", d("2020-01-15"), D("100000.00"), D("100.00"), "Monthly"),
    ("P2", "C2", "Life Cover", "Direct", "In-Force", d("2026-07-01"), None, D("200.00"), "Annual"),
    ("P3", "C3", "Funeral Cover", "Online", "Lapsed", d("2020-06-01"), D("20000.00"), D("50.00"), "Monthly"),
    ("P4", "C9", "Funeral Cover", "Online", "Cancelled", d("2026-07-02"), D("30000.00"), D("-30.00"), "Monthly"),
    ("P5", None, "Credit Life", "Broker", "Claimed", None, D("1000.00"), None, "Monthly"),
    ("P6", "C4", "Funeral Cover", "Online", "In-Force", d("2021-03-01"), D("40000.00"), D("0.00"), "Monthly"),
    ("P7", "C5", "Life Cover", "Direct", "In-Force", d("2021-09-09"), D("50000.00"), D("10.00"), None),
]

PREMIUM_ROWS = [
    ("Y1", "P1", None, D("100.00"), "Paid"),
    ("Y2", "P1", None, D("100.01"), "Paid"),
    ("Y3", "P1", None, D("100.02"), "Paid"),
    ("Y4", "P1", None, D("0.00"), "Missed"),
    ("Y5", "P2", None, D("450.00"), "Paid"),
    ("Y6", "P3", None, D("50.00"), "Paid"),
    ("Y7", "PX", None, D("999.97"), "Paid"),
]

CLAIM_ROWS = [
    ("L1", "P1", None, "Death", D("300.00"), "Approved"),
    ("L2", "P3", None, "Death", D("20000.00"), "Repudiated"),
    ("L3", "P5", None, "Disability", D("1000.01"), "Approved"),
    ("L4", "P2", None, "Death", D("900000.00"), "Pending"),
    ("L5", "PX", None, "Death", D("100.01"), "Approved"),
]


def edge_book(spark: SparkSession, customers=CUSTOMER_ROWS, policies=POLICY_ROWS, premiums=PREMIUM_ROWS,
              claims=CLAIM_ROWS, partitions: int = 3) -> Book:
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema).repartition(partitions)
    return Book(df(customers, CUSTOMERS), df(policies, POLICIES), df(premiums, PREMIUMS), df(claims, CLAIMS))
