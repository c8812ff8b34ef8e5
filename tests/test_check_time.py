"""The time of a check run is in UTC wherever the driver runs."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from assay.operators.rules import Rule, not_null
from assay.operators.suite import run_suite


def _stamps(spark, **options) -> set[int]:
    rules = [Rule("R1", "a is there", "Completeness", "High", "t", not_null("t", "a")),
             Rule("R2", "b is there", "Completeness", "High", "t", not_null("t", "b"))]
    tables = {"t": spark.createDataFrame([(1, None)], "a int, b int")}
    rows = run_suite(tables, rules, **options).select(F.unix_micros("checked_at").alias("at")).collect()
    assert len(rows) == 2
    return {r["at"] for r in rows}


def test_times_are_utc_on_a_driver_elsewhere(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Africa/Johannesburg")
    time.tzset()
    try:
        noon = dt.datetime(2026, 7, 1, 12)
        assert _stamps(spark, checked_at=noon) == {int(noon.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)}
        (now,) = _stamps(spark)
        assert abs(now / 1e6 - time.time()) < 120
    finally:
        monkeypatch.undo()
        time.tzset()
