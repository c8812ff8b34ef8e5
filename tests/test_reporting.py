"""The reporting cycle, the dashboard's lasting views, nightly runs and generated premiums."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from assay.operators import metrics as M
from assay.operators.generate import gen_premiums
from assay.plans import jobs, reporting
from assay.plans.reference_sql import reference_queries
from assay.session import scratch_path
from assay.schemas import BOOK_SCHEMAS
from assay.sources.book import SchemaMismatch, lacking_files, load_book, load_table, save_book, save_table, sql_names, table_path
from assay.sources.results_log import claim_run_id, read_results
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import folder

#: The cycle's rules in SQL, over a book whose policies already hold the accepted captures.
KEPT = """
CREATE TABLE kept_policies AS SELECT * EXCLUDE copy FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST,
    status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST) AS copy
  FROM policies) WHERE copy = 1 AND monthly_premium > 0 AND customer_id IN (SELECT customer_id FROM customers);
CREATE TABLE kept_premiums AS SELECT * FROM premiums WHERE policy_id IN (SELECT policy_id FROM kept_policies);
CREATE TABLE kept_claims AS SELECT * FROM claims c WHERE policy_id IN (SELECT policy_id FROM kept_policies)
  AND NOT coalesce(claim_amount > (SELECT min(sum_assured) FROM kept_policies p WHERE p.policy_id = c.policy_id), false)
"""


def _figures(spark) -> list[tuple]:
    return spark_rows(spark.newSession().table("dw.vw_exec_summary"))


def test_a_cycle_releases_the_validated_book_at_once_or_not_at_all(spark, monkeypatch):
    path, store = folder("odd"), scratch_path(spark, "store")
    log = reporting.lasting_log(spark, path)
    first = reporting.reporting_cycle(spark, path, log=log, store=store).first()

    con = duck(path)
    merged = jobs.capture_merge_into_book(spark, path).toArrow()
    con.register("merged", merged)
    con.execute("CREATE OR REPLACE VIEW policies AS SELECT * FROM merged")
    con.execute(KEPT)
    counts = {t: con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0] for t in ("policies", "premiums", "claims", "kept_policies", "kept_premiums", "kept_claims")}
    assert first.rows_left_out == sum(counts[t] - counts[f"kept_{t}"] for t in ("policies", "premiums", "claims"))
    for table in ("policies", "premiums", "claims"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM kept_{table}")
    expected = duck_rows(con, reference_queries()["exec_summary"])[1]
    assert first.run_id == 401 and first.released and first.critical_failures == 0
    assert _figures(spark) == expected

    def stop(*args, **kwargs):
        raise RuntimeError("the cluster went away")

    with monkeypatch.context() as broken:  # every table of the second release is written, but it isn't shown
        broken.setattr(reporting, "write_results", stop)
        with pytest.raises(RuntimeError):
            reporting.reporting_cycle(spark, folder("sf0.001"), log=log, store=store)
    assert _figures(spark) == expected

    third = reporting.reporting_cycle(spark, folder("sf0.001"), log=log, store=store)
    assert third.first().run_id == 403 and _figures(spark) == spark_rows(third.select(*reporting.FIGURES)) != expected
    assert read_results(spark, log).where("run_id in (401, 403)").count() == 20


def test_dashboard_views_last_and_follow_their_tables(spark):
    book, path = load_book(spark, folder("sf0.001")), scratch_path(spark, "book")
    save_book(book, path)
    figures = spark_rows(reporting.dashboard_dataset(spark, path))
    assert len({row[:4] for row in figures}) == len(figures)
    assert len([row for row in figures if row[0] == "vw_exec_summary"]) == 5
    direct = M.lapse_rate(book.policies).collect()
    assert {(row[1], row[4]) for row in figures if row[0] == "vw_lapse_rate" and row[3] == "lapse_rate_pct"} == {
        (r.product, None if r.lapse_rate_pct is None else r.lapse_rate_pct.normalize()) for r in direct}
    save_table(book.policies.where("status = 'Lapsed'"), table_path(path, "policies"), BOOK_SCHEMAS["policies"])
    assert {r.lapse_rate_pct for r in spark.newSession().table("dw.vw_lapse_rate").collect()} == {100}
    assert M.publish_views(spark, sql_names(path), "dw") == [f"dw.{name}" for name in M.VIEW_GROUPS]


def test_nights_build_up_one_history(spark):
    path = folder("sf0.001")
    log = reporting.lasting_log(spark, path)
    before = spark_rows(read_results(spark, log))
    rows = reporting.nightly_check_series(spark, path, log).collect()
    assert {(r.run_id, str(r.as_of)) for r in rows} == {(401, "2026-06-30"), (402, "2026-07-01"), (403, "2027-03-01")} and len(rows) == 30
    starts = {str(r.as_of): r.records_failed for r in rows if r.rule_id == "DQ04"}
    policies = load_book(spark, path).policies
    assert starts == {night: policies.where(F.col("start_date") > night).count() for night in starts}
    later = {(r.run_id, r.rule_id): r for r in rows}
    assert all(later[run, rule].previous_pass_rate_pct == later[run - 1, rule].pass_rate_pct for run, rule in later if run > 401)
    kept = read_results(spark, log)
    assert sorted(map(str, spark_rows(kept.where("run_id <= 400")))) == sorted(map(str, before))
    assert kept.where("run_id > 400").groupBy("run_id").agg(F.countDistinct("checked_at").alias("n")).where("n != 1").isEmpty()
    assert abs(kept.agg(F.max("checked_at")).first()[0].replace(tzinfo=None) - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(hours=25)


def test_runs_that_start_together_get_numbers_of_their_own(spark):
    log = reporting.lasting_log(spark, folder("sf0.001"))
    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(lambda _: claim_run_id(spark, log), range(8))) == list(range(401, 409))


def test_premiums_of_any_policy_id_have_payments_of_their_own(spark):
    ids = ["P0000000001", "Q0000000001", "P1", "é", "", None, "no number"]
    policies = spark.createDataFrame([(i, "In-Force", "10.00") for i in ids] + [("gone", "Cancelled", "1.00")], "policy_id string, status string, premium string")
    premiums = gen_premiums(policies.withColumn("monthly_premium", F.col("premium").cast("decimal(14,2)")), seed=3)
    counts = {r.policy_id: r["count"] for r in premiums.groupBy("policy_id").count().collect()}
    assert set(counts) == set(ids) and all(12 <= n <= 48 for n in counts.values())
    assert premiums.where("payment_id IS NULL OR NOT payment_id RLIKE '^PAY[0-9]+$'").isEmpty()
    assert premiums.select("payment_id").distinct().count() == sum(counts.values())


def test_a_table_without_a_declared_column_does_not_load(spark):
    path = scratch_path(spark, "lacking")
    spark.range(3).selectExpr("cast(id as string) AS customer_id").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column gender"):
        load_table(spark, path, BOOK_SCHEMAS["customers"])


def test_a_column_missing_from_one_file_of_many_fails_the_load(spark):
    path, schema = scratch_path(spark, "one lacking"), BOOK_SCHEMAS["claims"]
    claims = load_book(spark, folder("sf0.001")).claims
    claims.repartition(3).write.parquet(path)
    assert load_table(spark, path, schema).count() == claims.count()
    # Rows that hold a stand-in themselves are no missing column.
    claims.limit(1).withColumn("claim_date", F.expr("DATE '9999-12-30'")).write.mode("append").parquet(path)
    assert load_table(spark, path, schema).count() == claims.count() + 1
    claims.limit(2).drop("claim_amount").coalesce(1).write.mode("append").parquet(path)
    assert [r.column for r in lacking_files(spark, path, schema, 1).collect()] == ["claim_amount"]
    with pytest.raises(SchemaMismatch, match="missing column claim_amount"):
        load_table(spark, path, schema)


def test_narrower_types_load_as_the_declared_ones_and_others_fail(spark):
    schema = "a long, m decimal(14,2)"
    path, other = scratch_path(spark, "narrow"), scratch_path(spark, "other")
    spark.sql("SELECT 7 AS a, 1.25BD AS m").write.parquet(path)
    declared = spark.createDataFrame([], schema).schema
    assert [tuple(r) for r in load_table(spark, path, declared).collect()] == [(7, Decimal("1.25"))]
    spark.sql("SELECT 'x' AS a, 1.25BD AS m").write.parquet(other)
    with pytest.raises(SchemaMismatch, match="column a is string, declared bigint"):
        load_table(spark, other, declared)
