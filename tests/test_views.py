"""Published metric views follow the stored tables and leave other views alone."""

from __future__ import annotations

from assay.operators.metrics import publish_views
from assay.plans import jobs
from assay.sources.book import save_book, sql_names
from tests.fixtures import CLAIM_ROWS, POLICY_ROWS, PREMIUM_ROWS, edge_book


def test_views_follow_appends_and_overwrites(spark, tmp_path):
    book, path = edge_book(spark), str(tmp_path)
    save_book(book, path)
    spark.range(3).createOrReplaceTempView("policies")
    publish_views(spark, sql_names(path))

    def policies() -> int:
        return sum(r.total_policies for r in spark.table("vw_lapse_rate").collect())

    assert policies() == len(POLICY_ROWS)
    book.policies.limit(2).write.mode("append").parquet(f"{path}/policies.parquet")
    assert policies() == len(POLICY_ROWS) + 2
    save_book(book._replace(policies=edge_book(spark, policies=POLICY_ROWS[:3]).policies), path)
    assert policies() == 3
    assert spark.table("policies").count() == 3 and spark.table("policies").columns == ["id"]
    spark.catalog.dropTempView("policies")


def test_release_is_blocked_by_critical_failures_only(spark, tmp_path):
    save_book(edge_book(spark), str(tmp_path / "dirty"))
    clean = edge_book(spark, policies=POLICY_ROWS[:1], premiums=PREMIUM_ROWS[:1], claims=CLAIM_ROWS[:1])
    save_book(clean, str(tmp_path / "clean"))
    spark.catalog.dropTempView("vw_api")
    assert not jobs.gated_release(spark, str(tmp_path / "dirty")).first().released
    assert not spark.catalog.tableExists("vw_api")
    assert jobs.gated_release(spark, str(tmp_path / "clean")).first().released
    assert spark.table("vw_api").count() == 1


def test_the_gate_takes_a_book_without_policies(spark, tmp_path):
    save_book(edge_book(spark, policies=[]), str(tmp_path))
    assert jobs.capture_gate(spark, str(tmp_path)).count() == 0
