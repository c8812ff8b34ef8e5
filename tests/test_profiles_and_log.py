"""Approximate profiles, the run suite and the results-log writer against brute-force answers."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assay.operators import profiling as P
from assay.operators import suite as S
from assay.plans import insurance as I
from assay.plans import jobs
from assay.schemas import BOOK_KEYS, RESULT_COLUMNS
from assay.session import scratch_path
from assay.sources.book import Book, load_book
from assay.sources.results_log import read_results, write_results
from tests.conftest import data_dir
from tests.fixtures import AS_OF

FOLDERS = ["sf0.01", "odd"]


def _path(folder: str) -> str:
    return os.path.join(data_dir(), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_keys_within_five_percent(spark, folder):
    book = load_book(spark, _path(folder))
    got = {r.table_name: r for r in P.approx_distinct_keys(book.tables(), BOOK_KEYS).collect()}
    for name, df in book.tables().items():
        key = BOOK_KEYS[name]
        exact = df.agg(F.count_distinct(key)).first()[0]
        assert got[name].rows == df.count() and got[name].key_column == key
        assert abs(got[name].approx_distinct_keys - exact) <= 0.05 * exact


def test_approx_distinct_keys_ignore_order_and_repeats(spark):
    book = load_book(spark, _path("odd"))
    doubled = Book(*[df.unionByName(df).repartition(5) for df in book])
    a = {r.table_name: r.approx_distinct_keys for r in P.approx_distinct_keys(book.tables(), BOOK_KEYS).collect()}
    b = {r.table_name: r.approx_distinct_keys for r in P.approx_distinct_keys(doubled.tables(), BOOK_KEYS).collect()}
    assert a == b


@pytest.mark.parametrize("folder", FOLDERS)
def test_claim_percentiles_are_near_the_exact_ranks(spark, folder):
    claims = load_book(spark, _path(folder)).claims
    groups: dict[tuple, list] = {}
    for r in claims.where(F.col("claim_amount").isNotNull()).collect():
        groups.setdefault((r.claim_type, r.decision), []).append(r.claim_amount)
    got = {(r.claim_type, r.decision): r for r in P.claim_amount_percentiles(claims).collect()}
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        assert got[key].claims == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(rank - exact_rank) for rank in ranks) <= slack, (key, q, value)


def test_run_suite_rows_share_one_time_and_match_single_rules(spark):
    path = _path("sf0.01")
    book = load_book(spark, path)
    rows = S.run_suite(book.tables(), I.book_rules(AS_OF), run_id=3).collect()
    assert [r.rule_id for r in rows] == [f"DQ{i:02d}" for i in range(1, 11)]
    assert len({r.checked_at for r in rows}) == 1 and {r.run_id for r in rows} == {3}
    for r in rows:
        alone = S.evaluate(book.tables(), [I.RULES[r.rule_id](AS_OF)]).first()
        assert (r.records_checked, r.records_failed) == (alone.records_checked, alone.records_failed)


def _multiset(rows):
    return Counter(tuple(r[c] for c in RESULT_COLUMNS) for r in rows)


def test_write_results_replaces_only_its_runs(spark):
    path = _path("odd")
    log = jobs.write_results(spark, path)
    stored = jobs._log(spark, path)
    kept = stored.where(~F.col("run_id").isin(401, 150)).collect()
    got = log.collect()
    assert _multiset(r for r in got if r.run_id not in (401, 150)) == _multiset(kept)
    book = load_book(spark, path)
    expected = {(r.rule_id, r.records_checked, r.records_failed)
                for r in S.evaluate(book.tables(), I.book_rules(jobs.valuation_date(spark))).collect()}
    for run in (401, 150):
        new = [r for r in got if r.run_id == run]
        assert {(r.rule_id, r.records_checked, r.records_failed) for r in new} == expected and len(new) == 10
        assert len({r.checked_at for r in new}) == 1


def test_rerun_does_not_stack(spark):
    book = load_book(spark, _path("sf0.01"))
    target = scratch_path(spark, "rerun")
    run = S.run_suite(book.tables(), I.book_rules(AS_OF), run_id=9)

    def written() -> tuple:
        write_results(run, target)
        log = read_results(spark, target)
        return Counter(map(tuple, log.drop("checked_at").collect())), {r.checked_at for r in log.select("checked_at").collect()}

    once, first = written()
    again, second = written()
    assert again == once and sum(once.values()) == 10
    assert len(first) == len(second) == 1 and max(second) > max(first)
