"""Sampled failure-rate estimates against the exact rule counts over the stored tables."""

from __future__ import annotations

import os

import pytest

from assay.operators import profiling as P
from assay.operators import suite as S
from assay.plans import insurance as I
from assay.sources.book import Book, load_book
from tests.conftest import data_dir
from tests.fixtures import AS_OF


def _book(folder: str, spark) -> Book:
    return load_book(spark, os.path.join(data_dir(), folder))


def _exact(book: Book, rules) -> dict[str, tuple[int, int]]:
    return {r.rule_id: (r.records_checked, r.records_failed) for r in S.evaluate(book.tables(), rules).collect()}


def test_whole_sample_gives_exact_counts(spark):
    book = _book("sf0.01", spark)
    rules = I.book_rules(AS_OF)
    est = {r.rule_id: (r.sampled_rows, r.sampled_failures)
           for r in P.estimate_failure_rates(book.tables(), rules, fraction=1.0).collect()}
    assert est == _exact(book, rules)


def test_sample_does_not_depend_on_partitioning(spark):
    book = _book("odd", spark)
    reshuffled = Book(*[df.repartition(7) for df in book])
    rules = I.book_rules(AS_OF)
    a = P.estimate_failure_rates(book.tables(), rules).collect()
    b = P.estimate_failure_rates(reshuffled.tables(), rules).collect()
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intervals_cover_the_exact_rates(spark, folder):
    # Held-out accuracy: the whole table gives the truth; 95% intervals from a 10% sample should
    # cover nearly all of the ten rules' exact failure rates.
    book = _book(folder, spark)
    rules = I.book_rules(AS_OF)
    exact = _exact(book, rules)
    covered = 0
    for r in P.estimate_failure_rates(book.tables(), rules, fraction=0.1, seed=7).collect():
        checked, failed = exact[r.rule_id]
        truth = 100.0 * (failed or 0) / checked
        assert 0 < r.sampled_rows < checked
        covered += r.lower_pct - 1e-9 <= truth <= r.upper_pct + 1e-9
    assert covered >= 9
