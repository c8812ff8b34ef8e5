"""Every query with reference SQL returns exactly the reference rows, on regular and odd data."""

from __future__ import annotations

import os

import pytest

from assay.plans import jobs, reporting
from assay.plans.reference_sql import reference_queries
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ORDERED = {"quality_check_run", "dq_scorecard"}
QUERIES = sorted(reference_queries())


def _job(name: str):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name, None) or getattr(reporting, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    con = duck(path)
    assert_same(_job(name)(spark, path), con, reference_queries()[name], ordered=name in ORDERED)
