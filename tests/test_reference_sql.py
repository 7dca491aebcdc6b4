"""Every job that has reference SQL returns exactly the rows of that SQL."""

import os

import pytest

from tidemark.jobs import JOBS
from tidemark.oracle import reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

WITH_SQL = [name for name in JOBS if reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, name, tables):
    root = os.path.join(data_root(), tables)
    assert_same(JOBS[name](spark, root), root, reference_sql(name))
