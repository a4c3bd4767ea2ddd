"""Each job with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from aidledger import jobs
from aidledger.operators.sql import statements
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

NAMES = sorted(statements())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name, scale):
    root = f"{data_dir()}/{scale}"
    expected = duck(statements()[name], root)
    got = getattr(jobs, name)(spark, root).toPandas()
    assert_same_rows(got, expected)
