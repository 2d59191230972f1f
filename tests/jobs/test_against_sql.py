"""Check that each job with an equivalent SQL query returns the same rows, column names and types as that query."""

import pytest

from tablestats.plans import get_all_jobs, get_equivalent_sql
from tests.helpers import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_equivalent_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, data_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_equivalent_sql(JOBS_WITH_SQL[name]),
    )
