"""Compare each job that produces an exact result with its reference SQL."""

import pytest

from pointmill.catalog import JOBS, load_reference_sql
from tests.compare import assert_meets_specification

JOBS_WITH_SPECIFICATION = [
    name for name, job in JOBS.items() if load_reference_sql(job)
]


@pytest.mark.parametrize("book", ["sample_book", "awkward_book", "empty_book"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATION)
def test_job_matches_reference_sql(spark, request, name, book):
    data_dir = request.getfixturevalue(book)
    job = JOBS[name]
    assert_meets_specification(job(spark, data_dir), job, data_dir)
