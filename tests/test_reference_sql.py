"""Test that each job with reference SQL returns the same schema and rows as that query."""

import pytest

from tests.support import assert_same_table, run_sql
from tieout.queries import SQL_FOLDER, reference_sql
from tieout.queries.catalog import discover_jobs

JOBS = {
    n: job for n, job in discover_jobs().items() if (SQL_FOLDER / f"{n}.sql").exists()
}


@pytest.fixture(scope="module")
def results(request, case):
    tests = (
        t
        for t in request.session.items
        if t.originalname == test_job_matches_sql.__name__
    )
    return case.run(
        JOBS[name] for name in dict.fromkeys(t.callspec.params["name"] for t in tests)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(case, results, name):
    assert_same_table(results[name].result(), run_sql(case.folder, reference_sql(name)))


def test_every_sql_file_belongs_to_a_job():
    assert {path.stem for path in SQL_FOLDER.glob("*.sql")} == {*JOBS, "shared_terms"}
