"""Check every job that has a SQL definition against the result of that query."""

import pytest

from spinweave.__main__ import find_jobs
from spinweave.definitions import load_sql_definitions
from tests.support import assert_same_rows, warm_cache, to_pandas

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in load_sql_definitions()]
BATCH_JOBS = [name for name in JOBS_WITH_SQL if not name.startswith("stream_")]


@pytest.fixture(scope="module", autouse=True)
def selected_jobs_run_ahead(request, result, odd_folder):
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected = {item.callspec.params["name"] for item in module_items}
    calls = [(JOBS[name],) for name in JOBS_WITH_SQL if name in selected]
    warm_cache(
        result,
        calls + [(JOBS[name], odd_folder) for name in BATCH_JOBS if name in selected],
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(name, result, expected):
    assert_same_rows(result(JOBS[name]), expected(name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_sql_definition_on_edge_cases(
    name, result, odd_folder, odd_expected
):
    assert_same_rows(result(JOBS[name], odd_folder), odd_expected(name))


@pytest.mark.parametrize(
    "name",
    [
        "pair_features",
        "upsert_submission",
    ],
)
@pytest.mark.usefixtures("tight_limits")
def test_skew_handling_matches_sql_definition(name, spark, odd_folder, odd_expected):
    assert_same_rows(to_pandas(JOBS[name](spark, odd_folder)), odd_expected(name))
