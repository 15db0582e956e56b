"""Tests that every job with a SQL definition matches the result of that SQL on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_reference_sql, records
from tillbook.catalog import JOBS
from tillbook.errors import SettingsError
from tillbook.sql_definitions import list_definition_names

FREE_TEXT_COLUMNS = {"description", "message", "reason"}

# These jobs filter by region name, so they fail on a dataset with no stores.
REGIONAL_JOBS = ["selected_report_run", "run_event_log", "selected_sales"]

CASES = [
    (dataset, name)
    for dataset in ("sample_dir", "awkward_dir", "empty_dir")
    for name in JOBS
    if name in list_definition_names()
    and not (dataset == "empty_dir" and name in REGIONAL_JOBS)
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. The jobs are small, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name, data_dir):
        return records(JOBS[name](spark, data_dir))

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    actual = results.pop((name, tables)).result()

    assert_same_rows(actual, expected)
    if expected:
        assert set(actual[0]) - set(expected[0]) <= FREE_TEXT_COLUMNS


@pytest.mark.parametrize("name", REGIONAL_JOBS)
def test_regional_job_raises_on_unknown_region(spark, empty_dir, name):
    with pytest.raises(SettingsError, match="Unknown region 'Amber Coast'"):
        JOBS[name](spark, empty_dir)
