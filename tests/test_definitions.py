"""Check that each job matches its SQL definition on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundloom.catalog import JOBS
from fundloom.plans.definitions import list_definition_names
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in list_definition_names()]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case, keyed by job name and data fixture name.

    Small jobs spend most of their time waiting, so they run concurrently.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_job_matches_its_definition
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(run_job, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITIONS)
def test_job_matches_its_definition(results, request, name, folder):
    expected = run_reference_sql(request.getfixturevalue(folder), name)
    assert (expected.num_rows == 0) == (folder == "empty_dir")
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        "1, 'a', 0.5000001D",
        "1, 'b', 0.5D",
        "1L, 'a', 0.5D",
        "1, 'a', double(NULL)",
        "1, 'a', double('NaN')",
    ],
)
def test_assert_same_rows_detects_mismatches(spark, other):
    def create_single_row_df(values_sql):
        return spark.sql(f"VALUES ({values_sql})")

    with pytest.raises(AssertionError):
        assert_same_rows(
            create_single_row_df("1, 'a', 0.5D"), create_single_row_df(other)
        )
