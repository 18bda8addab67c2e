"""Check that every job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quoteloom.catalog import JOBS
from quoteloom.sql import statement_files
from tests.comparison import assert_matches_statement
from tests.sessions import STRESS_SETTINGS, create_session

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]
SETTINGS_BY_FOLDER = {"sample_dir": {}, "awkward_dir": STRESS_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="module")
def outcomes(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one job leaves most cores idle on data this small."""

    def compare_with_sql(name: str, data_dir: str, settings: dict[str, str]) -> None:
        assert_matches_statement(
            JOBS[name](create_session(spark, settings), data_dir), name, data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["folder"], case["name"]): pool.submit(
            compare_with_sql,
            case["name"],
            request.getfixturevalue(case["folder"]),
            SETTINGS_BY_FOLDER[case["folder"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", SETTINGS_BY_FOLDER)
def test_job_matches_reference_sql(outcomes, folder, name):
    outcomes[folder, name].result()
