"""Tests that each job matches its reference SQL on the sample and edge-case catalogues."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelfold.jobs.listing import discover_jobs
from reelfold.jobs.sql import load_job_statements
from tests.support import assert_same_rows, collect_dicts, run_sql

JOBS = discover_jobs()
STATEMENTS = load_job_statements()
CASES = [
    (name, folder) for folder in ("awkward_dir", "sample_dir") for name in STATEMENTS
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases in a thread pool, since a single job leaves most cores idle on tables this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, source_dir: str) -> list[dict]:
        return collect_dicts(JOBS[name](spark, source_dir))

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_job_matches_reference_sql(results, request, name, folder):
    expected = (
        run_sql(request.getfixturevalue(folder), STATEMENTS[name])
        if name in STATEMENTS
        else []
    )
    assert_same_rows(results[name, folder].result(), expected)
    assert expected or folder == "empty_dir"
