"""Test that every job with a reference SQL statement matches it on typical, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from drainfeed.catalog import discover_jobs
from drainfeed.statements import load_statement, list_statement_names
from tests.messy_tables import generate_messy_tables
from tests.support import assert_matches_sql, write_source

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(list_statement_names()))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since one job on small tables leaves most cores idle."""
    sources = {
        "usual": str(data_dir / "sf0.01"),
        "messy": write_source(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }

    def compare(tables, name):
        assert_matches_sql(
            JOBS[name](spark, sources[tables]), load_statement(name), sources[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
