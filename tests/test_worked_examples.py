"""Tests of job output against hand-computed results, derived independently of the code and its SQL."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from drainfeed.catalog import discover_jobs
from tests.support import assert_same_rows, hex_uuid, uuid, write_source
from tests.worked_examples import EXPECTED, TOWN_TABLES, table

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("town"), **TOWN_TABLES)


@pytest.fixture(scope="module")
def results(request, spark, town):
    """Collect the expected columns of the selected jobs in a thread pool, yielding futures keyed by job name."""

    def run_job(name):
        return JOBS[name](spark, town).select(*EXPECTED[name][0]).collect()

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), [row.values() for row in EXPECTED[name]])


def test_sources_are_profiled_per_column(spark, town):
    profile_df = (
        JOBS["load_sources"](spark, town)
        .filter("table_name = 'code_maps'")
        .drop("table_name")
    )
    assert_same_rows(
        profile_df,
        [
            ("map_name", 6, 0, 0, 8),
            ("source_value", 6, 0, 0, 5),
            ("target_code", 6, 1, 1, 3),
        ],
    )


@pytest.mark.parametrize("kind", ["LACP", "PACP"])
def test_request_contains_only_populated_fields_for_inspection_type(
    spark, tmp_path, kind
):
    feed = table(
        "inspectionid project_sid inspection_type feed_status material street manhole_number",
        *[
            (type_code, uuid(1), type_code, "NEW", "PVC", "", "7")
            for type_code in ("LACP", "PACP", "MACP")
        ],
    )
    staging = table("staging_id task_uuid feed_status", (1, hex_uuid(1), "SENT"))
    source = write_source(tmp_path, inspection_feed=feed, task_staging=staging)
    requests_df = JOBS[f"{kind.lower()}_requests"](spark, source)
    headers = [
        json.loads(row.request)["items"][0]["header"] for row in requests_df.collect()
    ]
    assert headers == [{"InspectionID": kind, "Material": "PVC", "City": "Exampleton"}]


def test_funnel_uses_same_uuid_truncation_as_view(spark, tmp_path):
    history = table(
        "workhistoryoi wotask_oi facility_oi dr_uuid",
        *[(n, 1, 1, "a" * 100 + f"{n}") for n in (1, 2)],
    )
    funnel_df = JOBS["history_feed_funnel"](
        spark, write_source(tmp_path, **TOWN_TABLES | {"work_history": history})
    )
    assert_same_rows(funnel_df, [("unknown", "FED", 1), ("unknown", "SUPERSEDED", 1)])
