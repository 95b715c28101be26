"""Check that every job with a SQL definition returns the same rows as that definition."""

import pytest

from isobeat.definitions import definitions, standalone_sql
from isobeat.jobs import all_jobs
from tests.support import (
    ExpectedResults,
    assert_same_rows,
    get_physical_plan,
    submit_jobs_concurrently,
)

JOBS_WITH_DEFINITIONS = [name for name in all_jobs() if name in definitions()]


@pytest.fixture(scope="module")
def toy_results(request, spark, toy_dir):
    def run_job(name):
        result_df = all_jobs()[name](spark, toy_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    yield from submit_jobs_concurrently(request, run_job)


@pytest.fixture(scope="module")
def sample_results(request, built):
    def run_job(name):
        job = all_jobs()[name]
        # Jobs that write the star schema run in an isolated warehouse.
        writes_star_schema = (
            job.__module__.startswith("isobeat.plans")
            or name == "incremental_fact_load"
        )
        return job(*(built[:2] if writes_star_schema else built)).toArrow()

    yield from submit_jobs_concurrently(request, run_job)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_edge_cases_without_warehouse(name, toy_results, toy):
    actual, plan = toy_results[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, toy.table(name))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_sample_with_warehouse(name, sample_results, sample):
    assert_same_rows(sample_results[name].result(), sample.table(name))


def test_standalone_sql_requires_only_raw_tables(toy_dir, toy):
    actual = ExpectedResults(toy_dir).query(standalone_sql("gradients_with_density"))
    assert_same_rows(actual, toy.table("gradients_with_density"))
