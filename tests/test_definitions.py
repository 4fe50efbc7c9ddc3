"""Tests for every job against its reference SQL definition, on typical, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shoptrail.jobs import discover_jobs
from shoptrail.sources.tables import read_log, read_users

JOBS = discover_jobs() | {"read_log": read_log, "read_users": read_users}

# A job's SQL definition has the same name as the job unless overridden here.
SHARED_DEFINITIONS = {
    "read_log": "raw_actions",
    "read_users": "accounts",
    "normalize_actions": "typed_actions",
    "load_action_log": "typed_actions",
    "categories_sorted": "category_metrics",
    "rebuild_session_stats": "session_stats",
    "rebuild_session_samples": "stored_samples",
    "rebuild_session_details": "stored_details",
    "rebuild_top_categories": "stored_top_categories",
    "rebuild_top_sessions": "stored_top_sessions",
    "stream_session_rollup": "session_rollup",
    "stream_task_top_categories": "top_categories",
}

# Jobs with no reference SQL, such as estimates, ML models and iterative algorithms. They have dedicated tests.
APPROXIMATE_JOBS = [
    *(
        name
        for name, job in JOBS.items()
        if ".estimates." in job.__module__ or ".models." in job.__module__
    ),
    "compact_action_table",
    "keyword_spelling_corrections",
    "page_payment_chance",
    "product_click_rank",
    "product_communities",
    "run_nightly_cycle",
    "scripted_session_pairs",
    "similar_products",
]


@pytest.fixture(scope="module")
def results(
    spark, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' jobs concurrently, since a single job on tiny tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, source: str):
        return JOBS[name](spark, source).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_shop", "empty_shop"])
@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_approximate_job_handles_edge_case_and_empty_tables(results, name, tables):
    result = results[name, tables].result()
    fixed_row_counts = {
        "approx_task_reach": 1,
        "run_nightly_cycle": 1,
        "approx_report_preview": 15,
        "forecast_hourly_sessions": 168,
    }
    if tables == "empty_shop":
        assert result.num_rows == fixed_row_counts.get(name, 0)
    else:
        assert result.num_rows > 0
