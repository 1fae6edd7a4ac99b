"""Tests that each job with a SQL spec returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from taxaledger.catalog import jobs
from taxaledger.specs import load_spec_sql
from tests.compare import assert_matches_sql
from tests.conditions import large_table_paths

# Approximations, samples and models have no single correct result, so they are tested separately.
JOBS_WITHOUT_SQL = {
    "approx_frequent_remarks",
    "approx_remark_lengths",
    "approx_taxa_per_territory",
    "cluster_taxa_by_range",
    "predict_threat",
    "review_sample",
    "suggest_znieff_regions",
}
# These read text files rather than tables, and are checked against simple reference readers.
FILE_BASED_JOBS = {"recover_register", "transcode_files"}
JOBS = {
    name: job
    for name, job in jobs().items()
    if name not in JOBS_WITHOUT_SQL | FILE_BASED_JOBS
}

PUBLISHED_JOBS = [
    "fauna_national_list",
    "flora_national_list",
    "fauna_regional_statuses",
    "flora_regional_statuses",
]

# Together these cover every fallback join strategy for inputs that cannot be broadcast.
JOIN_HEAVY_JOBS = [
    "apply_status_updates",
    "encode_categories",
    "fauna_regional_statuses",
    "flora_regional_statuses",
    "ingest_status_register",
    "match_cited_names",
    "status_history",
    "stream_znieff_by_region",
    "unmatched_territories",
]


def started_checks(request, spark, data_dir):
    """Run a class's selected checks concurrently, since query planning dominates small jobs."""

    def check_job(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, load_spec_sql(name))

    selected_items = (item for item in request.session.items if item.cls is request.cls)
    job_names = (item.callspec.params["name"] for item in selected_items)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(check_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_awkward_rows(request, spark, odd_dir):
    yield from started_checks(request, spark, odd_dir)


@pytest.fixture(scope="class")
def on_sample_release(request, spark, data_root):
    yield from started_checks(request, spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="class")
def without_broadcasts(request, spark, odd_dir):
    with large_table_paths(spark):
        yield from started_checks(request, spark, odd_dir)


class TestSampleRelease:
    @pytest.mark.parametrize("name", PUBLISHED_JOBS)
    def test_job(self, on_sample_release, name):
        on_sample_release[name].result()


class TestWithoutBroadcasts:
    @pytest.mark.parametrize("name", JOIN_HEAVY_JOBS)
    def test_job(self, without_broadcasts, name):
        without_broadcasts[name].result()
