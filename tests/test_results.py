"""Compare each job that has reference SQL against that SQL, on ordinary, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import EdgeCaseTables
from tests.support import (
    LARGE_TABLE_CONF,
    EXPECTED_SQL,
    assert_matches_sql,
    settings,
    write_tables,
)
from tillhouse.jobs import JOBS

JOBS_WITH_EXPECTED_SQL = [job for job in JOBS if job.__name__ in EXPECTED_SQL]
NON_DEFAULT_CONF = {
    **LARGE_TABLE_CONF,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def comparisons(request, spark, tiny, tmp_path_factory):
    """Yield a comparison future per selected job. Small Spark jobs mostly wait, so they run concurrently."""
    source, conf = tiny, {}
    if request.param == "awkward":
        source, conf = (
            EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("awkward")),
            NON_DEFAULT_CONF,
        )
    elif request.param == "empty":
        source = write_tables(tmp_path_factory.mktemp("empty"))
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(job):
        assert_matches_sql(job(spark, source), EXPECTED_SQL[job.__name__], source)

    with settings(spark, conf), ThreadPoolExecutor(4) as pool:
        yield {
            case["job"]: pool.submit(compare, case["job"])
            for case in cases
            if case["comparisons"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_expected_sql(comparisons, job):
    comparisons[job].result()


def test_every_sql_file_belongs_to_a_job():
    assert len(JOBS_WITH_EXPECTED_SQL) == len(EXPECTED_SQL)
