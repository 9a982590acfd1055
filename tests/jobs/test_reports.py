"""Verify that every job with reference SQL matches it exactly on sample, edge-case and empty tables.

The sample tables run with broadcast joins disabled to exercise the join strategies used for large tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from shelfmark import jobs
from shelfmark.plans import get_report_sql, samples
from tests.support import diff_tables, run_sql

JOBS_WITH_SQL = [name for name in jobs.__all__ if get_report_sql(getattr(jobs, name))]


@pytest.fixture(scope="module")
def reports(
    request: pytest.FixtureRequest, spark, like_a_cluster
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(session: SparkSession, name: str, data: str) -> pa.Table:
        return getattr(samples, name, getattr(jobs, name))(session, data).toArrow()

    futures = {}
    with ThreadPoolExecutor(5) as pool:
        for params in (
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ):
            name, data = params["name"], request.getfixturevalue(params["data"])
            futures[name, data] = pool.submit(
                run_job,
                like_a_cluster if params["data"] == "sample" else spark,
                name,
                data,
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_report_matches_reference_sql(reports, name, data):
    assert not diff_tables(
        reports[name, data].result(), run_sql(get_report_sql(getattr(jobs, name)), data)
    )
