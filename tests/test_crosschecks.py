"""Check every job against its reference SQL on the sample, edge-case and empty datasets."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rollcall.crosscheck import crosschecks
from rollcall.registry import get_all_jobs
from rollcall.session import clone_session
from tests.support.compare import diff_against_sql

# The edge-case dataset uses a time zone with daylight saving and disables auto-broadcast to force shuffle joins.
_SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "America/Denver",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=list(_SETTINGS))
def differences(request, spark) -> Iterator[dict[str, Future]]:
    """Run the comparisons for all selected jobs concurrently, since a single job leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    jobs = get_all_jobs()

    def compare(name: str) -> str:
        session = clone_session(spark, _SETTINGS[request.param])
        return diff_against_sql(jobs[name](session, data_dir).toArrow(), name, data_dir)

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with pytest.MonkeyPatch.context() as patch:
        # Sample every row: with so little data, a small sample would leave shuffle join salting to chance.
        patch.setattr("rollcall.operators.joins._PROBE_FRACTION", 1.0)
        pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
        yield {name: pool.submit(compare, name) for name in sorted(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(crosschecks()))
def test_job_matches_reference_sql(differences, name):
    assert differences[name].result() == ""
