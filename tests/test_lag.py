"""Tests that a resumed run matches a fresh run when one source lags the others by hours."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from botsieve.stores.files import Folder
from tests.awkward import build_edge_case_tables
from tests.support import assert_matches_sql, run_concurrently, write_tables
from tests.test_jobs_against_sql import JOBS, STREAM_SQL, fail_on_nth_call

LAG_TOLERANT_JOBS = [
    "stream_hot_windows",
    "stream_traffic_by_minute",
    "stream_visits",
    "stream_listing_periods",
    "stream_verdict_updates",
    "stream_burst_labels",
    "stream_bot_detection",
    "stream_bot_registry",
    "stream_clicks_while_listed",
]


@pytest.fixture(scope="module")
def punctual(tmp_path_factory) -> str:
    """Write the edge-case tables without every third row, splitting nearly every burst, visit and redelivery."""
    tables = {
        name: [row for i, row in enumerate(rows) if i % 3]
        for name, rows in build_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("punctual"), **tables)


@pytest.fixture(scope="module")
def after_lagging_batches(request, spark, punctual, awkward, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("lag")

    def run_with_late_data(session, name: str):
        JOBS[name](session, punctual, output=str(output_dir / name), slices=2)
        return JOBS[name](
            session, awkward, output=str(output_dir / name), slices=3
        ).toArrow()

    return run_concurrently(request, spark, run_with_late_data)


@pytest.mark.parametrize("name", LAG_TOLERANT_JOBS)
def test_run_with_lagging_source_matches_fresh_run(
    after_lagging_batches, awkward, name
):
    assert (
        assert_matches_sql(
            after_lagging_batches[name].result(), STREAM_SQL[name], awkward
        )
        > 0
    )


@pytest.mark.parametrize(
    "name, commit", [("stream_visits", 3), ("stream_bot_detection", 2)]
)
def test_late_batch_recovers_from_failure_between_commits(
    spark, punctual, awkward, tmp_path, monkeypatch, name, commit
):
    monkeypatch.setattr("botsieve.stores.keyed.BATCHES_PER_SWEEP", 1)
    JOBS[name](spark, punctual, output=str(tmp_path), slices=2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="injected failure"
    ):
        patch.setattr(Folder, "touch", fail_on_nth_call(Folder.touch, commit))
        JOBS[name](spark, awkward, output=str(tmp_path), slices=2)
    assert_matches_sql(
        JOBS[name](spark, awkward, output=str(tmp_path), slices=2),
        STREAM_SQL[name],
        awkward,
    )
