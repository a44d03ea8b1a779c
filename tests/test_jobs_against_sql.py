"""Tests that every job with a reference SQL query matches it, including after a crash and on empty tables."""

from __future__ import annotations

import itertools

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from botsieve.cli import discover_jobs
from botsieve.operators import bursts, joins
from botsieve.plans import (
    bans_sql,
    detection_sql,
    ingest_sql,
    networks_sql,
    reports_sql,
    stores_sql,
    streams_sql,
    summaries_sql,
)
from botsieve.sources.replay import Replay
from botsieve.stores.files import Folder
from tests.support import assert_matches_sql, get_dataset_dir, run_concurrently

JOBS = discover_jobs()


def collect_sql_statements(*modules) -> dict[str, str]:
    return {
        name: vars(module)[name.upper()]
        for module in modules
        for name in JOBS
        if name.upper() in vars(module)
    }


TABLE_SQL = collect_sql_statements(
    detection_sql,
    ingest_sql,
    stores_sql,
    bans_sql,
    reports_sql,
    networks_sql,
    summaries_sql,
)
STREAM_SQL = collect_sql_statements(streams_sql)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward):
    return run_concurrently(
        request, spark, lambda session, name: JOBS[name](session, awkward).toArrow()
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty):
    return run_concurrently(
        request, spark, lambda session, name: JOBS[name](session, empty).toArrow()
    )


@pytest.mark.parametrize("name", TABLE_SQL)
def test_table_job_matches_sql_on_edge_cases(on_awkward_rows, awkward, name):
    assert (
        assert_matches_sql(on_awkward_rows[name].result(), TABLE_SQL[name], awkward) > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "batch_bot_detection",
        "burst_click_trace",
        "contested_click_labels",
        "hot_episodes",
        "human_traffic_export",
        "peak_window_members",
        "suspicion_propagation",
        "watermark_late_clicks",
    ],
)
def test_table_job_matches_sql_with_broadcast_disabled(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(bursts, "FLOOD_CLICKS", 5)
    assert_matches_sql(JOBS[name](spark, awkward), TABLE_SQL[name], awkward)


@pytest.mark.parametrize(
    "name", ["windowed_bot_detection", "batch_bot_detection", "stream_bot_detection"]
)
def test_detector_matches_sql_on_captured_data(spark, name):
    data_dir = get_dataset_dir("sf0.01")
    assert_matches_sql(
        JOBS[name](spark, data_dir), {**TABLE_SQL, **STREAM_SQL}[name], data_dir
    )


@pytest.mark.parametrize("slices", [1, 9])
def test_history_is_independent_of_batch_boundaries(spark, awkward, slices):
    history_df = JOBS["stream_bot_detection"](spark, awkward, slices=slices)
    assert_matches_sql(history_df, STREAM_SQL["stream_bot_detection"], awkward)


def fail_on_nth_call(func, n: int):
    """Wrap ``func`` so that its ``n``-th call (1-based) raises ``OSError``."""
    call_counter = itertools.count(1)

    def wrapper(*args):
        if next(call_counter) == n:
            raise OSError("injected failure")
        return func(*args)

    return wrapper


@pytest.mark.parametrize("name", STREAM_SQL)
def test_stream_job_resumes_after_crash(spark, awkward, tmp_path, monkeypatch, name):
    """The failure is injected between a batch's write and its commit or, for some jobs, between two batches."""
    options = {"output": str(tmp_path)} | (
        {} if name == "resend_archive" else {"slices": 4}
    )
    with monkeypatch.context() as patch, pytest.raises(
        (StreamingQueryException, OSError), match="injected failure"
    ):
        if name == "resend_archive":
            patch.setattr(
                StreamingQuery,
                "processAllAvailable",
                fail_on_nth_call(StreamingQuery.processAllAvailable, 2),
            )
        elif name == "land_topic_clicks":
            patch.setattr(Replay, "release", fail_on_nth_call(Replay.release, 3))
        else:
            patch.setattr(Folder, "touch", fail_on_nth_call(Folder.touch, 4))
        JOBS[name](spark, awkward, **options)
    assert (
        assert_matches_sql(
            JOBS[name](spark, awkward, **options), STREAM_SQL[name], awkward
        )
        > 0
    )


@pytest.mark.parametrize("name", ["stream_bot_detection", "stream_visits"])
def test_stream_job_matches_sql_when_cached_partitions_are_lost(
    spark, awkward, monkeypatch, name
):
    """Disable caching to simulate executor loss, so every use of a batch recomputes it from state."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    monkeypatch.setattr("botsieve.stores.keyed.BATCHES_PER_SWEEP", 2)
    assert_matches_sql(JOBS[name](spark, awkward), STREAM_SQL[name], awkward)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty_tables, empty, name):
    result = on_empty_tables[name].result()
    sql = {**TABLE_SQL, **STREAM_SQL}.get(name)
    if sql:
        assert_matches_sql(result, sql, empty)
    else:
        assert result.num_rows == 0
