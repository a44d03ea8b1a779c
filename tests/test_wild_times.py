"""Tests that jobs tolerate click bursts at the 64-bit limits of ``event_time``, which the sender controls."""

from __future__ import annotations

import json

import pytest

from botsieve.cli import discover_jobs
from tests.awkward import END, build_edge_case_tables, to_datetime
from tests.support import run_concurrently, write_tables

OUTLIER_MARKER = "wild"

# The other streaming jobs filter out-of-range event times in the same first step, so this subset covers them.
STREAMING_JOBS = (
    "stream_bot_detection",
    "stream_backlog_detection",
    "stream_ban_filter",
    "stream_verdict_updates",
    "land_topic_clicks",
)

JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name in STREAMING_JOBS
    or not (name.startswith("stream_") or job.__module__.endswith(".streams"))
}


@pytest.fixture(scope="module")
def wild(tmp_path_factory) -> str:
    tables = build_edge_case_tables()
    arrival_time = to_datetime(END)
    extreme_times = [
        time
        for start in (-(2**63), 2**63 - 3)
        for time in range(start, start + 3)
        for _ in range(20)
    ]
    for index, time in enumerate(extreme_times):
        json_line = json.dumps({"ip": OUTLIER_MARKER, "event_time": time})
        tables["click_events"].append(
            (
                f"{OUTLIER_MARKER}{index}",
                "click",
                OUTLIER_MARKER,
                time,
                f"/{index}",
                arrival_time,
            )
        )
        tables["click_log"].append((-1 - index, "wild.log", to_datetime(0), json_line))
        tables["click_archive"].append(("click", OUTLIER_MARKER, time, None, "/"))
        tables["click_topic"].append(
            (9, index, arrival_time, json.dumps({"payload": json_line}).encode())
        )
        tables["history_writes"].append(
            (
                OUTLIER_MARKER,
                time,
                f"{OUTLIER_MARKER}{index}",
                None,
                None,
                True,
                1,
                arrival_time,
            )
        )
    tables["ip_bans"].append((OUTLIER_MARKER, arrival_time, None))
    tables["registry_writes"].append((OUTLIER_MARKER, arrival_time, 1, arrival_time))
    return write_tables(tmp_path_factory.mktemp(OUTLIER_MARKER), **tables)


@pytest.fixture(scope="module")
def row_counts(request, spark, wild):
    return run_concurrently(
        request,
        spark,
        lambda job_spark, name: JOBS[name](job_spark, wild).toArrow().num_rows,
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_completes(row_counts, name):
    assert row_counts[name].result() > 0
