"""Tests for the backlog detector on historical logs, where lateness is measured against the maximum event time."""

from __future__ import annotations

import json

from botsieve.plans import streams, streams_sql
from botsieve.stores.registry import BotRegistry
from botsieve.streaming.backlog import BacklogDetector
from botsieve.streaming.detector import read_reports
from tests.support import (
    START_EPOCH_S,
    assert_matches_sql,
    timestamp_at,
    collect_rows,
    write_tables,
)

SECONDS_PER_YEAR = 365 * 86_400


def run_backlog_increments(
    spark, base_dir, *increments: list[tuple[float, str | None, int]]
) -> list[tuple]:
    """Run the job after each increment of ``append_time, ip, event_time`` rows. Return ``rejected, is_bot`` per line."""
    lines = []
    for i, increment in enumerate(increments):
        for append_time, ip, event_time in increment:
            lines.append(
                (
                    len(lines),
                    "web.log",
                    timestamp_at(append_time),
                    json.dumps({"ip": ip, "event_time": START_EPOCH_S + event_time}),
                )
            )
        data_dir = write_tables(base_dir / str(i), click_log=lines)
        result = streams.stream_backlog_detection(
            spark, data_dir, output=str(base_dir / "output"), slices=1
        ).toArrow()
    assert_matches_sql(result, streams_sql.STREAM_BACKLOG_DETECTION, data_dir)
    return collect_rows(result.sort_by("line_id").select(["rejected", "is_bot"]))


def test_watermark_uses_only_valid_lines_appended_strictly_earlier(spark, tmp_path):
    first = [
        (SECONDS_PER_YEAR, "a", 1_000),
        (SECONDS_PER_YEAR, "ahead", SECONDS_PER_YEAR + 601),
        (SECONDS_PER_YEAR, None, 9_000),
        (SECONDS_PER_YEAR + 1, "a", 5_000),
    ]
    tied = [(SECONDS_PER_YEAR + 1, "a", 400), (SECONDS_PER_YEAR + 1, "a", 399)]
    later = [
        (SECONDS_PER_YEAR + 1.000001, "a", 4_400),
        (SECONDS_PER_YEAR + 1.000001, "a", 4_399),
        (SECONDS_PER_YEAR + 2, "a", SECONDS_PER_YEAR + 602),
    ]
    out_of_order = [
        (SECONDS_PER_YEAR + 0.5, "b", 400),
        (SECONDS_PER_YEAR + 0.5, "b", 399),
        (SECONDS_PER_YEAR - 1, "b", -SECONDS_PER_YEAR),
    ]
    reasons = [
        reason
        for reason, _ in run_backlog_increments(
            spark, tmp_path, first, tied, later, out_of_order
        )
    ]
    assert reasons == [
        None,
        "future",
        None,
        None,
        "late",
        None,
        "late",
        None,
        None,
        "late",
        None,
    ]
    rejected_df = BacklogDetector(
        spark, str(tmp_path / "output"), "line_id BIGINT"
    ).rejected()
    assert dict(collect_rows(rejected_df.groupBy("rejected").count())) == {
        "future": 1,
        "unusable": 1,
        "late": 3,
    }
    reports_df = read_reports(spark, f"{tmp_path}/output/checkpoint").orderBy(
        "batch_id"
    )
    assert [report.rejected for report in reports_df.collect()] == [2, 1, 1, 1]


def test_windows_exclude_rejected_clicks_and_registry_lists_only_recent_bots(
    spark, tmp_path
):
    old_clicks = (
        [(9_000, "old", 0)] * 20
        + [(9_000, "short", 0)] * 19
        + [(9_001, "recent", 8_500)] * 12
    )
    new_clicks = [(9_002, "short", 0), *[(9_003, "recent", 8_509)] * 8]
    expected = (
        [(None, True)] * 20
        + [(None, False)] * 19
        + [(None, True)] * 12
        + [("late", None)]
        + [(None, True)] * 8
    )
    assert run_backlog_increments(spark, tmp_path, old_clicks, new_clicks) == expected
    registry_df = BotRegistry.open(spark, f"{tmp_path}/output/registry").read()
    assert collect_rows(
        registry_df.selectExpr("ip", "unix_seconds(last_bot_activity)")
    ) == [("recent", START_EPOCH_S + 8_509)]
