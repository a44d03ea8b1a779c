"""Tests for the ban, registry and report jobs on a small dataset with hand-computed expected results."""

from __future__ import annotations

import pytest

from botsieve.plans import bans, reports, stores
from tests.support import (
    START_EPOCH_S,
    assert_same_rows,
    timestamp_at,
    offsets,
    collect_rows,
    write_tables,
)

CLICK_PATTERNS = {"a": "20@0 1@9 1@30", "b": "10@0 15@5", "c": "19@0 1@10"}
BANS = [
    ("a", 0, 9),
    ("a", 0, 9),
    ("a", 9, 20),
    ("a", 21, None),
    ("b", 5, 5),
    ("b", 8, 7),
    ("d", 0, 60),
]
WRITES = [("a", 100, 1, 100), ("a", 50, 2, 640), ("b", 40, 1, 100), ("c", 41, 2, 640)]


def to_epoch_micros(offset: int | None) -> int | None:
    return None if offset is None else (START_EPOCH_S + offset) * 10**6


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    clicks = [
        (ip, offset)
        for ip, pattern in CLICK_PATTERNS.items()
        for offset in offsets(pattern)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        click_events=[
            (str(n), "click", ip, START_EPOCH_S + offset, "url", timestamp_at(offset))
            for n, (ip, offset) in enumerate(clicks)
        ],
        ip_bans=[
            (ip, timestamp_at(start), None if end is None else timestamp_at(end))
            for ip, start, end in BANS
        ],
        registry_writes=[
            (ip, timestamp_at(active_at), batch_id, timestamp_at(written_at))
            for ip, active_at, batch_id, written_at in WRITES
        ],
    )


def test_bans_merge_only_when_intervals_overlap(spark, worked):
    merged_intervals = [
        ("a", 0, 20, 2),
        ("a", 21, None, 1),
        ("b", 5, 5, 1),
        ("d", 0, 60, 1),
    ]
    expected = [
        (ip, to_epoch_micros(start), to_epoch_micros(end), count)
        for ip, start, end, count in merged_intervals
    ]
    assert_same_rows(collect_rows(bans.merge_ban_intervals(spark, worked)), expected)


def test_click_counts_toward_every_ban_covering_it(spark, worked):
    expected = [
        ("a", 0, 21, 21),
        ("a", 9, 1, 1),
        ("a", 21, 1, 0),
        ("b", 5, 15, 15),
        ("d", 0, 0, 0),
    ]
    actual_df = bans.ban_effect(spark, worked).select(
        "bot_ip", "banned_since", "click_count", "bot_clicks"
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(ip, to_epoch_micros(start), *counts) for ip, start, *counts in expected],
    )


def test_registry_ttl_starts_at_latest_activity_and_expiry_is_exclusive(spark, worked):
    expected = [
        ("a", to_epoch_micros(100), to_epoch_micros(700)),
        ("c", to_epoch_micros(41), to_epoch_micros(641)),
    ]
    assert_same_rows(collect_rows(stores.active_bots(spark, worked)), expected)


def test_ranks_top_bot_ips_by_day(spark, worked):
    ranked_df = reports.top_bot_ips_by_day(spark, worked).drop("day_start")
    assert sorted(collect_rows(ranked_df)) == [
        (1, "b", 25, 25, 25 / 46),
        (2, "a", 21, 22, 21 / 46),
    ]
