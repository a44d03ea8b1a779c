"""Tests that window, graph and feed jobs bound the data per task and that task sizing does not affect results."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from botsieve import session
from botsieve.operators import botnets, windows
from botsieve.operators.rules import WindowRule, apply_rules_to_seconds
from botsieve.operators.timeline import count_clicks_per_second
from botsieve.plans import detection, networks, networks_sql, streams, streams_sql
from botsieve.streaming import feed
from tests.support import (
    START_EPOCH_S,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_clicks_df,
    collect_rows,
    write_tables,
)
from tests.test_skew import get_executed_plan

RULES = [
    WindowRule(9),
    WindowRule(9, 10, 5),
    WindowRule(9, 10, 10),
    WindowRule(9, 12, 3),
    WindowRule(3, 1, 1),
]


@pytest.fixture(scope="module")
def times() -> dict[str, list[int]]:
    """Return click times per IP around zero, around a block boundary and near both 64-bit integer limits."""
    rng = random.Random(3)
    start_times = {"a": -60, "b": 4_040, "c": -(2**63) + 20, "d": 2**63 - 150}
    return {
        ip: [start + rng.randrange(120) for _ in range(90)]
        for ip, start in start_times.items()
    }


def count_clicks_per_window(times: dict[str, list[int]], rule: WindowRule) -> Counter:
    candidate_windows = (
        (ip, time - offset)
        for ip in times
        for time in times[ip]
        for offset in range(rule.window_s)
    )
    return Counter(
        window for window in candidate_windows if window[1] % rule.slide_s == 0
    )


def get_post_expansion_plan(df) -> str:
    """Return the part of the executed plan that runs after rows are exploded to one per window."""
    return get_executed_plan(df).partition("Generate")[0]


def test_contested_labels_do_not_collect_members_per_window(spark, awkward):
    plan = get_executed_plan(detection.contested_click_labels(spark, awkward))
    assert (
        "collect_list" not in plan.partition("Generate posexplode")[0]
        and plan.count("Exchange hashpart") == 2
    )


def test_window_members_shuffle_once_into_enough_partitions_and_keep_total_count_per_part(
    spark, times, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4)
    members_df = windows.window_click_members(
        make_clicks_df(spark, times), clicks_per_part=1
    )
    assert (
        get_executed_plan(members_df).count("Exchange hashpart") == 1
        and members_df.rdd.getNumPartitions() > 90
    )
    expected = count_clicks_per_window(times, WindowRule())
    member_counts = Counter()
    for row in members_df.collect():
        assert row.click_count == expected[row.ip, row.window_start]
        member_counts[row.ip, row.window_start] += len(row.members)
    assert member_counts == expected


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_window_counts_are_exact_without_aggregate_or_sort_after_explode(
    spark, times, rule
):
    counts_df = windows.window_click_counts(make_clicks_df(spark, times), rule).drop(
        "window_end"
    )
    assert "Aggregate" not in get_post_expansion_plan(
        counts_df
    ) and "Sort" not in get_post_expansion_plan(counts_df)
    assert_same_rows(
        collect_rows(counts_df),
        [
            (*window, count)
            for window, count in count_clicks_per_window(times, rule).items()
        ],
    )


def test_suspicion_propagation_matches_sql_without_broadcast_when_neighbours_are_chunked(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(botnets, "NEIGHBOURS_PER_ROW", 2)
    scores_df = networks.suspicion_propagation(spark, awkward)
    assert assert_matches_sql(scores_df, networks_sql.SUSPICION_PROPAGATION, awkward)
    assert "Broadcast" not in get_executed_plan(scores_df)


def test_feed_shuffle_partitions_scale_with_batch_size(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    partition_counts = []
    original_verdict_updates = feed.verdict_updates

    def spy_verdict_updates(members, rule):
        partition_counts.append(
            int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return original_verdict_updates(members, rule)

    n_clicks = 200 * spark.sparkContext.defaultParallelism
    offsets_s = [rng.randrange(100) for _ in range(n_clicks)]
    rows = [
        (
            str(n),
            "click",
            f"ip{n % 7}",
            START_EPOCH_S + s,
            None,
            timestamp_at(s + rng.randrange(90)),
        )
        for n, s in enumerate(offsets_s)
    ]
    data_dir = write_tables(tmp_path, click_events=rows)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(feed, "verdict_updates", spy_verdict_updates)
    updates_df = streams.stream_verdict_updates(spark, data_dir, slices=2)
    assert (
        assert_matches_sql(updates_df, streams_sql.STREAM_VERDICT_UPDATES, data_dir)
        > n_clicks
    )
    assert (
        sum(partition_counts) * 50 >= n_clicks
        and updates_df.rdd.getNumPartitions() * 50 >= n_clicks
    )


def test_rules_with_different_slides_share_one_sort(spark, times):
    rules = {f"rule_{index}": rule for index, rule in enumerate(RULES)}
    verdicts_df = apply_rules_to_seconds(
        count_clicks_per_second(make_clicks_df(spark, times)), **rules
    ).drop("clicks")
    assert get_executed_plan(verdicts_df).count("Sort [") == 1
    counts_by_rule = {rule: count_clicks_per_window(times, rule) for rule in RULES}
    expected = [
        (
            ip,
            time,
            *(
                any(
                    counts_by_rule[r][ip, time - offset] >= r.threshold
                    for offset in range(r.window_s)
                )
                for r in RULES
            ),
        )
        for ip in times
        for time in set(times[ip])
    ]
    assert_same_rows(collect_rows(verdicts_df), expected)


def get_scan_stage_plan(df) -> str:
    """Return the part of the executed plan before any shuffle, where input splits determine task size."""
    return get_executed_plan(df).rpartition("Exchange")[2]


def test_skewed_window_detection_partitions_scale_with_click_count(spark, monkeypatch):
    recorded_lookups = []
    original_lookup_join = windows.lookup_join

    def spy_lookup_join(clicks_df, skewed_windows_df, *args):
        recorded_lookups.append(
            (
                get_scan_stage_plan(skewed_windows_df),
                skewed_windows_df.rdd.getNumPartitions(),
            )
        )
        return original_lookup_join(clicks_df, skewed_windows_df, *args)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(windows, "lookup_join", spy_lookup_join)
    column_exprs = (
        "id AS event_id",
        "string(id div 900) AS ip",
        "4094 + id % 3 AS event_time",
    )
    clicks_df = spark.range(0, 900, 1, 7).selectExpr(*column_exprs)
    rows = windows.window_click_members(clicks_df, clicks_per_part=299).collect()
    ((scan_plan, n_partitions),) = recorded_lookups
    assert "Aggregate" not in scan_plan and n_partitions > 90
    expected = count_clicks_per_window({"0": [4_094, 4_095, 4_096] * 300}, WindowRule())
    member_counts = Counter()
    for row in rows:
        assert row.click_count == expected[row.ip, row.window_start]
        member_counts[row.ip, row.window_start] += len(row.members)
    assert member_counts == expected
    assert_same_rows(
        [(row.window_start, row.part) for row in rows],
        [(start, part) for _, start in expected for part in (0, 1)],
    )
