"""Tests for the window and burst rules: worked examples, boundary cases and brute-force comparisons."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from botsieve.operators import bursts, windows
from botsieve.operators.rules import (
    BurstRule,
    WindowRule,
    detect_bots_sessionized,
    detect_bots_windowed,
    label_clicks,
)
from botsieve.plans import detection
from botsieve.plans.shared_sql import CLICKS
from tests.support import (
    START_EPOCH_S,
    assert_same_rows,
    make_clicks_df,
    offsets,
    collect_rows,
    run_sql,
)

TWO_BURSTS = [
    0,
    1,
    *offsets("5@2 5@3 5@4 5@5"),
    *range(6, 21),
    *offsets("5@24 5@25 5@26 5@27"),
    *range(31, 44),
]

# Click pattern -> number of clicks flagged by (window rule, burst rule).
THRESHOLD_CASES = {
    "19@0": (0, 0),
    "20@0": (20, 20),
    "19@0 1@9": (20, 1),
    "19@0 1@10": (0, 1),
    "19@0 1@11": (0, 0),
    "19@0 1@10 1@15 1@16": (0, 2),
}


def by_window(times: list[int], time: int, rule: WindowRule) -> bool:
    starts = (
        start
        for start in range(time - rule.window_s + 1, time + 1)
        if start % rule.slide_s == 0
    )
    return any(
        sum(start <= other < start + rule.window_s for other in times) >= rule.threshold
        for start in starts
    )


def by_burst(times: list[int], time: int, rule: BurstRule) -> bool:
    sorted_times = sorted(times)
    burst_times = (
        end
        for start, end in zip(sorted_times, sorted_times[rule.threshold - 1 :])
        if end - start <= rule.span_s
    )
    return any(0 <= time - burst_time <= rule.ban_s for burst_time in burst_times)


def get_bot_row_numbers(labelled_df) -> list[int]:
    return sorted(
        int(row.event_id) + 1 for row in labelled_df.filter("is_bot").collect()
    )


@pytest.fixture
def two_bursts(spark):
    return make_clicks_df(
        spark, {"192.0.2.1": [START_EPOCH_S + offset for offset in TWO_BURSTS]}
    )


def test_window_rule_on_two_bursts(two_bursts):
    assert get_bot_row_numbers(detect_bots_windowed(two_bursts)) == [
        *range(1, 30),
        *range(35, 61),
    ]


def test_burst_rule_on_two_bursts(two_bursts):
    assert get_bot_row_numbers(detect_bots_sessionized(two_bursts)) == [
        *range(18, 36),
        *range(48, 68),
    ]


def test_window_counts_on_two_bursts(two_bursts):
    counts = windows.flag_hot_windows(windows.window_click_counts(two_bursts)).collect()
    assert (len(counts), max(row.click_count for row in counts)) == (53, 26)
    assert sorted(row.window_start - START_EPOCH_S for row in counts if row.is_hot) == [
        *range(-4, 4),
        *range(18, 25),
    ]


def test_burst_trace_on_two_bursts(two_bursts):
    trace = bursts.burst_click_trace(two_bursts).orderBy("event_id").collect()
    assert [row_number for row_number, row in enumerate(trace, 1) if row.is_burst] == [
        *range(20, 31),
        *range(52, 63),
    ]
    assert Counter((row.session_no, row.last_burst_time) for row in trace) == {
        (0, None): 17,
        (1, START_EPOCH_S + 13): 30,
        (2, START_EPOCH_S + 35): 23,
    }


def test_both_rules_at_threshold_boundaries(spark):
    clicks_df = make_clicks_df(
        spark, {pattern: offsets(pattern) for pattern in THRESHOLD_CASES}
    )
    labelled_df = label_clicks(clicks_df, by_window=WindowRule(), by_burst=BurstRule())
    counts_df = labelled_df.groupBy("ip").agg(
        {"by_window": "count_if", "by_burst": "count_if"}
    )
    assert {
        row.ip: (row["count_if(by_window)"], row["count_if(by_burst)"])
        for row in counts_df.collect()
    } == THRESHOLD_CASES


def test_counts_ips_separately_and_groups_null_ips_together(spark):
    clicks_df = make_clicks_df(
        spark,
        {"a": [0] * 10, "a ": [0] * 10, "": [0] * 19, None: [0] * 20 + [None] * 30},
    )
    flagged_df = (
        detect_bots_sessionized(clicks_df).filter("is_bot").select("ip", "event_time")
    )
    assert collect_rows(flagged_df) == [(None, 0)] * 20


def test_preserves_extra_columns_and_overwrites_existing_label(two_bursts):
    extra_columns = {
        "user agent": lit("x"),
        "is_bot": lit(False),
        "weight": lit(1),
        "geo.city": lit(None).cast("string"),
    }
    labelled_df = detect_bots_windowed(two_bursts.withColumns(extra_columns))
    assert (
        labelled_df.columns == [*two_bursts.columns, *extra_columns]
        and len(get_bot_row_numbers(labelled_df)) == 55
    )


@pytest.mark.parametrize(
    "rule",
    [
        WindowRule(),
        WindowRule(7, 6, 3),
        WindowRule(3, 1),
        WindowRule(60, 2_000, 500),
        BurstRule(),
        BurstRule(4, 0, 9),
    ],
    ids=str,
)
def test_rule_matches_brute_force_across_int64_range(spark, rule):
    rng = random.Random(1)
    centres = (-(2**63) + 30, -4_096, 0, 4_096, 2**63 - 31)
    times_by_ip = {
        ip: [centre + rng.randint(-30, 30) for centre in centres for _ in range(size)]
        for ip, size in {"slow": 25, "near": 90, "fast": 130}.items()
    }
    reference_fn = by_window if isinstance(rule, WindowRule) else by_burst
    expected = [
        (ip, time, reference_fn(ip_times, time, rule))
        for ip, ip_times in times_by_ip.items()
        for time in ip_times
    ]
    assert len({is_bot for *_, is_bot in expected}) == 2
    labelled_df = label_clicks(
        make_clicks_df(spark, times_by_ip).repartition(5), is_bot=rule
    )
    assert_same_rows(collect_rows(labelled_df.drop("event_id")), expected)


@pytest.mark.parametrize("rule", [WindowRule(), WindowRule(12, 10, 5)], ids=str)
def test_window_members_are_complete_and_match_windowed_labels(spark, rule):
    times_by_ip = {
        "a": [4_090 + offset for offset in TWO_BURSTS],
        "b": offsets("90@-1 3@4 1@30"),
    }
    clicks_df = make_clicks_df(spark, times_by_ip)
    members_df = windows.window_click_members(clicks_df, rule, clicks_per_part=10)

    rows = members_df.collect()
    actual = [
        (row.ip, row.window_start, member.event_id)
        for row in rows
        for member in row.members
    ]
    expected = [
        (click.ip, start, click.event_id)
        for click in clicks_df.collect()
        for start in range(click.event_time - 9, click.event_time + 1)
        if start % rule.slide_s == 0
    ]
    assert_same_rows(actual, expected)
    assert {(r.ip, r.window_start): r.click_count for r in rows} == Counter(
        window[:2] for window in expected
    )
    assert max(len(row.members) for row in rows) < 30

    labels_df = windows.deduplicate_labels(
        windows.explode_window_members(windows.flag_hot_windows(members_df, rule))
    )
    expected_df = detect_bots_windowed(clicks_df, rule)
    assert_same_rows(
        collect_rows(
            windows.resolve_click_labels(labels_df).select(expected_df.columns)
        ),
        collect_rows(expected_df),
    )


def test_window_members_job_assigns_each_click_to_ten_windows(spark, awkward):
    members_df = detection.window_click_members(spark, awkward).select(
        "ip", "window_start", "click_count", "event_ids"
    )
    expected_sql = f"""
        WITH {CLICKS} SELECT ip, event_time - back, count(*), string_agg(event_id, ',' ORDER BY event_id)
        FROM clicks, range(10) AS backs(back) GROUP BY ALL"""
    assert_same_rows(
        collect_rows(members_df), collect_rows(run_sql(expected_sql, awkward))
    )


@pytest.mark.parametrize(
    "make",
    [lambda: WindowRule(0), lambda: WindowRule(slide_s=3), lambda: BurstRule(ban_s=-1)],
)
def test_rejects_invalid_rule_parameters(make):
    with pytest.raises(ValueError):
        make()
