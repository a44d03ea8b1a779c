"""Tests for the parallel rate limiter against a sequential reference implementation."""

from __future__ import annotations

import random
from collections import deque

import pytest

from botsieve.operators.rate_limit import simulate_rate_limit
from botsieve.operators.rules import WindowRule
from botsieve.plans import bans
from tests.support import (
    assert_same_rows,
    make_clicks_df,
    offsets,
    collect_rows,
    run_sql,
)


def one_at_a_time(times_by_ip: dict[str, list[int]], rule: WindowRule) -> list[tuple]:
    results = []
    for ip, times in times_by_ip.items():
        admitted, rejected = deque(), []
        for time in sorted(times):
            while admitted and admitted[0] <= time - rule.window_s:
                admitted.popleft()
            (admitted if len(admitted) < rule.threshold - 1 else rejected).append(time)
        if rejected:
            results.append(
                (
                    ip,
                    len(times) - len(rejected),
                    len(rejected),
                    rejected[0],
                    rejected[-1],
                )
            )
    return results


@pytest.mark.parametrize(
    "rule", [WindowRule(), WindowRule(3, 1), WindowRule(50, 40)], ids=str
)
def test_rate_limit_matches_reference_across_block_boundaries(spark, rule):
    rng = random.Random(3)
    times_by_ip = {
        "relentless": [rng.randrange(-700, 900) for _ in range(5_000)],
        "borderline": [rng.randrange(0, 2_000) for _ in range(3_400)],
        "returning": offsets("30@127 19@136 19@137 60@400 60@1000")
        + [2**63 - 1] * 60
        + [-(2**63)] * 60,
        "": offsets("19@0 19@10"),
        "quiet": [1, 2],
    }
    assert_same_rows(
        collect_rows(simulate_rate_limit(make_clicks_df(spark, times_by_ip), rule)),
        one_at_a_time(times_by_ip, rule),
    )


def test_rate_limit_job_matches_reference_on_edge_cases(spark, awkward):
    times_sql = "SELECT ip, list(event_time) FROM click_events WHERE ip IS NOT NULL AND event_time IS NOT NULL GROUP BY ip"
    expected = one_at_a_time(
        dict(collect_rows(run_sql(times_sql, awkward))), WindowRule()
    )
    assert_same_rows(collect_rows(bans.rate_limit_admission(spark, awkward)), expected)
