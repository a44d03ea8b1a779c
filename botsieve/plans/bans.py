"""Jobs for operator-issued IP bans and other ways of blocking bot traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators import bans, rate_limit
from botsieve.operators.rules import WindowRule
from botsieve.session import resolve_work_folder
from botsieve.sources.tables import read_clicks, read_table, write_table


def merge_ban_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each IP's overlapping bans into disjoint intervals.

    Returns ``bot_ip, banned_since, banned_due, ban_count``. Interval bounds are inclusive; a null ``banned_due``
    means the ban never expires.
    """
    return bans.merge_ban_intervals(read_table(spark, data_dir, "ip_bans"))


def ban_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total clicks and bot clicks covered by each ban.

    Returns each distinct ban with ``click_count, bot_clicks, first_click_time, last_click_time``. A click covered by
    several bans is counted once per ban.
    """
    return bans.compute_ban_impact(
        read_table(spark, data_dir, "ip_bans"), read_clicks(spark, data_dir)
    )


def human_traffic_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export human traffic for analysts: clicks that are not flagged by either rule or covered by a ban.

    Returns the written clicks. Filtering is per click, so clicks from a bot IP are kept if they pass all three checks.
    """
    clicks = read_clicks(spark, data_dir).select(
        "event_id", "ip", "event_time", "type", "url"
    )
    human_clicks = bans.filter_human_traffic(
        clicks, read_table(spark, data_dir, "ip_bans")
    )
    return write_table(
        human_clicks, resolve_work_folder(spark, output, "human-traffic")
    )


def rate_limit_admission(
    spark: SparkSession, data_dir: str, *, threshold: int = 20, window_s: int = 10
) -> DataFrame:
    """Count the clicks that would be rejected per IP if the threshold were enforced as a rate limit.

    Returns ``ip, admitted, refused, first_refused_time, last_refused_time`` for IPs with at least one rejected click.
    Rejected clicks do not count toward the limit.
    """
    return rate_limit.simulate_rate_limit(
        read_clicks(spark, data_dir), WindowRule(threshold, window_s)
    )
