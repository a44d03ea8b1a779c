"""Merge operator-issued bans, apply them to clicks and measure their impact.

Both ``banned_since`` and ``banned_due`` are inclusive; a null ``banned_due`` means a permanent ban. The busiest
address tends to have the most bans too, so a range join of clicks to bans would be heavily skewed. Both are sorted
into one timeline instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    nullif,
    posexplode,
    timestamp_micros,
    try_add,
    unix_micros,
    unix_seconds,
    when,
)

from botsieve.functions.epoch import (
    LONG_MAX,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    ceil_epoch_seconds,
)
from botsieve.operators.joins import ROWS_PER_SALT, lookup_join, skew_join
from botsieve.operators.rules import (
    BurstRule,
    WindowRule,
    apply_rules_to_seconds,
    label_seconds,
    with_second_flags,
)
from botsieve.operators.running import (
    preceding_max,
    lookup_as_of,
    following_min,
    with_running_aggregates,
    total,
    with_merged_span_start,
)
from botsieve.operators.timeline import SECOND_KEY, count_clicks_per_second
from botsieve.session import truncate_lineage

_BAN_STRIDE_MICROS = SECONDS_PER_MINUTE * MICROS_PER_SECOND


def filter_valid_bans(bans: DataFrame) -> DataFrame:
    """Deduplicate bans and drop those that end before they start."""
    is_valid = col("banned_due").isNull() | (col("banned_due") >= col("banned_since"))
    return (
        bans.select("bot_ip", "banned_since", "banned_due").filter(is_valid).distinct()
    )


def _ban_end_second() -> Column:
    return coalesce(unix_seconds("banned_due"), lit(LONG_MAX))


def merge_ban_intervals(bans: DataFrame) -> DataFrame:
    """Merge each address's overlapping bans into disjoint intervals, each with its ``ban_count``."""
    intervals = (
        filter_valid_bans(bans)
        .groupBy("bot_ip", unix_micros("banned_since").alias("since"))
        .agg(
            F.max(coalesce(unix_micros("banned_due"), lit(LONG_MAX))).alias("due"),
            count("*").alias("bans"),
        )
    )
    return (
        with_merged_span_start(
            truncate_lineage(intervals), ["bot_ip"], "since", "due", _BAN_STRIDE_MICROS
        )
        .groupBy("bot_ip", timestamp_micros("chain_start").alias("banned_since"))
        .agg(
            timestamp_micros(nullif(F.max("due"), lit(LONG_MAX))).alias("banned_due"),
            F.sum("bans").alias("ban_count"),
        )
    )


def build_ban_timeline(bans: DataFrame) -> DataFrame:
    """Split bans into disjoint intervals of whole seconds, each attributed to the earliest ban that covers it.

    Returns ``ip``, the interval's first second as ``event_time``, its ``last_time`` and that ban's ``banned_since``.
    """
    intervals = (
        filter_valid_bans(bans)
        .groupBy(col("bot_ip").alias("ip"), unix_micros("banned_since").alias("since"))
        .agg(F.max(_ban_end_second()).alias("last_time"))
    )
    banned_since = timestamp_micros("since")
    return (
        with_running_aggregates(
            intervals,
            ["ip"],
            "since",
            _BAN_STRIDE_MICROS,
            reach=preceding_max("last_time"),
        )
        .filter(col("reach").isNull() | (col("reach") < col("last_time")))
        .select(
            "ip",
            greatest(ceil_epoch_seconds(banned_since), try_add("reach", lit(1))).alias(
                "event_time"
            ),
            "last_time",
            banned_since.alias("banned_since"),
        )
        .filter(col("event_time") <= col("last_time"))
    )


def with_ban_start(df: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return each distinct ``ip, event_time`` with its row count as ``weight``, and ``banned_since`` if banned."""
    probes = df.filter("ip IS NOT NULL AND event_time IS NOT NULL")
    return lookup_as_of(probes, timeline, ["ip"], "event_time").selectExpr(
        *SECOND_KEY,
        "weight",
        "if(event_time <= fact.last_time, fact.banned_since, NULL) AS banned_since",
    )


def flag_banned_clicks(clicks: DataFrame, timeline: DataFrame) -> DataFrame:
    """Keep every row and add ``is_blocked`` and ``banned_since``, the earliest start of a ban that covers it."""
    # Keep hot keys in the lookup even when they are not banned, so that the join can salt them.
    ban_lookup = with_ban_start(clicks, timeline).filter(
        f"banned_since IS NOT NULL OR weight > {ROWS_PER_SALT}"
    )
    return lookup_join(clicks, ban_lookup, SECOND_KEY, "left").selectExpr(
        *clicks.columns, "banned_since IS NOT NULL AS is_blocked", "banned_since"
    )


def filter_human_traffic(
    clicks: DataFrame,
    bans: DataFrame,
    window_rule: WindowRule = WindowRule(),
    burst_rule: BurstRule = BurstRule(),
) -> DataFrame:
    """Return the clicks that are not flagged by either rule or covered by a ban."""
    timeline = truncate_lineage(build_ban_timeline(bans))
    labelled = apply_rules_to_seconds(
        count_clicks_per_second(clicks), by_window=window_rule, by_burst=burst_rule
    )
    banned_ips = timeline.select("ip", lit(True).alias("has_bans")).distinct()
    candidates = truncate_lineage(
        skew_join(
            labelled.withColumn("is_removed", expr("by_window OR by_burst")),
            banned_ips,
            ["ip"],
            "left",
        )
        .filter("is_removed OR has_bans")
        .select(*SECOND_KEY, "clicks", "is_removed")
    )
    # Unflagged seconds have too few clicks to skew the join, so their exact click count is not needed.
    ban_flags = with_ban_start(
        candidates.filter("NOT is_removed"), timeline
    ).selectExpr(
        *SECOND_KEY, "weight AS clicks", "banned_since IS NOT NULL AS is_removed"
    )
    clicks_with_flags = with_second_flags(
        clicks, candidates.unionByName(ban_flags), ["is_removed"]
    )
    return clicks_with_flags.filter("NOT is_removed").drop("is_removed")


def compute_ban_impact(
    bans: DataFrame, clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Count the clicks and bot clicks that each distinct ban covers, with the first and last click times.

    Counts are differences of running totals at a ban's endpoints, so the cost does not depend on how bans overlap.
    """
    bans = filter_valid_bans(bans)
    endpoints = bans.select(
        "*",
        col("bot_ip").alias("ip"),
        posexplode(array(ceil_epoch_seconds("banned_since"), _ban_end_second())).alias(
            "is_last", "event_time"
        ),
    )
    second_counts = label_seconds(clicks, rule).select(
        "ip", "event_time", "clicks", when(col("is_bot"), col("clicks")).alias("bots")
    )
    timeline = truncate_lineage(
        skew_join(
            second_counts,
            bans.select(col("bot_ip").alias("ip")).distinct(),
            ["ip"],
            "left_semi",
        )
        .unionByName(endpoints.select("ip", "event_time"), allowMissingColumns=True)
        .groupBy("ip", "event_time")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in ("clicks", "bots"))
        )
    )
    clicked_at = when(col("clicks") > 0, col("event_time"))
    running_totals = with_running_aggregates(
        timeline,
        ["ip"],
        "event_time",
        clicks_before=total("clicks"),
        bots_before=total("bots"),
        previous_click=preceding_max(clicked_at),
        next_click=following_min(clicked_at),
    )

    is_last = col("is_last") == 1

    def sum_during_ban(name: str) -> Column:
        return F.sum(
            when(is_last, col(f"{name}_before") + col(name)).otherwise(
                -col(f"{name}_before")
            )
        )

    def nearest_click_time(at_endpoint: Column, fallback_col: str) -> Column:
        return when(
            sum_during_ban("clicks") > 0,
            F.max(when(at_endpoint, coalesce(clicked_at, fallback_col))),
        )

    return (
        skew_join(endpoints, running_totals, SECOND_KEY)
        .groupBy(*bans.columns)
        .agg(
            sum_during_ban("clicks").alias("click_count"),
            sum_during_ban("bots").alias("bot_clicks"),
            nearest_click_time(~is_last, "next_click").alias("first_click_time"),
            nearest_click_time(is_last, "previous_click").alias("last_click_time"),
        )
    )
