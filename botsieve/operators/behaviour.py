"""Per-address behaviour over time: activity profiles, sessions, click intervals and repeat offences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from botsieve.functions.epoch import SECONDS_PER_DAY, distance, floor_div
from botsieve.functions.identifiers import text_digest
from botsieve.operators.joins import skew_join
from botsieve.operators.registry import TTL_S
from botsieve.operators.rules import WindowRule, label_seconds
from botsieve.operators.running import (
    merge_activity_spans,
    preceding_max,
    with_running_aggregates,
    with_merged_span_start,
)
from botsieve.operators.timeline import (
    count_clicks_per_second,
    assign_time_blocks,
    drop_block_overlap,
)
from botsieve.session import truncate_lineage

VISIT_GAP_S = 1_800


def per_second_counts_with_peak(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return per-second counts with ``peak_count``, the highest click count of any window around each second."""
    return drop_block_overlap(
        rule.with_peak(
            assign_time_blocks(count_clicks_per_second(clicks), rule.before, rule.after)
        )
    )


def with_gap(seconds: DataFrame) -> DataFrame:
    """Add ``previous_time``, the address's preceding second in ``seconds``, and the ``gap`` since then."""
    lagged = with_running_aggregates(
        seconds, ["ip"], "event_time", previous_time=preceding_max("event_time")
    )
    return lagged.withColumn("gap", distance("event_time", "previous_time"))


def count_distinct_urls(clicks: DataFrame) -> DataFrame:
    """Return ``ip, url_count``: the number of distinct URLs per address, or 0 if all are null."""
    return clicks.groupBy("ip").agg(
        count_distinct(text_digest("url")).alias("url_count")
    )


def activity_counts(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Return volume metrics per address: ``ip, click_count, peak_count, url_count, active_seconds``."""
    volume = (
        per_second_counts_with_peak(clicks, rule)
        .groupBy("ip")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.max("peak_count").alias("peak_count"),
            count("*").alias("active_seconds"),
        )
    )
    counts = volume.join(count_distinct_urls(clicks), "ip")
    return counts.select(
        "ip", "click_count", "peak_count", "url_count", "active_seconds"
    )


def activity_profile(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Return one row per address with its volume, bot clicks, time span and median gap between clicks.

    The median is computed from a histogram of gaps. Distinct gaps sum to at most the address's time span, so there
    are fewer than ``sqrt(2 * span)`` of them: about 720 for three days, regardless of the number of clicks.
    """
    is_bot = col("peak_count") >= rule.threshold
    histogram = (
        with_gap(per_second_counts_with_peak(clicks, rule))
        .groupBy("ip", "gap")
        .agg(
            count("*").alias("seconds"),
            F.sum("clicks").alias("clicks"),
            F.sum(when(is_bot, col("clicks")).otherwise(0)).alias("bot_clicks"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max("peak_count").alias("peak_count"),
        )
    )
    # An address's first second has a null gap and sorts first, so it serves as the bin for same-second (zero) gaps.
    ip_window = Window.partitionBy("ip")
    click_count = F.sum("clicks").over(ip_window)
    zero_gaps = click_count - F.sum("seconds").over(ip_window)
    cumulative_gap_count = (
        zero_gaps + F.sum("seconds").over(ip_window.orderBy(asc_nulls_first("gap"))) - 1
    )
    reached_median = (click_count > 1) & (
        cumulative_gap_count >= floor_div(click_count, 2)
    )
    profile = (
        histogram.withColumn("candidate", when(reached_median, coalesce("gap", lit(0))))
        .groupBy("ip")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum("bot_clicks").alias("bot_clicks"),
            F.sum("seconds").alias("active_seconds"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("peak_count").alias("peak_count"),
            F.min("candidate").alias("median_gap"),
        )
    )
    return profile.join(count_distinct_urls(clicks), "ip").select(
        *profile.columns[:3], "url_count", *profile.columns[3:]
    )


def sessionize_clicks(
    clicks: DataFrame, gap_s: int = VISIT_GAP_S, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return ``ip, first_time, last_time, click_count, bot_clicks`` per session, splitting at gaps above ``gap_s``."""
    spans = label_seconds(clicks, rule).select(
        "ip",
        col("event_time").alias("first_time"),
        col("event_time").alias("last_time"),
        col("clicks").alias("click_count"),
        when(col("is_bot"), col("clicks")).otherwise(0).alias("bot_clicks"),
    )
    return merge_activity_spans(spans, gap_s, ["click_count", "bot_clicks"])


def find_fixed_interval_runs(
    clicks: DataFrame, min_length: int = 20, min_gap_s: int = 2
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` active seconds separated by exactly the same gap."""
    gaps = with_gap(clicks.select("ip", "event_time").distinct()).filter(
        col("gap") >= min_gap_s
    )
    # Few gaps recur often enough to form a run, so filtering out the rest early keeps the interval merge small.
    frequent_gaps = (
        gaps.groupBy("ip", "gap").count().filter(col("count") >= min_length - 1)
    )
    candidates = truncate_lineage(
        skew_join(gaps, frequent_gaps, ["ip", "gap"], "left_semi")
    )
    return (
        with_merged_span_start(candidates, ["ip", "gap"], "previous_time", "event_time")
        .groupBy(
            "ip",
            col("chain_start").alias("first_time"),
            col("gap").alias("gap_seconds"),
        )
        .agg(
            F.max("event_time").alias("last_time"), (count("*") + 1).alias("run_length")
        )
        .filter(col("run_length") >= min_length)
        .select("ip", "first_time", "last_time", "gap_seconds", "run_length")
    )


def find_repeat_offenders(
    clicks: DataFrame, ttl_s: int = TTL_S, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Find addresses with a bot click at least ``ttl_s`` seconds after their previous bot click."""
    bot_seconds = (
        label_seconds(clicks, rule).filter("is_bot").select("ip", "event_time")
    )
    reoffence_gap = when(col("gap") >= ttl_s, col("gap"))
    return (
        with_gap(bot_seconds)
        .groupBy("ip")
        .agg(
            count(reoffence_gap).alias("relapses"),
            F.min(reoffence_gap).alias("shortest_pause"),
            F.max(reoffence_gap).alias("longest_pause"),
            count_distinct(floor_div("event_time", SECONDS_PER_DAY)).alias(
                "offence_days"
            ),
            F.max("event_time").alias("last_bot_time"),
        )
        .filter(col("relapses") > 0)
    )


def measure_duplicate_click_impact(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Count each bot address's clicks and bot clicks before and after deduplication."""
    second_counts = count_clicks_per_second(
        clicks, count_distinct(struct("type", "url")).alias("kinds")
    )
    blocks = assign_time_blocks(second_counts, rule.before, rule.after)
    labelled = drop_block_overlap(
        rule.with_verdict(rule.with_verdict(blocks), "is_still_bot", count="kinds")
    )
    return (
        labelled.groupBy("ip")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum(when(col("is_bot"), col("clicks")).otherwise(0)).alias("bot_clicks"),
            F.sum("kinds").alias("distinct_clicks"),
            F.sum(when(col("is_still_bot"), col("kinds")).otherwise(0)).alias(
                "distinct_bot_clicks"
            ),
        )
        .filter(col("bot_clicks") > 0)
        .withColumn("is_cleared", col("distinct_bot_clicks") == 0)
    )
