"""Per-address model features: click volume, timing, URL diversity and co-occurrence with other addresses.

Features are derived from exact counts, so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lag,
    lit,
    log,
    log1p,
    struct,
    when,
    xxhash64,
)

from botsieve.functions.epoch import SECONDS_PER_MINUTE, floor_div
from botsieve.functions.identifiers import ipv4_subnet, text_digest
from botsieve.operators.joins import skew_join
from botsieve.operators.rules import WindowRule
from botsieve.operators.timeline import (
    block_window_spec,
    count_clicks_per_second,
    assign_time_blocks,
    drop_block_overlap,
)

# Longer gaps count as pauses, as they carry no information about the click rate.
MAX_PACE_S = 150
# Minimum number of addresses on the same URL or subnet in the same minute that counts as a crowd.
CROWD_SIZE = 3

BEHAVIOUR_FEATURES = (
    "log_clicks",
    "log_peak",
    "log_clicks_per_second",
    "quick_share",
    "pause_share",
    "steady_share",
    "log_steady_steps",
    "url_variety",
    "other_type_share",
)
CROWD_FEATURES = ("url_crowd_share", "subnet_crowd_share", "log_largest_url_crowd")


def is_non_click_event() -> Column:
    """Return whether an event is anything other than a click, such as a scroll. Scripts rarely send these."""
    return ~col("type").eqNullSafe("click")


def behaviour_features(
    clicks: DataFrame, rule: WindowRule = WindowRule(), **period_cols: Column
) -> DataFrame:
    """Compute ``click_count``, ``peak_count`` and the ``BEHAVIOUR_FEATURES`` per address.

    Keyword arguments add grouping columns derived from ``event_time``, such as the hour.
    """
    second_counts = count_clicks_per_second(
        clicks, count_if(is_non_click_event()).alias("other_types")
    )
    raw_gap = col("offset") - lag("offset").over(block_window_spec())
    seconds_with_gaps = drop_block_overlap(
        rule.with_peak(
            assign_time_blocks(
                second_counts, max(2 * MAX_PACE_S, rule.before), rule.after
            )
        )
        .withColumn("gap", when(raw_gap <= MAX_PACE_S, raw_gap))
        .withColumn("previous_gap", lag("gap").over(block_window_spec()))
    )
    gap = col("gap")
    is_steady = (gap >= 2) & (F.abs(gap - col("previous_gap")) <= floor(gap / 4))
    keys = ["ip", *period_cols]
    activity_stats = (
        seconds_with_gaps.withColumns(period_cols)
        .groupBy(*keys)
        .agg(
            F.sum("clicks").alias("click_count"),
            F.max("peak_count").alias("peak_count"),
            count("*").alias("seconds"),
            count_if(gap <= 2).alias("quick_steps"),
            count_if(gap.isNull()).alias("pauses"),
            count_if(is_steady).alias("steady_steps"),
            F.sum("other_types").alias("other_types"),
        )
    )
    url_counts = (
        clicks.withColumns(period_cols)
        .groupBy(*keys)
        .agg(count_distinct(text_digest("url")).alias("urls"))
    )
    click_count = col("click_count")
    active_seconds = col("seconds")
    return activity_stats.join(url_counts, keys).select(
        *keys,
        "click_count",
        "peak_count",
        log(click_count).alias("log_clicks"),
        log("peak_count").alias("log_peak"),
        log(click_count / active_seconds).alias("log_clicks_per_second"),
        (col("quick_steps") / active_seconds).alias("quick_share"),
        (col("pauses") / active_seconds).alias("pause_share"),
        (col("steady_steps") / active_seconds).alias("steady_share"),
        log1p("steady_steps").alias("log_steady_steps"),
        (col("urls") / click_count).alias("url_variety"),
        (col("other_types") / click_count).alias("other_type_share"),
    )


def crowd_features(clicks: DataFrame) -> DataFrame:
    """Compute the ``CROWD_FEATURES`` per address, which measure co-occurrence with others by URL and by subnet."""
    url_and_subnet = array(
        struct(lit(True).alias("is_url"), xxhash64("url").alias("place")),
        struct(
            lit(False).alias("is_url"), xxhash64(ipv4_subnet(col("ip"))).alias("place")
        ),
    )
    crowd_keys = ("is_url", "place", "minute")
    minute_counts = (
        clicks.select(
            "ip",
            floor_div("event_time", SECONDS_PER_MINUTE).alias("minute"),
            inline(url_and_subnet),
        )
        .groupBy("ip", *crowd_keys)
        .agg(count("*").alias("clicks"))
    )
    crowds = (
        minute_counts.groupBy(*crowd_keys)
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") >= CROWD_SIZE)
    )
    is_url = col("is_url")

    def crowd_share(condition: Column) -> Column:
        crowd_clicks = F.sum(
            when(condition & col("crowd").isNotNull(), col("clicks")).otherwise(0)
        )
        return crowd_clicks / F.sum(when(condition, col("clicks")))

    return (
        skew_join(minute_counts, crowds, crowd_keys, "left")
        .groupBy("ip")
        .agg(
            crowd_share(is_url).alias("url_crowd_share"),
            crowd_share(~is_url).alias("subnet_crowd_share"),
            log(coalesce(F.max(when(is_url, col("crowd"))), lit(1))).alias(
                "log_largest_url_crowd"
            ),
        )
    )


def address_features(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Compute all features, one row per address."""
    return behaviour_features(clicks, rule).join(crowd_features(clicks), "ip")
