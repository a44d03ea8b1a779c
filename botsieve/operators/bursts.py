"""Individual stages of the burst rule: spans, burst clicks, burst starts, sessions and bans.

``rules.detect_bots_sessionized`` produces the same verdicts in one step; these stages expose the intermediate values.
They operate on one row per IP and second, because clicks in the same second differ only in rank, and the burst clicks
are always the last ones in that second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from botsieve.functions.epoch import distance, try_epoch_to_timestamp
from botsieve.operators.joins import lookup_join, skew_join
from botsieve.operators.rules import BurstRule
from botsieve.operators.running import preceding_max, with_running_aggregates, total
from botsieve.operators.timeline import (
    SECOND_KEY,
    block_window_spec,
    count_clicks_per_second,
    assign_time_blocks,
    drop_block_overlap,
)
from botsieve.session import truncate_lineage

# An (IP, second) with more clicks than this is a hot key (a flood) and is never fully ranked in a single task.
FLOOD_CLICKS = 100_000


def with_burst_spans(seconds: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return ``ip, event_time, spans``, with a span for each of the first ``threshold - 1`` clicks in a second.

    A span is the time since the ``threshold - 1``-th preceding click, or null if the IP has too few earlier clicks.
    Clicks ranked beyond the array have a span of 0. Counts are capped before numbering, because no later click looks
    back further than the last ``threshold - 1`` clicks of a second.
    """
    lag = rule.threshold - 1
    capped = seconds.select(
        "ip", "event_time", least("clicks", lit(lag)).alias("clicks")
    )
    numbered = with_running_aggregates(
        capped, ["ip"], "event_time", earlier=total("clicks")
    ).select(
        "ip",
        col("event_time").alias("click_time"),
        explode(sequence("earlier", col("earlier") + col("clicks") - 1)).alias(
            "position"
        ),
    )
    lagged = assign_time_blocks(numbered, lag, 0, "position").withColumn(
        "span",
        distance("click_time", F.lag("click_time", lag).over(block_window_spec())),
    )
    return (
        drop_block_overlap(lagged)
        .groupBy("ip", col("click_time").alias("event_time"))
        .agg(
            sort_array(collect_list(struct("position", "span")))["span"].alias("spans")
        )
    )


def flag_burst_activity(blocks: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Add ``burst_clicks``, the number of burst clicks in each second, to per-second counts in time blocks."""
    excess_clicks = rule.clicks_in_span() - (rule.threshold - 1)
    return blocks.withColumn(
        "burst_clicks", greatest(least(excess_clicks, col("clicks")), lit(0))
    )


def flag_burst_starts(blocks: DataFrame) -> DataFrame:
    """Add ``starts_burst``: whether the second contains a burst click that follows a non-burst click."""
    continues_burst = (col("burst_clicks") == col("clicks")) & (
        F.lag("burst_clicks", 1, 0).over(block_window_spec()) > 0
    )
    return blocks.withColumn(
        "starts_burst", (col("burst_clicks") > 0) & ~continues_burst
    )


def flag_burst_seconds(seconds: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Add ``burst_clicks`` and ``starts_burst`` to per-second counts."""
    # Look back two spans: a burst start depends on the previous active second, which needs its own span of lookback.
    return drop_block_overlap(
        flag_burst_starts(
            flag_burst_activity(assign_time_blocks(seconds, 2 * rule.span_s, 0), rule)
        )
    )


def assign_bot_sessions(seconds: DataFrame) -> DataFrame:
    """Add ``session_no``, the running count of burst starts per IP, including the current second."""
    start_flag = col("starts_burst").cast("long")
    counted = with_running_aggregates(
        seconds, ["ip"], "event_time", session_no=total(start_flag)
    )
    return counted.withColumn("session_no", col("session_no") + start_flag)


def with_last_burst_time(seconds: DataFrame) -> DataFrame:
    """Add ``last_burst_time``, the last burst second of the whole session; null before the first burst."""
    last_bursts = (
        seconds.filter(col("burst_clicks") > 0)
        .groupBy("ip", "session_no")
        .agg(F.max("event_time").alias("last_burst_time"))
    )
    return skew_join(seconds, last_bursts, ["ip", "session_no"], "left")


def flag_banned_clicks(df: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Add ``is_bot``: true from a session's first second until ``ban_s`` seconds after its last burst click."""
    is_before_end = col("event_time") <= col("last_burst_time")
    is_banned = is_before_end | (
        distance("event_time", "last_burst_time") <= rule.ban_s
    )
    return df.withColumn("is_bot", coalesce(is_banned, lit(False)))


def _with_rank_in_second(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn(
        "place", row_number().over(Window.partitionBy(*SECOND_KEY).orderBy("event_id"))
    )


def _join_stages_to_clicks(
    clicks: DataFrame, seconds: DataFrame, stages: DataFrame, rule: BurstRule
) -> DataFrame:
    """Join per-second ``stages`` to clicks and add ``place``, each click's rank within its second.

    The ranking and the join share one shuffle. Stage values are identical after the first ``threshold`` clicks of a
    second, so for hot keys only those clicks are ranked and the rest get ``place`` 0.
    """
    hot_keys = seconds.filter(col("clicks") > FLOOD_CLICKS).select(
        *SECOND_KEY, col("clicks").alias("weight")
    )
    if hot_keys.isEmpty():
        return _with_rank_in_second(clicks).join(stages, [*SECOND_KEY])
    flagged = lookup_join(
        clicks, hot_keys.withColumn("is_flood", lit(True)), SECOND_KEY, "left"
    )
    regular_clicks, hot_clicks = (
        flagged.filter(f"is_flood IS {null_check}").drop("is_flood")
        for null_check in ("NULL", "NOT NULL")
    )
    first_event_ids = (
        _with_rank_in_second(hot_clicks)
        .filter(col("place") <= rule.threshold)
        .groupBy(*SECOND_KEY)
        .agg(sort_array(collect_list("event_id")).alias("leaders"))
    )
    hot_stages = stages.join(first_event_ids, [*SECOND_KEY]).withColumn(
        "weight", col("clicks")
    )
    rank = array_position("leaders", col("event_id"))
    ranked_hot_clicks = lookup_join(hot_clicks, hot_stages, SECOND_KEY).withColumn(
        "place", rank
    )
    return (
        _with_rank_in_second(regular_clicks)
        .join(stages, [*SECOND_KEY])
        .unionByName(ranked_hot_clicks.drop("leaders"))
    )


def burst_click_trace(clicks: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return every stage of the burst rule for each click. Clicks in the same second are ordered by ``event_id``."""
    clicks = clicks.select("event_id", "ip", "event_time")
    seconds = truncate_lineage(
        flag_burst_seconds(count_clicks_per_second(clicks), rule)
    )
    sessions = flag_banned_clicks(
        with_last_burst_time(assign_bot_sessions(seconds)), rule
    )
    traced = _join_stages_to_clicks(
        clicks,
        seconds,
        sessions.join(with_burst_spans(seconds, rule), [*SECOND_KEY]),
        rule,
    )

    rank = col("place")
    has_span = rank.between(1, rule.threshold - 1)
    span = when(has_span, get("spans", (rank - 1).cast("int"))).otherwise(lit(0))
    return traced.select(
        *clicks.columns,
        span.alias("span_seconds"),
        coalesce(span <= rule.span_s, lit(False)).alias("is_burst"),
        (col("starts_burst") & (rank == col("clicks") - col("burst_clicks") + 1)).alias(
            "burst_start"
        ),
        "session_no",
        "last_burst_time",
        "is_bot",
    )


def burst_ban_intervals(clicks: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return one ban per run of consecutive burst clicks, from its first click to ``ban_s`` seconds after its last."""
    bursts = truncate_lineage(
        flag_burst_seconds(count_clicks_per_second(clicks), rule).filter(
            col("burst_clicks") > 0
        )
    )
    start_time = when(col("starts_burst"), col("event_time"))
    return (
        with_running_aggregates(
            bursts, ["ip"], "event_time", earlier_start=preceding_max(start_time)
        )
        .groupBy("ip", coalesce(start_time, "earlier_start").alias("first_time"))
        .agg(
            F.max("event_time").alias("last_time"),
            F.sum("burst_clicks").alias("burst_clicks"),
        )
        .select(
            col("ip").alias("bot_ip"),
            try_epoch_to_timestamp("first_time").alias("banned_since"),
            try_epoch_to_timestamp("last_time", rule.ban_s).alias("banned_due"),
            "burst_clicks",
        )
    )
