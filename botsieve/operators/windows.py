"""Operators that materialize sliding windows: click counts, window members and per-IP bot evidence.

``rules.detect_bots_windowed`` is cheaper if only click labels are needed. Use these operators when the windows
themselves are required. A window is identified by ``window_start``; ``window_end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    unix_micros,
    xxhash64,
)

from botsieve.functions.identifiers import ipv4_subnet, text_digest
from botsieve.operators.joins import lookup_join
from botsieve.operators.rules import WindowRule
from botsieve.operators.running import with_merged_span_start
from botsieve.operators.timeline import (
    BLOCK_COLUMNS,
    SECOND_KEY,
    block_window_spec,
    count_clicks_per_second,
    count_clicks_in_blocks,
    assign_time_blocks,
    drop_block_overlap,
)
from botsieve.session import truncate_lineage, estimate_task_count

CLICKS_PER_PART = 1_000
IDS_PER_PART = 250_000

# A subnet has up to 256 rows per second, so it uses smaller time blocks than a single IP.
_SUBNET_BLOCK_SIZE = 128


def _window_end(rule: WindowRule) -> Column:
    return try_add("window_start", lit(rule.window_s)).alias("window_end")


def _require_one_second_slide(rule: WindowRule) -> None:
    if rule.slide_s != 1:
        raise ValueError(
            f"This operator needs windows that slide by one second: {rule}"
        )


def count_block_windows(
    blocks: DataFrame, rule: WindowRule, keys: Sequence[str] = ("ip",)
) -> DataFrame:
    """Count clicks per window starting in each block. Blocks must include ``rule.after`` seconds past their end.

    Uses a sweep line: the count changes only when a second enters or leaves the window. Sorting these edges once
    gives runs of windows with equal counts. The runs are exploded last, so no task buffers a row per window.

    Needs no shuffle if ``blocks`` is already partitioned by ``block`` and a subset of the keys.
    """
    entry_edge = struct(
        (col("offset") - rule.before).alias("edge"), col("clicks").alias("change")
    )
    exit_edge = struct(
        (col("offset") + 1).alias("edge"), (-col("clicks")).alias("change")
    )
    edges = blocks.select(
        *keys,
        "block",
        "block_size",
        explode(array(entry_edge, exit_edge)).alias("step"),
    )
    window_spec = block_window_spec(keys, "edge")
    runs = edges.select(*keys, "block", "block_size", "step.*").withColumns(
        {
            "click_count": F.sum("change").over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_edge": lead("edge").over(window_spec),
        }
    )
    block_start = try_multiply("block", "block_size")
    first_offset = greatest("edge", lit(0))
    first_offset += pmod(
        -(block_start % rule.slide_s + first_offset), lit(rule.slide_s)
    )
    last_offset = least("next_edge", "block_size") - 1
    return (
        runs.filter((col("click_count") > 0) & (first_offset <= last_offset))
        .withColumn(
            "start", explode(sequence(first_offset, last_offset, lit(rule.slide_s)))
        )
        .select(
            *keys,
            "block",
            (block_start + col("start")).alias("window_start"),
            "click_count",
        )
    )


def window_click_counts(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return ``ip, window_start, window_end, click_count`` for every non-empty window.

    Each click belongs to several windows. That fan-out happens after the last shuffle, on per-second counts.
    The input is counted first so that the number of tasks, rather than their size, scales with the data.
    """
    blocks = count_clicks_in_blocks(
        clicks, 0, rule.after, estimate_task_count(clicks.sparkSession, clicks.count())
    )
    return with_window_end(count_block_windows(blocks, rule), rule)


def with_window_end(counts: DataFrame, rule: WindowRule) -> DataFrame:
    """Add ``window_end`` and select ``ip, window_start, window_end, click_count``."""
    return counts.select("ip", "window_start", _window_end(rule), "click_count")


def flag_hot_windows(windows: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Add ``is_hot``: whether a window's ``click_count`` reaches the threshold."""
    return windows.withColumn("is_hot", col("click_count") >= rule.threshold)


def _compute_covering_counts(blocks: DataFrame, rule: WindowRule) -> DataFrame:
    frames = [
        f"RANGE BETWEEN {lag} PRECEDING AND {rule.after - lag} FOLLOWING"
        for lag in range(rule.window_s)
    ]
    counts_sql = ", ".join(
        f"sum(clicks) OVER (PARTITION BY ip, block ORDER BY offset {frame})"
        for frame in frames
    )
    return drop_block_overlap(
        blocks.selectExpr("*", f"array({counts_sql}) AS window_counts")
    )


def with_covering_counts(
    seconds: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Add ``window_counts`` to per-second counts. Element ``n`` is for the window starting ``n`` seconds earlier."""
    return _compute_covering_counts(
        assign_time_blocks(seconds, rule.before, rule.after), rule
    )


def _find_high_volume_seconds(
    clicks: DataFrame, rule: WindowRule, limit: int, n_tasks: int
) -> DataFrame:
    """Return ``with_covering_counts`` rows for the seconds in any window with more than ``limit`` clicks.

    Blocks with at most ``limit`` clicks, including overlap, cannot contain such a window and are pruned first.
    """
    total = F.sum("clicks").over(Window.partitionBy("ip", "block"))
    candidates = (
        count_clicks_in_blocks(clicks, rule.before, rule.after, n_tasks)
        .withColumn("seen", total)
        .filter(f"seen > {limit}")
    )
    seconds = candidates.groupBy(*SECOND_KEY, *BLOCK_COLUMNS).agg(
        F.sum("clicks").alias("clicks")
    )
    return _compute_covering_counts(seconds, rule).filter(
        array_max("window_counts") > limit
    )


def window_click_members(
    clicks: DataFrame,
    rule: WindowRule = WindowRule(),
    clicks_per_part: int = CLICKS_PER_PART,
) -> DataFrame:
    """Return ``window_click_counts`` rows with ``members``, an unordered array of the window's clicks.

    A second with more than ``clicks_per_part`` clicks is salted by a hash of ``event_id`` into parts of about that
    size, and any window containing it is returned as one row per ``part``. This keeps every member while bounding
    array size for skewed IPs.

    Clicks are shuffled once, with the task count scaled to the input size. Each window is then sliced from the array
    of clicks starting at its first second, so the duplicates across overlapping windows are never sorted or grouped.
    """
    clicks = clicks.dropna(subset=list(SECOND_KEY))
    n_tasks = estimate_task_count(clicks.sparkSession, clicks.count())
    # Only windows above clicks_per_part can be split. For all others, the click count is the array size.
    part_counts = _find_high_volume_seconds(
        clicks, rule, clicks_per_part, n_tasks
    ).selectExpr(
        *SECOND_KEY,
        "window_counts",
        f"ceil(clicks / {clicks_per_part}) AS parts",
        "clicks AS weight",
    )
    salted_clicks = lookup_join(clicks, part_counts, SECOND_KEY, "left").select(
        *SECOND_KEY,
        pmod(xxhash64("event_id"), coalesce("parts", lit(1))).alias("part"),
        struct(*(name for name in clicks.columns if name != "ip")).alias("member"),
        "window_counts",
    )
    seconds = (
        assign_time_blocks(salted_clicks, 0, rule.after)
        .repartition(n_tasks, "ip", "block", "part")
        .groupBy(*SECOND_KEY, "part", *BLOCK_COLUMNS)
        .agg(
            collect_list("member").alias("members"),
            first("window_counts").alias("window_counts"),
        )
    )
    window_spec = block_window_spec(["ip", "part"])
    frames = [
        window_spec.rangeBetween(0, rule.after - lag) for lag in range(rule.window_s)
    ]
    seconds_with_lookahead = seconds.withColumns(
        {
            "following": flatten(collect_list("members").over(frames[0])),
            "sizes": array(*(F.sum(size("members")).over(frame) for frame in frames)),
            "previous": F.lag("offset", 1, -1).over(window_spec),
        }
    )
    window_start = try_subtract("event_time", "back")
    start_offset = col("offset") - col("back")
    return (
        seconds_with_lookahead.select("*", posexplode("sizes").alias("back", "size"))
        .filter(start_offset.between(col("previous") + 1, col("block_size") - 1))
        .withColumn("window_start", window_start)
        .filter(col("window_start") % rule.slide_s == 0)
        .select(
            "ip",
            "window_start",
            _window_end(rule),
            coalesce(get("window_counts", "back"), "size").alias("click_count"),
            "part",
            F.slice("following", 1, col("size").cast("int")).alias("members"),
        )
    )


def explode_window_members(windows: DataFrame) -> DataFrame:
    """Explode ``members`` into one row per window and click, with the window's ``is_hot`` flag as ``is_bot``."""
    return windows.select("ip", inline("members"), col("is_hot").alias("is_bot"))


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Drop duplicate labels from overlapping windows, leaving one or two rows per click."""
    return labels.distinct()


def resolve_click_labels(labels: DataFrame) -> DataFrame:
    """Return one row per click, with ``is_bot`` true if any of its labels is true."""
    click_columns = [name for name in labels.columns if name != "is_bot"]
    return labels.groupBy(*click_columns).agg(bool_or("is_bot").alias("is_bot"))


def with_window_stats(seconds: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Add summary statistics for the windows that contain each second.

    Adds ``hot_windows``, ``peak_count``, ``first_hot_start`` and ``last_hot_start``. The last two are null if no
    window is hot.
    """
    _require_one_second_slide(rule)
    hot_lag_exprs = [
        f"if(window_counts[{lag}] >= {rule.threshold}, {lag}, NULL)"
        for lag in range(rule.window_s)
    ]
    return (
        with_covering_counts(seconds, rule)
        .selectExpr(
            "*", f"array_compact(array({', '.join(hot_lag_exprs)})) AS hot_backs"
        )
        .selectExpr(
            *seconds.columns,
            "size(hot_backs) AS hot_windows",
            "array_max(window_counts) AS peak_count",
            "try_subtract(event_time, array_max(hot_backs)) AS first_hot_start",
            "try_subtract(event_time, array_min(hot_backs)) AS last_hot_start",
        )
    )


def click_window_verdicts(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Add ``is_bot`` to each click, with the supporting statistics ``hot_windows, peak_count, first_hot_start``."""
    window_stats = with_window_stats(
        count_clicks_per_second(clicks), rule
    ).withColumnRenamed("clicks", "weight")
    return lookup_join(clicks, window_stats.drop("last_hot_start"), SECOND_KEY).select(
        *clicks.columns,
        "hot_windows",
        "peak_count",
        "first_hot_start",
        (col("hot_windows") > 0).alias("is_bot"),
    )


def with_trailing_window(
    seconds: DataFrame, rule: WindowRule, **extra_aggs: Column
) -> DataFrame:
    """Add ``window_start``, ``click_count`` and the named aggregates over the trailing window ending at each second.

    Any window can be shifted back to end at its last click without losing clicks. Trailing windows are therefore
    enough to find the peak window, or the earliest window meeting a condition that stays true as clicks are added.
    """
    _require_one_second_slide(rule)
    frame = block_window_spec().rangeBetween(-rule.before, 0)
    aggs = {"click_count": F.sum("clicks"), **extra_aggs}
    blocks = assign_time_blocks(seconds, rule.before, 0).withColumns(
        {name: agg.over(frame) for name, agg in aggs.items()}
    )
    return drop_block_overlap(blocks).withColumn(
        "window_start", try_subtract("event_time", lit(rule.before))
    )


def compute_peak_counts(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return ``ip, peak_count``: each IP's maximum click count in any one window."""
    windows = with_trailing_window(count_clicks_per_second(clicks), rule)
    return windows.groupBy("ip").agg(F.max("click_count").alias("peak_count"))


def _get_peak_window_clicks(clicks: DataFrame, rule: WindowRule) -> DataFrame:
    """Return the clicks in each bot IP's peak window (the earliest on ties), with the window's start and count."""
    peak = F.min(
        struct(
            (-col("click_count")).alias("rank"),
            "event_time",
            "window_start",
            "click_count",
        )
    )
    peak_seconds = (
        with_trailing_window(count_clicks_per_second(clicks), rule)
        .filter(col("click_count") >= rule.threshold)
        .groupBy("ip")
        .agg(peak.alias("peak"))
        .select(
            "ip",
            "peak.window_start",
            "peak.click_count",
            col("peak.click_count").alias("weight"),
            explode(sequence("peak.window_start", "peak.event_time")).alias(
                "event_time"
            ),
        )
    )
    return lookup_join(
        clicks.select(*SECOND_KEY, "event_id"),
        peak_seconds,
        SECOND_KEY,
        screen_by=["ip"],
    )


def split_peak_windows(
    clicks: DataFrame,
    rule: WindowRule = WindowRule(),
    clicks_per_part: int = IDS_PER_PART,
) -> DataFrame:
    """Return each bot IP's peak window with its ``event_ids``, split into parts that are ordered by ``part``.

    Clicks are range-partitioned by IP, time and ID into parts of up to about ``clicks_per_part`` clicks, so a skewed
    IP is spread across tasks.
    """
    members = truncate_lineage(_get_peak_window_clicks(clicks, rule))
    partitioned = members.repartitionByRange(
        members.count() // clicks_per_part + 1, *SECOND_KEY, "event_id"
    )
    sorted_events = sort_array(collect_list(struct("event_time", "event_id")))
    return (
        partitioned.withColumn("part", spark_partition_id())
        .groupBy("ip", "window_start", "click_count", "part")
        .agg(array_join(sorted_events["event_id"], ",").alias("event_ids"))
    )


def peak_window_members(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Concatenate the parts from ``split_peak_windows`` into one string per IP, limited to about 50 million IDs."""
    sorted_parts = sort_array(collect_list(struct("part", "event_ids")))
    windows = split_peak_windows(clicks, rule).groupBy(
        "ip", "window_start", "click_count"
    )
    return windows.agg(array_join(sorted_parts["event_ids"], ",").alias("event_ids"))


def hot_episodes(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Merge each IP's overlapping or adjacent hot windows into episodes, with click, URL and peak counts."""
    spans = truncate_lineage(
        with_window_stats(count_clicks_per_second(clicks), rule)
        .filter(col("hot_windows") > 0)
        .groupBy("ip", "first_hot_start")
        .agg(
            try_add(F.max("last_hot_start"), lit(rule.window_s)).alias("hot_until"),
            F.max("peak_count").alias("peak_count"),
            collect_list(struct("event_time", col("clicks").alias("weight"))).alias(
                "seconds"
            ),
        )
    )
    episode_seconds = with_merged_span_start(
        spans, ["ip"], "first_hot_start", "hot_until"
    ).select(
        "ip",
        inline("seconds"),
        col("chain_start").alias("episode_start"),
        "hot_until",
        "peak_count",
    )
    return (
        lookup_join(
            clicks.select(*SECOND_KEY, text_digest("url").alias("url")),
            episode_seconds,
            SECOND_KEY,
        )
        .groupBy("ip", "episode_start")
        .agg(
            F.max("hot_until").alias("episode_end"),
            count("*").alias("click_count"),
            count_distinct("url").alias("url_count"),
            F.max("peak_count").alias("peak_count"),
        )
    )


def detection_delay(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Compute the earliest possible detection time for each bot IP, based on the ``received_at`` of its clicks.

    A window triggers an alert when its ``threshold``-th click arrives, so only the first ``threshold`` arrivals per
    second are needed. Spark pushes that limit down before the shuffle.
    """
    arrival_rank = row_number().over(
        Window.partitionBy("ip", "event_time").orderBy("received_at")
    )
    first_arrivals = clicks.select(
        "ip", "event_time", "received_at", arrival_rank.alias("rank")
    ).filter(col("rank") <= rule.threshold)
    seconds = count_clicks_per_second(
        first_arrivals, collect_list("received_at").alias("arrivals")
    )
    alert = struct(
        get("in_window", rule.threshold - 1).alias("detected_at"),
        "window_start",
        get("in_window", 0).alias("first_at"),
    )
    first_alerts = (
        with_trailing_window(seconds, rule, in_window=collect_list("arrivals"))
        .filter(col("click_count") >= rule.threshold)
        .withColumn("in_window", sort_array(flatten("in_window")))
        .groupBy("ip")
        .agg(F.min(alert).alias("alarm"))
        .select(
            "ip",
            "alarm.window_start",
            "alarm.detected_at",
            (unix_micros("alarm.detected_at") - unix_micros("alarm.first_at")).alias(
                "delay_micros"
            ),
        )
    )
    weighted_alerts = first_alerts.join(
        clicks.groupBy("ip").agg(count("*").alias("weight")), "ip"
    )
    return (
        lookup_join(
            clicks.select("ip", "received_at"),
            weighted_alerts,
            ["ip"],
            screen_by=["ip"],
        )
        .groupBy(*first_alerts.columns)
        .agg(count_if(col("received_at") > col("detected_at")).alias("later_clicks"))
    )


def subnet_bursts(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Return the windows in which a /24 subnet reaches the threshold but none of its individual IPs does."""
    seconds = (
        count_clicks_per_second(clicks)
        .withColumn("subnet", ipv4_subnet(col("ip")))
        .filter("subnet IS NOT NULL")
    )
    # A window ends at most ``after`` seconds past the block it starts in, so the overlap covers all its clicks.
    blocks = assign_time_blocks(seconds, 0, rule.after, min_size=_SUBNET_BLOCK_SIZE)
    blocks = rule.with_peak(blocks, "subnet_peak", keys=["subnet"])
    return (
        count_block_windows(
            blocks.filter(col("subnet_peak") >= rule.threshold), rule, ["subnet", "ip"]
        )
        .groupBy("subnet", "block", "window_start")
        .agg(
            F.sum("click_count").alias("click_count"),
            count("*").alias("ip_count"),
            F.max("click_count").alias("top_ip_clicks"),
        )
        .filter(
            (col("click_count") >= rule.threshold)
            & (col("top_ip_clicks") < rule.threshold)
        )
        .drop("block")
    )
