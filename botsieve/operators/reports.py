"""Bot traffic reports, parameter sweeps for the detection rules, and evaluation against analyst reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    inline,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sha2,
    struct,
    try_divide,
    when,
)

from botsieve.functions.epoch import SECONDS_PER_DAY, floor_to_multiple
from botsieve.functions.identifiers import strip_query_and_fragment
from botsieve.operators.rules import (
    BurstRule,
    WindowRule,
    detect_bots_windowed,
    apply_rules_to_seconds,
    label_seconds,
)
from botsieve.operators.timeline import (
    count_clicks_per_second,
    assign_time_blocks,
    drop_block_overlap,
)
from botsieve.operators.windows import compute_peak_counts

# Inclusive upper bound on the peak count for each review band; anything above the last bound is "high".
REVIEW_BANDS = {"low": 9, "near": 19, "over": 39}


def _sum_clicks_where(condition: Column) -> Column:
    return F.sum(when(condition, col("clicks")).otherwise(0))


def compare_rules(
    clicks: DataFrame,
    window_rule: WindowRule = WindowRule(),
    burst_rule: BurstRule = BurstRule(),
) -> DataFrame:
    """For each IP flagged by either rule, count the clicks flagged by both rules, by only one, and by neither."""
    by_window = col("by_window")
    by_burst = col("by_burst")
    return (
        apply_rules_to_seconds(
            count_clicks_per_second(clicks), by_window=window_rule, by_burst=burst_rule
        )
        .groupBy("ip")
        .agg(
            _sum_clicks_where(by_window & by_burst).alias("both_rules"),
            _sum_clicks_where(by_window & ~by_burst).alias("window_only"),
            _sum_clicks_where(~by_window & by_burst).alias("burst_only"),
            _sum_clicks_where(~by_window & ~by_burst).alias("neither_rule"),
        )
        .filter("both_rules + window_only + burst_only > 0")
    )


def threshold_window_sweep(
    clicks: DataFrame, windows_s: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Count bot clicks and bot IPs for every combination of window length and threshold in a single pass."""
    overlap_s = max(windows_s) - 1
    blocks = assign_time_blocks(count_clicks_per_second(clicks), overlap_s, overlap_s)
    for window_s in windows_s:
        blocks = WindowRule(window_s=window_s).with_peak(blocks, f"peak_{window_s}")
    param_grid = {f"flagged_{w}_{t}": (w, t) for w in windows_s for t in thresholds}
    counts_by_ip = (
        drop_block_overlap(blocks)
        .filter(col(f"peak_{max(windows_s)}") >= min(thresholds))
        .groupBy("ip")
        .agg(
            *(
                _sum_clicks_where(col(f"peak_{w}") >= t).alias(name)
                for name, (w, t) in param_grid.items()
            )
        )
    )
    result_structs = [
        struct(
            lit(w).alias("window_seconds"),
            lit(t).alias("threshold"),
            coalesce(F.sum(name), lit(0)).alias("bot_clicks"),
            count_if(col(name) > 0).alias("bot_ips"),
        )
        for name, (w, t) in param_grid.items()
    ]
    return counts_by_ip.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``ip, review_id, label`` from each IP's latest review with a non-null verdict."""
    return (
        reviews.filter(col("is_bot").isNotNull())
        .groupBy("ip")
        .agg(
            F.max("review_id").alias("review_id"),
            max_by("is_bot", "review_id").alias("label"),
        )
    )


def compute_threshold_curve(
    clicks: DataFrame,
    reviews: DataFrame,
    min_threshold: int = 2,
    max_threshold: int = 60,
    rule: WindowRule = WindowRule(),
) -> DataFrame:
    """Compute the window rule's confusion matrix, precision and recall against the reviews at each threshold."""
    capped_peak = least("peak_count", lit(max_threshold)).alias("peak")
    histogram = (
        compute_peak_counts(clicks, rule)
        .join(get_latest_verdicts(reviews), "ip")
        .groupBy(capped_peak, "label")
        .count()
    )
    # The histogram has at most two rows per threshold, so it fits in one array. The global aggregate returns a row
    # even if no IP was reviewed.
    curve = histogram.agg(
        collect_list(struct("peak", "label", "count")).alias("tallies")
    ).select(
        explode(sequence(lit(min_threshold), lit(max_threshold))).alias("threshold"),
        "tallies",
    )

    def count_ips(flagged: bool, label: bool) -> Column:
        matches = F.filter(
            "tallies",
            lambda x: ((x["peak"] >= col("threshold")) == flagged)
            & (x["label"] == label),
        )
        return aggregate(matches["count"], lit(0).cast("long"), lambda acc, x: acc + x)

    true_positives = col("true_positives")
    return curve.select(
        "threshold",
        count_ips(True, True).alias("true_positives"),
        count_ips(True, False).alias("false_positives"),
        count_ips(False, True).alias("false_negatives"),
        count_ips(False, False).alias("true_negatives"),
    ).withColumns(
        {
            "flag_precision": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "flag_recall": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def review_sample(
    clicks: DataFrame,
    reviews: DataFrame,
    samples_per_band: int = 25,
    rule: WindowRule = WindowRule(),
) -> DataFrame:
    """Return a deterministic sample of IPs without a verdict, stratified by peak count band and ranked by SHA-256."""
    band = coalesce(
        *(
            when(col("peak_count") <= max_peak, name)
            for name, max_peak in REVIEW_BANDS.items()
        ),
        lit("high"),
    )
    candidates = (
        compute_peak_counts(clicks, rule)
        .join(get_latest_verdicts(reviews), "ip", "left_anti")
        .withColumn("band", band)
    )
    sample = candidates.withColumn(
        "sample_rank",
        row_number().over(Window.partitionBy("band").orderBy(sha2("ip", 256))),
    ).filter(col("sample_rank") <= samples_per_band)
    band_sizes = candidates.groupBy("band").agg(count("*").alias("band_size"))
    return sample.join(band_sizes, "band").select(
        "band", "sample_rank", "ip", "peak_count", "band_size"
    )


def top_bots_by_day(
    clicks: DataFrame, limit: int = 10, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Return the top ``limit`` IPs by bot clicks for each UTC day, with their share of that day's bot clicks."""
    daily_counts = (
        label_seconds(clicks, rule)
        .groupBy(
            floor_to_multiple("event_time", SECONDS_PER_DAY).alias("day_start"), "ip"
        )
        .agg(
            _sum_clicks_where(col("is_bot")).alias("bot_clicks"),
            F.sum("clicks").alias("click_count"),
        )
        .filter(col("bot_clicks") > 0)
    )
    rank_window = Window.partitionBy("day_start").orderBy(desc("bot_clicks"), "ip")
    top_bots = daily_counts.withColumn(
        "day_rank", row_number().over(rank_window)
    ).filter(col("day_rank") <= limit)
    daily_totals = daily_counts.groupBy("day_start").agg(
        F.sum("bot_clicks").alias("day_bot_clicks")
    )
    share = col("bot_clicks") / col("day_bot_clicks")
    return top_bots.join(daily_totals, "day_start").select(
        "day_start",
        "day_rank",
        "ip",
        "bot_clicks",
        "click_count",
        share.alias("bot_share"),
    )


def bot_share_by_day_and_type(
    clicks: DataFrame, rule: WindowRule = WindowRule()
) -> DataFrame:
    """Count clicks, bot clicks and their IPs by UTC day and type. ``level`` marks subtotals and the grand total."""
    counts_by_ip = (
        detect_bots_windowed(clicks.select("ip", "event_time", "type"), rule)
        .groupBy(
            "ip",
            floor_to_multiple("event_time", SECONDS_PER_DAY).alias("day_start"),
            "type",
        )
        .agg(count("*").alias("clicks"), count_if("is_bot").alias("bot_clicks"))
    )
    grouping_sets = [
        ["ip", "day_start", "type"],
        ["ip", "day_start"],
        ["ip", "type"],
        ["ip"],
    ]
    level = get(lit(["day_type", "day", "type", "total"]), grouping_id().cast("int"))
    return (
        counts_by_ip.groupingSets(grouping_sets, "ip", "day_start", "type")
        .agg(
            level.alias("level"),
            F.sum("clicks").alias("clicks"),
            F.sum("bot_clicks").alias("bot_clicks"),
        )
        .groupBy("level", "day_start", "type")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum("bot_clicks").alias("bot_clicks"),
            count("*").alias("ip_count"),
            count_if(col("bot_clicks") > 0).alias("bot_ips"),
        )
        .withColumn("bot_share", col("bot_clicks") / col("click_count"))
    )


def page_bot_exposure(clicks: DataFrame, rule: WindowRule = WindowRule()) -> DataFrame:
    """Return each page's bot and human click counts, its number of bot IPs, and the IP with the most bot clicks."""
    bot_ip = col("bot_ip")
    top_bot = F.min(
        when(bot_ip.isNotNull(), struct((-col("clicks")).alias("rank"), bot_ip))
    )
    return (
        detect_bots_windowed(
            clicks.select(
                "ip", "event_time", strip_query_and_fragment(col("url")).alias("page")
            ),
            rule,
        )
        .filter(col("page").isNotNull())
        .groupBy("page", when(col("is_bot"), col("ip")).alias("bot_ip"))
        .agg(count("*").alias("clicks"))
        .groupBy("page")
        .agg(
            _sum_clicks_where(bot_ip.isNotNull()).alias("bot_clicks"),
            _sum_clicks_where(bot_ip.isNull()).alias("human_clicks"),
            count(bot_ip).alias("bot_ips"),
            top_bot["bot_ip"].alias("top_bot_ip"),
        )
    )
