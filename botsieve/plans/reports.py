"""Jobs that report on bot traffic, profile IP addresses and help tune the detection rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.epoch import SECONDS_PER_MINUTE
from botsieve.operators import behaviour, reports
from botsieve.sources.tables import read_clicks, read_table

SWEPT_WINDOWS_S = (5, 10, 30, 60)
SWEPT_THRESHOLDS = (10, 20, 21, 40, 80)


def rule_agreement_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the window rule with the burst rule for each IP in the click archive.

    Returns each flagged IP with its click counts split into ``both_rules, window_only, burst_only, neither_rule``.
    """
    return reports.compare_rules(read_clicks(spark, data_dir, "click_archive"))


def threshold_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks and IPs that each combination of threshold and window length would flag.

    Returns ``window_seconds, threshold, bot_clicks, bot_ips`` for every combination, including those that flag nothing.
    """
    return reports.threshold_window_sweep(
        read_clicks(spark, data_dir), SWEPT_WINDOWS_S, SWEPT_THRESHOLDS
    )


def review_threshold_curve(
    spark: SparkSession, data_dir: str, *, lowest: int = 2, highest: int = 60
) -> DataFrame:
    """Compute the window rule's precision and recall against analyst labels at each threshold, for tuning.

    Returns each ``threshold`` with its confusion matrix over the reviewed IPs, ``flag_precision`` and
    ``flag_recall``. The latest non-null review label for each IP is the ground truth.
    """
    reviews = read_table(spark, data_dir, "ip_reviews")
    return reports.compute_threshold_curve(
        read_clicks(spark, data_dir), reviews, lowest, highest
    )


def review_sample(
    spark: SparkSession, data_dir: str, *, per_band: int = 25
) -> DataFrame:
    """Draw a deterministic sample of unlabelled IPs, stratified by click-rate band, for analyst review.

    Returns ``band, sample_rank, ip, peak_count`` and ``band_size``, the number of candidates in the band.
    """
    return reports.review_sample(
        read_clicks(spark, data_dir),
        read_table(spark, data_dir, "ip_reviews"),
        per_band,
    )


def top_bot_ips_by_day(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank the top IPs for each day by bot click count.

    Returns ``day_start, day_rank, ip, bot_clicks, click_count`` and ``bot_share``, the IP's share of that UTC day's
    bot clicks.
    """
    return reports.top_bots_by_day(read_clicks(spark, data_dir), limit)


def bot_share_by_day_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bot share of traffic by day and event type, with subtotals and a grand total.

    ``level`` is day_type, day, type or total. Each row has counts of clicks, bot clicks, IPs and bot IPs, plus
    ``bot_share``.
    """
    return reports.bot_share_by_day_and_type(read_clicks(spark, data_dir))


def page_bot_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bot and human traffic for each page, along with the IP that has the most bot clicks on it.

    Returns ``page, bot_clicks, human_clicks, bot_ips, top_bot_ip``. A page is a URL without its query string and
    fragment.
    """
    return reports.page_bot_exposure(read_clicks(spark, data_dir))


def ip_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each IP's activity in one row, for investigations.

    Returns counts of clicks, bot clicks, distinct URLs and active seconds, the first and last event times, the peak
    window count and the median gap between clicks.
    """
    return behaviour.activity_profile(read_clicks(spark, data_dir))


def steady_cadence_runs(
    spark: SparkSession, data_dir: str, *, min_length: int = 20, min_gap_s: int = 2
) -> DataFrame:
    """Detect low-rate bots that stay below the threshold but click at a fixed interval.

    Returns ``ip, first_time, last_time, gap_seconds, run_length`` for each run. Clicks are deduplicated by IP and
    second.
    """
    return behaviour.find_fixed_interval_runs(
        read_clicks(spark, data_dir), min_length, min_gap_s
    )


def repeat_offenders(
    spark: SparkSession, data_dir: str, *, ttl_minutes: int = 10
) -> DataFrame:
    """Find IPs that are flagged again after their registry entry expires, to check whether the TTL is long enough.

    Returns ``ip, relapses, shortest_pause, longest_pause, offence_days, last_bot_time``.
    """
    return behaviour.find_repeat_offenders(
        read_clicks(spark, data_dir), ttl_minutes * SECONDS_PER_MINUTE
    )


def identical_click_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bot verdicts in the archive depend on duplicate clicks, which producer retries may have caused.

    Returns each bot IP's click and bot click counts before and after deduplication, and ``is_cleared``, which is true
    if the IP is no longer flagged after deduplication.
    """
    return behaviour.measure_duplicate_click_impact(
        read_clicks(spark, data_dir, "click_archive")
    )
