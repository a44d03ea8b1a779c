"""Jobs that label stored clicks using the sliding-window and burst rules, and explain the labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sort_array

from botsieve.operators import bursts, windows
from botsieve.operators.rules import (
    BurstRule,
    WindowRule,
    detect_bots_sessionized,
    detect_bots_windowed,
    label_clicks,
)
from botsieve.session import resolve_work_folder
from botsieve.sources.tables import read_clicks, read_table, write_table

log = logging.getLogger(__name__)

CLICK_KEY = ("event_id", "ip", "event_time")


def windowed_bot_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 20,
    window_s: int = 10,
    slide_s: int = 1,
) -> DataFrame:
    """Label clicks using the streaming detector's sliding-window rule, for backfills and analysis.

    Returns every click with a non-null IP and event time, including late arrivals, with ``is_bot``.
    """
    clicks = read_clicks(spark, data_dir).select(*CLICK_KEY, "type", "url")
    return detect_bots_windowed(clicks, WindowRule(threshold, window_s, slide_s))


def batch_bot_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    threshold: int = 20,
    span_s: int = 10,
    ban_s: int = 5,
) -> DataFrame:
    """Label the archive using the burst rule, write the result and verify that input and output row counts match.

    Returns the archive's rows with ``is_bot``. Rows with a null IP are treated as a single IP, and rows with a null
    event time are labelled human.
    """
    archive = read_table(spark, data_dir, "click_archive")
    labelled = detect_bots_sessionized(archive, BurstRule(threshold, span_s, ban_s))
    stored = write_table(labelled, resolve_work_folder(spark, output, "burst-labels"))
    input_count = archive.count()
    output_count = stored.count()
    log.info("Read %d clicks and wrote %d labelled clicks", input_count, output_count)
    if input_count != output_count:
        raise RuntimeError(f"Read {input_count} clicks but wrote {output_count}")
    return stored


def coarse_slide_bot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label clicks using slide intervals of 1, 5 and 10 seconds, to show what the cheaper, coarser slides miss.

    Returns each click with ``bot_slide_1``, ``bot_slide_5`` and ``bot_slide_10``. A coarser slide flags a subset of
    the clicks flagged by a finer one.
    """
    rules = {
        f"bot_slide_{slide_s}": WindowRule(slide_s=slide_s) for slide_s in (1, 5, 10)
    }
    return label_clicks(read_clicks(spark, data_dir).select(*CLICK_KEY), **rules)


def window_click_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 20,
    window_s: int = 10,
    slide_s: int = 1,
) -> DataFrame:
    """Count clicks per IP in every non-empty sliding window, and flag the windows that reach the threshold.

    Returns ``ip, window_start, window_end, click_count, is_hot``.
    """
    rule = WindowRule(threshold, window_s, slide_s)
    return windows.flag_hot_windows(
        windows.window_click_counts(read_clicks(spark, data_dir), rule), rule
    )


def window_click_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event IDs in every sliding window, splitting high-volume windows into several parts.

    Returns ``ip, window_start``, the whole window's ``click_count``, and each ``part`` with its sorted ``event_ids``.
    """
    members = windows.window_click_members(
        read_clicks(spark, data_dir).select(*CLICK_KEY)
    )
    event_ids = array_join(sort_array("members.event_id"), ",")
    return members.select(
        "ip", "window_start", "click_count", "part", event_ids.alias("event_ids")
    )


def contested_click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each click's distinct window labels. A last-write-wins store can keep the wrong one if they conflict.

    Returns ``event_id, ip, event_time, is_bot``: two rows for a click in both a hot and a non-hot window, and one
    row otherwise.
    """
    members = windows.window_click_members(
        read_clicks(spark, data_dir).select(*CLICK_KEY)
    )
    labels = windows.deduplicate_labels(
        windows.explode_window_members(windows.flag_hot_windows(members))
    )
    return labels.select(*CLICK_KEY, "is_bot")


def click_window_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each click's label with its number of hot windows, first hot window and peak window count.

    Returns each click with ``hot_windows``, ``peak_count``, ``first_hot_start`` and ``is_bot``.
    """
    return windows.click_window_verdicts(
        read_clicks(spark, data_dir).select(*CLICK_KEY)
    )


def peak_window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bot IP's peak window and its event IDs as evidence for the label.

    Returns ``ip, window_start, click_count`` and ``event_ids``, comma-separated and sorted by time and ID. Ties on
    click count are broken by the earliest window.
    """
    return windows.peak_window_members(read_clicks(spark, data_dir).select(*CLICK_KEY))


def hot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each IP's overlapping or adjacent hot windows into attack episodes.

    Returns ``ip, episode_start, episode_end`` (exclusive), the episode's ``click_count`` and ``url_count``, and
    ``peak_count``, its maximum click count in any one window.
    """
    return windows.hot_episodes(read_clicks(spark, data_dir))


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest possible detection time for each bot IP, and count the clicks that arrived after it.

    Returns ``ip``, the ``window_start`` of the first window to reach the threshold, ``detected_at``, the
    ``delay_micros`` since that window's first arrival, and ``later_clicks``.
    """
    return windows.detection_delay(read_clicks(spark, data_dir))


def subnet_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect distributed attacks: windows in which a /24 subnet reaches the threshold but no single IP does.

    Returns ``subnet, window_start, click_count, ip_count, top_ip_clicks``. Only valid IPv4 addresses are included.
    """
    return windows.subnet_bursts(read_clicks(spark, data_dir))


def burst_click_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the burst rule for each click, returning every intermediate value along with the final label.

    Returns each click with ``span_seconds, is_burst, burst_start, session_no, last_burst_time, is_bot``. An IP's
    clicks in the same second share a session and label.
    """
    return bursts.burst_click_trace(read_clicks(spark, data_dir))


def burst_ban_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a ban interval from each run of consecutive burst clicks in the archive.

    Returns ``bot_ip, banned_since, banned_due, burst_clicks``. Bans for the same IP may overlap.
    """
    return bursts.burst_ban_intervals(read_clicks(spark, data_dir, "click_archive"))
