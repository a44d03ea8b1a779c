"""Streaming state for the live tables: per-second click counts for each IP and minute.

Spark's windowed aggregation holds one state row per IP and minute, padded with the rule's lookback and lookahead. The
row is a histogram with capacity for one bin per second, so it is exact, and it only has bins for seconds with clicks.
Counts are partially aggregated before the shuffle, a batch fetches only the rows it updates, and the watermark evicts
a row once no on-time source can update it.

A lagging source can still deliver valid clicks for an evicted row. Every batch therefore also appends its counts to a
table from which evicted rows are recomputed. The result is the same however far a source lags.

Each micro-batch contains both the updated rows and the increments applied to them. Subtracting the increments gives
the previous counts, so a rule can be evaluated before and after to determine exactly what the batch changed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, histogram_numeric, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from botsieve.functions.epoch import SECONDS_PER_MINUTE
from botsieve.operators.rules import Rule
from botsieve.operators.timeline import BLOCK_COLUMNS, SECOND_KEY, drop_block_overlap
from botsieve.stores.counts import ClickCounts, aggregate_arrivals
from botsieve.stores.lookup import LookupKeys, explode_minutes
from botsieve.streaming.runtime import StreamSettings, fan_out, with_lateness_watermark

log = logging.getLogger(__name__)


def aggregate_minute_counters(
    clicks: DataFrame, lookback_s: int, lookahead_s: int
) -> DataFrame:
    """Aggregate watermarked clicks into ``ip, minute, counters``, with ``y`` clicks ``x`` seconds into the minute.

    The histogram merges bins only when it has more bins than the window has seconds. It then merges the closest ones,
    which belong to the same second. Until then, a second may have several bins.
    """
    window_s = lookback_s + SECONDS_PER_MINUTE + lookahead_s
    window = F.window(
        "datetime",
        f"{window_s} seconds",
        f"{SECONDS_PER_MINUTE} seconds",
        f"{-lookback_s % SECONDS_PER_MINUTE} seconds",
    )
    minute_start_sql = f"(unix_seconds(sight.start) + {lookback_s})"
    return (
        clicks.select("ip", "event_time", window.alias("sight"))
        .withColumn("offset", expr(f"double(event_time - {minute_start_sql})"))
        .groupBy("ip", "sight")
        .agg(histogram_numeric("offset", lit(window_s)).alias("counters"))
        .selectExpr(
            "ip", f"{minute_start_sql} div {SECONDS_PER_MINUTE} AS minute", "counters"
        )
    )


def _as_blocks(counts: DataFrame, *value_exprs: str) -> DataFrame:
    """Convert ``ip, minute, offset`` rows to the block schema that rules expect, with one block per minute."""
    block_exprs = [
        f"minute * {SECONDS_PER_MINUTE} + offset AS event_time",
        "minute AS block",
        f"{SECONDS_PER_MINUTE} AS block_size",
        "offset",
    ]
    return counts.selectExpr("ip", *block_exprs, *value_exprs)


def _explode_to_minute_blocks(
    counts: DataFrame, lookback_s: int, lookahead_s: int
) -> DataFrame:
    """Copy per-second counts to each ``minute`` whose window covers them, adding the ``offset`` into that minute."""
    return explode_minutes(counts, lookahead_s, lookback_s).withColumn(
        "offset", col("event_time") - col("minute") * SECONDS_PER_MINUTE
    )


def counters_to_blocks(counters: DataFrame, min_clicks: int = 1) -> DataFrame:
    """Explode minute counters into one block row per bin, skipping minutes with fewer than ``min_clicks`` clicks."""
    if min_clicks > 1:
        counters = counters.filter(
            f"aggregate(counters.y, 0D, (subtotal, count) -> subtotal + count) >= {min_clicks}"
        )
    bins = counters.selectExpr("ip", "minute", "inline(counters)").withColumn(
        "offset", expr("bigint(rint(x))")
    )
    return _as_blocks(bins, "bigint(y) AS clicks")


def recompute_counters(
    counts: ClickCounts,
    minutes: DataFrame,
    lookback_s: int,
    lookahead_s: int,
    batch_id: int,
) -> DataFrame:
    """Rebuild the minute counters for the given ``ip, minute`` pairs from the stored counts, as of ``batch_id``."""
    minute_starts = minutes.selectExpr(
        "ip", f"minute * {SECONDS_PER_MINUTE} AS event_time"
    )
    stored = counts.read(
        LookupKeys.around(
            minute_starts, lookback_s, SECONDS_PER_MINUTE - 1 + lookahead_s
        ),
        before=batch_id + 1,
    )
    return (
        _explode_to_minute_blocks(
            stored.groupBy(*SECOND_KEY).agg(F.sum("clicks").alias("clicks")),
            lookback_s,
            lookahead_s,
        )
        .join(minutes, ["ip", "minute"], "left_semi")
        .groupBy("ip", "minute")
        .agg(
            expr(
                "collect_list(struct(double(offset) AS x, double(clicks) AS y)) AS counters"
            )
        )
    )


@dataclass(frozen=True)
class BatchChanges:
    """The state changes made by one micro-batch.

    ``added`` holds the accepted click counts per IP and second, and ``counters`` the ``aggregate_minute_counters`` rows
    they updated. ``oldest`` is the start of the earliest updated minute and ``clock`` is the batch's latest arrival,
    accepted or not, both in epoch seconds. Only a lagging source can update counts more than ``open_s`` seconds
    before ``clock``.
    """

    batch_id: int
    added: DataFrame
    counters: DataFrame
    oldest: int | None
    clock: int
    open_s: int


def label_changed_seconds(
    changes: BatchChanges, rule: Rule, bots_only: bool = False
) -> DataFrame:
    """Apply ``rule`` to every active second of the updated minutes, with and without the batch's clicks.

    Returns ``ip, event_time, clicks, bot_clicks, clicks_before, bot_clicks_before``. ``bots_only`` restricts the result
    to seconds with bot clicks, which is much cheaper.
    """
    added = _as_blocks(
        _explode_to_minute_blocks(changes.added, rule.before, rule.after),
        "clicks AS added",
    )
    blocks = (
        counters_to_blocks(changes.counters, rule.threshold if bots_only else 1)
        .unionByName(added, allowMissingColumns=True)
        .repartition("ip", "block")
        .groupBy(*SECOND_KEY, *BLOCK_COLUMNS)
        .agg(
            expr("sum(clicks) AS clicks"),
            expr("sum(clicks) - coalesce(sum(added), 0) AS clicks_before"),
        )
        .filter("clicks > 0")
    )
    labelled = drop_block_overlap(
        rule.with_verdict(rule.with_verdict(blocks), "was_bot", count="clicks_before")
    )
    return (labelled.filter("is_bot") if bots_only else labelled).selectExpr(
        *SECOND_KEY,
        "clicks",
        "if(is_bot, clicks, 0) AS bot_clicks",
        "clicks_before",
        "if(was_bot, clicks_before, 0) AS bot_clicks_before",
    )


def start_counter_stream(
    events: DataFrame,
    lookback_s: int,
    lookahead_s: int,
    on_changes: Callable[[BatchChanges], None],
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain minute counters over clicks with ``received_at``, passing ``BatchChanges`` to ``on_changes`` per batch.

    The stored state depends on ``lookback_s`` and ``lookahead_s``, so they cannot change for a given ``checkpoint``. A
    batch that needs expired counts fails the query before writing anything, since recomputing would undercount.
    """
    counts = ClickCounts(events.sparkSession, checkpoint)
    counts.pin_sight(lookback_s, lookahead_s)
    watermarked = with_lateness_watermark(events, "received_at", settings)
    counters = aggregate_minute_counters(
        watermarked.filter("is_accepted"), lookback_s, lookahead_s
    )
    arrivals = watermarked.select(*SECOND_KEY, "received_at", "is_accepted")
    open_s = settings.disorder_s + settings.lateness_s + lookahead_s

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        max_arrival_s, min_event_time, min_state_minute = batch.selectExpr(
            "unix_seconds(max(received_at))",
            "min(if(is_accepted, event_time, NULL))",
            "min(minute)",
        ).first()
        if max_arrival_s is None:
            return
        min_affected_minute = (
            None
            if min_event_time is None
            else (min_event_time - lookahead_s) // SECONDS_PER_MINUTE
        )
        min_affected_s = (
            None if min_event_time is None else min_affected_minute * SECONDS_PER_MINUTE
        )
        # The batch contains every state row that its clicks affect, except evicted ones, and eviction is oldest first.
        needs_recompute = min_affected_minute != min_state_minute
        if needs_recompute and min_affected_s - lookback_s < counts.complete_from:
            raise ValueError(
                f"Batch {batch_id} has a click at second {min_event_time}, whose counts have expired"
            )
        clicks = batch.filter("is_accepted").withColumn(
            "arrived", unix_micros("received_at")
        )
        added = counts.add(aggregate_arrivals(clicks), batch_id)
        updated = batch.filter("minute IS NOT NULL").select(*counters.columns)
        if needs_recompute:
            log.info(
                "Batch %d reaches evicted minutes, which are counted again", batch_id
            )
            affected = explode_minutes(added, lookahead_s, lookback_s).select(
                "ip", "minute"
            )
            evicted = (
                affected
                if min_state_minute is None
                else affected.filter(col("minute") < min_state_minute)
            )
            updated = updated.unionByName(
                recompute_counters(counts, evicted, lookback_s, lookahead_s, batch_id)
            )
        on_changes(
            BatchChanges(
                batch_id, added, updated, min_affected_s, max_arrival_s, open_s
            )
        )

    return fan_out(
        arrivals.unionByName(counters, allowMissingColumns=True),
        [process_batch],
        checkpoint,
        settings,
    )
