"""Live tables of IP activity: hot windows, per-minute traffic, visits and listing periods.

Each class wraps one table and the streaming query that maintains it. ``start`` takes a stream of decoded clicks with
``received_at``, and ``read`` returns the table as of the last completed batch. Rows appear without waiting for the
watermark and are updated as late clicks arrive, even from a source that lags far behind the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from botsieve.functions.epoch import SECONDS_PER_MINUTE, floor_to_multiple
from botsieve.operators.behaviour import VISIT_GAP_S
from botsieve.operators.registry import TTL_S
from botsieve.operators.rules import WindowRule
from botsieve.operators.windows import (
    count_block_windows,
    flag_hot_windows,
    with_window_end,
)
from botsieve.stores.keyed import KeyedTable, SpanTable
from botsieve.streaming.counters import (
    BatchChanges,
    label_changed_seconds,
    counters_to_blocks,
    start_counter_stream,
)
from botsieve.streaming.runtime import StreamSettings


class HotWindowAlerts:
    """One row per IP and window that reaches the threshold, with its latest click count."""

    def __init__(
        self, spark: SparkSession, path: str, rule: WindowRule = WindowRule()
    ) -> None:
        schema = "ip STRING, window_start BIGINT, window_end BIGINT, click_count BIGINT"
        self._table = KeyedTable(
            spark, path, schema, key=["ip", "window_start"], time_column="window_start"
        )
        self._rule = rule

    def start(
        self,
        events: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_counter_stream(
            events, 0, self._rule.after, self._write, checkpoint, settings
        )

    def _write(self, changes: BatchChanges) -> None:
        counts = count_block_windows(
            counters_to_blocks(changes.counters, self._rule.threshold), self._rule
        )
        alerts = flag_hot_windows(
            with_window_end(counts, self._rule), self._rule
        ).filter("is_hot")
        self._table.upsert(alerts, changes.batch_id)

    def read(self) -> DataFrame:
        """Return ``ip, window_start, window_end, click_count``."""
        return self._table.read()


class MinuteTraffic:
    """Counts of clicks and bot clicks, with exact distinct IP counts for each, per minute of event time."""

    _COUNTS = ("click_count", "bot_clicks", "ip_count", "bot_ips")

    def __init__(
        self, spark: SparkSession, path: str, rule: WindowRule = WindowRule()
    ) -> None:
        schema = ", ".join(f"{name} BIGINT" for name in ("minute_start", *self._COUNTS))
        self._table = KeyedTable(
            spark, path, schema, key=["minute_start"], time_column="minute_start"
        )
        self._rule = rule

    def start(
        self,
        events: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_counter_stream(
            events,
            self._rule.before,
            self._rule.after,
            self._write,
            checkpoint,
            settings,
        )

    def _write(self, changes: BatchChanges) -> None:
        if changes.oldest is None:
            return
        # Each changed (ip, minute) is emitted in full, so an IP adds to a distinct count iff its previous total was 0.
        totals = [
            (F.sum(name), F.sum(f"{name}_before")) for name in ("clicks", "bot_clicks")
        ]
        increments = [current - previous for current, previous in totals]
        increments += [
            ((current > 0) & (previous == 0)).cast("long")
            for current, previous in totals
        ]
        updated_minutes = (
            label_changed_seconds(changes, self._rule)
            .groupBy(
                "ip",
                floor_to_multiple("event_time", SECONDS_PER_MINUTE).alias(
                    "minute_start"
                ),
            )
            .agg(
                *(
                    increment.alias(name)
                    for increment, name in zip(increments, self._COUNTS)
                )
            )
            .unionByName(
                self._table.read(before=changes.batch_id, since=changes.oldest),
                allowMissingColumns=True,
            )
            .groupBy("minute_start")
            .agg(
                *(F.sum(name).alias(name) for name in self._COUNTS),
                count("ip").alias("touched"),
            )
            .filter(col("touched") > 0)
        )
        self._table.upsert(updated_minutes, changes.batch_id)

    def read(self) -> DataFrame:
        """Return ``minute_start, click_count, bot_clicks, ip_count, bot_ips``."""
        return self._table.read()


def _extend_spans(
    spans: SpanTable, changes: BatchChanges, labelled_seconds: DataFrame
) -> None:
    """Merge a batch's per-second count increments into a span table."""
    increments = labelled_seconds.select(
        "ip",
        col("event_time").alias("first_time"),
        col("event_time").alias("last_time"),
        (col("clicks") - col("clicks_before")).alias("click_count"),
        (col("bot_clicks") - col("bot_clicks_before")).alias("bot_clicks"),
    )
    partial_spans = increments.filter("click_count > 0 OR bot_clicks > 0")
    spans.extend(
        partial_spans, changes.oldest, changes.batch_id, changes.clock, changes.open_s
    )


class Visits:
    """Clicks sessionized per IP, splitting on gaps over ``gap_s``, with a flag for visits that contain a bot click."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_s: int = VISIT_GAP_S,
        rule: WindowRule = WindowRule(),
    ) -> None:
        self._spans = SpanTable(spark, path, gap_s)
        self._rule = rule

    def start(
        self,
        events: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_counter_stream(
            events,
            self._rule.before,
            self._rule.after,
            self._write,
            checkpoint,
            settings,
        )

    def _write(self, changes: BatchChanges) -> None:
        _extend_spans(self._spans, changes, label_changed_seconds(changes, self._rule))

    def read(self) -> DataFrame:
        """Return ``ip, visit_start, visit_end, click_count, has_bot_click``, including visits that are still open."""
        return self._spans.read().select(
            "ip",
            col("first_time").alias("visit_start"),
            col("last_time").alias("visit_end"),
            "click_count",
            (col("bot_clicks") > 0).alias("has_bot_click"),
        )


class ListingPeriods:
    """When each IP entered and left the registry. Periods close as stream time advances, without another click."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ttl_s: int = TTL_S,
        rule: WindowRule = WindowRule(),
    ) -> None:
        self._spans = SpanTable(spark, path, max_gap_s=ttl_s - 1)
        self._ttl_s = ttl_s
        self._rule = rule

    def start(
        self,
        events: DataFrame,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return start_counter_stream(
            events,
            self._rule.before,
            self._rule.after,
            self._write,
            checkpoint,
            settings,
        )

    def _write(self, changes: BatchChanges) -> None:
        _extend_spans(
            self._spans,
            changes,
            label_changed_seconds(changes, self._rule, bots_only=True),
        )

    def read(self) -> DataFrame:
        """Return ``ip, listed_from, listed_until, bot_clicks, is_open``."""
        listed_until = col("last_time") + self._ttl_s
        return self._spans.read().select(
            "ip",
            col("first_time").alias("listed_from"),
            listed_until.alias("listed_until"),
            "bot_clicks",
            (listed_until > self._spans.clock).alias("is_open"),
        )
