"""Backfill from a historical log, where arrival time does not indicate how late a click is.

Here a click is late if it is too far behind the maximum event time of the lines appended before it. Spark's watermark
cannot express this: it only advances between batches, so results would depend on batch boundaries. The job instead
stores each increase of the running maximum, at most one per second of event time. A click dated far ahead of its own
append time is rejected and does not advance the maximum, so one skewed clock cannot make all other clicks late.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from botsieve.operators.decoding import WIRE_FIELDS, parse_clicks, with_event_id
from botsieve.operators.delivery import with_prior_max_time
from botsieve.operators.rules import Rule, WindowRule
from botsieve.session import materialize
from botsieve.stores.history import HistoryStore
from botsieve.stores.registry import RegistryStore
from botsieve.stores.table import BatchTable, unchanged
from botsieve.streaming.detector import start_detection
from botsieve.streaming.runtime import StreamSettings, validate_stores_match_checkpoint


class BacklogDetector:
    """Detector for a stream of log lines that also stores rejects. ``origin`` is the DDL of a line's key columns."""

    _REJECTED = "type STRING, ip STRING, event_time BIGINT, url STRING, rejected STRING, second BIGINT"
    _STEPS = "arrived BIGINT, event_time BIGINT"

    def __init__(self, spark: SparkSession, path: str, origin: str) -> None:
        self._origin = StructType.fromDDL(origin).names
        self._rejected = BatchTable(
            spark,
            f"{path}/rejected",
            f"{origin}, {self._REJECTED}",
            "second",
            unchanged,
        )
        self._steps = BatchTable(
            spark, f"{path}/newest-times", self._STEPS, "event_time", unchanged
        )

    def start(
        self,
        lines: DataFrame,
        history: HistoryStore,
        registry: RegistryStore,
        checkpoint: str,
        settings: StreamSettings = StreamSettings(),
        rule: Rule = WindowRule(),
    ) -> StreamingQuery:
        """Start or resume the query on a stream of ``line, appended_at`` in log order.

        A line read out of order is still validated against the lines appended before it, and is counted with all the
        others. It does not retroactively mark already accepted lines as late.
        """
        validate_stores_match_checkpoint(
            lines.sparkSession, checkpoint, self._rejected.has_batches
        )
        validate_batch = partial(self._judge, settings.lateness_s)
        return start_detection(
            lines, validate_batch, history, registry, checkpoint, rule, settings
        )

    def rejected(self) -> DataFrame:
        """Return rejected lines with their parsed fields and the reason in ``rejected``: future, late or unusable."""
        return self._rejected.read().drop("second")

    def _judge(self, lateness_s: int, lines: DataFrame, batch_id: int) -> DataFrame:
        event_time = col("event_time")
        arrival_s = unix_seconds("appended_at")
        error = when(col("ip").isNull() | event_time.isNull(), "unusable").when(
            event_time > arrival_s + lateness_s, "future"
        )
        columns = [*self._origin, "event_id", *WIRE_FIELDS]
        parsed = materialize(
            with_event_id(parse_clicks(lines, "line"), self._origin).select(
                *columns,
                arrival_s.alias("second"),
                unix_micros("appended_at").alias("arrived"),
                error.alias("rejected"),
            )
        )
        with_stored_maxima = parsed.unionByName(
            self._steps_for(parsed, batch_id), allowMissingColumns=True
        )
        with_prior_max = with_prior_max_time(
            with_stored_maxima,
            col("arrived"),
            when(col("rejected").isNull(), event_time),
        )
        reason = coalesce(
            "rejected",
            when(event_time < try_subtract("newest", lit(lateness_s)), "late"),
        )
        validated = materialize(
            with_prior_max.filter("event_id IS NOT NULL").withColumn("rejected", reason)
        )

        new_maxima = validated.filter(
            "rejected IS NULL AND (newest IS NULL OR event_time > newest)"
        )
        self._steps.append(
            new_maxima.groupBy("arrived").agg(F.max(event_time).alias("event_time")),
            batch_id,
        )
        self._rejected.append(validated.filter("rejected IS NOT NULL"), batch_id)
        return validated.select(
            *columns, "arrived", col("rejected").isNull().alias("is_accepted")
        )

    def _steps_for(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored running maxima needed for ``lines``. The highest suffices if all lines arrived after it."""
        max_event_time = self._steps.newest(before=batch_id)
        max_rows = self._steps.read(before=batch_id, since=max_event_time)
        if max_event_time is None:
            return max_rows
        first_arrival, min_event_time = lines.agg(
            F.min("arrived"), F.min("event_time")
        ).first()
        if (
            min_event_time is None
            or not max_rows.filter(col("arrived") < first_arrival).isEmpty()
        ):
            return max_rows
        return self._steps.read(before=batch_id, since=min_event_time)
