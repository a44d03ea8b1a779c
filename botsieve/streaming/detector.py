"""Streaming detector that reads topic records and updates the click history and the bot registry.

A click is written as soon as it arrives, with a provisional label. If later clicks make its window hot, it is
rewritten as a bot click. A label never reverts from bot to human.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from botsieve.functions.epoch import LONG_MAX, LONG_MIN, MICROS_PER_SECOND
from botsieve.operators.decoding import decode_records, is_valid_click, with_event_id
from botsieve.operators.history import HISTORY_KEY
from botsieve.operators.registry import get_last_bot_activity, filter_recent_bot_clicks
from botsieve.operators.rules import Rule, WindowRule
from botsieve.sources.topics import get_record_key_columns
from botsieve.stores.counts import ClickCounts
from botsieve.stores.files import Folder
from botsieve.stores.history import HistoryStore
from botsieve.stores.registry import RegistryStore
from botsieve.streaming.labelling import Labeller
from botsieve.streaming.runtime import (
    Prepare,
    StreamSettings,
    fan_out,
    is_new_checkpoint,
    validate_stores_match_checkpoint,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Per-batch metrics: records received and rejected, and rows written to each store."""

    batch_id: int
    records: int
    rejected: int
    history_rows: int
    registry_rows: int


@dataclass(frozen=True)
class LabellingResult:
    """The result of labelling one batch. ``gained`` holds the ``ip, event_time`` pairs with new bot clicks."""

    batch_id: int
    received: int
    rejected: int
    clock_micros: int
    history_rows: int
    gained: DataFrame


def read_reports(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the ``BatchReport`` of every completed batch, across all runs of a detector."""
    reports_dir = Folder(spark, f"{checkpoint}/reports")
    reports_dir.make()
    return spark.read.schema(
        ", ".join(f"{name} BIGINT" for name in BatchReport.__annotations__)
    ).json(reports_dir.path)


def _start(
    stream: DataFrame,
    prepare: Prepare,
    history: HistoryStore,
    rule: Rule,
    on_labelled: Callable[[LabellingResult], None],
    checkpoint: str,
    settings: StreamSettings,
    max_arrival_micros: int,
) -> StreamingQuery:
    """Label a stream and write it to ``history``. No earlier run saw a row arriving after ``max_arrival_micros``."""
    labeller = Labeller(history, ClickCounts(stream.sparkSession, checkpoint), rule)
    labeller.counts.pin_sight(rule.before, rule.after)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal max_arrival_micros
        metric_exprs = (
            "count(*)",
            "count_if(NOT is_accepted)",
            "min(arrived)",
            "max(arrived)",
        )
        received, rejected, first_arrival, last_arrival = batch.selectExpr(
            *metric_exprs
        ).first()
        if received:
            clicks = batch.filter("is_accepted").drop("is_accepted")
            possible_duplicates = (
                clicks.filter(col("arrived") <= max_arrival_micros)
                if first_arrival <= max_arrival_micros
                else None
            )
            max_arrival_micros = max(max_arrival_micros, last_arrival)
            on_labelled(
                LabellingResult(
                    batch_id,
                    received,
                    rejected,
                    max_arrival_micros,
                    *labeller.label(clicks, batch_id, possible_duplicates),
                )
            )

    return fan_out(stream, [write_batch], checkpoint, settings, prepare)


def _with_is_accepted(
    df: DataFrame,
    arrival_column: str,
    extra_columns: Sequence[str],
    lateness_s: int,
    backlog: bool = False,
) -> DataFrame:
    is_accepted = is_valid_click(arrival_column, lateness_s, backlog).alias(
        "is_accepted"
    )
    return df.select(
        *HISTORY_KEY,
        "type",
        "url",
        *extra_columns,
        is_accepted,
        unix_micros(arrival_column).alias("arrived"),
    )


def start_detection(
    stream: DataFrame,
    prepare: Prepare,
    history: HistoryStore,
    registry: RegistryStore,
    checkpoint: str,
    rule: Rule,
    settings: StreamSettings,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Update the history and the registry from any stream, and write a report for each batch.

    ``prepare`` maps a batch to the history columns plus ``is_accepted`` and ``arrived``, the arrival time in epoch
    microseconds. Registry entries expire relative to the maximum arrival time so far, which a lagging batch does not
    move backwards, or to the system time if ``wall_clock`` is set.
    """
    validate_stores_match_checkpoint(
        stream.sparkSession, checkpoint, history.has_batches or registry.has_batches
    )
    reports_dir = Folder(stream.sparkSession, f"{checkpoint}/reports")
    max_arrival_micros = max(
        (
            json.loads(reports_dir.read_text(name))["clock"]
            for name in reports_dir.names()[-1:]
        ),
        default=LONG_MIN,
    )

    def update_registry(result: LabellingResult) -> None:
        as_of = timestamp_micros(
            lit(
                int(time.time() * MICROS_PER_SECOND)
                if wall_clock
                else result.clock_micros
            )
        )
        bots = get_last_bot_activity(
            filter_recent_bot_clicks(result.gained, as_of, registry.ttl_s)
        )
        registry.upsert(bots, result.batch_id, as_of)
        report = BatchReport(
            result.batch_id,
            result.received,
            result.rejected,
            result.history_rows,
            bots.count(),
        )
        reports_dir.write_once(
            f"{result.batch_id:010d}.json",
            json.dumps({**asdict(report), "clock": result.clock_micros}),
        )
        log.info("%s", report)

    return _start(
        stream,
        prepare,
        history,
        rule,
        update_registry,
        checkpoint,
        settings,
        max_arrival_micros,
    )


def start_detector(
    records: DataFrame,
    history: HistoryStore,
    registry: RegistryStore,
    checkpoint: str,
    *,
    rule: Rule = WindowRule(),
    settings: StreamSettings = StreamSettings(),
    source: str = "",
    wall_clock: bool = False,
    drop_redelivered: bool = True,
    backlog: bool = False,
) -> StreamingQuery:
    """Decode, validate and label a stream of topic records, updating the history and the registry.

    Event IDs are derived from ``source`` and the record's position, so a batch retried after a failure writes the same
    keys. Registry entries expire relative to the latest arrival, or to the system time if ``wall_clock`` is set.
    ``drop_redelivered`` deduplicates each batch at the cost of a shuffle and can be disabled for sources that never
    repeat a position within a batch, such as Kafka. ``backlog`` accepts clicks of any age, which suits historical or
    infrequently rotated logs.
    """
    key_columns = get_record_key_columns(records)

    def decode_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        decoded = with_event_id(
            decode_records(batch.distinct() if drop_redelivered else batch),
            key_columns,
            source,
        )
        return _with_is_accepted(
            decoded, "appended_at", key_columns, settings.lateness_s, backlog
        )

    return start_detection(
        records, decode_batch, history, registry, checkpoint, rule, settings, wall_clock
    )


def start_labelling(
    events: DataFrame,
    history: HistoryStore,
    checkpoint: str,
    rule: Rule,
    settings: StreamSettings = StreamSettings(),
) -> StreamingQuery:
    """Label decoded clicks that have ``event_id`` and ``received_at`` using ``rule``, and write them to ``history``."""
    validate_stores_match_checkpoint(
        events.sparkSession, checkpoint, history.has_batches
    )

    def validate_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return _with_is_accepted(batch, "received_at", (), settings.lateness_s)

    def log_result(result: LabellingResult) -> None:
        log.info(
            "Batch %d: %d clicks, %d rejected",
            result.batch_id,
            result.received,
            result.rejected,
        )

    max_arrival_micros = (
        LONG_MIN if is_new_checkpoint(events.sparkSession, checkpoint) else LONG_MAX
    )
    return _start(
        events,
        validate_batch,
        history,
        rule,
        log_result,
        checkpoint,
        settings,
        max_arrival_micros,
    )
