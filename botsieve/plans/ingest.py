"""Jobs that move clicks between logs, the topic and tables, and audit their delivery."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from botsieve.operators import delivery
from botsieve.operators.decoding import (
    LATENESS_S,
    WIRE_FIELDS,
    decode_records,
    profile_schema_drift,
    is_valid_click,
    parse_clicks,
    rejection_reason,
    with_event_id,
)
from botsieve.operators.delivery import RECORD_KEY, deduplicate_records
from botsieve.operators.rules import detect_bots_windowed
from botsieve.session import truncate_lineage, resolve_work_folder
from botsieve.sources.logs import read_click_lines, write_click_lines
from botsieve.sources.synthetic import Load, generate_click_table
from botsieve.sources.tables import read_clicks, read_table, write_table
from botsieve.stores.files import Folder
from botsieve.stores.history import ClickHistory

log = logging.getLogger(__name__)


def parse_click_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse raw log lines into a typed table, flagging lines that are not JSON objects.

    Returns each line's ID and source file, the four click fields and ``is_malformed``. Unparseable fields are null.
    """
    parsed = parse_clicks(read_table(spark, data_dir, "click_log"), "line")
    typed = parsed.select("line_id", "log_file", *WIRE_FIELDS, "is_malformed")
    return write_table(typed, resolve_work_folder(spark, output, "parsed-log"))


def click_log_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, to detect drift the click schema would silently ignore.

    Returns ``field_name, json_type, line_count, first_seen, last_seen, is_expected`` for the top-level fields.
    """
    return profile_schema_drift(read_table(spark, data_dir, "click_log"))


def export_click_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append the archive to a log directory as JSON lines for replay, then read back and parse the directory.

    Returns each ``line`` with its four parsed fields, showing that the export round-trips without loss.
    """
    log_dir = resolve_work_folder(spark, output, "click-log")
    written_count = write_click_lines(
        read_table(spark, data_dir, "click_archive"), log_dir
    )
    log.info("Wrote %d clicks to %s", written_count, log_dir)
    return parse_clicks(read_click_lines(spark, log_dir), "line").select(
        "line", *WIRE_FIELDS
    )


def synthesize_click_load(
    spark: SparkSession,
    data_dir: str,
    *,
    users: int = 100,
    events_per_second: int = 100,
    start: int = 1_730_505_600,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic clicks from a pool of random IPs for load testing, matching the archive's row count.

    Returns ``click_no, type, ip, event_time, url``. The output is deterministic for a given ``seed`` on any cluster.
    """
    row_count = read_table(spark, data_dir, "click_archive").count()
    return generate_click_table(
        spark, row_count, start, Load(users, events_per_second, seed)
    )


def quarantine_topic_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Write invalid records to a quarantine table with their rejection reason and raw payload, for later repair.

    Returns each rejected record's partition, offset, ``reason`` and ``value_bytes``. The reasons, in order of
    precedence, are no_payload, bad_payload, no_ip, no_event_time, late and future.
    """
    records = read_table(spark, data_dir, "click_topic")
    validated = decode_records(records).select(
        *records.columns, rejection_reason(lateness_s).alias("reason")
    )
    rejected = deduplicate_records(validated.filter(col("reason").isNotNull()))
    quarantine = write_table(rejected, resolve_work_folder(spark, output, "quarantine"))
    return quarantine.select(
        *RECORD_KEY,
        "reason",
        octet_length("record_value").cast("long").alias("value_bytes"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges that the consumer never received.

    Returns ``partition_id, first_missing, last_missing, missing_count`` and ``resumed_at``, the arrival time of the
    next record. Each partition is expected to start at offset 0.
    """
    return delivery.find_offset_gaps(read_table(spark, data_dir, "click_topic"))


def reconcile_topic_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    history: str | None = None,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Merge the topic's valid clicks into a history store, then reconcile its row count with the topic offsets.

    Returns one row: ``ingested`` (from the end offsets), the distinct ``records``, their breakdown into ``unusable``,
    ``untimely`` and ``stored``, and ``missing`` (ingested minus stored). If ``history`` points to a detector's store,
    the job audits that instead and writes nothing; records outside those three categories were lost.
    """
    records = deduplicate_records(read_table(spark, data_dir, "click_topic"))
    decoded = truncate_lineage(
        decode_records(records).select(*RECORD_KEY, "appended_at", *WIRE_FIELDS)
    )
    if history:
        return delivery.reconcile_counts(
            decoded, ClickHistory.open(spark, history).read(), lateness_s
        )
    folder = Folder(spark, resolve_work_folder(spark, output, "history"))
    folder.pin("lateness", f"a lateness of {lateness_s} s")
    history_store = ClickHistory(spark, folder.path)
    clicks = with_event_id(
        decoded.filter(is_valid_click("appended_at", lateness_s)), RECORD_KEY
    )
    history_store.merge(detect_bots_windowed(clicks))
    return delivery.reconcile_counts(decoded, history_store.read(), lateness_s)


def arrival_delay_by_hour(
    spark: SparkSession, data_dir: str, *, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Compute hourly arrival delay statistics, to check that the allowed lateness is sufficient.

    Returns each hour's min, median, p99 and max delay in seconds, and the number of clicks that arrived more than
    ``lateness_s`` late or early.
    """
    return delivery.arrival_delay_by_hour(
        read_table(spark, data_dir, "click_events"), lateness_s
    )


def watermark_late_clicks(
    spark: SparkSession, data_dir: str, *, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Find the clicks that an event-time watermark would drop from some or all of their windows.

    Returns each affected click with its watermark (``cutoff``) and its number of ``open_windows``.
    """
    clicks = read_clicks(spark, data_dir).select(
        "event_id", "ip", "event_time", "received_at"
    )
    return delivery.find_watermark_drops(clicks, lateness_s).drop("received_at")
